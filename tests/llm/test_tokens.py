"""Tests that encoding, decoding and token counts match the tokenizers library."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from martwright.llm import bpe
from martwright.llm.pretokens import PreTokenizer
from martwright.llm.token_counts import count_tokens
from martwright.llm.vocabulary import Vocabulary
from martwright.session import create_local_dataframe
from tests.comparing import assert_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    get_executed_plan,
    prose,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "It's we'll 'tis I'M ''s they're'd",
    "a  b \n\n c\t d\x1c\x85 \n",
    "before <|endoftext|> after<|endoftext|><|endoftext|>'s <|endoftext",
    "|> naïve 東京 😀👍🏽 ٣٤ ½ \x00﻿",
    "a" * 5001 + "=" * 3000 + " " * 999 + "0" * 777,
    "".join(random.Random(1).choices("abcdefghijklmnop", k=20_000)),
    prose(60_000, 1),
]
TEXT_FRAGMENTS = [
    *"'stremvld a1.\n\t\r",
    "  ",
    "'ll",
    "'re",
    "é",
    " ",
    "<|endoftext|>",
    "<|",
    " the",
    "ing",
    "😀",
]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=12
        ).map("".join),
        min_size=1,
    )
)
@example(["<|endof", "text|>", "it'", "s", "a ", "b"])
def test_encoding_matches_library_for_arbitrary_text(vocabulary, library, texts):
    ids = bpe.encode_texts(pa.array(texts), vocabulary)
    assert ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert vocabulary.decode(ids) == texts


def test_pretokenizer_matches_library_across_unicode_planes(library):
    text = "".join(
        f"a{chr(code_point)}1"
        for code_point in range(0, 0x33500, 7)
        if not 0xD800 <= code_point < 0xE000
    )
    unique_pretokens, indices, _ = PreTokenizer([]).split(pa.array([text]))
    expected = [
        text[start:end].encode()
        for _, (start, end) in library.pre_tokenizer.pre_tokenize_str(text)
    ]
    assert unique_pretokens.take(indices).to_pylist() == expected


def test_token_pair_is_compatible_iff_bpe_merge_reproduces_it(vocabulary):
    left_ids, right_ids = np.random.default_rng(0).integers(0, 1500, (2, 20_000))
    left_ids[:1500] = right_ids[:1500] = np.arange(1500)
    token_bytes = vocabulary.spellings.to_pylist()
    merged = vocabulary.merge(
        pa.array(
            [
                token_bytes[left] + token_bytes[right]
                for left, right in zip(left_ids, right_ids)
            ]
        )
    )
    expected = [
        tokens == [left, right]
        for tokens, left, right in zip(merged.to_pylist(), left_ids, right_ids)
    ]
    assert vocabulary.compatible(left_ids, right_ids).tolist() == expected and 0 < sum(
        expected
    ) < len(expected)


def test_falls_back_to_bpe_merge_only_for_incorrect_guesses(vocabulary, monkeypatch):
    words = pa.array([word.encode() for word in prose(300, 2).split()])
    expected = vocabulary.merge(words)
    original_merge = vocabulary.merge
    merged_words = []
    monkeypatch.setattr(
        Vocabulary,
        "merge",
        lambda _, batch: merged_words.extend(batch) or original_merge(batch),
    )
    assert vocabulary.encode(words) == expected
    assert merged_words == [
        word
        for word, guess, expected_ids in zip(words, vocabulary.guess(words), expected)
        if guess != expected_ids
    ]
    assert 0 < len(merged_words) < len(words)


def test_rejects_unsupported_tokenizer_type(tokenizer_dir):
    with pytest.raises(ValueError, match="plain byte-level"):
        Vocabulary((tokenizer_dir / "word_bpe_49k.json").read_text(encoding="utf-8"))


@pytest.fixture(scope="module")
def odd_rows(library) -> list[tuple]:
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, EDGE_CASE_TEXTS[3]),
        (3, "same id, other text"),
        (None, "no id"),
    ]
    return [
        (doc_id, text, library.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]


def test_edge_case_rows_round_trip(spark, vocabulary, odd_rows):
    docs_df = create_documents_df(
        spark,
        [(*row[:2], "old") for row in odd_rows],
        "doc_id long, text string, token_ids string",
    )
    decoded_df = bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary)
    assert decoded_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "token_ids",
        "decoded",
    ]
    assert "Exchange" not in get_executed_plan(decoded_df)
    actual = decoded_df.select("doc_id", "text", "token_ids", "decoded").collect()
    assert actual == [(doc_id, text, ids, text or "") for doc_id, text, ids in odd_rows]
    packed_df = bpe.round_trip(docs_df, vocabulary, packed=True).select(
        "token_ids", "decoded"
    )
    assert_rows(
        packed_df,
        [(np.array(ids, "<u4").tobytes(), text or "") for _, text, ids in odd_rows],
    )


def test_decoding_matches_library_for_edge_case_ids(spark, vocabulary, library):
    partial_char_ids = library.encode("😀").ids[:1]
    df = create_local_dataframe(
        spark,
        [(None,), ([64, None, -5, 10**6, 65],), (partial_char_ids,)],
        "token_ids array<int>",
    )
    assert_rows(
        bpe.decode(df, vocabulary).select("decoded"),
        [("",), ("ab",), (library.decode(partial_char_ids),)],
    )


@pytest.mark.parametrize("broadcast_rows", [0, 50, 1 << 20])
def test_token_counts_are_independent_of_broadcast_size(
    spark, vocabulary, odd_rows, broadcast_rows
):
    counts_df = count_tokens(
        create_documents_df(spark, [row[:2] for row in odd_rows]),
        vocabulary,
        broadcast_rows,
    )
    assert_rows(
        counts_df,
        [
            (doc_id, len((text or "").encode()), len(ids))
            for doc_id, text, ids in odd_rows
        ],
    )


def test_empty_input_returns_no_rows(spark, vocabulary):
    docs_df = create_documents_df(spark, [])
    assert (
        bpe.round_trip(docs_df, vocabulary).isEmpty()
        and count_tokens(docs_df, vocabulary).isEmpty()
    )
