"""Tests that the Jaccard similarity join matches a brute-force all-pairs comparison."""

import random
import string
from itertools import combinations

import pytest

from martwright.llm.jaccard_join import drop_near_duplicates, link_documents
from martwright.llm.token_groups import Similarity
from tests.comparing import assert_rows
from tests.llm.corpus import create_documents_df, prose, split_words, generate_words

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_jaccard_join(rows: list[tuple], similarity: Similarity) -> list[tuple]:
    width, shingle_sets = similarity.shingle_words, []
    for _, text in rows:
        words = split_words((text or "").translate(_LOWER))
        shingle_sets.append(
            {
                tuple(words[start : start + width])
                for start in range(max(len(words) - width + 1, bool(words)))
            }
        )
    components = [{index} for index in range(len(rows))]
    degrees = [0] * len(rows)
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= similarity.percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            degrees[left], degrees[right] = degrees[left] + 1, degrees[right] + 1
            merged_component = components[left] | components[right]
            for index in merged_component:
                components[index] = merged_component
    component_ids = [
        min(
            (rows[index][0] for index in component if rows[index][0] is not None),
            default=None,
        )
        for component in components
    ]
    return [
        (doc_id, len(shingle_sets[index]), component_ids[index], degrees[index])
        for index, (doc_id, _) in enumerate(rows)
    ]


def make_edge_case_rows() -> list[tuple]:
    rng, texts = random.Random(0), []

    def apply_random_edits(words: list[str], num_edits: int) -> list[str]:
        edited_words = list(words)
        for _ in range(num_edits):
            position = rng.randrange(len(edited_words))
            edited_words[position : position + rng.randint(0, 1)] = generate_words(
                rng.randint(0, 1), rng.randrange(10**6)
            )
        return edited_words

    for seed, (length, num_copies) in enumerate(
        [(120, 90), (40, 12), (15, 8), (300, 10), (6000, 3)]
    ):
        texts += [
            apply_random_edits(generate_words(length, seed), rng.randint(0, 5))
            for _ in range(num_copies)
        ]
    # A chain of similar texts whose endpoints do not overlap, and texts with a shared prefix and varying suffix lengths.
    texts += [
        generate_words(400, 10)[start : start + 100] for start in range(0, 160, 4)
    ]
    texts += [
        generate_words(60, 11) + generate_words(suffix_length, 100 + suffix_length)
        for suffix_length in range(30)
    ]
    # Shingle sets exactly at and just below the threshold, for both similarity settings under test.
    numbers = [str(number) for number in range(200)]
    texts += [
        numbers[:102],
        numbers[:92],
        numbers[11:102],
        numbers[120:174],
        numbers[120:164],
        numbers[131:174],
    ]
    edge_case_texts = [
        None,
        None,
        "",
        " \n",
        "a",
        "A",
        "a b",
        "a\tB\n",
        "b a",
        "É",
        "é",
        "a b",
        "a " * 50,
        "a " * 9,
    ]
    all_texts = [*map(" ".join, texts), *edge_case_texts]
    rows = list(zip(rng.sample(range(-50, 1000), len(all_texts)), all_texts))
    duplicate_id_rows = [
        (2000, prose(80, 20)),
        (2000, prose(300, 21)),
        (2001, prose(80, 20) + " x"),
    ]
    return rows + [
        rows[0],
        *duplicate_id_rows,
        (None, prose(80, 22)),
        (2002, prose(80, 22) + " x"),
        (None, prose(80, 23)),
    ]


@pytest.mark.parametrize(
    "similarity, group_places", [(Similarity(3, 90), 1), (Similarity(5, 80), 16)]
)
def test_links_match_brute_force_regardless_of_group_size(
    spark, similarity, group_places
):
    rows = make_edge_case_rows()
    assert_rows(
        link_documents(create_documents_df(spark, rows), similarity, group_places),
        brute_force_jaccard_join(rows, similarity),
    )


def test_keeps_one_row_per_connected_component(spark):
    text, other_text = prose(200, 1), prose(200, 2)
    expected_rows = [
        (1, None),
        (2, ""),
        (3, ""),
        (4, text),
        (6, other_text),
        (5, prose(200, 3)),
        (None, prose(200, 4)),
    ]
    docs_df = create_documents_df(
        spark,
        [
            (5, text + " more"),
            (None, text),
            (9, text.upper()),
            (6, other_text),
            *expected_rows,
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(deduplicated_df.collect(), key=str) == sorted(
        create_documents_df(spark, expected_rows).collect(), key=str
    )


def test_empty_input_returns_no_rows(spark):
    assert link_documents(create_documents_df(spark, [])).isEmpty()


def test_rejects_zero_similarity_threshold():
    with pytest.raises(ValueError):
        Similarity(percent=0)
