"""Tests that spaced-seed matching finds the same overlaps as a brute-force sliding window comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from martwright.llm import decontamination
from martwright.llm.decontamination import (
    MIN_MATCHING_WORDS,
    SEED_MASKS,
    drop_contaminated,
    find_overlaps,
)
from tests.llm.corpus import create_documents_df, prose, generate_words

ITEMS_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("replaced, width", list(enumerate(MIN_MATCHING_WORDS)))
def test_seed_masks_tolerate_substitutions_at_any_position(replaced, width):
    seed_placements = [
        {start + offset for offset, bit in enumerate(mask) if bit == "1"}
        for mask in SEED_MASKS
        for start in range(width - len(mask) + 1)
    ]
    assert all(
        any(seed.isdisjoint(positions) for seed in seed_placements)
        for positions in combinations(range(width), replaced)
    )


def brute_force_overlap(doc: list[str], item: list[str]) -> tuple | None:
    width, matches = min(len(item), 16), []
    min_matching_words = width - (width - 7) // 3
    padded = np.array([""] * width + doc + [""] * width)
    for start in range(len(item) - width + 1 if width >= 8 else 0):
        is_match = np.lib.stride_tricks.sliding_window_view(padded, width) == np.array(
            item[start : start + width]
        )
        matches += [
            np.flatnonzero(is_match[offset]) + offset - width
            for offset in np.flatnonzero(is_match.sum(axis=1) >= min_matching_words)
        ]
    return (
        (min(map(min, matches)), max(map(max, matches)), max(map(len, matches)) / width)
        if matches
        else None
    )


@pytest.mark.parametrize("filter_bits", [22, 1], ids=["filtered", "filter overfull"])
def test_overlaps_match_brute_force(spark, monkeypatch, filter_bits):
    monkeypatch.setattr(decontamination, "_FILTER_ADDRESS_BITS", filter_bits)
    rng = random.Random(0)
    items = [
        generate_words(length, length)
        for length in (5, 7, 8, 9, 10, 12, 13, 15, 16, 17, 30, 60)
    ]
    docs = []
    for seed in range(200):
        item = rng.choice(items)
        passage = item[rng.choice((0, 0, 1, len(item) // 2)) :]
        for position in rng.sample(
            range(len(passage)), rng.randint(0, len(passage) // 4)
        ):
            passage[position] = "replaced"
        docs.append(
            generate_words(rng.choice((0, 20)), 100 + seed)
            + passage
            + generate_words(rng.choice((0, 20)), 400 + seed)
        )

    benchmark_df = create_documents_df(
        spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA
    )
    actual_df = find_overlaps(
        create_documents_df(spark, enumerate(map(" ".join, docs))), benchmark_df
    )
    expected = [
        [
            (item_id, *overlap)
            for item_id, item in enumerate(items)
            if (overlap := brute_force_overlap(doc, item))
        ]
        for doc in docs
    ]
    assert sorted(actual_df.collect()) == [
        (doc_id, bool(overlaps), overlaps) for doc_id, overlaps in enumerate(expected)
    ]
    assert 40 < sum(map(bool, expected)) < 160


def test_checks_edge_case_rows_independently(spark):
    item = prose(20, 1)
    chinese_text = "一二三四五六七八九十百千万"
    benchmark_df = create_documents_df(
        spark,
        [(1, item), (1, item), (None, chinese_text), (2, None), (3, "")],
        ITEMS_SCHEMA,
    )
    clean_rows = [
        (1, None),
        (2, ""),
        (3, prose(50, 2)),
        (None, prose(50, 3)),
        (7, item[:60]),
        (8, item[60:]),
    ]
    reformatted = ",\n".join(item.upper().split())
    contaminated_rows = [
        (3, item),
        (4, reformatted),
        (4, reformatted),
        (None, f"前{chinese_text}后"),
        (6, f"{prose(100_000, 4)} {item}"),
    ]
    docs_df = create_documents_df(spark, clean_rows + contaminated_rows)

    flagged_rows = find_overlaps(docs_df, benchmark_df).filter("contaminated").collect()
    assert sorted((row.doc_id or 0, len(row.overlaps)) for row in flagged_rows) == [
        (0, 1),
        (3, 1),
        (4, 1),
        (4, 1),
        (6, 1),
    ]
    decontaminated_df = drop_contaminated(docs_df, benchmark_df)
    assert decontaminated_df.columns == docs_df.columns
    assert sorted(decontaminated_df.collect(), key=str) == sorted(
        create_documents_df(spark, clean_rows).collect(), key=str
    )


def test_handles_empty_inputs(spark):
    docs_df = create_documents_df(spark, [(1, prose(20, 1))])
    benchmark_df = create_documents_df(spark, [(1, prose(20, 1))], ITEMS_SCHEMA)
    assert find_overlaps(docs_df, benchmark_df.limit(0)).collect() == [(1, False, [])]
    assert find_overlaps(docs_df.limit(0), benchmark_df).isEmpty()
