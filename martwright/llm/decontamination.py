"""Detect benchmark contamination in training documents using spaced seeds, which tolerate word substitutions.

A document overlaps an item if it matches a 16-word window of the item in at least 13 positions. This includes every
exact 13-gram match. An item shorter than 16 words is compared in full, allowing 2 mismatches for 13-15 words, 1 for
10-12 and none for 8-9. Items under 8 words are ignored because chance matches are too likely.

A seed is the hash of the words selected by the 1s of a mask. The masks are chosen so that, wherever the mismatches in an
overlap fall, at least one mask avoids them (Ma, Tromp and Li, 2002; Burkhardt and Kärkkäinen, 2003). Joining on seeds
therefore has no false negatives, and each hit is verified by comparing the surrounding words.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    length,
    lit,
    reverse,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    zip_with,
)

from martwright.llm.batches import list_array_from_offsets, with_arrow_columns
from martwright.llm.documents import (
    DOC_KEY_COLUMNS,
    select_key_and_text,
    exclude_by_keys,
)
from martwright.llm.words import hash_words, hash_windows
from martwright.operators.joins import lookup
from martwright.sources.scratch import materialize

SEED_MASKS = ("1110111", "110100000111")
WINDOW_WORDS = 16
# Minimum window lengths, in words, that allow 0, 1, 2 and 3 mismatches respectively.
MIN_MATCHING_WORDS = (8, 10, 13, 16)

# A seed's context spans every window that contains the seed.
_LOOKBEHIND_WORDS = WINDOW_WORDS - min(map(len, SEED_MASKS))
_CONTEXT_WORDS = _LOOKBEHIND_WORDS + WINDOW_WORDS
_SEEDS_SCHEMA = (
    "n_words long, seeds array<struct<seed long, position long, context array<long>>>"
)
# Cap the Bloom filter of benchmark seeds at 2^22 64-bit blocks (32 MB), regardless of benchmark size.
_FILTER_ADDRESS_BITS = 22
_BLOOM_SHIFTS = (0, 6, 12, 18)


def find_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return `doc_id`, `contaminated` and `overlaps` with `benchmark` (item_id, text) per row of `docs` (doc_id, text).

    Each overlap holds the `item_id`, the zero-based positions of the document's first and last matching words
    (`first_word`, `last_word`), and the fraction of matching words in the best window (`agreement`). Matching ignores
    case, punctuation and Unicode normalisation form; each Chinese or Japanese character counts as one word.

    Null and empty texts never match, on either side, and long texts are not truncated. Duplicate documents each get a
    row, and items with the same id (including null) are reported as one. Other columns are ignored. With an empty
    benchmark all documents are clean, and empty `docs` gives empty output.
    """
    doc_seeds, overlaps = _match_benchmark(docs, benchmark)
    overlap_list = sort_array(
        collect_list(struct("item_id", "first_word", "last_word", "agreement"))
    )
    joined = lookup(
        doc_seeds.select(*DOC_KEY_COLUMNS),
        overlaps.groupBy(*DOC_KEY_COLUMNS).agg(overlap_list.alias("overlaps")),
        DOC_KEY_COLUMNS,
        match_nulls=True,
    )
    contaminated = col("overlaps").isNotNull().alias("contaminated")
    return joined.select(
        "doc_id", contaminated, coalesce("overlaps", array()).alias("overlaps")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the documents that `find_overlaps` flags as contaminated, preserving the input columns."""
    _, overlaps = _match_benchmark(docs, benchmark)
    return exclude_by_keys(docs, materialize(overlaps.select(*DOC_KEY_COLUMNS)))


def _match_benchmark(
    docs: DataFrame, benchmark: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return every document's key and candidate seeds, and one row per overlapping (document key, item) pair."""
    items = _with_seeds(
        benchmark.select("item_id", "text").distinct(),
        lambda seeds: np.ones(len(seeds), bool),
    )
    items = items.filter(col("n_words") >= MIN_MATCHING_WORDS[0]).select(
        "item_id", "n_words", inline("seeds")
    )
    item_seeds = materialize(
        items.select(
            "seed",
            "item_id",
            col("context").alias("item_context"),
            *_windows_around_seed()
        ).distinct()
    )
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_seeds)
    )
    doc_seeds = materialize(
        _with_seeds(
            select_key_and_text(docs),
            lambda seeds: _bloom_might_contain(seeds, bloom_filter.value),
        )
    )
    hits = lookup(
        doc_seeds.select(*DOC_KEY_COLUMNS, inline("seeds")), item_seeds, "seed", "inner"
    )
    return doc_seeds, _verify_seed_hits(hits)


def _with_seeds(
    rows: DataFrame, seed_filter: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Replace `text` with its word count and the seeds that pass `seed_filter`, each with its position and context."""

    def extract_seeds(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        word_hashes, offsets = hash_words(_normalize_texts(texts))
        seed_hashes = [
            hash_windows(word_hashes, [i for i, bit in enumerate(mask) if bit == "1"])
            for mask in SEED_MASKS
        ]
        positions, mask_indices = np.nonzero(
            np.column_stack([seed_filter(seeds) for seeds in seed_hashes])
        )
        row_indices = np.searchsorted(offsets, positions, side="right") - 1
        in_bounds = (
            positions + np.array([len(mask) for mask in SEED_MASKS])[mask_indices]
            <= offsets[row_indices + 1]
        )
        positions = positions[in_bounds]
        mask_indices = mask_indices[in_bounds]
        row_indices = row_indices[in_bounds]

        context_positions = positions[:, None] + np.arange(
            -_LOOKBEHIND_WORDS, WINDOW_WORDS
        )
        in_text = (context_positions >= offsets[row_indices, None]) & (
            context_positions < offsets[row_indices + 1, None]
        )
        contexts = list_array_from_offsets(
            (word_hashes[context_positions * in_text] * in_text).ravel(),
            np.arange(len(positions) + 1) * _CONTEXT_WORDS,
        )
        fields = [
            np.stack(seed_hashes)[mask_indices, positions],
            positions - offsets[row_indices],
            contexts,
        ]
        seeds = pa.StructArray.from_arrays(fields, ["seed", "position", "context"])
        return np.diff(offsets), list_array_from_offsets(
            seeds, np.searchsorted(positions, offsets)
        )

    return with_arrow_columns(rows, extract_seeds, _SEEDS_SCHEMA, keep_source=False)


def _normalize_texts(texts: pa.Array) -> pa.Array:
    lowercased = pc.utf8_lower(pc.utf8_normalize(texts, "NFKD"))
    segmented = pc.replace_substring_regex(
        lowercased, r"[\p{Han}\p{Hiragana}\p{Katakana}]", r" \0 "
    )
    return pc.replace_substring_regex(segmented, r"[^\pL\pM\pN ]+", " ")


def _windows_around_seed() -> list[Column]:
    """Return columns for the item's windows in a seed's context (as bitmasks), their width and the required matches."""
    width = least("n_words", lit(WINDOW_WORDS))
    min_start = greatest(lit(0), _LOOKBEHIND_WORDS - col("position"))
    max_start = least(
        lit(_LOOKBEHIND_WORDS),
        _LOOKBEHIND_WORDS - col("position") + col("n_words") - width,
    )
    windows = transform(
        sequence(min_start, max_start),
        lambda start: _bit_mask(start + width) - _bit_mask(start),
    )
    max_mismatches = sum(
        (width >= min_words).cast("int") for min_words in MIN_MATCHING_WORDS[1:]
    )
    return [
        windows.alias("windows"),
        width.alias("width"),
        (width - max_mismatches).alias("needed"),
    ]


def _verify_seed_hits(hits: DataFrame) -> DataFrame:
    """Compare the context of each hit, and aggregate the windows with enough matching words by document and item."""
    match_flags = zip_with(
        "context",
        "item_context",
        lambda word, item_word: (word == item_word).cast("int"),
    )
    match_bits = aggregate(reverse(match_flags), lit(0), lambda acc, bit: 2 * acc + bit)
    candidate_windows = hits.withColumn("same", match_bits).withColumn(
        "window", explode("windows")
    )
    window_matches = col("same").bitwiseAND(col("window"))

    def to_word_position(bits: Column) -> Column:
        return col("position") - _LOOKBEHIND_WORDS + length(F.bin(bits)) - 1

    return (
        candidate_windows.filter(bit_count(window_matches) >= col("needed"))
        .groupBy(*DOC_KEY_COLUMNS, "item_id")
        .agg(
            F.min(to_word_position(window_matches.bitwiseAND(-window_matches))).alias(
                "first_word"
            ),
            F.max(to_word_position(window_matches)).alias("last_word"),
            F.max(bit_count(window_matches) / col("width")).alias("agreement"),
        )
    )


def _bit_mask(place: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), place.cast("int"))


def _build_bloom_filter(item_seeds: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter: a seed's high bits select a block, and its low 6-bit groups select bits within it.

    The filter prunes nearly all corpus seeds before the join. Saturation adds false positives but no false negatives.
    """
    address_bits = min(item_seeds.count().bit_length() + 2, _FILTER_ADDRESS_BITS)
    bits = explode(
        array(
            *(
                _bit_mask(shiftright("seed", shift).bitwiseAND(63))
                for shift in _BLOOM_SHIFTS
            )
        )
    )
    seed_bits = item_seeds.select(
        shiftrightunsigned("seed", 64 - address_bits).alias("address"),
        bits.alias("bit"),
    )
    nonzero_blocks = (
        seed_bits.groupBy("address").agg(bit_or("bit").alias("bits")).toArrow()
    )
    bloom_filter = np.zeros(1 << address_bits, np.int64)
    bloom_filter[nonzero_blocks["address"].to_numpy()] = nonzero_blocks[
        "bits"
    ].to_numpy()
    return bloom_filter


def _bloom_might_contain(seeds: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    address_bits = len(bloom_filter).bit_length() - 1
    blocks = bloom_filter[(seeds >> (64 - address_bits)) & (len(bloom_filter) - 1)]
    is_candidate = blocks != 0
    for shift in _BLOOM_SHIFTS:
        is_candidate[is_candidate] = (
            blocks[is_candidate] >> ((seeds[is_candidate] >> shift) & 63) & 1
        )
    return is_candidate
