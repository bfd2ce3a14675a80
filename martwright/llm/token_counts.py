"""Count tokens per document without encoding the full text.

A pre-token encodes to the same tokens regardless of context, so each distinct pre-token in the corpus is encoded once.
A document's token count is the sum of its pre-tokens' token counts, weighted by their frequency in the document.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    inline,
    length,
    lit,
    log2,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
)

from martwright.llm.batches import (
    Batches,
    list_array_from_offsets,
    map_batches,
    lengths_to_offsets,
    iter_slices,
    with_arrow_columns,
)
from martwright.llm.pretokens import PreTokenizer, PreTokens
from martwright.llm.vocabulary import Vocabulary
from martwright.operators.joins import lookup
from martwright.sources.scratch import materialize

# Longer pre-tokens are never broadcast, which limits each broadcast entry to 44 bytes.
_MAX_BROADCAST_PRE_TOKEN_BYTES = 32


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, max_broadcast_rows: int = 1 << 20
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for each row of `docs` (doc_id, text). Counts match `bpe.encode`.

    Up to `max_broadcast_rows` of the most common pre-tokens are joined map-side, which keeps hot keys out of the
    shuffle. The rest use a shuffle join. Results do not depend on this split.

    Null or empty text has 0 bytes and 0 tokens, and text is never truncated. Each row is counted independently, even
    with duplicate or null ids. Other columns are ignored. Empty input returns an empty result.
    """
    pre_tokenizer = PreTokenizer(vocabulary.special)
    piece_counts = materialize(count_pieces(docs, vocabulary))
    common_bc = docs.sparkSession.sparkContext.broadcast(
        _collect_common_pre_tokens(piece_counts, max_broadcast_rows)
    )

    joined = with_arrow_columns(
        docs.select(
            "doc_id",
            coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
            "text",
        ),
        lambda texts: _join_common(pre_tokenizer.split(texts), common_bc.value),
        "common_tokens long, rare array<struct<pre_token binary, frequency long>>",
        keep_source=False,
    )
    indexed = materialize(joined.withColumn("row", monotonically_increasing_id()))
    rare = lookup(
        indexed.select("row", inline("rare")),
        piece_counts.select("pre_token", "n_pieces"),
        "pre_token",
        "inner",
    )
    rare_totals = rare.groupBy("row").agg(
        F.sum(col("frequency") * col("n_pieces")).alias("rare_tokens")
    )
    n_tokens = col("common_tokens") + coalesce("rare_tokens", lit(0))
    return indexed.join(rare_totals, "row", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens")
    )


def count_pieces(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each distinct `pre_token` as bytes, with its `occurrences` and encoded token count (`n_pieces`)."""
    pre_tokenizer = PreTokenizer(vocabulary.special)

    def count_occurrences(batches: Batches) -> Batches:
        for batch in batches:
            for _, texts in iter_slices(batch.column(0)):
                distinct, sequence, _ = pre_tokenizer.split(texts)
                yield pa.record_batch(
                    {
                        "pre_token": distinct.cast(pa.binary()),
                        "occurrences": np.bincount(sequence),
                    }
                )

    texts = docs.filter(col("text") != "").select(make_valid_utf8("text").alias("text"))
    partial_counts = map_batches(
        texts, count_occurrences, "pre_token binary, occurrences long"
    )
    totals = partial_counts.groupBy("pre_token").agg(
        F.sum("occurrences").alias("occurrences")
    )
    return with_arrow_columns(
        totals,
        lambda words: [vocabulary.encode(words).value_lengths()],
        "n_pieces int",
        "pre_token",
    )


def _collect_common_pre_tokens(piece_counts: DataFrame, max_rows: int) -> pa.Table:
    """Collect up to `max_rows` of the most frequent short pre-tokens.

    A histogram with fewer than 300 buckets determines the frequency cutoff, which avoids sorting the pre-tokens.
    """
    candidates = piece_counts.filter(
        length("pre_token") <= _MAX_BROADCAST_PRE_TOKEN_BYTES
    )
    bucket = floor(4 * log2("occurrences")).alias("step")
    selected_buckets, cumulative_rows = [], 0
    for row in sorted(candidates.groupBy(bucket).count().collect(), reverse=True):
        cumulative_rows += row["count"]
        if cumulative_rows <= max_rows:
            selected_buckets.append(row["step"])
    return (
        candidates.filter(bucket.isin(selected_buckets))
        .select("pre_token", "n_pieces")
        .toArrow()
        .combine_chunks()
    )


def _join_common(
    pre_tokens: PreTokens, common_table: pa.Table
) -> tuple[np.ndarray, pa.Array]:
    """Return each text's token count from common pre-tokens and the frequencies of its unmatched pre-tokens."""
    distinct, sequence, offsets = pre_tokens
    distinct = distinct.cast(pa.binary())
    match_indices = pc.index_in(distinct, common_table["pre_token"])
    n_pieces = (
        common_table["n_pieces"].take(match_indices).fill_null(0).to_numpy()[sequence]
    )
    common_tokens = np.diff(lengths_to_offsets(n_pieces)[offsets])

    unmatched_positions = np.flatnonzero(n_pieces == 0)
    text_indices = np.searchsorted(offsets, unmatched_positions, side="right") - 1
    pair_keys, frequencies = np.unique(
        text_indices << 32 | sequence[unmatched_positions], return_counts=True
    )
    rare = pa.StructArray.from_arrays(
        [distinct.take(pair_keys & 0xFFFFFFFF), frequencies], ["pre_token", "frequency"]
    )
    return common_tokens, list_array_from_offsets(
        rare, np.searchsorted(pair_keys >> 32, np.arange(len(offsets)))
    )
