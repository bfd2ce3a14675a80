"""Filter documents by key without shuffling the text of unaffected rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, xxhash64

from martwright.operators.joins import lookup
from martwright.operators.sieve import BloomFilter

# The join key includes the text hash so that it identifies a document even when ids are duplicated or null.
DOC_KEY_COLUMNS = ["doc_id", "text_hash"]


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select the key columns and text of each document."""
    return docs.select("doc_id", xxhash64("text").alias("text_hash"), "text")


def alias_columns_by_position(docs: DataFrame) -> DataFrame:
    """Rename every column except `text` by position to avoid name collisions with temporary columns."""
    return docs.toDF(
        *(
            "text" if name.lower() == "text" else f"column_{i}"
            for i, name in enumerate(docs.columns)
        )
    )


def exclude_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose key is not in `keys`, preserving all columns."""
    keyed_docs = _pack_rows_with_key(docs)
    bloom_filter = BloomFilter(DOC_KEY_COLUMNS, keys)
    false_positives = lookup(
        bloom_filter.passing(keyed_docs),
        keys.select(*DOC_KEY_COLUMNS).distinct(),
        DOC_KEY_COLUMNS,
        "left_anti",
        match_nulls=True,
    )
    return bloom_filter.failing(keyed_docs).unionByName(false_positives).select("row.*")


def select_one_per_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose key is in `keys`, deduplicated by key and preserving all columns."""
    return (
        BloomFilter(DOC_KEY_COLUMNS, keys)
        .matching(_pack_rows_with_key(docs))
        .dropDuplicates(DOC_KEY_COLUMNS)
        .select("row.*")
    )


def _pack_rows_with_key(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), struct("*").alias("row")
    )
