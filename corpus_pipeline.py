"""Corpus pipeline from raw documents to token ids: quality filter, deduplicate, decontaminate, redact and tokenize.

Each stage takes the previous stage's output and `sf_dir`, the directory containing `documents.parquet`,
`labels.parquet` and `benchmark.parquet`. All stages process texts of any length without truncation, accept nulls in any
column, pass extra columns through regardless of their names, and return an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from martwright.llm import bpe, pii
from martwright.llm.compression_classifier import filter_by_quality_score
from martwright.llm.decontamination import drop_contaminated
from martwright.llm.jaccard_join import drop_near_duplicates
from martwright.llm.queries import (
    MIN_QUALITY_SCORE,
    load_default_vocabulary,
    train_default_quality_model,
    read_table,
)
from martwright.llm.token_groups import Similarity
from martwright.sources.scratch import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the classifier rejects. Null text is scored as empty, and duplicate rows get the same result."""
    return filter_by_quality_score(
        docs, train_default_quality_model(spark, sf_dir), MIN_QUALITY_SCORE
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each group of exact or near duplicates. Null and blank texts never count as duplicates."""
    return drop_near_duplicates(docs, Similarity(shingle_words=5, percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row containing a benchmark passage, including duplicate rows. Null and empty texts never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. No rows are dropped, and null text stays null."""
    redacted_df = pii.redact(docs, pii.fit_pii_model())
    return redacted_df.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `is_lossless` (whether the ids decode to the text, treating null as empty).

    No rows are dropped. Existing columns with these three names are overwritten, and any `decoded` column is dropped.
    """
    is_lossless = col("decoded") == coalesce("text", lit(""))
    encoded_df = bpe.round_trip(docs, load_default_vocabulary(spark))
    new_columns = {
        "n_tokens": size("token_ids").cast("long"),
        "is_lossless": is_lossless,
    }
    return encoded_df.withColumns(new_columns).drop("decoded")


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("pii", redact_personal_data),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    for _, stage in intermediate_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
