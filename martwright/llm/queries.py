"""Queries that run the operators on a directory of corpus tables and summarize the results as counts and digests.

The directory contains `documents.parquet` (doc_id, text, lang, source, n_chars), `labels.parquet` (doc_id, quality),
`benchmark.parquet` (item_id, text) and `pages.parquet` (page_id, url, html).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    log1p,
    octet_length,
    sha2,
    size,
    transform,
)

from martwright.llm import bpe
from martwright.llm.compression_classifier import (
    QualityModel,
    fit_quality_model,
    score_quality,
)
from martwright.llm.decontamination import find_overlaps
from martwright.llm.html_extraction import extract_main_text
from martwright.llm.jaccard_join import link_documents
from martwright.llm.pii import find_personal_data, fit_pii_model
from martwright.llm.pii_patterns import BASE_KINDS
from martwright.llm.quality_rules import evaluate_quality_rules
from martwright.llm.sharding import assign_shards
from martwright.llm.token_counts import count_tokens
from martwright.llm.token_groups import Similarity
from martwright.llm.vocabulary import Vocabulary

MIN_QUALITY_SCORE = 0.3
CONTEXT_TOKENS = 1024
NUM_SHARDS = 16
VOCABULARY_FILE = "byte_bpe_50k.json"


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    articles = extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return articles.withColumn("n_chars", length("text").cast("long"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label, and whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    scored = score_quality(docs, train_default_quality_model(spark, data_dir))
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched item count, and overlaps as `item_id:first_word:last_word`."""
    overlaps = find_overlaps(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    passages = _format_entries(
        col("overlaps"), "item_id", "first_word", "last_word"
    ).alias("passages")
    return overlaps.select(
        "doc_id",
        "contaminated",
        size("overlaps").cast("long").alias("n_items"),
        passages,
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's pattern-based PII spans, plus all spans as a string."""
    detections = find_personal_data(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        fit_pii_model(),
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return detections.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(
            _format_entries(filter_spans(*BASE_KINDS), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_entries(col("spans"), "kind", "start", "end").alias("spans"),
    )


def similar_document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree, linking at >= 90% Jaccard similarity of word 3-grams."""
    return link_documents(
        read_table(spark, data_dir, "documents"),
        Similarity(shingle_words=3, percent=90),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.round_trip(
        docs, load_default_vocabulary(spark, tokenizer_dir), packed=True
    ).select(
        "doc_id",
        (length("token_ids") / 4).cast("long").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 1,024-token context window."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        load_default_vocabulary(spark, tokenizer_dir),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, with its base rule and outlier test results."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results = evaluate_quality_rules(read_table(spark, data_dir, "documents"))
    return results.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 16 byte-balanced shards, partitioned by language, source and length.

    `law` names the balancing metric. `grown_shard` is null because adding a shard would move every split point.
    """
    docs = read_table(spark, data_dir, "documents").withColumns(
        {
            "log_length": log1p(octet_length("text")),
            "text_crc32": crc32(coalesce("text", lit(""))),
        }
    )
    sharded = assign_shards(
        docs,
        NUM_SHARDS,
        dimensions=("lang", "source", "log_length"),
        keep=("doc_id", "text_crc32"),
    )
    balance_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_default_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality model on the labels in `data_dir`, holding out 20% for evaluation."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_quality_model(read_table(spark, data_dir, "documents"), train_labels)


def load_default_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Vocabulary:
    """Load the 50,000-merge vocabulary from `tokenizer_dir`, defaulting to the local path in `$TOKENIZER_DIR`."""
    vocabulary_dir = (
        tokenizer_dir or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    )
    return bpe.load_vocabulary(spark, f"{vocabulary_dir}/{VOCABULARY_FILE}")


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def _format_entries(entries: Column, *fields: str) -> Column:
    return array_join(
        transform(
            entries, lambda entry: concat_ws(":", *(entry[name] for name in fields))
        ),
        ",",
    )
