"""Quality filters for documents that are too short, too repetitive, or outliers for their language and source.

An outlier has a large Mahalanobis distance from a robust estimate of its group's statistics. This allows for
symbol-heavy code sources or languages with long words without hand-tuned thresholds. No Python runs on the executors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    inline,
    lit,
    min_by,
    posexplode,
    sqrt,
    when,
    xxhash64,
)

from martwright.llm.robust_covariance import RobustCovariance, chi_square_quantile
from martwright.llm.text_statistics import text_statistics
from martwright.operators.joins import lookup
from martwright.sources.scratch import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Feature expressions, transformed to be approximately normal, and the minimum standard deviation of each.
FEATURE_MIN_SPREADS = {
    "ln(word_chars / n_words)": 0.08,
    "sqrt(n_symbols / word_chars)": 0.04,
    "sqrt(n_upper / word_chars)": 0.05,
    "sqrt(n_non_letters / word_chars)": 0.07,
    "sqrt(n_dup_lines / n_lines)": 0.25,
    "sqrt(n_repeat_words / n_words)": 0.2,
}


def evaluate_quality_rules(
    docs: DataFrame,
    confidence: float = 0.9999,
    support_fraction: float = 0.75,
    min_group_size: int = 60,
) -> DataFrame:
    """Return `doc_id`, `text_statistics` and three result columns for each row of `docs` (doc_id, text, lang, source).

    `base_failed` is true if a document has fewer than 20 words or over 30% of them are in repeated n-grams. For the
    remaining documents, `distance` is the Mahalanobis distance from the group's estimate, and `kept` is true if that
    distance is within the `confidence` quantile expected under a normal distribution.

    Each estimate is fitted on the documents of a language and source that pass the base rules. Feature vectors are
    deduplicated so that copies and duplicate rows cannot bias it. Groups with fewer than `min_group_size` vectors fall
    back to the language, then the corpus. If that is also too small, `distance` is null and only the base rules apply.

    Null text has no words, text is never truncated, and a null language or source forms its own group. Other columns
    are ignored. Empty input returns an empty result.
    """
    stats = docs.select(
        "doc_id",
        _candidate_group_ids().alias("groups"),
        inline(array(text_statistics(col("text")))),
    )
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    flagged = materialize(stats).withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | too_repetitive
    )
    features = flagged.withColumns(
        {
            "own": col("groups")[0],
            "vector": when(~col("base_failed"), array(*map(expr, FEATURE_MIN_SPREADS))),
        }
    )
    samples = materialize(
        features.filter(~col("base_failed")).select("groups", "vector").distinct()
    )

    group_map = materialize(_select_reference_groups(samples, min_group_size))
    members = samples.select(explode("groups").alias("group"), "vector")
    estimator = RobustCovariance(list(FEATURE_MIN_SPREADS.values()), support_fraction)
    estimates = estimator.fit(
        materialize(
            lookup(members, group_map.select("group").distinct(), "group", "left_semi")
        )
    )

    squared_distance = estimator.squared_distance()
    is_inlier = coalesce(
        squared_distance <= chi_square_quantile(confidence, len(FEATURE_MIN_SPREADS)),
        lit(True),
    )
    return estimator.attach(
        lookup(features, group_map, "own"), estimates, estimates.count(), "left"
    ).select(
        *flagged.drop("groups").columns,
        sqrt(squared_distance).alias("distance"),
        (~col("base_failed") & is_inlier).alias("kept"),
    )


def _candidate_group_ids() -> Column:
    """Return a document's group ids, most specific first: language and source, language, whole corpus."""
    lang_hash = xxhash64(col("lang").isNull(), "lang")
    return array(
        xxhash64(lang_hash, col("source").isNull(), "source"), lang_hash, lit(0)
    )


def _select_reference_groups(samples: DataFrame, min_group_size: int) -> DataFrame:
    """Map each language and source group (`own`) to the most specific enclosing `group` with enough samples."""
    counts = samples.groupBy("groups").count()
    levels = counts.select(
        col("groups")[0].alias("own"),
        "count",
        posexplode("groups").alias("level", "group"),
    )
    eligible = (
        levels.groupBy("group")
        .agg(F.sum("count").alias("size"))
        .filter(col("size") >= min_group_size)
    )
    return (
        lookup(levels, eligible, "group", "left_semi")
        .groupBy("own")
        .agg(min_by("group", "level").alias("group"))
    )
