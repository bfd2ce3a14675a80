"""Tests that quality metrics match a brute-force reference and outliers are detected per group."""

import random
from collections import Counter

import numpy as np
import pytest

from martwright.llm.quality_rules import evaluate_quality_rules
from martwright.llm.robust_covariance import RobustCovariance, chi_square_quantile
from martwright.session import create_local_dataframe
from tests.llm.corpus import (
    create_documents_df,
    get_executed_plan,
    prose,
    split_words,
    generate_words,
)

SCHEMA = "doc_id long, text string, lang string, source string"


def brute_force_quality_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def generate_markup(count: int, seed: int) -> str:
    return " ".join(f"<{word}>" for word in generate_words(count, seed))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(0)
    repeated_phrase = prose(9, 1)
    edge_case_texts = [
        None,
        "",
        " \n\n \n",
        "a\nb\na\n\n\na \na\r",
        "😀 x\x0by#|",
        "a " * 8,
        "a " * 9,
    ]
    edge_case_texts += [prose(19, 2), prose(20, 2)]
    edge_case_texts += [
        f"{repeated_phrase} {prose(count, 3)} {repeated_phrase}" for count in (41, 42)
    ] + [f"{repeated_phrase} {prose(40_000, 4)} {repeated_phrase}"]
    edge_case_texts += [
        "".join(rng.choices(["a ", "b ", "a\n"], k=60)) for _ in range(20)
    ]
    return [
        *((doc_id, text, None, None) for doc_id, text in enumerate(edge_case_texts)),
        *((seed, prose(100, seed), "en", "news") for seed in range(100, 200)),
        *((seed, generate_markup(100, seed), "en", "news") for seed in range(200, 220)),
        *[(220, generate_markup(100, 220), "en", "news")] * 300,
        *((seed, generate_markup(100, seed), "xx", "code") for seed in range(300, 370)),
        (400, prose(100, 400), "en", None),
        (401, generate_markup(100, 401), "en", "small"),
        (None, generate_markup(100, 402), "xx", "small"),
    ]


@pytest.fixture(scope="module")
def judged(spark, rows) -> list:
    result_df = evaluate_quality_rules(create_documents_df(spark, rows, SCHEMA))
    assert "Python" not in get_executed_plan(
        result_df
    ) and "Arrow" not in get_executed_plan(result_df)
    return result_df.collect()


def test_metrics_match_brute_force(rows, judged):
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    actual = Counter(tuple(row[column] for column in columns) for row in judged)
    assert actual == Counter(
        (row[0], *brute_force_quality_metrics(row[1])) for row in rows
    )
    assert not any(row.kept or row.distance for row in judged if row.base_failed)


def test_detects_markup_outliers_per_group_despite_duplicates(judged):
    kept_by_id = {row.doc_id: row.kept for row in judged}
    assert all(kept_by_id[doc_id] for doc_id in [*range(100, 200), *range(300, 370)])
    assert not any(kept_by_id[doc_id] for doc_id in range(200, 221))


def test_small_source_falls_back_to_language_group(judged):
    kept_by_id = {row.doc_id: row.kept for row in judged}
    assert (kept_by_id[400], kept_by_id[401], kept_by_id[None]) == (True, False, True)


@pytest.mark.parametrize("count", [0, 2])
def test_small_corpus_uses_only_base_rules(spark, count):
    docs_df = create_documents_df(
        spark,
        [(1, generate_markup(50, 1), "en", "news"), (2, "short", "en", "news")][:count],
        SCHEMA,
    )
    actual = (
        evaluate_quality_rules(docs_df).select("doc_id", "distance", "kept").collect()
    )
    assert sorted(actual) == [(1, None, True), (2, None, False)][:count]


def test_robust_covariance_tolerates_20_percent_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 0.9, 0], [0.9, 1, 0], [0, 0, 4]])
    inliers = rng.multivariate_normal([1, 2, 3], covariance, 4000)
    # Multivariate outliers: each individual coordinate is within the inlier range.
    outliers = rng.normal([2.5, 0.5, 3], 0.3, (1000, 3))
    rows = [(0, list(point)) for point in inliers] + [
        (1, list(point)) for point in (*inliers, *outliers)
    ]
    estimates_df = RobustCovariance([0.01] * 3).fit(
        create_local_dataframe(spark, rows, "group long, vector array<double>")
    )
    clean_fit, contaminated_fit = sorted(estimates_df.collect())

    assert np.linalg.inv(np.reshape(clean_fit.precision, (3, 3))) == pytest.approx(
        covariance, abs=0.3
    )
    assert clean_fit.log_determinant == pytest.approx(
        -np.linalg.slogdet(np.reshape(clean_fit.precision, (3, 3)))[1]
    )
    assert contaminated_fit.centre == pytest.approx([1, 2, 3], abs=0.1)
    offsets = outliers - contaminated_fit.centre
    squared_distances = np.einsum(
        "ni,ij,nj->n", offsets, np.reshape(contaminated_fit.precision, (3, 3)), offsets
    )
    assert np.mean(squared_distances > chi_square_quantile(0.99, 3)) > 0.98


def test_chi_square_quantiles_match_reference_values():
    assert [
        chi_square_quantile(0.95, 1),
        chi_square_quantile(0.999, 6),
    ] == pytest.approx([3.841, 22.458], abs=1e-3)
