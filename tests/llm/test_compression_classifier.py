"""Tests for the quality classifier's accuracy and calibration on held-out labels."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from martwright.llm import queries
from martwright.llm.calibration import Calibration, sigmoid
from martwright.llm.compression_classifier import (
    QualityModel,
    fit_quality_model,
    filter_by_quality_score,
    score_quality,
    shape_of,
)
from martwright.session import create_local_dataframe
from tests.llm.corpus import create_documents_df, prose, generate_words

LABELS_SCHEMA = "doc_id long, quality int"


def junk(count: int, seed: int) -> str:
    # Synthetic, deliberately corrupted text.
    return " ".join(f"{word.upper()}$$$" for word in generate_words(count, seed))


@pytest.fixture(scope="module")
def model(spark) -> QualityModel:
    rows = [(seed, (prose if seed % 3 else junk)(150, seed)) for seed in range(150)]
    labels = [(seed, int(seed % 3 > 0)) for seed in range(150)]
    edge_case_rows = [rows[1], (200, None), (None, "no id")]
    edge_case_labels = [(1, 1), (2, 0), (3, None), (200, 1), (None, 0)]
    return fit_quality_model(
        create_documents_df(spark, rows + edge_case_rows),
        create_local_dataframe(spark, labels + edge_case_labels, LABELS_SCHEMA),
    )


def test_predicts_held_out_labels(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    scores_pdf = (
        queries.quality_scores(spark, sample_dir).join(labels_df, "doc_id").toPandas()
    )
    assert scores_pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores_pdf.doc_id
    ]
    held_out_pdf = scores_pdf[scores_pdf.held_out]
    assert (held_out_pdf.predicted == held_out_pdf.quality).mean() >= 0.95
    assert ((held_out_pdf.score - held_out_pdf.quality) ** 2).mean() <= 0.04


def test_scores_edge_case_rows_on_full_text(spark, model):
    good_text = prose(150, 500)
    mostly_junk_text = prose(500, 501) + " " + junk(50_000, 502)
    docs_df = create_documents_df(
        spark,
        [
            (1, None),
            (2, ""),
            (3, good_text),
            (3, good_text),
            (None, junk(150, 503)),
            (5, mostly_junk_text),
        ],
    )
    (
        null_score,
        empty_score,
        good_score,
        duplicate_score,
        junk_score,
        mostly_junk_score,
    ) = (row.score for row in score_quality(docs_df, model).collect())
    assert (
        0 <= null_score == empty_score <= 1
        and good_score == duplicate_score > 0.9
        and max(junk_score, mostly_junk_score) < 0.1
    )
    filtered_df = filter_by_quality_score(docs_df.where("text != ''"), model, 0.5)
    assert (
        filtered_df.columns == docs_df.columns
        and filtered_df.collect() == docs_df.where("doc_id = 3").collect()
    )
    assert score_quality(docs_df.limit(0), model).isEmpty()


def test_junk_detection_generalizes_across_languages(spark):
    # The second language, keyword lists and noise are synthetic.
    to_cyrillic = str.maketrans("abcdefghijklmnopqrstuvw", "абвгдежзиклмнопрстуфхцч")
    good_texts = [
        prose(150, seed).translate(to_cyrillic if seed % 2 else {})
        for seed in range(80)
    ]
    keyword_lists = [" | ".join(generate_words(150, seed)) for seed in range(80, 100)]
    noisy_texts = [
        "$$$ ".join(generate_words(150, seed)).translate(to_cyrillic)
        for seed in range(100, 120)
    ]
    labels_df = create_local_dataframe(
        spark, [(doc_id, int(doc_id < 80)) for doc_id in range(120)], LABELS_SCHEMA
    )
    model = fit_quality_model(
        create_documents_df(spark, enumerate(good_texts + keyword_lists + noisy_texts)),
        labels_df,
    )
    held_out_texts = [
        text.translate(to_cyrillic)
        for text in (prose(150, 500), " | ".join(generate_words(150, 501)))
    ]
    prose_score, keyword_score = model.scores(pa.array(held_out_texts))
    assert prose_score > 0.9 and keyword_score < queries.MIN_QUALITY_SCORE


def test_shape_has_one_byte_per_character():
    assert shape_of("Grüße, NO. 42 🙂|\n".encode()) == b"Aaaaa, AA. 00 a|\n"


@pytest.mark.parametrize("count, low, high", [(0, 0.5, 0.5), (20, 0.8, 1)])
def test_single_class_or_empty_labels_predict_class_prior(spark, count, low, high):
    docs_df = create_documents_df(
        spark, [(seed, prose(50, seed)) for seed in range(count)]
    )
    model = fit_quality_model(
        docs_df,
        create_local_dataframe(
            spark, [(seed, 1) for seed in range(count)], LABELS_SCHEMA
        ),
    )
    assert all(
        low <= score <= high
        for score in model.scores(pa.array(["", prose(50, 99), junk(50, 99)]))
    )


def test_calibration_recovers_known_coefficients():
    rng = np.random.default_rng(0)
    features = rng.normal(5, 2, (20_000, 1))
    calibration = Calibration.fit(
        features, rng.random(20_000) < sigmoid(1.5 * features[:, 0] - 7)
    )
    assert (calibration.weights[0], calibration.intercept) == pytest.approx(
        (1.5, -7), rel=0.05
    )
