"""Compression-based text quality classifier.

One Zstandard dictionary is trained on good text and one on bad text. A text that resembles the good examples compresses
better with their dictionary, and the difference in compressed size per input byte is calibrated into a probability.

This is done for both the raw text and its word shape, which maps letters and digits to their character class. Lists,
all-caps text and symbol noise have the same shape in every language, so they need fewer training examples.
"""

import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    pmod,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from martwright.llm.batches import with_arrow_columns
from martwright.llm.calibration import Calibration, sigmoid
from martwright.llm.documents import alias_columns_by_position
from martwright.sources.scratch import materialize

# Compress in blocks; otherwise back-references in a long text would soon point to the text itself, not the dictionary.
BLOCK_BYTES = 512
BLOCKS_PER_EXAMPLE = 8
DICTIONARY_BYTES = 1 << 16
_COMPRESSION_LEVEL = 3
_FRAME_BYTES = 9
_MIN_LINE_BYTES = 12
# Feature layout: two raw-text features, two word-shape features, and shortness.
_MEASURES, _OF_SHAPE = 5, slice(2, 5)

# A non-ASCII character maps to one lowercase letter: its lead byte is translated and its continuation bytes are dropped.
_FURTHER_BYTES = bytes(range(0x80, 0xC0))
_FIRST_BYTES = bytes(range(0xC0, 0x100))
_CHAR_SHAPE_TABLE = bytes.maketrans(
    (string.digits + string.ascii_uppercase + string.ascii_lowercase).encode()
    + _FIRST_BYTES,
    b"0" * 10 + b"A" * 26 + b"a" * (26 + len(_FIRST_BYTES)),
)


def shape_of(text: bytes) -> bytes:
    """Return the word shape of a text, preserving word lengths, case, digit positions and punctuation: `Aaa aa 00!`."""
    return text.translate(_CHAR_SHAPE_TABLE, _FURTHER_BYTES)


_TEXT_TRANSFORMS = (bytes, shape_of)


@dataclass(frozen=True)
class Dictionaries:
    """Pairs of (good, bad) compression dictionaries: one for raw text and one for word shape."""

    pairs: Sequence[tuple[bytes, bytes]]

    @classmethod
    def of(
        cls, good_blocks: Sequence[bytes], bad_blocks: Sequence[bytes]
    ) -> "Dictionaries":
        return cls(
            [
                (
                    _train_dictionary(map(transform, good_blocks)),
                    _train_dictionary(map(transform, bad_blocks)),
                )
                for transform in _TEXT_TRANSFORMS
            ]
        )

    def measure(self, texts: pa.Array) -> np.ndarray:
        """Compute features per text: each pair's normalised size difference and log compression ratio, plus shortness.

        Calibration needs the ratio and shortness because a highly repetitive or very short text makes little use of
        either dictionary, so its size difference is near 0 regardless of quality.
        """
        encoded, features = _to_byte_strings(texts), []
        for transform, pair in zip(_TEXT_TRANSFORMS, self.pairs):
            raw_size, good_size, bad_size = (
                _compute_compressed_sizes(map(transform, encoded), pair).T + 1
            )
            features += [
                (bad_size - good_size) / raw_size,
                np.log((bad_size + good_size) / (2 * raw_size)),
            ]
        shortness = (1 + np.array([len(text) for text in encoded]) / 16) ** -0.5
        return np.column_stack([*features, shortness])


@dataclass(frozen=True)
class TemperedCalibration:
    """A calibration on standardised, arcsinh-transformed features, so outliers contribute only logarithmically.

    Otherwise a few extremely low-quality examples would flatten the curve and let moderately bad text pass.
    """

    centre: np.ndarray
    spread: np.ndarray
    calibration: Calibration

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> "TemperedCalibration":
        samples = features if len(labels) else np.zeros((1, features.shape[1]))
        centre = np.median(samples, axis=0)
        spread = np.maximum(samples.std(axis=0), 1e-6)
        return cls(
            centre,
            spread,
            Calibration.fit(np.arcsinh((features - centre) / spread), labels),
        )

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return self.calibration.log_odds(
            np.arcsinh((features - self.centre) / self.spread)
        )


@dataclass(frozen=True)
class QualityOdds:
    """The odds that a text is good based on all features, penalised when the shape-only model gives lower odds.

    Raw-text features may fit every label yet miss bad text in a language with no negative examples. Word shape is weak
    evidence for very short texts, so the penalty is weighted by text length.
    """

    by_all: TemperedCalibration
    by_shape: TemperedCalibration

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> "QualityOdds":
        return cls(
            TemperedCalibration.fit(features, labels),
            TemperedCalibration.fit(features[:, _OF_SHAPE], labels),
        )

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        overall = self.by_all.log_odds(features)
        shortness = features[:, -1]
        shape_penalty = np.maximum(
            overall - self.by_shape.log_odds(features[:, _OF_SHAPE]), 0
        )
        return overall - (1 - shortness) * shape_penalty


@dataclass(frozen=True)
class QualityModel:
    """A two-fold ensemble in which each set of dictionaries is trained on one fold and calibrated on the other."""

    halves: Sequence[tuple[Dictionaries, QualityOdds]]

    def scores(self, texts: pa.Array) -> np.ndarray:
        log_odds = [
            calibration.log_odds(dictionaries.measure(texts))
            for dictionaries, calibration in self.halves
        ]
        return sigmoid(np.mean(log_odds, axis=0))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 6000
) -> QualityModel:
    """Fit a model on `docs` (doc_id, text) and `labels` (doc_id, quality), where quality 1 is good and 0 is bad.

    At most `max_examples` labelled documents are sampled by id hash. Dictionary training uses at most 4 kB of each, in
    evenly spaced blocks; calibration uses the full text.

    Null or conflicting labels, and labels with no matching document, are ignored. Texts are deduplicated. If only one
    class is present, every text scores close to that label; with no labels, every text scores 0.5.
    """
    examples = materialize(_select_training_examples(docs, labels, max_examples))
    samples = (
        with_arrow_columns(
            examples, _sample_blocks, "blocks array<binary>", keep_source=False
        )
        .toArrow()
        .to_pylist()
    )
    fold_dictionaries = _train_dictionaries(samples)
    features_df = with_arrow_columns(
        examples,
        lambda texts: [
            list(dictionaries.measure(texts)) for dictionaries in fold_dictionaries
        ],
        "by_0 array<double>, by_1 array<double>",
    )
    out_of_fold_features = when(col("half") == 0, col("by_1")).otherwise(col("by_0"))
    rows = sorted(features_df.select("half", "is_good", out_of_fold_features).collect())

    def fit_calibration(fold: int) -> QualityOdds:
        held_out = [row for row in rows if row.half != fold]
        features = np.array([row[2] for row in held_out]).reshape(
            len(held_out), _MEASURES
        )
        return QualityOdds.fit(
            features, np.array([row.is_good for row in held_out], bool)
        )

    return QualityModel(
        [(fold_dictionaries[fold], fit_calibration(fold)) for fold in (0, 1)]
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `score` column with the probability (0 to 1) that the full `text` is good. Requires no shuffle.

    The score depends only on the text, so duplicate rows get the same score. Null text is treated as empty. An
    existing `score` column is replaced, and empty input gives empty output.
    """
    return with_arrow_columns(docs, lambda texts: [model.scores(texts)], "score double")


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Return the documents that score at least `min_score`, preserving the input columns."""
    scored = score_quality(alias_columns_by_position(docs), model)
    return scored.filter(col("score") >= min_score).drop("score").toDF(*docs.columns)


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    mean_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
    )
    valid_labels = mean_labels.filter(col("quality").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    deduped_by_id = texts.groupBy("doc_id", "quality").agg(F.min("text").alias("text"))
    deduped_by_text = deduped_by_id.groupBy("text").agg(
        (avg("quality") >= 0.5).alias("is_good")
    )
    return deduped_by_text.withColumn("half", pmod(xxhash64("text"), lit(2)))


def _sample_blocks(texts: pa.Array) -> list[list[list[bytes]]]:
    return [
        [
            blocks[:: len(blocks) // BLOCKS_PER_EXAMPLE + 1]
            for blocks in map(_split_into_blocks, _to_byte_strings(texts))
        ]
    ]


def _train_dictionaries(samples: list[dict]) -> list[Dictionaries]:
    """Train the dictionaries for each fold.

    Lines found in both classes are dropped as boilerplate, since they could end up in only one dictionary by chance.
    """
    lines_by_label = {True: set(), False: set()}
    for row in samples:
        lines_by_label[row["is_good"]].update(b"\n".join(row["blocks"]).split(b"\n"))
    boilerplate = {
        line
        for line in lines_by_label[True] & lines_by_label[False]
        if len(line) >= _MIN_LINE_BYTES
    }

    def get_training_blocks(fold: int, is_good: bool) -> list[bytes]:
        block_lists = (
            row["blocks"]
            for row in samples
            if (row["half"], row["is_good"]) == (fold, is_good)
        )
        blocks = (
            block.split(b"\n")
            for blocks in sorted(block_lists, key=_shuffle_sort_key)
            for block in blocks
        )
        return [
            b"\n".join(line for line in block if line not in boilerplate)
            for block in blocks
        ]

    return [
        Dictionaries.of(
            get_training_blocks(fold, True), get_training_blocks(fold, False)
        )
        for fold in (0, 1)
    ]


def _shuffle_sort_key(blocks: list[bytes]) -> int:
    """Return a sort key that puts examples in a deterministic pseudorandom order."""
    return xxh3_64_intdigest(b"".join(blocks))


def _train_dictionary(blocks: Iterable[bytes]) -> bytes:
    """Train a Zstandard dictionary, falling back to the concatenated blocks if there is too little data."""
    blocks = list(blocks)
    content = b"".join(blocks)
    if len(content) < 32 * BLOCK_BYTES:
        return content
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, blocks, k=200, d=6, level=_COMPRESSION_LEVEL
    ).as_bytes()


def _compute_compressed_sizes(
    texts: Iterable[bytes], dictionaries: Sequence[bytes]
) -> np.ndarray:
    """Return each text's raw size in bytes, followed by its compressed size with each dictionary."""
    compressors = [
        _build_compressor(dictionary).compress for dictionary in dictionaries
    ]
    sizes = []
    for text in texts:
        blocks = _split_into_blocks(text)
        compressed_sizes = (
            sum(map(len, map(compress, blocks))) - _FRAME_BYTES * len(blocks)
            for compress in compressors
        )
        sizes.append((len(text), *compressed_sizes))
    return np.array(sizes, float).reshape(-1, 1 + len(dictionaries))


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL,
        compression_dict,
        write_content_size=False,
        write_dict_id=False,
    )


def _to_byte_strings(texts: pa.Array) -> np.ndarray:
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def _split_into_blocks(text: bytes) -> list[bytes]:
    return [
        text[start : start + BLOCK_BYTES] for start in range(0, len(text), BLOCK_BYTES)
    ]
