"""Detect and redact PII using fixed patterns and a gradient-boosted classifier over candidate spans.

Matches from `pii_patterns` are always included. In addition, generators produce overlapping candidate spans, which
boosted trees score on format and context features. Candidates whose calibrated probability reaches the threshold for
their kind are selected greedily by descending probability, skipping overlaps.

Null or empty texts have no spans, and long texts are not truncated. Ties go to the longer span, then the earlier one.
Each input row produces one output row without a shuffle, so duplicates are preserved and empty input produces empty
output. Other columns pass through.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from martwright.llm.batches import with_arrow_columns
from martwright.llm.boosted_trees import BoostedTrees
from martwright.llm.calibration import Calibration, sigmoid
from martwright.llm.documents import alias_columns_by_position
from martwright.llm.pii_candidates import KINDS, find_candidate_spans, extract_features
from martwright.llm.pii_examples import generate_annotated_examples
from martwright.llm.pii_patterns import Span, find_base_spans

AnnotatedText = tuple[str, Sequence[Span]]

_THRESHOLDS = np.linspace(0.2, 0.8, 13)
_CANDIDATE_BATCH_SIZE = 20_000


@dataclass(frozen=True)
class PiiModel:
    """A PII span classifier: boosted trees, their calibration and a probability threshold for each kind."""

    trees: BoostedTrees
    calibration: Calibration
    thresholds: Mapping[str, float]

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the pattern-matched and predicted spans for each text, sorted by start offset."""
        accepted = defaultdict(list)
        for index, span, probability in self._judged(texts):
            if probability >= self.thresholds[span.kind]:
                accepted[index].append(
                    (-probability, span.start - span.end, span.start, span)
                )
        return [
            _select_spans(text, [entry[-1] for entry in sorted(accepted[i])])
            for i, text in enumerate(texts)
        ]

    def _judged(self, texts: Sequence[str]) -> Iterator[tuple[int, Span, float]]:
        candidates = (
            (index, span)
            for index, text in enumerate(texts)
            for span in find_candidate_spans(text)
        )
        while batch := list(islice(candidates, _CANDIDATE_BATCH_SIZE)):
            margins = self.trees.margins(
                np.array(
                    [extract_features(texts[index], span) for index, span in batch],
                    float,
                )
            )
            probabilities = sigmoid(self.calibration.log_odds(margins[:, None]))
            yield from (
                (*candidate, probability)
                for candidate, probability in zip(batch, probabilities.tolist())
            )


def fit_pii_model(
    examples: Iterable[AnnotatedText] | None = None,
    max_examples: int = 6000,
    false_negative_cost: float = 2.0,
) -> PiiModel:
    """Train a model on the first `max_examples` short annotated texts, generated by `pii_examples` by default.

    Three quarters are used to fit the trees. The rest are held out for calibration and for tuning each kind's
    threshold, where a false negative costs `false_negative_cost` times as much as a false positive.
    """
    sample = list(
        islice(
            generate_annotated_examples(max_examples) if examples is None else examples,
            max_examples,
        )
    )
    _, train_features, labels = _build_training_data(
        [example for index, example in enumerate(sample) if index % 4]
    )
    trees = BoostedTrees.fit(train_features, labels)

    kinds, holdout_features, labels = _build_training_data(sample[::4])
    margins = trees.margins(holdout_features)[:, None]
    calibration = Calibration.fit(margins, labels)
    is_accepted = sigmoid(calibration.log_odds(margins))[:, None] >= _THRESHOLDS
    costs = np.where(labels[:, None], false_negative_cost * ~is_accepted, is_accepted)
    is_min_cost = {
        kind: (total := costs[kinds == kind].sum(axis=0)) == total.min()
        for kind in KINDS
    }
    return PiiModel(
        trees,
        calibration,
        {kind: float(np.median(_THRESHOLDS[is_min_cost[kind]])) for kind in KINDS},
    )


def find_personal_data(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add or replace `spans` with the (kind, start, end) of each PII span in `text`, in code points, sorted by start."""

    def detect_spans(texts: pa.Array) -> list:
        return [model.spans(texts.to_numpy(zero_copy_only=False))]

    return with_arrow_columns(
        docs, detect_spans, "spans array<struct<kind string, start int, end int>>"
    )


def redact(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace each PII span in `text` with its kind, such as `[EMAIL]`, merging overlaps and preserving nulls."""

    def redact_batch(batch: pa.Array) -> list:
        texts = batch.to_numpy(zero_copy_only=False)
        return [
            [
                _redact_text(text, spans) if spans else None
                for text, spans in zip(texts, model.spans(texts))
            ]
        ]

    redacted = with_arrow_columns(
        alias_columns_by_position(docs), redact_batch, "redacted string"
    )
    return (
        redacted.withColumn("text", coalesce("redacted", "text"))
        .drop("redacted")
        .toDF(*docs.columns)
    )


def _build_training_data(
    examples: Sequence[AnnotatedText],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the kinds, features and labels of all candidates. Only exact matches of an annotated span are positive."""
    rows = [
        (span.kind, extract_features(text, span), span in spans)
        for text, spans in examples
        for span in find_candidate_spans(text)
    ]
    if not rows:
        raise ValueError(
            "The examples are too few: they hold no candidate to learn from"
        )
    kinds, features, labels = zip(*rows)
    return np.array(kinds), np.array(features, float), np.array(labels)


def _select_spans(text: str, ranked_candidates: Sequence[Span]) -> list[Span]:
    """Return the base spans plus non-overlapping candidates, selected in rank order, that cover additional text."""
    spans = find_base_spans(text)
    if ranked_candidates:
        base_mask, selected_mask = np.zeros((2, len(text)), bool)
        for span in spans:
            base_mask[span.start : span.end] = True
        for span in ranked_candidates:
            span_slice = slice(span.start, span.end)
            if not selected_mask[span_slice].any():
                selected_mask[span_slice] = True
                spans += [] if base_mask[span_slice].all() else [span]
    return sorted(spans, key=lambda span: span.start)


def _redact_text(text: str, spans: Sequence[Span]) -> str:
    parts, offset = [], 0
    for kind, start, end in spans:
        if start >= offset:
            parts += [text[offset:start], f"[{kind.upper()}]"]
        offset = max(offset, end)
    return "".join(parts) + text[offset:]
