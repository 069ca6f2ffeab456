"""Detect and redact personally identifiable information (PII).

Well-formed e-mail addresses, IPv4 addresses, card numbers and international phone numbers are
always redacted. For everything else, high-recall generators produce overlapping candidates, boosted
trees score each one on its format and context, and a calibrated per-kind threshold is applied.
"""

from collections.abc import Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakerecon.llm.batches import SOURCE_ROW, records_to_columns, map_texts
from lakerecon.llm.boosting import Classifier, to_feature_matrix, fit_classifier
from lakerecon.llm.pii_spans import (
    RULE_BASED_KINDS,
    CANDIDATE_GENERATORS,
    Span,
    find_spans,
    extract_span_features,
)

PII_KINDS = (*RULE_BASED_KINDS, *CANDIDATE_GENERATORS)

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, probability: double>>"
_TREE_DEPTH = 5
_CANDIDATES_PER_BATCH = 4096


class PiiModel(NamedTuple):
    """A candidate span classifier and the minimum probability for redacting each PII kind."""

    classifier: Classifier
    thresholds: dict[str, float]


def fit_pii_model(
    examples_df: DataFrame, min_precision: float = 0.98, max_candidates: int = 100_000
) -> PiiModel:
    """Train on rows of ``text`` with all their ground-truth ``spans`` (kind, start, end structs).

    At most ``max_candidates`` candidates are used, sampled by hash. Each kind's threshold is the
    lowest probability of at least 0.5 that achieves ``min_precision`` on held-out candidates. A
    kind that never achieves this precision is never redacted.
    """
    schema = "kind string, start int, features array<double>, label int"
    hashed_df = examples_df.select(
        "text", "spans", F.xxhash64("text").alias("text_hash")
    )
    candidates_df = map_texts(
        hashed_df, _label_candidates, schema, ["text_hash"], ["text", "spans"]
    )
    table = (
        candidates_df.orderBy(*candidates_df.columns).limit(max_candidates).toArrow()
    )

    num_features = len(extract_span_features("0", Span("secret", 0, 1)))
    labels = table["label"].to_numpy()
    kinds = table["kind"].to_numpy()
    features = to_feature_matrix(table["features"], num_features)
    classifier, held_out_probs = fit_classifier(features, labels, _TREE_DEPTH)
    thresholds = {
        kind: _select_threshold(
            held_out_probs[kinds == kind], labels[kinds == kind], min_precision
        )
        for kind in CANDIDATE_GENERATORS
    }
    return PiiModel(classifier, thresholds)


def find_pii(
    docs_df: DataFrame, model: PiiModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and the PII ``spans`` detected in each row's full ``text``.

    Spans are sorted by start offset, then in ``PII_KINDS`` order. Rule-based matches have
    probability 1. Overlapping candidates are resolved by highest probability, then longest span,
    then earliest start. Null and empty texts have no spans.
    """
    return map_texts(
        docs_df,
        lambda texts: {"spans": _detect_spans(model, texts)},
        f"spans {_SPANS_TYPE}",
        keep,
    )


def redact_pii(
    docs_df: DataFrame, model: PiiModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Like ``find_pii``, but also return ``text`` with spans replaced by tags such as ``[EMAIL]``.

    Overlapping spans are merged under the first span's tag. Texts without spans, including nulls,
    are unchanged. Span offsets refer to the original text.
    """

    def redact_batch(texts: list[str]) -> dict[str, Sequence]:
        spans = _detect_spans(model, texts)
        return {"spans": spans, "text": list(map(_redact_spans, texts, spans))}

    passthrough_cols = [name for name in keep if name.lower() not in ("text", "spans")]
    metadata = F.struct(
        F.col("text").isNotNull().alias("has_text"),
        F.struct(*passthrough_cols).alias("kept"),
    )
    packed_df = docs_df.select("text", metadata.alias("carried"))
    redacted_df = map_texts(
        packed_df, redact_batch, f"spans {_SPANS_TYPE}, text string", ["carried"]
    )
    text = F.when(F.col("carried.has_text"), F.col("text"))
    return redacted_df.select("carried.kept.*", "spans", text.alias("text"))


def _label_candidates(
    texts: list[str], marked: list[list[dict] | None]
) -> dict[str, Sequence]:
    records = []
    for row_idx, (text, spans) in enumerate(zip(texts, marked)):
        true_spans = {
            Span(*map(span.get, Span._fields)) for span in spans or () if span
        }
        records += [
            (
                row_idx,
                span.kind,
                span.start,
                extract_span_features(text, span),
                int(span in true_spans),
            )
            for span in find_spans(text)[1]
        ]
    return records_to_columns(records, SOURCE_ROW, "kind", "start", "features", "label")


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    for threshold in np.unique([0.5, *probabilities[probabilities >= 0.5]]):
        selected_labels = labels[probabilities >= threshold]
        if len(selected_labels) and selected_labels.mean() >= min_precision:
            return float(threshold)
    return np.inf


def _detect_spans(model: PiiModel, texts: list[str]) -> list[list[tuple]]:
    """Return each text's PII spans. Scoring is batched, as features use far more memory than spans."""
    spans_by_text = [find_spans(text) for text in texts]
    candidate_iter = (
        (row_idx, span)
        for row_idx, (_, candidates) in enumerate(spans_by_text)
        for span in candidates
    )
    accepted_by_text: list[list[tuple[Span, float]]] = [[] for _ in texts]
    while batch := list(islice(candidate_iter, _CANDIDATES_PER_BATCH)):
        features = np.array(
            [extract_span_features(texts[row_idx], span) for row_idx, span in batch]
        )
        for (row_idx, span), score in zip(
            batch, model.classifier.probabilities(features).tolist()
        ):
            if score >= model.thresholds[span.kind]:
                accepted_by_text[row_idx].append((span, score))

    results = []
    for (rule_based_spans, _), scored_spans in zip(spans_by_text, accepted_by_text):
        spans = [(*span, 1.0) for span in rule_based_spans] + _drop_overlapping_spans(
            scored_spans
        )
        results.append(
            sorted(spans, key=lambda span: (span[1], PII_KINDS.index(span[0])))
        )
    return results


def _drop_overlapping_spans(scored_spans: list[tuple[Span, float]]) -> list[tuple]:
    selected_spans = []
    covered_offsets: set[int] = set()
    for span, score in sorted(
        scored_spans, key=lambda s: (-s[1], s[0].start - s[0].end, s[0].start)
    ):
        if covered_offsets.isdisjoint(range(span.start, span.end)):
            covered_offsets.update(range(span.start, span.end))
            selected_spans.append((*span, score))
    return selected_spans


def _redact_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
