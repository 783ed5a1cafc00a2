"""PII detection and masking with weak supervision.

Labeling functions vote on every candidate span in the corpus. Expectation-maximisation over the
vote counts estimates each labeler's reliability per entity kind, and the resulting soft labels
train the span classifier that makes the final prediction. High-confidence matches from
``identifiers`` are always reported.
"""

import re
import zlib
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from earshot.llm.batches import map_texts, iter_slices
from earshot.llm.corpus import hash_bucket
from earshot.llm.identifiers import HIGH_CONFIDENCE_KINDS, find_high_confidence_spans
from earshot.llm.labelers import (
    ENTITY_KINDS,
    LABELERS,
    Candidate,
    EntityKind,
    find_candidates,
    apply_labelers,
)
from earshot.llm.weak_supervision import (
    LabelModel,
    fit_label_model,
    fit_logistic,
    sigmoid,
)

FEATURE_BUCKETS = 1 << 18

# Features per candidate: the full vote pattern, each vote, each vote crossed with the entity kind,
# and six lexical features. The lexical features overfit more easily, so they are scaled down.
FEATURE_VALUES = np.array([1.0] * (1 + 2 * len(LABELERS)) + [0.25] * 6)

SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "certain": pa.bool_(),
            "probability": pa.float64(),
        }
    )
)
VOTE_COUNTS_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "votes": pa.list_(pa.int32()),
        "features": pa.list_(pa.int32()),
        "n": pa.int64(),
    }
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    certain: bool = True
    probability: float = 1.0


def _hash_features(candidate: Candidate, votes: tuple[int, ...]) -> tuple[int, ...]:
    kind = candidate.kind.name
    per_labeler = [
        f"{labeler} {vote}" for labeler, vote in zip(LABELERS, votes, strict=True)
    ]
    shape = re.sub(r"[^\W\d]+", "a", re.sub(r"\d+", "9", candidate.text))
    lexical = [
        f"shape {shape[:12]}",
        f"length {len(candidate.text) // 4}",
        f"first {candidate.words[:1]}",
        f"last {candidate.words[-1:]}",
        f"before {candidate.before[-1:]}",
        f"after {candidate.after[:1]}",
    ]
    names = [
        f"{kind} {votes}",
        *per_labeler,
        *(f"{kind} {name}" for name in per_labeler + lexical),
    ]
    return tuple(zlib.crc32(name.encode()) % FEATURE_BUCKETS for name in names)


@dataclass(frozen=True)
class SpanModel:
    """Per-kind label models and the span classifier (a fixed 2 MB) trained on their labels."""

    label_models: dict[str, LabelModel]
    weights: np.ndarray
    kinds: tuple[EntityKind, ...] = ENTITY_KINDS
    threshold: float = 0.5

    def spans(self, text: Column) -> Column:
        return map_texts(
            text,
            lambda batch: [self.find(t or "") for t in batch.to_pylist()],
            SPANS_TYPE,
        )

    def masked(self, text: Column) -> Column:
        """Replace each span with a placeholder such as ``[EMAIL]``. Nulls are preserved."""
        return map_texts(
            text, lambda batch: list(map(self.mask, batch.to_pylist())), pa.string()
        )

    def find(self, text: str) -> list[Span]:
        """Return spans sorted by start, then kind, dropping predicted spans nested in another."""
        detected = [Span(*span) for span in find_high_confidence_spans(text)]
        for candidate in find_candidates(text, self.kinds):
            logit = (
                self.weights[list(_hash_features(candidate, apply_labelers(candidate)))]
                @ FEATURE_VALUES
            )
            if (probability := float(sigmoid(logit))) > self.threshold:
                detected.append(
                    Span(
                        candidate.kind.name,
                        candidate.start,
                        candidate.end,
                        False,
                        probability,
                    )
                )

        selected, max_end = [], 0
        for span in sorted(detected, key=lambda span: (span.start, -span.end)):
            if span.certain or span.end > max_end:
                selected.append(span)
            max_end = max(max_end, span.end)
        kind_order = [*HIGH_CONFIDENCE_KINDS, *(kind.name for kind in self.kinds)]
        return sorted(
            selected,
            key=lambda span: (span.start, kind_order.index(span.kind), span.end),
        )

    def mask(self, text: str | None) -> str | None:
        if not text:
            return text
        segments, max_end = [], 0
        for span in self.find(text):
            if span.start >= max_end:
                segments += [text[max_end : span.start], f"[{span.kind.upper()}]"]
            max_end = max(max_end, span.end)
        return "".join([*segments, text[max_end:]])


def fit_span_model(
    docs: DataFrame,
    kinds: tuple[EntityKind, ...] = ENTITY_KINDS,
    examples_per_pattern: int = 64,
) -> SpanModel:
    """Fit a span model in one pass over ``docs``. With no candidates, the model adds no spans.

    Vote counts cover all candidates. The classifier is trained on a sample of at most
    ``examples_per_pattern`` candidates for each entity kind and each of the 384 vote patterns.
    """

    def count_votes(batches):
        for texts in (
            texts for batch in batches for texts in iter_slices(batch["text"])
        ):
            candidates = (
                c for text in texts.to_pylist() for c in find_candidates(text, kinds)
            )
            labeled = ((c, apply_labelers(c)) for c in candidates)
            vote_counts = Counter(
                (c.kind.name, votes, _hash_features(c, votes)) for c, votes in labeled
            )
            rows = pa.array(
                [(*key, n) for key, n in vote_counts.items()], VOTE_COUNTS_TYPE
            )
            yield pa.RecordBatch.from_struct_array(rows)

    examples = (
        docs.select(F.make_valid_utf8(F.col("text").cast("string")).alias("text"))
        .dropna()
        .mapInArrow(count_votes, from_arrow_schema(pa.schema(VOTE_COUNTS_TYPE)))
        .groupBy(
            "kind",
            "votes",
            hash_bucket(["features"], examples_per_pattern).alias("slot"),
        )
        .agg(
            F.sum("n").alias("n"),
            F.min_by("features", F.xxhash64("features")).alias("features"),
        )
        .collect()
    )
    if not examples:
        return SpanModel({}, np.zeros(FEATURE_BUCKETS), kinds)

    kind_names, vote_matrix, _, counts, features = map(
        np.array, zip(*sorted(examples), strict=True)
    )
    label_models = {}
    targets = np.empty(len(examples))
    for name in np.unique(kind_names).tolist():
        kind_mask = kind_names == name
        label_models[name] = fit_label_model(vote_matrix[kind_mask], counts[kind_mask])
        targets[kind_mask] = label_models[name].labels(vote_matrix[kind_mask])
    weights = fit_logistic(features, FEATURE_VALUES, targets, FEATURE_BUCKETS)
    return SpanModel(label_models, weights, kinds)


def find_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Return doc_id and PII ``spans`` (kind, start, end, certain, probability) for each input row.

    Offsets are in code points and ``end`` is exclusive. Spans are sorted by start, then by kind.
    Null and empty texts have no spans. Duplicate rows get identical spans, and other columns are
    ignored. If no model is given, one is fitted on ``docs``. No text is shuffled.
    """
    model = model or fit_span_model(docs)
    return docs.select("doc_id", model.spans(F.col("text")).alias("spans"))


def mask_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Return ``docs`` with PII masked in ``text``. Overlapping spans share one placeholder."""
    model = model or fit_span_model(docs)
    return docs.withColumn("text", model.masked(F.col("text")))
