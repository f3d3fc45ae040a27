"""Finding personal data without hand labels, by weak supervision.

Pattern, gazetteer and context labelers vote on every candidate span. Expectation-maximisation
estimates how reliable each is from how often they agree across the corpus, which turns votes
into soft labels. A classifier trained on those labels, which also sees each span's shape and
neighbouring words, makes the final decision. See Ratner et al., "Data programming" (2016).
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, make_valid_utf8, posexplode

from postlytics.llm.batches import Columns, map_texts, make_text_udf
from postlytics.llm.documents import with_derived_columns
from postlytics.llm.logistic import LinearModel, fit_logistic
from postlytics.llm.pii_rules import KINDS, LABELERS, Candidate, find_candidates
from postlytics.llm.texts import Texts
from postlytics.llm.workspace import Workspace

_NUM_FEATURES = 1 << 14
_SPANS_SCHEMA = (
    "array<struct<kind:string,start:int,end:int,base:boolean,probability:double>>"
)

# Pseudo-counts for the prior on labeler accuracy: 8 correct votes out of 10.
_PRIOR_RIGHT, _PRIOR_VOTES = 8, 10
_RELIABILITY_RANGE = (0.5, 0.99)


@dataclass(frozen=True)
class LabelModel:
    """Model labelers as conditionally independent, each with its own accuracy when it votes."""

    reliabilities: np.ndarray
    prior: float

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray, prior: float) -> LabelModel:
        """Run expectation-maximisation on distinct vote patterns and their counts."""
        model = cls(np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES), prior)
        for _ in range(1000):
            pii_probs = 1 / (
                1 + np.exp(-(votes @ _logit(model.reliabilities) + _logit(prior)))
            )
            expected_correct = (counts * pii_probs) @ (votes > 0) + (
                counts * (1 - pii_probs)
            ) @ (votes < 0)
            accuracies = (expected_correct + _PRIOR_RIGHT) / (
                counts @ (votes != 0) + _PRIOR_VOTES
            )
            model, prev_model = cls(accuracies.clip(*_RELIABILITY_RANGE), prior), model
            if np.allclose(
                model.reliabilities, prev_model.reliabilities, rtol=0, atol=1e-9
            ):
                break
        return model

    def posterior(self, votes: Column) -> Column:
        weights = enumerate(_logit(self.reliabilities).tolist())
        log_likelihood_ratio = sum(
            votes[labeler_index] * weight for labeler_index, weight in weights
        )
        return 1 / (1 + exp(-(log_likelihood_ratio + float(_logit(self.prior)))))


@dataclass(frozen=True)
class PiiDetector:
    label_model: LabelModel
    classifier: LinearModel

    @classmethod
    def fit(
        cls, docs: DataFrame, prior: float = 0.3, l2_penalty: float = 0.1
    ) -> PiiDetector:
        """Train on all candidate spans in ``docs``, without deduplicating texts.

        ``prior`` is the probability that a span is PII when all labelers abstain. Only distinct
        vote patterns are collected to the driver, and there are at most 3 ** 8.
        """
        schema = "votes array<tinyint>, features array<int>"
        spans = map_texts(
            docs.select(make_valid_utf8("text").alias("text")),
            _featurize_candidates,
            schema,
        )
        with Workspace(docs.sparkSession, "personal-data") as workspace:
            spans = workspace.table(spans.groupBy("votes", "features").count())
            pattern_counts = sorted(spans.groupBy("votes").sum("count").collect())
            votes = np.array([votes for votes, _ in pattern_counts]).reshape(
                -1, len(LABELERS)
            )
            label_model = LabelModel.fit(
                votes, np.array([count for _, count in pattern_counts]), prior
            )
            pii_prob = label_model.posterior(col("votes"))
            weights = array(col("count") * (1 - pii_prob), col("count") * pii_prob)
            train_df = spans.select(
                "features", posexplode(weights).alias("label", "weight")
            )
            return cls(
                label_model, fit_logistic(train_df, _feature_scales(), l2_penalty)
            )

    def find(self, docs: DataFrame) -> DataFrame:
        """Add ``pii_spans`` and ``redacted_text``, with spans replaced by tags like ``[EMAIL]``.

        Each span has a ``kind``, a half-open code point range, the classifier's ``probability``
        and a ``base`` flag, which marks a standard email address, IP address, card number or
        international phone number that passes validation. Base spans are always kept, even when
        different kinds overlap. Other spans are accepted in descending order of probability if
        they score at least 0.5 and do not overlap an accepted span. Spans are sorted by start,
        then kind. Null text is treated as empty. No shuffle is required.
        """
        detect_fn = partial(_detect_and_redact, self.classifier)
        detect_udf = make_text_udf(
            detect_fn, f"struct<spans:{_SPANS_SCHEMA},redacted:string>"
        )
        return with_derived_columns(
            docs,
            detect_udf(make_valid_utf8("text")),
            lambda result: {
                "pii_spans": result["spans"],
                "redacted_text": result["redacted"],
            },
        )


def _detect_and_redact(classifier: LinearModel, texts: Texts) -> pa.Array:
    detections = [
        (text, _detect_spans(classifier, text)) for text in _decode_texts(texts)
    ]
    return pa.array(
        [
            {"spans": spans, "redacted": _redact_text(text, spans)}
            for text, spans in detections
        ]
    )


def _detect_spans(classifier: LinearModel, text: str) -> list[dict]:
    candidates = list(find_candidates(text))
    if not candidates:
        return []
    features = [_extract_features(span, _apply_labelers(span)) for span in candidates]
    row_indices = np.repeat(
        np.arange(len(features)), [len(indices) for indices in features]
    )
    probs = classifier.probabilities(
        row_indices, np.concatenate(features), len(features)
    ).tolist()
    ranked = sorted(
        zip(candidates, probs), key=lambda pair: (not pair[0].base, -pair[1])
    )
    is_covered = np.zeros(len(text), bool)
    accepted = []
    for (kind, start, end, is_base, *_), prob in ranked:
        if is_base or (prob >= 0.5 and not is_covered[start:end].any()):
            is_covered[start:end] = True
            accepted.append(
                dict(kind=kind, start=start, end=end, base=is_base, probability=prob)
            )
    return sorted(accepted, key=lambda span: (span["start"], KINDS.index(span["kind"])))


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _decode_texts(texts: Texts) -> list[str]:
    return texts.to_arrow().view(pa.large_string()).to_pylist()


def _featurize_candidates(_: pa.RecordBatch, texts: Texts) -> Columns:
    spans = [span for text in _decode_texts(texts) for span in find_candidates(text)]
    votes = [_apply_labelers(span) for span in spans]
    return {
        "votes": votes,
        "features": [_extract_features(*pair) for pair in zip(spans, votes)],
    }


def _apply_labelers(span: Candidate) -> list[int]:
    return [labeler(span) for labeler in LABELERS]


def _extract_features(span: Candidate, votes: list[int]) -> list[int]:
    """Return sorted feature indices: votes (two reserved per labeler), then hashed features."""
    shape = re.sub(r"\d+", "9", re.sub(r"[^\W\d]+", "a", span.value))
    feature_names = [
        "kind",
        f"shape {shape if len(shape) <= 12 else 'long'}",
        f"length {len(span.value).bit_length()}",
        *(f"word {word}" for word in span.words if word.isalpha()),
        *(f"before {word}" for word in span.before),
        *(f"after {word}" for word in span.after),
    ]
    hash_offset = 2 * len(LABELERS)
    hashed_indices = {
        hash_offset
        + zlib.crc32(f"{span.kind} {x}".encode()) % (_NUM_FEATURES - hash_offset)
        for x in feature_names
    }
    return sorted(
        hashed_indices.union(2 * i + (vote > 0) for i, vote in enumerate(votes) if vote)
    )


def _feature_scales() -> np.ndarray:
    """Return per-feature scales. Vote features are scaled higher so they are regularized less."""
    return np.where(np.arange(_NUM_FEATURES) < 2 * len(LABELERS), 1.0, 0.2)


def _redact_text(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
