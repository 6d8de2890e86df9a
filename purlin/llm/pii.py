"""Detect PII in text with a weakly supervised span classifier that needs no manual labels.

Pattern, gazetteer and context labelers vote on every candidate span in the corpus. From their
agreement, expectation-maximisation estimates each labeler's accuracy, and hence the probability
that each span is PII. A logistic classifier is trained on these soft labels. It also uses the
span's shape and context words, so it can classify spans on which the labelers abstain or disagree
(Ratner et al., "Data programming: creating large training sets, quickly", 2016).
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from purlin.llm import corpus
from purlin.llm.arrays import parent_indices
from purlin.llm.pii_labelers import (
    STRICT_FORMATS,
    LABELERS,
    CANDIDATE_FORMATS,
    YES,
    Mention,
    Span,
    find_strict_spans,
    find_candidate_spans,
    apply_labelers,
    words,
)
from purlin.workspace import checkpoint

EXAMPLES_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "votes": pa.list_(pa.int8()),
            "features": pa.list_(pa.int32()),
        }
    )
)
FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "is_certain": pa.bool_(),
            "probability": pa.float64(),
        }
    )
)

NUM_FEATURES = 2**16
PRIOR_PROBABILITY = 0.4
# Prior accuracy per labeler, weighted as PRIOR_VOTES pseudo-counts. NO votes are more reliable.
PRIOR_ACCURACIES = np.array(
    [0.85 if vote == YES else 0.97 for vote in LABELERS.values()]
)
PRIOR_VOTES = 20
ITERATIONS = 200


@dataclass(frozen=True)
class PiiModel:
    """The labelers' ``accuracies`` by kind and name, and the classifier's feature ``weights``."""

    accuracies: dict[str, dict[str, float]]
    weights: np.ndarray

    def probability(self, mention: Mention) -> float:
        """Return the predicted probability that the mention is PII."""
        features = _extract_features(mention, apply_labelers(mention))
        return float(
            _sigmoid(_log_odds(PRIOR_PROBABILITY) + self.weights[features].sum())
        )


def fit_pii_model(docs: DataFrame, max_examples: int = 100_000) -> PiiModel:
    """Fit a model on the ``text`` column. With no candidate spans, the model adds no detections.

    Accuracies are estimated from all spans, aggregated into counts per vote pattern. The classifier
    is trained on at most ``max_examples`` distinct spans, hash-sampled evenly across kinds.
    """
    raw_examples = docs.select(
        F.inline(corpus.map_text_batches(_examples, EXAMPLES_TYPE))
    )
    examples = checkpoint(
        raw_examples.groupBy(*raw_examples.columns).agg(F.count("*").alias("spans"))
    )
    patterns = (
        examples.groupBy("kind", "votes").agg(F.sum("spans"), F.count("*")).collect()
    )

    accuracies, kind_counts = {}, Counter()
    for kind in CANDIDATE_FORMATS:
        kind_patterns = sorted(row[1:] for row in patterns if row.kind == kind)
        votes = np.array([votes for votes, _, _ in kind_patterns]).reshape(
            -1, len(LABELERS)
        )
        counts = np.array([num_spans for _, num_spans, _ in kind_patterns])
        accuracies[kind] = estimate_accuracies(votes, counts, PRIOR_ACCURACIES)
        kind_counts[kind] = sum(num_distinct for _, _, num_distinct in kind_patterns)

    kind_count = F.create_map(
        *(F.lit(part) for item in kind_counts.items() for part in item)
    )[F.col("kind")]
    approx_rank = (F.xxhash64("features") / 2.0**64 + 0.5) * kind_count
    prefiltered = examples.filter(approx_rank <= max_examples)
    sample = prefiltered.orderBy(approx_rank, "features").limit(max_examples).toArrow()
    labels = [
        _posterior(np.array(votes), accuracies[kind])
        for kind, votes in zip(sample["kind"].to_pylist(), sample["votes"].to_pylist())
    ]
    labeler_names = [labeler.__name__ for labeler in LABELERS]
    return PiiModel(
        {
            kind: dict(zip(labeler_names, values.tolist()))
            for kind, values in accuracies.items()
        },
        _fit_weights(sample["features"].combine_chunks(), np.array(labels)),
    )


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray, priors: np.ndarray
) -> np.ndarray:
    """Estimate labeler accuracies from vote patterns and counts by expectation-maximisation.

    Single-vote patterns are ignored as uninformative. Accuracies are floored at chance (0.5).
    """
    weights = counts * (np.count_nonzero(votes, axis=1) > 1)
    accuracies = priors
    for _ in range(ITERATIONS):
        posterior = _posterior(votes, accuracies)[:, None]
        correct_votes = weights @ (
            (votes > 0) * posterior + (votes < 0) * (1 - posterior)
        )
        total_votes = weights @ (votes != 0)
        accuracies = np.maximum(
            (correct_votes + priors * PRIOR_VOTES) / (total_votes + PRIOR_VOTES), 0.5
        )
    return accuracies


def find_pii(docs: DataFrame, model: PiiModel, threshold: float = 0.5) -> DataFrame:
    """Add or replace the ``pii`` column with the PII spans in the full text, ordered by start.

    Each span has a ``kind``, ``start`` and ``end`` in code points, a ``probability``, and an
    ``is_certain`` flag for strict format matches, which are always included. Other spans need a
    probability above ``threshold``. Their overlaps are resolved in favour of strict matches, then
    higher probability, then earlier start. Null or empty text has no spans. All rows and other
    columns are preserved, so duplicate rows get equal results and empty input stays empty.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def detect_batch(texts: pa.Array) -> pa.Array:
        findings = (
            _build_findings(broadcast_model.value, threshold, *spans)
            for spans in _candidates(texts)
        )
        return pa.array(list(findings), FINDINGS_TYPE)

    return docs.withColumn("pii", corpus.map_text_batches(detect_batch, FINDINGS_TYPE))


def redact_pii(text: Column, pii: Column) -> Column:
    """Replace each span detected by ``find_pii`` with a ``[kind]`` placeholder."""

    def redact_span(acc: Column, span: Column) -> Column:
        gap = F.substring(text, acc["end"] + 1, span["start"] - acc["end"])
        masked = F.concat(acc["text"], gap, F.format_string("[%s]", span["kind"]))
        return F.struct(
            masked.alias("text"), F.greatest(acc["end"], span["end"]).alias("end")
        )

    def append_remainder(acc: Column) -> Column:
        return F.concat(acc["text"], F.substr(text, acc["end"] + 1))

    initial = F.struct(F.lit("").alias("text"), F.lit(0).alias("end"))
    return F.aggregate(pii, initial, redact_span, append_remainder)


def _candidates(texts: pa.Array) -> Iterator[tuple[str, list[Span], list[Span]]]:
    """Yield each text with its strict and candidate spans, prefiltering formats per batch."""
    may_match_strict = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
    has_format = {
        kind: pc.match_substring_regex(texts, pattern).to_pylist()
        for kind, pattern in CANDIDATE_FORMATS.items()
    }
    for row, text in enumerate(texts.to_pylist()):
        strict_spans = find_strict_spans(text) if may_match_strict[row] else []
        kinds = (kind for kind, has_match in has_format.items() if has_match[row])
        candidate_spans = {
            span for kind in kinds for span in find_candidate_spans(text, kind)
        }
        yield text, strict_spans, sorted(candidate_spans.difference(strict_spans))


def _examples(texts: pa.Array) -> pa.Array:
    def build_example(mention: Mention) -> tuple:
        votes = apply_labelers(mention)
        return mention.kind, votes, _extract_features(mention, votes)

    examples = [
        [
            build_example(Mention.of(text, span))
            for span in strict_spans + candidate_spans
        ]
        for text, strict_spans, candidate_spans in _candidates(texts)
    ]
    return pa.array(examples, EXAMPLES_TYPE)


def _build_findings(
    model: PiiModel,
    threshold: float,
    text: str,
    strict_spans: list[Span],
    candidate_spans: list[Span],
) -> list[tuple]:
    probabilities = {
        span: model.probability(Mention.of(text, span))
        for span in strict_spans + candidate_spans
    }
    likely_spans = [span for span in candidate_spans if probabilities[span] > threshold]
    likely_spans.sort(key=lambda span: (-probabilities[span], span.start))

    findings = []
    is_covered = np.zeros(len(text), bool)
    for is_certain, spans in ((True, strict_spans), (False, likely_spans)):
        for span in spans:
            if is_certain or not is_covered[span.start : span.end].any():
                is_covered[span.start : span.end] = True
                findings.append((*span, is_certain, probabilities[span]))
    return sorted(findings, key=lambda finding: finding[1])


def _extract_features(mention: Mention, votes: list[int]) -> list[int]:
    """Return hashed features for the votes, plus per-kind votes, shape and context words."""
    vote_features = [
        f"{labeler.__name__} {vote}" for labeler, vote in zip(LABELERS, votes) if vote
    ]
    shape = re.sub("[0-9]+", "9", re.sub(r"[^\W\d_]+", "a", mention.value))
    context = [f"before {word}" for word in words(mention.before)[-2:]]
    context += [f"after {word}" for word in words(mention.after)[:1]]
    kind_features = [
        f"{mention.kind} {name}"
        for name in (*vote_features, f"shape {shape}", *context)
    ]
    return [
        zlib.crc32(name.encode()) % NUM_FEATURES
        for name in vote_features + kind_features
    ]


def _fit_weights(
    features: pa.ListArray, labels: np.ndarray, weight_decay: float = 0.1
) -> np.ndarray:
    """Fit logistic regression on soft labels using AdaGrad with ``weight_decay``."""
    feature_indices = features.flatten().to_numpy()
    example_indices = parent_indices(features.value_lengths().to_numpy())
    weights = np.zeros(NUM_FEATURES)
    squared_grad_sum = np.full(NUM_FEATURES, 1e-9)
    for _ in range(ITERATIONS):
        scores = np.bincount(example_indices, weights[feature_indices], len(labels))
        errors = _sigmoid(_log_odds(PRIOR_PROBABILITY) + scores) - labels
        gradient = (
            np.bincount(feature_indices, errors[example_indices], NUM_FEATURES)
            + weight_decay * weights
        )
        squared_grad_sum += gradient**2
        weights -= 0.5 * gradient / np.sqrt(squared_grad_sum)
    return weights


def _posterior(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    return _sigmoid(_log_odds(PRIOR_PROBABILITY) + votes @ _log_odds(accuracies))


def _log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability) - np.log1p(-probability)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a digest of each document's strict matches, and list all its PII spans."""

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", *(span[field] for field in fields))
        )
        return F.array_join(formatted, ",")

    def count_spans(spans: Column, kind: str) -> Column:
        return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")

    docs = corpus.documents(spark, data_dir)
    strict_spans = F.filter("pii", lambda span: span["is_certain"])
    return find_pii(docs, fit_pii_model(docs)).select(
        "doc_id",
        *(
            count_spans(strict_spans, kind).alias(f"n_{kind}")
            for kind in STRICT_FORMATS
        ),
        F.sha2(format_spans(strict_spans), 256).alias("base_sha256"),
        format_spans(F.col("pii")).alias("spans"),
    )
