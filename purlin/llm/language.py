"""Identify the languages in each document and estimate their proportions.

Each language is modelled as a distribution over byte n-grams, fitted on labelled documents. Each
document is a mixture: every short segment is drawn from one language according to per-document
proportions, estimated by expectation-maximization (EM). Adding languages always improves the fit,
so the language set is selected by penalized likelihood (see Lui, Lau and Baldwin, "Automatic
detection and language identification of multilingual documents", 2014).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from purlin.llm import corpus
from purlin.llm.arrays import (
    to_ragged_bytes,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)

UNDETERMINED = "und"
LANGUAGE_SHARE_TYPE = pa.struct({"lang": pa.string(), "share": pa.float64()})
PREDICTION_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "languages": pa.list_(LANGUAGE_SHARE_TYPE),
    }
)

NGRAM_BYTES = (2, 4)
BUCKET_BITS = 16
BUCKETS = len(NGRAM_BYTES) << BUCKET_BITS
# Weight of the cross-language background distribution, which accounts for names and loanwords.
SMOOTHING_WEIGHT = 0.01
SEGMENT_BYTES = 48
ITERATIONS = 10

SPACE = ord(" ")
# Digits and punctuation carry no language signal, so they are mapped to spaces.
LETTER_OR_SPACE = np.array(
    [byte if byte >= 128 or chr(byte).isalpha() else SPACE for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of the n-gram buckets, with one row per language."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array, penalty: float, most: int) -> pa.StructArray:
        """Return a ``PREDICTION_TYPE`` struct for each text."""
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        is_scorable = has_letter & bool(self.languages)
        shares = np.zeros((len(texts), len(self.languages) + 1))
        scores = np.zeros(len(texts))
        if is_scorable.any():
            mixture = _MixtureInference(
                *self._stretch_likelihoods(texts.filter(is_scorable))
            )
            shares[is_scorable, 1:], scores[is_scorable] = mixture.select(penalty, most)

        labels = pa.array([UNDETERMINED, *self.languages])
        ranking = np.argsort(-shares, axis=1, kind="stable")
        shares = np.take_along_axis(shares, ranking, axis=1)
        detected = pa.StructArray.from_arrays(
            [labels.take(ranking[shares > 0]), shares[shares > 0]],
            LANGUAGE_SHARE_TYPE.names,
        )
        languages = pa.ListArray.from_arrays(
            sizes_to_offsets((shares > 0).sum(axis=1)), detected
        )
        columns = [labels.take(ranking[:, 0]), scores, languages]
        return pa.StructArray.from_arrays(columns, PREDICTION_TYPE.names)

    def _stretch_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return log likelihoods by language and segment, and the segment count of each text."""
        buckets, offsets = _ngram_buckets(texts)
        sizes = np.diff(offsets)
        num_segments = -(-sizes // SEGMENT_BYTES)
        text_indices = parent_indices(num_segments)
        segment_indices = concat_ranges(np.zeros_like(num_segments), num_segments)
        starts = (
            offsets[text_indices]
            + segment_indices * sizes[text_indices] // num_segments[text_indices]
        )
        log_likelihoods = [
            sum(np.add.reduceat(log_probs.take(ngrams), starts) for ngrams in buckets)
            for log_probs in self.log_probabilities
        ]
        # Overlapping n-grams count each byte sum(NGRAM_BYTES) times, so rescale to compensate.
        return np.array(log_likelihoods, np.float64) / sum(NGRAM_BYTES), num_segments


class _MixtureInference:
    """Vectorized mixture inference over a batch of texts. Arrays have one row per language."""

    def __init__(self, log_likelihoods: np.ndarray, num_segments: np.ndarray):
        log_ratios = log_likelihoods - log_likelihoods.max(axis=0)
        self._likelihoods = np.exp(log_ratios)
        self._stretches = num_segments
        self._starts = sizes_to_offsets(num_segments)[:-1]
        self._unmixed = np.add.reduceat(log_ratios, self._starts, axis=1)

    def select(self, penalty: float, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Select each text's best language set and return shares (one row per text) and scores."""
        unconstrained_shares, _ = self._fit(np.ones(self._unmixed.shape, bool))
        ranks = np.argsort(
            np.argsort(-unconstrained_shares, axis=0, kind="stable"), axis=0
        )

        best_objective = self._unmixed.max(axis=0)
        shares = np.eye(len(ranks))[self._unmixed.argmax(axis=0)]
        scores = 1 / np.exp(self._unmixed - best_objective).sum(axis=0)
        for num_languages in range(2, min(most, len(ranks)) + 1):
            candidate_shares, log_likelihood = self._fit(ranks < num_languages)
            objective = log_likelihood - (num_languages - 1) * (
                penalty + np.log(self._stretches) / 2
            )
            improved = objective > best_objective
            best_objective[improved], shares[improved] = (
                objective[improved],
                candidate_shares.T[improved],
            )
            scores[improved] = shares[improved].max(axis=1)
        return shares, scores

    def _fit(self, language_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run EM over each text's allowed languages and return the shares and log likelihoods."""
        shares = language_mask / language_mask.sum(axis=0)
        for _ in range(ITERATIONS):
            joint = np.repeat(shares, self._stretches, axis=1) * self._likelihoods
            marginal = joint.sum(axis=0)
            shares = (
                np.add.reduceat(joint / marginal, self._starts, axis=1)
                / self._stretches
            )
        return shares, np.add.reduceat(np.log(marginal), self._starts)


def fit_language_model(docs: DataFrame, max_languages: int = 256) -> LanguageModel:
    """Fit an n-gram model on every full ``text`` that contains a letter and has a ``lang`` label.

    The model uses 0.5 MiB per language, regardless of corpus size. More than ``max_languages``
    distinct labels raise ``ValueError``. With no training examples, the model has no languages.
    """
    labelled_df = docs.select("lang", corpus.sanitized_text().alias("text")).filter(
        "lang IS NOT NULL"
    )
    training_df = labelled_df.filter(F.col("text").rlike(r"\p{L}"))
    partial_counts_df = training_df.mapInArrow(
        _count_ngrams, "lang string, bucket int, count long"
    )
    counts_df = partial_counts_df.groupBy("lang", "bucket").agg(
        F.sum("count").alias("count")
    )
    table = counts_df.limit(max_languages * BUCKETS + 1).toArrow()
    languages = table["lang"].unique().sort()
    if len(languages) > max_languages:
        raise ValueError(
            f"The column lang has more than {max_languages} distinct values."
        )

    frequencies = np.zeros((len(languages), BUCKETS))
    frequencies[pc.index_in(table["lang"], languages), table["bucket"]] = table["count"]
    frequencies /= frequencies.sum(axis=1, keepdims=True)
    background = (frequencies.sum(axis=0) + 1 / BUCKETS) / (len(languages) + 1)
    smoothed = (1 - SMOOTHING_WEIGHT) * frequencies + SMOOTHING_WEIGHT * background
    return LanguageModel(
        tuple(languages.to_pylist()), np.log(smoothed, dtype=np.float32)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 20.0, most: int = 4
) -> DataFrame:
    """Add or replace ``lang_pred``, ``score`` and ``languages``, predicted from ``text`` alone.

    ``languages`` lists up to ``most`` languages with their shares, sorted by descending share and
    then by name. Each additional language must improve the log likelihood by ``penalty`` on top of
    the Bayesian information criterion (BIC) term. ``score`` is the expected share of the text in
    ``lang_pred``; for a monolingual prediction, this is the posterior probability of that language.

    Texts that are null or have no letters get ``und``, a score of 0 and no languages, as do all
    texts if the model is empty. Texts are never truncated. All rows and other columns are
    preserved, so duplicate rows get identical results and an empty input gives an empty result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    prediction = corpus.map_text_batches(
        lambda texts: broadcast_model.value.predict(texts, penalty, most),
        PREDICTION_TYPE,
    )
    return corpus.with_struct_fields(docs, prediction, PREDICTION_TYPE)


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows whose primary language scores at least ``min_score``, unchanged."""
    scored_df = identify_languages(docs.select(corpus.row_struct(), "text"), model)
    return scored_df.filter(
        (F.size("languages") > 0) & (F.col("score") >= min_score)
    ).select("row.*")


def _ngram_buckets(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Hash the n-grams ending at each byte. Return the buckets per n-gram size and text offsets."""
    text_bytes, offsets = to_ragged_bytes(pc.utf8_lower(texts))
    letters = np.insert(LETTER_OR_SPACE.take(text_bytes), offsets[1:], SPACE)
    follows_letter = np.append(False, letters[:-1] != SPACE)
    keep_indices = np.flatnonzero((letters != SPACE) | follows_letter)
    letters = letters[keep_indices].astype(np.uint32)
    offsets = np.searchsorted(keep_indices, offsets + np.arange(len(offsets)))

    windows = letters.copy()
    for lag in range(1, max(NGRAM_BYTES)):
        windows[lag:] |= letters[:-lag] << 8 * lag
    # Left-pad each text with a space so its n-grams exclude the previous text in the batch.
    for size in range(1, max(NGRAM_BYTES)):
        prefix_ends = (offsets[:-1] + size - 1)[np.diff(offsets) >= size]
        windows[prefix_ends] = windows[prefix_ends] % 256**size + SPACE * 256**size

    hashes = (
        (windows & 256**size - 1) * 0x9E3779B1 >> 32 - BUCKET_BITS
        for size in NGRAM_BYTES
    )
    return [
        hashed.astype(np.intp) + (i << BUCKET_BITS) for i, hashed in enumerate(hashes)
    ], offsets


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_language = defaultdict(lambda: np.zeros(BUCKETS, np.int64))
    for batch in batches:
        for language in batch["lang"].unique():
            examples = batch["text"].filter(pc.equal(batch["lang"], language))
            for texts in corpus.text_slices(examples):
                for ngrams in _ngram_buckets(texts)[0]:
                    counts_by_language[language.as_py()] += np.bincount(
                        ngrams, minlength=BUCKETS
                    )
    for language, counts in counts_by_language.items():
        nonzero_buckets = np.flatnonzero(counts).astype(np.int32)
        labels = pa.repeat(language, len(nonzero_buckets))
        yield pa.record_batch(
            {
                "lang": labels,
                "bucket": nonzero_buckets,
                "count": counts[nonzero_buckets],
            }
        )


def is_held_out() -> Column:
    """Return a predicate that selects a deterministic 25% holdout set by hashing ``doc_id``."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the languages of every document using a model trained without the holdout set."""
    docs = corpus.documents(spark, data_dir)
    model = fit_language_model(docs.filter(~is_held_out()))
    texts_df = docs.select("doc_id", is_held_out().alias("held_out"), "text")
    return identify_languages(texts_df, model).drop("text")
