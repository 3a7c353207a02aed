"""Toxicity scoring with positive-unlabelled (PU) learning.

Moderation provides confirmed toxic documents (positives) but no confirmed negatives. Given the class
prior, the risk on negatives can still be estimated as the loss on unlabelled text minus the
prior-weighted loss on positives. An overfitting model drives this estimate below zero, so training
switches to gradient ascent on it whenever that happens (Kiryo et al., "Positive-unlabeled learning with
non-negative risk estimator", 2017).
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagflow.execution import short_lived_scratch
from tagflow.llm.counting import count_features
from tagflow.llm.frames import deduplicate_texts, mark_texts
from tagflow.llm.words import (
    DROP_PUNCTUATION,
    Words,
    as_lists,
    as_struct,
    distinct,
    flatten_lists,
    segment_ids,
    make_batched_udf,
    segment_sums,
)

_BUCKET_BITS = 22
_STEM_BYTES = (4, 6)

# A cue is a selected feature: a word or stem clearly more frequent in toxic documents than in the corpus.
_MIN_CUE_DOCUMENTS = 2
_MIN_CUE_PRECISION = 0.2

# Long texts contain many words by chance, so documents above this length are downweighted.
_TYPICAL_DOC_BYTES = 2_000
_WHOLE_DOCUMENT = 1_000

_TRAINING_STEPS = 400
_LEARNING_RATE = 0.1
_WEIGHT_DECAY = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression on the frequencies of selected hashed words and stems (``cues``)."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the estimated probability that a document is toxic, based only on its text.

        Null and empty texts score the same as any text with no selected features. Identical texts get the
        same score regardless of id. Long texts are not truncated, an existing ``score`` column is
        overwritten, and empty input gives empty output.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                _sigmoid(
                    _compute_feature_rates(texts, self.cues).times(self.weights)
                    + self.bias
                )
            )

        return docs.withColumn(
            "score", make_batched_udf("double", score_batch)(F.col("text"))
        )


def train(
    docs: DataFrame, toxic_ids: DataFrame, prior: float, max_examples: int = 20_000
) -> ToxicityModel:
    """Train with documents whose ``doc_id`` is in ``toxic_ids`` as positives and all ``docs`` as unlabelled.

    Texts are deduplicated, and a text is positive if any of its ids is. ``prior`` is the fraction of distinct
    texts that are toxic. Features are selected from counts over all texts, with no cap on their number. Weights
    are fitted on up to ``max_examples`` positive and as many unlabelled texts, sampled by hash. Null ids are
    unlabelled. With no positives, or a prior of 0 or 1, the model predicts the prior for every text.
    """
    if not 0 <= prior <= 1:
        raise ValueError("the prior is a share between 0 and 1")
    with short_lived_scratch():
        texts = deduplicate_texts(mark_texts(docs, toxic_ids))
        n_all, n_toxic = texts.agg(F.count("*"), F.count_if("marked")).first()
        if not n_toxic or prior in (0, 1):
            return ToxicityModel(np.empty(0, np.int64), np.empty(0), _logit(prior))
        features, importances = _select_features(texts, n_toxic / n_all, prior)
        positives = _sample_examples(
            texts.where("marked"), n_toxic, max_examples, features
        )
        unlabelled = _sample_examples(texts, n_all, max_examples, features)
    return ToxicityModel(
        features, *fit_positive_unlabelled(positives, unlabelled, prior, importances)
    )


class SparseRows(NamedTuple):
    """A sparse matrix in CSR format: column indices, values and row offsets."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return segment_sums(self.values * weights[self.columns], self.bounds)

    def mean_gradient(self, logit_grads: np.ndarray, n_features: int) -> np.ndarray:
        """Return the mean gradient for the weights and the bias (last), given each row's logit gradient."""
        weight_grads = np.bincount(
            self.columns,
            self.values * np.repeat(logit_grads, np.diff(self.bounds)),
            n_features,
        )
        return np.append(weight_grads, logit_grads.sum()) / max(len(logit_grads), 1)


def fit_positive_unlabelled(
    positives: SparseRows, unlabelled: SparseRows, prior: float, importances: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias by minimising the non-negative PU risk with Adam.

    The loss is the squared error of the probability. It keeps scores calibrated and, unlike the logistic
    loss, is bounded, so a slightly misspecified prior cannot outweigh all the negative examples.
    Weight decay is inversely proportional to ``importances``.
    """
    n_features = len(importances)
    decay = np.append(_WEIGHT_DECAY / importances, 0) * prior / len(positives.bounds)
    params = np.append(np.zeros(n_features), _logit(prior))
    first_moment, second_moment = np.zeros((2, n_features + 1))
    for step in range(1, _TRAINING_STEPS + 1):
        pos_scores, unlabelled_scores = (
            _sigmoid(rows.times(params) + params[-1])
            for rows in (positives, unlabelled)
        )
        _, pos_grad = _loss_and_gradient(positives, pos_scores, 1, n_features)
        unlabelled_risk, unlabelled_grad = _loss_and_gradient(
            unlabelled, unlabelled_scores, 0, n_features
        )
        pos_as_neg_risk, pos_as_neg_grad = _loss_and_gradient(
            positives, pos_scores, 0, n_features
        )
        neg_risk = unlabelled_risk - prior * pos_as_neg_risk
        neg_grad = unlabelled_grad - prior * pos_as_neg_grad
        gradient = (
            prior * pos_grad + neg_grad if neg_risk >= 0 else -neg_grad
        ) + decay * params
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        step_size = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        params -= step_size * first_moment / (np.sqrt(second_moment) + 1e-9)
    return params[:-1], float(params[-1])


def _select_features(
    texts: DataFrame, labelled_fraction: float, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets overrepresented in toxic documents and their relative importances."""
    length_factor = F.sqrt(
        _TYPICAL_DOC_BYTES
        / F.greatest(F.octet_length("text"), F.lit(_TYPICAL_DOC_BYTES))
    )
    weight = F.ceil(_WHOLE_DOCUMENT * length_factor)
    counts = count_features(
        texts, lambda batch: distinct(*_hash_features(batch)), 1 << _BUCKET_BITS, weight
    )
    observed = F.col("n_marked") / _WHOLE_DOCUMENT
    expected = F.col("n_all") / _WHOLE_DOCUMENT * labelled_fraction
    precision = prior * observed / expected
    is_selected = (observed >= _MIN_CUE_DOCUMENTS) & (
        precision > prior + _MIN_CUE_PRECISION * (1 - prior)
    )
    evidence = observed * F.log(observed / expected) - observed + expected
    features = (
        counts.where(is_selected)
        .select("bucket", evidence.alias("evidence"))
        .toArrow()
        .sort_by("bucket")
    )
    importances = features["evidence"].to_numpy()
    return features["bucket"].to_numpy(), importances / importances.max(initial=0)


def _sample_examples(
    docs: DataFrame, n_docs: int, max_examples: int, features: np.ndarray
) -> SparseRows:
    """Return the feature rates of the ``max_examples`` documents with the lowest text hashes.

    Prefiltering on the hash avoids tokenizing most of the other documents.
    """

    def vectorise(texts: pa.Array) -> pa.Array:
        columns, values, bounds = _compute_feature_rates(texts, features)
        return as_struct(
            cues=as_lists(columns.astype(np.int32), bounds),
            rates=as_lists(values, bounds),
        )

    sample_key = F.pmod(F.xxhash64("text"), F.lit(2**52)) / 2**52
    candidates = docs.select(sample_key.alias("draw"), "text").where(
        F.col("draw") < (1.1 * max_examples + 100) / n_docs
    )
    feature_vector = make_batched_udf("cues array<int>, rates array<float>", vectorise)(
        F.col("text")
    )
    sample = (
        candidates.select("draw", feature_vector.alias("row"))
        .orderBy("draw")
        .limit(max_examples)
    )
    table = sample.select("row.*").toArrow()
    return SparseRows(flatten_lists(table["cues"])[0], *flatten_lists(table["rates"]))


def _hash_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each lowercased word and its prefix stems into buckets. Stems let inflected forms share features."""
    words = Words.of(pc.utf8_lower(texts), DROP_PUNCTUATION)
    hashes = [words.hashes()]
    for size in _STEM_BYTES:
        stems = Words(
            words.content,
            words.starts,
            np.minimum(words.ends, words.starts + size),
            words.bounds,
        )
        hashes.append(stems.hashes() * np.uint64(2 * size + 1))
    buckets = np.column_stack(hashes).ravel() >> np.uint64(64 - _BUCKET_BITS)
    return buckets.astype(np.int32), len(hashes) * words.bounds


def _compute_feature_rates(texts: pa.Array, features: np.ndarray) -> SparseRows:
    """Compute each text's feature frequencies per hundred words, smoothed for very short texts."""
    buckets, bounds = _hash_features(texts)
    bucket_to_col = np.full(1 << _BUCKET_BITS, -1, np.int32)
    bucket_to_col[features] = np.arange(len(features))
    hits = np.flatnonzero(bucket_to_col[buckets] >= 0)
    flat_idx, counts = np.unique(
        segment_ids(bounds)[hits] * len(features) + bucket_to_col[buckets[hits]],
        return_counts=True,
    )
    rows, columns = np.divmod(flat_idx, len(features))
    n_words = np.diff(bounds)[rows] / (1 + len(_STEM_BYTES))
    rates = (100 * counts / (50 + n_words)).astype(np.float32)
    return SparseRows(columns, rates, np.searchsorted(rows, np.arange(len(bounds))))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _loss_and_gradient(
    rows: SparseRows, scores: np.ndarray, label: int, n_features: int
) -> tuple[float, np.ndarray]:
    """Return the mean squared error and its gradient, using ``label`` as the target for every row."""
    errors = scores - label
    logit_grads = 2 * errors * scores * (1 - scores)
    return errors @ errors / max(len(errors), 1), rows.mean_gradient(
        logit_grads, n_features
    )


def _logit(probability: float) -> float:
    probability = min(max(probability, 1e-9), 1 - 1e-9)
    return float(np.log(probability / (1 - probability)))
