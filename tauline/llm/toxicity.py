"""A toxicity classifier: logistic regression over hashed n-grams and skip-grams, trained with FTRL-Proximal.

FTRL (McMahan et al. 2013) uses a per-feature learning rate, so the weight of a rare insult still updates quickly after
those of common words have converged. Its L1 penalty keeps most weights at exactly zero. Only non-zero weights are
stored, so a model over a 32-bit hash space takes only kilobytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tauline.llm.arrays import run_start_mask, iter_rows, sigmoid, iter_text_chunks
from tauline.llm.frames import column, sample_per_class, shipped, text_or_empty
from tauline.llm.words import PUNCTUATION_TABLE, hash_ngrams, split_words

# Word offsets for each feature type: unigrams, bigrams, and skip-grams with a one-word gap.
NGRAM_OFFSETS = ((0,), (0, 1), (0, 2))
DEFAULT_THRESHOLD = 0.3
LOOKUP_MASK = 2**20 - 1


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: sorted feature hashes (``features``), their non-zero ``weights``, and the ``bias``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability that each text is toxic. Each feature counts at most once per text."""
        margins = np.full(len(texts), self.bias)
        for text_indices, hashes in _iter_ngram_hashes(texts):
            candidates = np.flatnonzero(self._has_low_bits[hashes & LOOKUP_MASK])
            indices = np.searchsorted(self.features[:-1], hashes[candidates])
            hits = np.unique(
                (text_indices[candidates] << 32 | indices)[
                    self.features[indices] == hashes[candidates]
                ]
            )
            np.add.at(margins, hits >> 32, self.weights[hits & (2**32 - 1)])
        return sigmoid(margins)

    @cached_property
    def _has_low_bits(self) -> np.ndarray:
        table = np.zeros(LOOKUP_MASK + 1, bool)
        table[self.features & LOOKUP_MASK] = True
        return table


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. A feature's learning rate is ``alpha / (beta + sqrt(its sum of squared gradients))``.

    A document has thousands of features, few of which are informative. A feature must therefore occur in at least
    ``min_documents`` examples. Its value is its absolute log-count ratio between the classes (Wang and Manning 2012)
    minus ``caution`` standard errors, which prevents overfitting to noise in long texts.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 0.5
    l2: float = 0.1
    epochs: int = 5
    min_documents: int = 3
    caution: float = 2.5
    seed: int = 0

    def fit(self, examples: list[np.ndarray], labels: np.ndarray) -> ToxicityModel:
        """Fit a model from each example's distinct feature hashes and its 0/1 label."""
        features, log_ratios = self._vocabulary(examples, labels)
        bias_index = len(features)
        feature_values = np.append(log_ratios, 1.0)
        sparse_rows = [
            np.append(_find_feature_indices(features, example), bias_index)
            for example in examples
        ]
        z = np.zeros(bias_index + 1)
        n = np.zeros(bias_index + 1)
        rng = np.random.default_rng(self.seed)
        for _ in range(self.epochs):
            for example in rng.permutation(len(sparse_rows)):
                active = sparse_rows[example]
                x, n_old = feature_values[active], n[active]
                weights = self._weights(z[active], n_old)
                gradient = (sigmoid(weights @ x) - labels[example]) * x
                n[active] = n_new = n_old + gradient**2
                z[active] += (
                    gradient - (np.sqrt(n_new) - np.sqrt(n_old)) / self.alpha * weights
                )
        weights = self._weights(z, n) * feature_values
        nonzero = np.flatnonzero(weights[:bias_index])
        return ToxicityModel(
            features[nonzero], weights[nonzero], float(weights[bias_index])
        )

    def _weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def _vocabulary(
        self, examples: list[np.ndarray], labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        hashes = np.concatenate([np.zeros(0, np.uint32), *examples])
        hashes.sort()
        shifted = hashes[self.min_documents - 1 :]
        frequent = shifted[shifted == hashes[: len(shifted)]]
        features = frequent[run_start_mask(frequent)]
        counts = np.zeros((2, len(features)))
        for example, label in zip(examples, labels):
            counts[label, _find_feature_indices(features, example)] += 1
        class_priors = np.bincount(labels, minlength=2)[:, None] / len(labels)
        counts += 2 * class_priors
        log_clean, log_toxic = np.log(counts / class_priors)
        log_ratios = np.abs(log_toxic - log_clean) - self.caution * np.sqrt(
            (1 / counts).sum(axis=0)
        )
        return features[log_ratios > 0], log_ratios[log_ratios > 0]


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    config: FtrlConfig = FtrlConfig(),
    per_class: int = 5000,
    max_bytes: int = 2**26,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train a model on the full text of the documents labelled 0 or 1 in ``labels``.

    Training runs in a single task on a deterministic sample of at most ``per_class`` documents per label, cut off once
    it reaches ``max_bytes`` of text. This also bounds the model size. The bias is corrected for the class sampling
    rates. Labels with a null id or any other value are ignored, and an id with conflicting labels is treated as toxic.
    Documents are deduplicated by id, keeping the minimum text. If either class has no examples, every text scores 0.
    """
    label_df = labels.select(
        column(id_col).alias("item"), column(label_col).try_cast("int").alias("label")
    )
    label_df = (
        label_df.filter("item IS NOT NULL AND label IN (0, 1)")
        .groupBy("item")
        .agg(F.max("label").alias("label"))
    )
    sample, n_labelled = sample_per_class(label_df, per_class, 2 * per_class)

    def train(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples, example_labels, n_bytes = [], [], 0
        for label, text in iter_rows(batches):
            if n_bytes < max_bytes:
                examples.append(_extract_features(text))
                example_labels.append(label)
                n_bytes += len(text)
        if len(set(example_labels)) == 2:
            model = config.fit(examples, np.array(example_labels))
            clean_rate, toxic_rate = (
                example_labels.count(label) / n_labelled[label] for label in (0, 1)
            )
            bias = model.bias + math.log(clean_rate / toxic_rate)
            features = model.features.astype(np.int64)
            yield pa.record_batch(
                {"features": [features], "weights": [model.weights], "bias": [bias]}
            )

    texts = documents.select(
        column(id_col).alias("item"),
        text_or_empty(text_col).cast("binary").alias("text"),
    )
    sampled_texts = (
        texts.join(F.broadcast(sample), "item")
        .groupBy("place", "label")
        .agg(F.min("text").alias("text"))
    )
    training_df = (
        sampled_texts.repartition(1)
        .sortWithinPartitions("place", "label")
        .select("label", "text")
    )
    model_rows = training_df.mapInArrow(
        train, "features array<long>, weights array<double>, bias double"
    ).collect()
    features, weights, bias = model_rows[0] if model_rows else ([], [], -math.inf)
    return ToxicityModel(np.array(features, np.uint32), np.array(weights), bias)


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = DEFAULT_THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, and ``predicted``: 1 if the score is at least ``threshold``, else 0.

    Each row is scored independently on its full text, so duplicate rows and nulls in other columns need no special
    handling. A null or empty text is scored from the bias alone. Existing columns with these names are overwritten,
    and empty input gives empty output.
    """
    scored = documents.withColumn("score", _score_column(documents, model, text_col))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = DEFAULT_THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Filter out the rows that :func:`score_toxicity` predicts to be toxic, leaving the rest unchanged."""
    return documents.filter(_score_column(documents, model, text_col) < threshold)


def _score_column(documents: DataFrame, model: ToxicityModel, text_col: str) -> Column:
    get_model = shipped(documents.sparkSession, model)

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        score = get_model().score
        return pa.array(
            np.concatenate([score(chunk) for _, chunk in iter_text_chunks(texts)])
        )

    return toxicity(text_or_empty(text_col))


def _iter_ngram_hashes(
    texts: Sequence[bytes],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram pattern, yield the text indices and 32-bit hashes of all its occurrences."""
    words = split_words(texts, PUNCTUATION_TABLE)
    text_indices = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
    for offsets in NGRAM_OFFSETS:
        hashes = hash_ngrams(words.hashes, offsets).astype(np.uint32)
        valid_starts = np.flatnonzero(
            text_indices[: len(hashes)] == text_indices[offsets[-1] :]
        )
        yield text_indices[valid_starts], hashes[valid_starts]


def _extract_features(text: bytes) -> np.ndarray:
    hashes = np.sort(
        np.concatenate([hashes for _, hashes in _iter_ngram_hashes([text])])
    )
    return hashes[run_start_mask(hashes)]


def _find_feature_indices(features: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the index of each hash in the sorted ``features``, skipping hashes that are not found."""
    indices = np.searchsorted(features, hashes).astype(np.int32)
    in_bounds = indices < len(features)
    return indices[in_bounds][features[indices[in_bounds]] == hashes[in_bounds]]
