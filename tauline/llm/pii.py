"""PII detection and masking using weak supervision (Ratner et al. 2016), with no labelled examples.

Regex, gazetteer and context labelers vote on every candidate span. Expectation-maximisation estimates their accuracies
from their agreement across the corpus, which turns the votes into soft labels. These train a classifier that also uses
features of the span and its context, so it can classify spans on which all labelers abstain.

All text processing uses built-in Spark functions. Only counts and a bounded sample of feature rows are collected.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tauline.llm.arrays import sigmoid
from tauline.llm.frames import column, let, sample_per_class, text_or_empty
from tauline.llm.pii_labelers import (
    N_FEATURE_BUCKETS,
    PII_TYPES,
    LABELERS,
    candidates,
    prefix_scan,
)
from tauline.plans.materialize import scratch_tables

# Prior probability that a candidate is PII when all labelers abstain.
PII_PRIOR = 0.3
# Labeler accuracies and class priors are smoothed with this pseudo-count, then clipped so that no labeler is treated
# as worse than chance and no candidate type as always or never PII.
PRIOR_VOTES = 20
PRIOR_ACCURACY = 0.85
ACCURACY_RANGE = (0.55, 0.995)
CLASS_PRIOR_RANGE = (0.15, 0.95)
EM_STEPS = 500

UNLABELED_WEIGHT = 0.25
TRAINING_STEPS = 300
L2_PENALTY = 1.0


@dataclass(frozen=True)
class LabelModel:
    """Each labeler's accuracy when it votes, and each PII type's class prior among candidates with any votes."""

    accuracies: np.ndarray
    shares: np.ndarray

    @classmethod
    def prior(cls) -> LabelModel:
        return cls(
            np.full(len(LABELERS), PRIOR_ACCURACY), np.full(len(PII_TYPES), PII_PRIOR)
        )

    @classmethod
    def estimate(
        cls, type_ids: np.ndarray, votes: np.ndarray, counts: np.ndarray
    ) -> LabelModel:
        """Fit the model to vote pattern counts per PII type by expectation-maximisation (Dawid and Skene 1979)."""
        model = cls.prior()
        counts = counts * votes.any(axis=1)
        type_mask = type_ids[:, None] == np.arange(len(PII_TYPES))
        for _ in range(EM_STEPS):
            n_pii = counts * model.posterior(type_ids, votes)
            n_correct = n_pii @ (votes > 0) + (counts - n_pii) @ (votes < 0)
            accuracies = (n_correct + PRIOR_VOTES * PRIOR_ACCURACY) / (
                counts @ (votes != 0) + PRIOR_VOTES
            )
            class_priors = (n_pii @ type_mask + PRIOR_VOTES * PII_PRIOR) / (
                counts @ type_mask + PRIOR_VOTES
            )
            model = cls(
                np.clip(accuracies, *ACCURACY_RANGE),
                np.clip(class_priors, *CLASS_PRIOR_RANGE),
            )
        return model

    def posterior(self, type_ids: np.ndarray, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each candidate is PII."""
        priors = np.where(votes.any(axis=1), self.shares[type_ids], PII_PRIOR)
        return sigmoid(_logit(priors) + votes @ _logit(self.accuracies))


@dataclass(frozen=True)
class PiiModel:
    """Each labeler's estimated accuracy, and the span classifier's weights for votes and feature buckets."""

    accuracies: dict[str, float]
    vote_weights: list[float]
    feature_weights: list[float]

    def probability(self, candidate: Column) -> Column:
        """Return the predicted probability that a candidate is PII."""
        weights = F.from_json(F.lit(json.dumps(self.feature_weights)), "array<double>")
        vote_logit = sum(
            (weight * candidate.votes[n] for n, weight in enumerate(self.vote_weights)),
            F.lit(_logit(PII_PRIOR)),
        )
        return 1 / (
            1
            + F.exp(
                -F.aggregate(
                    candidate.features,
                    vote_logit,
                    lambda acc, bucket: acc + weights[bucket],
                )
            )
        )


def fit_pii_model(
    documents: DataFrame, per_kind: int = 5000, text_col: str = "text"
) -> PiiModel:
    """Estimate labeler accuracies from all candidates in the corpus, then train the span classifier.

    The classifier is trained on at most ``per_kind`` distinct candidates per PII type, so duplicate texts add no
    weight. If there are no candidates, as with empty input, the model weights votes by the prior accuracy.
    """
    with scratch_tables(documents.sparkSession) as stage:
        spans_df = documents.select(F.inline(let(text_or_empty(text_col), candidates)))
        spans_df = stage(
            spans_df.select(
                F.col("kind").alias("label"),
                F.struct("votes", "features").alias("item"),
            )
        )
        vote_counts = sorted(spans_df.groupBy("label", "item.votes").count().collect())
        sample = sorted(
            sample_per_class(spans_df, per_kind, per_kind * len(PII_TYPES))[0]
            .select("label", "item.*")
            .collect()
        )
    label_model = (
        LabelModel.estimate(*map(np.array, zip(*vote_counts)))
        if vote_counts
        else LabelModel.prior()
    )
    weights = _logit(label_model.accuracies), np.zeros(N_FEATURE_BUCKETS)
    if sample:
        weights = _train_classifier(label_model, *map(np.array, zip(*sample)))
    accuracies = dict(zip(LABELERS, label_model.accuracies.tolist()))
    return PiiModel(accuracies, *(np.round(part, 6).tolist() for part in weights))


def find_pii(
    documents: DataFrame,
    model: PiiModel,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add ``pii_spans``, an array of structs with ``kind``, ``start``, ``end``, ``base`` and ``probability``.

    Spans are sorted by start, then kind. Offsets are in code points, with an exclusive end. ``base`` spans are
    well-formed email addresses, IP addresses, card numbers and phone numbers. They are always reported, even when
    different types overlap. Other candidates are included if their probability exceeds ``threshold`` and they do not
    start inside an earlier span.

    Each row's full text is scanned independently, so duplicate rows get identical results and other columns may be
    null. Null or empty text has no spans. An existing ``pii_spans`` column is replaced, and empty input stays empty.
    """
    return documents.withColumn(
        "pii_spans",
        let(
            text_or_empty(text_col), lambda text: _detect_spans(text, model, threshold)
        ),
    )


def mask_pii(
    documents: DataFrame,
    model: PiiModel,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Replace each span detected by :func:`find_pii` with a tag such as ``<EMAIL>``, preserving other text and nulls.

    Overlapping spans are merged and use the first span's tag.
    """
    masked = let(
        column(text_col),
        lambda text: let(
            _detect_spans(text, model, threshold),
            lambda spans: _mask_spans(text, spans),
        ),
    )
    return documents.withColumn(text_col, masked)


def _train_classifier(
    label_model: LabelModel,
    type_ids: np.ndarray,
    votes: np.ndarray,
    features: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit logistic regression to the soft labels with AdaGrad, regularising vote weights towards the label model's.

    Each example is included twice, with and without its votes. Otherwise the votes would fully explain the labels
    and the model would learn nothing from the features.
    """
    labels = np.tile(label_model.posterior(type_ids, votes), 2)
    prior_weights = _logit(label_model.accuracies)
    sample_weights = np.tile(np.where(votes.any(axis=1), 1, UNLABELED_WEIGHT), 2) / 2
    votes = np.vstack([votes, 0.0 * votes])
    features = np.vstack([features, features])
    initial_weights = np.concatenate([prior_weights, np.zeros(N_FEATURE_BUCKETS)])
    weights = initial_weights.copy()
    squared_grad_sum = np.ones(len(initial_weights))
    vote_weights = weights[: len(prior_weights)]
    feature_weights = weights[len(prior_weights) :]
    for _ in range(TRAINING_STEPS):
        errors = sample_weights * (
            sigmoid(
                _logit(PII_PRIOR)
                + votes @ vote_weights
                + feature_weights[features].sum(axis=1)
            )
            - labels
        )
        feature_gradient = np.bincount(
            features.ravel(), np.repeat(errors, features.shape[1]), N_FEATURE_BUCKETS
        )
        gradient = np.concatenate([errors @ votes, feature_gradient]) + L2_PENALTY * (
            weights - initial_weights
        )
        squared_grad_sum += gradient**2
        weights -= 0.5 * gradient / np.sqrt(squared_grad_sum)
    return vote_weights, feature_weights


def _detect_spans(text: Column, model: PiiModel, threshold: float) -> Column:
    type_names = F.array(*(F.lit(pii_type.name) for pii_type in PII_TYPES))

    def score_candidate(candidate: Column) -> Column:
        fields = [candidate[name].alias(name) for name in ("start", "end", "base")]
        return F.struct(
            type_names[candidate.kind].alias("kind"),
            *fields,
            model.probability(candidate).alias("probability"),
        )

    def suppress_overlaps(spans: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            return F.filter(
                spans, lambda span, i: span.base | (span.start >= max_ends[i])
            )

        return let(_running_max_end(spans), filter_spans)

    scored_spans = F.transform(F.sort_array(candidates(text)), score_candidate)
    return let(
        F.filter(scored_spans, lambda span: span.base | (span.probability > threshold)),
        suppress_overlaps,
    )


def _running_max_end(spans: Column) -> Column:
    """Return an array whose element i is the maximum end offset of the first i spans."""
    return prefix_scan(F.concat(F.array(F.lit(0)), spans["end"]), F.greatest)


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace spans with tags. Uses a character array because each substring would rescan the text from the start."""

    def build_masked_text(chars: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(
                F.transform(
                    F.array_repeat(start, end - start),
                    lambda offset, i: chars[offset + i],
                ),
                "",
            )

        def mask_span(span: Column, i: Column) -> Column:
            tagged = F.concat(
                slice_text(max_ends[i], span.start),
                F.lit("<"),
                F.upper(span.kind),
                F.lit(">"),
            )
            return F.when(span.start >= max_ends[i], tagged)

        return F.concat(
            F.array_join(F.transform(spans, mask_span), ""),
            slice_text(F.array_max(max_ends), F.size(chars)),
        )

    masked = let(
        F.split(text, ""),
        lambda chars: let(_running_max_end(spans), partial(build_masked_text, chars)),
    )
    return F.when(F.size(spans) > 0, masked).otherwise(text)


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))
