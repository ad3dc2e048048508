"""Hierarchical language identification: predict the family, then the language within it.

Families differ in almost every character n-gram, so a one-vs-rest linear SVM per family is enough to separate them.
Related languages differ in few n-grams, so each pair within a family gets a one-vs-one classifier that can focus on
those differences. The language with the most pairwise votes is the prediction.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tauline.llm.arrays import CHUNK_BYTES, iter_rows, sigmoid, iter_text_chunks
from tauline.llm.frames import (
    column,
    sample_per_class,
    shipped,
    text_or_empty,
    expand_struct,
)
from tauline.llm.words import build_translation_table
from tauline.plans.materialize import literal_table

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"

# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
LANGUAGE_FAMILIES = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "dravidian": "kn ml ta te",
    "finnic": "et fi",
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "indo-aryan": "as bn gu hi mr ne pa si ur",
    "iranian": "fa ku ps tg",
    "malayo-polynesian": "id jv ms su tl",
    "romance": "ca es fr gl it la oc pt ro",
    "semitic": "am ar he mt",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tk tr tt uz",
}

HASH_BITS = 14
NGRAM_MASKS = np.array([[0xFF], [0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)
LETTERS_ONLY_TABLE = build_translation_table(
    string.whitespace + string.punctuation + string.digits
)
# Each classifier adds 64 kB to the broadcast model.
MAX_CLASSIFIERS = 1000
MAX_EPOCHS = 50
TOLERANCE = 0.02

NgramProfile = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """The languages in each family, and SVM weights indexed by n-gram hash bucket and classifier.

    ``family_weights`` holds one classifier per family. ``pair_weights`` maps each family to one classifier per
    language pair, where a positive margin favours the first language.
    """

    families: dict[str, list[str]]
    family_weights: np.ndarray
    pair_weights: dict[str, np.ndarray]

    def predict(self, text: bytes) -> tuple[str, float, str]:
        """Return ``(language, confidence, family)``. Confidence increases with the minimum margin at each step."""
        if not text or not self.families:
            return UNDETERMINED, 0.0, UNDETERMINED
        buckets, values = build_ngram_profile(text)
        family_margins = values @ self.family_weights[buckets]
        family = list(self.families)[family_margins.argmax()]
        confidence = (
            sigmoid(2 * np.ptp(np.sort(family_margins)[-2:]))
            if len(family_margins) > 1
            else 1.0
        )
        languages = self.families[family]
        pair_margins = np.full((len(languages), len(languages)), np.inf)
        for (i, j), margin in zip(
            combinations(range(len(languages)), 2),
            values @ self.pair_weights[family][buckets],
        ):
            pair_margins[i, j], pair_margins[j, i] = margin, -margin
        min_margins = pair_margins.min(axis=1)
        best_idx = np.lexsort([-min_margins, -(pair_margins > 0).sum(axis=1)])[0]
        return (
            languages[best_idx],
            float(confidence * sigmoid(4 * min_margins[best_idx])),
            family,
        )


def fit_language_model(
    documents: DataFrame,
    per_language: int = 2000,
    max_examples: int = 8000,
    cost: float = 10.0,
    families: Mapping[str, str] = LANGUAGE_FAMILIES,
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModel:
    """Train on the full text of labelled rows that contain a letter, fitting each classifier in its own task.

    Sampling is deterministic and takes at most ``per_language`` distinct texts per language and ``max_examples`` in
    total, so duplicate rows count once. ``families`` maps each family to space-separated language codes; ``pt-BR``
    belongs to the same family as ``pt``. With no valid rows, the model predicts ``und`` for every text.
    """
    examples = documents.select(
        column(label_col).cast("string").alias("label"),
        text_or_empty(text_col).alias("item"),
    )
    examples = examples.filter(
        F.col("label").isNotNull() & F.col("item").rlike(LETTER_PATTERN)
    )
    sample, counts = sample_per_class(examples, per_language, max_examples)

    family_by_code = {
        code: family for family, codes in families.items() for code in codes.split()
    }
    languages_by_family: dict[str, list[str]] = {}
    for language in sorted(counts):
        languages_by_family.setdefault(
            family_by_code.get(language.partition("-")[0].lower(), language), []
        ).append(language)
    classifiers = [
        {language: 1 if language in members else -1 for language in counts}
        for members in languages_by_family.values()
    ]
    classifiers += [
        {positive: 1, negative: -1}
        for members in languages_by_family.values()
        for positive, negative in combinations(members, 2)
    ]
    if len(classifiers) > MAX_CLASSIFIERS:
        raise ValueError(
            f"these families need {len(classifiers)} machines, of at most {MAX_CLASSIFIERS}; split the largest"
        )

    def train_classifier(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        training_data = {
            (rank, label): (build_ngram_profile(text), target)
            for _, rank, label, target, text in iter_rows(batches)
        }
        profiles, targets = zip(
            *(training_data[example_key] for example_key in sorted(training_data))
        )
        svm_weights = train_linear_svm(profiles, targets, cost)
        yield pa.record_batch(
            {"machine": [key[0].as_py()], "weights": [svm_weights.tobytes()]}
        )

    label_targets = [
        (classifier_id, *entry)
        for classifier_id, classifier in enumerate(classifiers)
        for entry in classifier.items()
    ]
    label_targets = literal_table(
        documents.sparkSession, label_targets, "machine long, label string, side int"
    )
    training_rows = sample.join(F.broadcast(label_targets), "label")
    by_classifier = training_rows.selectExpr(
        "machine", "place", "label", "side", "binary(item) AS text"
    ).groupBy("machine")
    weights = np.zeros((2**HASH_BITS, len(classifiers)), np.float32)
    for classifier_id, weight_bytes in by_classifier.applyInArrow(
        train_classifier, "machine long, weights binary"
    ).collect():
        weights[:, classifier_id] = np.frombuffer(weight_bytes, np.float32)
    split_indices = np.cumsum(
        [
            len(languages_by_family),
            *(
                len(members) * (len(members) - 1) // 2
                for members in languages_by_family.values()
            ),
        ]
    )
    family_weights, *pair_weights = map(
        np.ascontiguousarray, np.split(weights, split_indices, axis=1)
    )
    return LanguageModel(
        languages_by_family,
        family_weights,
        dict(zip(languages_by_family, pair_weights)),
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``family_pred`` columns, based only on each row's full text.

    Texts that are null or contain no letters get ``und`` with score 0. Ties in pairwise votes are broken by minimum
    margin, then by language name. Duplicate rows get identical results, existing columns with these names are
    replaced, and empty input returns an empty result.
    """
    get_model = shipped(documents.sparkSession, model)

    @F.arrow_udf("lang_pred string, score double, family_pred string")
    def identify(texts: pa.Array) -> pa.Array:
        predict = get_model().predict
        predictions = [
            predict(text) for _, chunk in iter_text_chunks(texts) for text in chunk
        ]
        return pa.StructArray.from_arrays(
            list(zip(*predictions)), ["lang_pred", "score", "family_pred"]
        )

    return expand_struct(
        documents,
        identify(
            F.when(
                text_or_empty(text_col).rlike(LETTER_PATTERN), text_or_empty(text_col)
            )
        ),
    )


def build_ngram_profile(text: bytes) -> NgramProfile:
    """Hash byte 1- to 4-grams into a sparse unit vector: bucket indices and square roots of relative frequencies."""
    padded = (b" " + text + b"   ").translate(LETTERS_ONLY_TABLE)
    windows = np.ndarray(len(padded) - 3, "<u4", padded, strides=(1,))
    counts = 0
    for start in range(0, len(windows), CHUNK_BYTES):
        ngrams = windows[start : start + CHUNK_BYTES].copy() & NGRAM_MASKS
        ngrams *= np.uint32(0x9E3779B1)
        ngrams >>= 32 - HASH_BITS
        counts += np.bincount(ngrams.ravel(), minlength=2**HASH_BITS)
    buckets = np.flatnonzero(counts > 0)
    return buckets.astype(np.int16), np.sqrt(
        counts[buckets] / (len(windows) * len(NGRAM_MASKS)), dtype=np.float32
    )


def train_linear_svm(
    profiles: Sequence[NgramProfile], targets: Sequence[int], cost: float
) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss to +1/-1 targets by dual coordinate descent (Hsieh et al. 2008)."""
    weights = np.zeros(2**HASH_BITS, np.float32)
    duals = [0.0] * len(targets)
    ridge = 0.5 / cost
    rng = np.random.default_rng(0)
    for _ in range(MAX_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(len(targets)):
            (buckets, values), target = profiles[i], targets[i]
            gradient = target * float(weights[buckets] @ values) - 1 + ridge * duals[i]
            if step := max(-gradient / (1 + ridge), -duals[i]):
                duals[i] += step
                weights[buckets] += step * target * values
                max_step = max(max_step, abs(step))
        if max_step < TOLERANCE:
            break
    return weights
