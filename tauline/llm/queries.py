"""Predefined ``(spark, data_dir)`` queries that apply each corpus operator to a whole table.

* ``documents``: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.
* ``labels``: ``toxic`` (0 or 1) for a subset of ``doc_id`` values.
* ``embeddings``: ``vec_id``, ``embedding`` and a class ``label``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tauline.llm import (
    cap_filters,
    jaccard,
    languages,
    neighbours,
    packing,
    pii,
    repeats,
    toxicity,
    training_order,
)
from tauline.llm.frames import text_or_empty, expand_struct
from tauline.llm.pieces import PieceTokenizer
from tauline.llm.pii_labelers import PII_TYPES
from tauline.plans.materialize import spread
from tauline.queries.tables import resolve_output_dir, table


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-type counts and a digest of the definite (``base``) matches."""
    documents = table(spark, data_dir, "documents")
    base_spans = F.filter("pii_spans", lambda span: span.base)

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_base_spans(type_name: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span.kind == type_name))
            .cast("long")
            .alias(f"n_{type_name}")
        )

    return pii.find_pii(documents, pii.fit_pii_model(documents)).select(
        "doc_id",
        *(count_base_spans(pii_type.name) for pii_type in PII_TYPES if pii_type.base),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("pii_spans")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences of 512 to 8,192 tokens and return their token placements."""
    return packing.pack_documents(
        _read_documents(spark, data_dir), PieceTokenizer(spark)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out of training to measure accuracy."""
    documents = _read_documents(spark, data_dir).withColumn(
        "held_out", _assign_fold(3) == 1
    )
    predictions = languages.identify_languages(
        documents, languages.fit_language_model(documents.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "family_pred")


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to its text. Null text yields nulls."""
    encoded = expand_struct(
        _read_documents(spark, data_dir),
        PieceTokenizer(spark).encode_checked(F.col("text")),
    )
    return encoded.selectExpr(
        "doc_id", "bigint(array_size(token_ids)) AS n_tokens", "token_ids", "round_trip"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by repeated 400-byte substrings, and hash the remaining bytes."""
    n_bytes = F.octet_length(text_or_empty("text")).cast("long")
    return repeats.remove_repeated_substrings(
        table(spark, data_dir, "documents"), min_length=400
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product, excluding self-matches, for each ``vec_id`` divisible by 20."""
    embeddings = table(spark, data_dir, "embeddings")
    return neighbours.OneBitIndex.build(embeddings).search(
        embeddings.filter(F.col("vec_id") % 20 == 0), k=20
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.9 on three-word shingles."""
    return jaccard.jaccard_join(
        table(spark, data_dir, "documents"), n_words=3, threshold=0.9, count_links=False
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A quarter of the labels are held out of training to measure accuracy."""
    held_out = _assign_fold(4) == 2
    train_labels = table(spark, data_dir, "labels").filter(~held_out)
    model = toxicity.fit_toxicity_model(
        table(spark, data_dir, "documents"), train_labels
    )
    scored = toxicity.score_toxicity(
        _read_documents(spark, data_dir), model, threshold=0.3
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label using a cosine similarity threshold of 0.98."""
    return cap_filters.find_near_duplicate_vectors(
        table(spark, data_dir, "embeddings"), 0.98, label_col="label"
    )


def training_shards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents as shuffled sequences of 2,048 token ids, and return the location of each sequence."""
    documents = table(spark, data_dir, "documents")
    return training_order.write_training_shards(
        documents, PieceTokenizer(spark), resolve_output_dir(spark, output)
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(table(spark, data_dir, "documents"))


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
