"""Pipeline that filters, deduplicates, masks and packs raw documents into training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. All stages but the last
return only the ``documents`` columns. They pass null and empty text through unchanged, preserve nulls in other columns,
and return empty output for empty input. See each operator for its handling of ties and duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tauline.llm import jaccard, packing, pii, repeats, toxicity
from tauline.llm.pieces import PieceTokenizer
from tauline.plans.materialize import checkpoint, scratch_tables, spread
from tauline.queries.tables import table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Low enough to catch a repeat of fifty short words, high enough to ignore a sentence that recurs by chance.
REPEAT_BYTES = 200


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    model = toxicity.fit_toxicity_model(
        table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    )
    return toxicity.drop_toxic(spread(docs.select(COLUMNS)), model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles)."""
    return jaccard.drop_near_duplicates(docs.select(COLUMNS), n_words=5, threshold=0.8)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the remaining repeated substrings and drop documents that become blank as a result."""
    is_unchanged = F.size("removed_spans") == 0
    deduped_df = repeats.remove_repeated_substrings(
        docs.select(COLUMNS), REPEAT_BYTES
    ).filter(is_unchanged | F.col("kept_text").rlike(r"\S"))
    return _update_text(deduped_df, "kept_text")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags, using labeler reliabilities learned from the input documents."""
    docs = docs.select(COLUMNS).withColumn("masked", F.col("text"))
    return _update_text(
        pii.mask_pii(docs, pii.fit_pii_model(docs), text_col="masked"), "masked"
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document tokens into training sequences. A document without tokens gets a row with no bin."""
    return packing.pack_documents(spread(docs), PieceTokenizer(spark))


PIPELINE_STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeats),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = table(spark, sf_dir, "documents")
    with scratch_tables(spark) as materialize:
        for _, stage in PIPELINE_STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
        return checkpoint(docs)


def _update_text(docs: DataFrame, new_text_col: str) -> DataFrame:
    """Update ``text`` and ``n_chars`` from ``new_text_col`` in rows where the text changed."""
    is_changed = F.col(new_text_col) != F.col("text")
    text = F.when(is_changed, F.col(new_text_col)).otherwise(F.col("text"))
    n_chars = F.when(is_changed, F.length(new_text_col)).otherwise(F.col("n_chars"))
    return docs.withColumns({"text": text, "n_chars": n_chars}).select(COLUMNS)
