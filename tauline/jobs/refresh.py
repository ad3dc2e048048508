"""Refresh saved models on current data and publish only those whose loss improves."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tauline.functions import sql
from tauline.operators.model_set import ModelSet
from tauline.operators.one_step import one_step_update
from tauline.operators.records import build_model_records
from tauline.operators.sums import score_sums
from tauline.sources.model_store import load_models, save_models
from tauline.sources.versions import list_committed_versions


def refresh_models(
    df: DataFrame, saved_models: ModelSet, data_version: int, store_path: str
) -> DataFrame:
    """Apply a one-step update to each model using ``df``, and save the candidates that reduce the loss.

    Returns a model table with ``from_model_id``, ``loss_saved``, ``loss_candidate``, ``accepted`` and the selected
    ``beta``. Candidate IDs are derived from the parent model and ``data_version``, so a restart skips candidates
    already in the model store. ``data_version`` must change whenever the data changes.
    """
    spark = df.sparkSession
    design_matrix = saved_models.matrix(df)
    candidates_df = one_step_update(
        design_matrix, saved_models.table(spark)
    ).withColumnsRenamed({"loss": "loss_saved", "n_rows": "n_used"})
    evaluated_df = score_sums(design_matrix, candidates_df).selectExpr(
        "tau",
        "bandwidth",
        "free",
        "n_used AS n_rows",
        "loss_saved",
        "loss AS loss_candidate",
        "coalesce(loss < loss_saved, false) AS accepted",
        "IF(loss < loss_saved, beta, beta_start) AS beta",
        "model_id AS from_model_id",
        f"{sql.stable_id('model_id', 'n_used', f'{data_version}L')} AS model_id",
    )
    new_models_df = evaluated_df.filter("accepted")
    if list_committed_versions(spark, store_path):
        new_models_df = new_models_df.join(
            load_models(spark, store_path), "model_id", "anti"
        )
    if parent_ids := [
        row.from_model_id for row in new_models_df.select("from_model_id").collect()
    ]:
        save_models(
            reduce(
                DataFrame.union,
                (
                    _build_candidate_record(evaluated_df, saved_models, parent_id)
                    for parent_id in parent_ids
                ),
            ),
            store_path,
        )
    return evaluated_df


def _build_candidate_record(
    evaluated_df: DataFrame, saved_models: ModelSet, parent_id: int
) -> DataFrame:
    """Build the model record for one candidate, restricted to its parent model's terms."""
    (free_indices,) = (
        model.free for model in saved_models.models if model.model_id == parent_id
    )
    design = replace(
        saved_models.design,
        terms=[saved_models.design.terms[index] for index in free_indices],
    )
    candidate_columns = {
        "beta": F.expr("transform(free, place -> beta[place])"),
        "loss": F.col("loss_candidate"),
    }
    candidate_df = evaluated_df.filter(F.col("from_model_id") == parent_id).withColumns(
        candidate_columns
    )
    return build_model_records(
        candidate_df, design, {"method": "refresh", "from_model_id": parent_id}
    )
