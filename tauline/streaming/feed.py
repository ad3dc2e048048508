"""Streaming jobs that score, monitor and refit on a feed of observations keyed by ``feed_id``.

Every job counts an observation once, regardless of when or how often it is delivered. Columns are pruned before
the deduplication shuffle, and the models are embedded in the query plan as literals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tauline.functions import sql
from tauline.operators.design import explode_terms
from tauline.operators.model_set import ModelSet
from tauline.operators.one_step import apply_correction
from tauline.operators.prepare import Formula, is_complete
from tauline.operators.scoring import band_column_names, calibration, quantile_bands
from tauline.operators.statistics import describe_columns
from tauline.operators.sums import score_entries
from tauline.streaming.runs import append_writer, deduplicate_stream, snapshot_writer

KEY = "feed_id"


def score_stream(
    feed: DataFrame, models: ModelSet, id_column: str, output: str
) -> DataStreamWriter:
    """Return a writer that appends each row's fitted quantiles to ``scores``.

    The ``verdict`` column classifies the observed response against the lowest and highest quantiles.
    """
    formula = models.formula
    band_columns = band_column_names(models)
    response, lower_bound, upper_bound = (
        F.col(sql.name(name))
        for name in (formula.response, band_columns[0], band_columns[-1])
    )
    verdict = (
        F.when(lower_bound.isNull(), "unscorable")
        .when(
            ~is_complete(feed, [formula.response], formula.positive_columns),
            f"no_{formula.response}",
        )
        .when(response < lower_bound, "low")
        .when(response > upper_bound, "high")
        .otherwise("fair")
    )
    scores = quantile_bands(feed, models).select(
        KEY, id_column, response, *sql.names(band_columns), verdict.alias("verdict")
    )
    return append_writer(deduplicate_stream(scores, KEY), output, "scores")


def coverage_stream(
    feed: DataFrame, models: ModelSet, period_column: str, output: str
) -> DataStreamWriter:
    """Return a writer that maintains per-period model calibration in ``coverage``. Late rows update their period."""
    residuals = deduplicate_stream(
        models.residual_columns(feed, [KEY, period_column]), KEY
    )
    return snapshot_writer(
        calibration(models.stacked(residuals, [period_column]), [period_column]),
        output,
        "coverage",
    )


def statistics_stream(
    feed: DataFrame, formula: Formula, output: str
) -> DataStreamWriter:
    """Return a writer that maintains ``statistics`` over the complete rows, in the format used for model fitting."""
    numeric_df = formula.complete_rows(feed, [KEY]).selectExpr(
        *sql.names([KEY, *formula.numeric_columns])
    )
    return snapshot_writer(
        describe_columns(deduplicate_stream(numeric_df, KEY), formula.numeric_columns),
        output,
        "statistics",
    )


def one_step_stream(feed: DataFrame, models: ModelSet, output: str) -> DataStreamWriter:
    """Return a writer that maintains ``coefficients``, the one-step update over all complete rows seen so far.

    The running sums are stored in Spark's aggregation state, so they are restored when the stream restarts.
    """
    design_df = models.design.matrix(
        deduplicate_stream(models.formula.complete_rows(feed, [KEY]), KEY)
    )

    def compute_coefficients(entries: DataFrame) -> DataFrame:
        updated_models = apply_correction(entries, models.table(entries.sparkSession))
        return explode_terms(updated_models, models.design.names, ["beta"]).select(
            "tau", "term", "beta", "density", "n_rows"
        )

    return snapshot_writer(
        score_entries(design_df, models.table(feed.sparkSession)),
        output,
        "coefficients",
        compute_coefficients,
    )
