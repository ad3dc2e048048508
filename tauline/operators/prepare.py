"""Row-by-row preparation of a table for fitting. Nothing here shuffles or starts a job."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tauline.functions import sql

INTERCEPT = "Intercept"


@dataclass(frozen=True)
class Formula:
    """The roles that a table's columns play in a model.

    ``keep_top`` is the share of rows that a category's kept levels may cover, for all categories or for
    each by name. With an intercept, each category's least frequent level is the baseline and gets no term.
    """

    response: str
    measures: Sequence[str] = ()
    categories: Sequence[str] = ()
    keep_top: float | Mapping[str, float] = 0.5
    log_response: bool = True
    standardize: bool = True
    intercept: bool = True

    @property
    def numeric_columns(self) -> list[str]:
        return [self.response, *self.measures]

    @property
    def columns(self) -> list[str]:
        return [*self.measures, self.response, *self.categories]

    @property
    def positive_columns(self) -> list[str]:
        return [self.response] if self.log_response else []

    def y(self) -> Column:
        """The response on the scale that is modelled."""
        value = f"double({sql.name(self.response)})"
        return F.expr(f"ln({value})" if self.log_response else value)

    def complete_rows(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """The columns in ``keep`` and the model columns, for the rows that a fit can use."""
        narrow = project_columns(df, list(dict.fromkeys([*keep, *self.columns])))
        return drop_incomplete(narrow, self.columns, self.positive_columns)


@dataclass(frozen=True)
class Scale:
    """A measure's mean and sample deviation. The deviation of a constant measure is None."""

    mean: float
    std_dev: float | None


def project_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The named columns in the given order, whatever characters their names hold."""
    return df.selectExpr(*sql.names(columns))


def is_complete(
    df: DataFrame, columns: Sequence[str], positive: Sequence[str] = ()
) -> Column:
    """Whether no listed column is null, NaN or infinite, and those in ``positive`` are above zero."""
    return F.expr(
        sql.all_of(
            sql.is_usable(df.schema[column], column in positive) for column in columns
        )
    )


def drop_incomplete(
    df: DataFrame, columns: Sequence[str], positive: Sequence[str] = ()
) -> DataFrame:
    """The rows for which :func:`is_complete` holds. Other columns do not matter."""
    return df.filter(is_complete(df, columns, positive))


def standardize(df: DataFrame, scales: Mapping[str, Scale]) -> DataFrame:
    """Replace each scaled column by ``(value - mean) / std_dev``, or by null if it is constant."""

    def scaled(column: str) -> str:
        if column not in scales:
            return sql.name(column)
        mean = scales[column].mean
        std_dev = scales[column].std_dev
        value = (
            f"({sql.name(column)} - {sql.double_literal(mean)}) / {sql.double_literal(std_dev)}"
            if std_dev
            else "double(NULL)"
        )
        return f"{value} AS {sql.name(column)}"

    return df.selectExpr(*map(scaled, df.columns))


def log_response(df: DataFrame, column: str, output: str | None = None) -> DataFrame:
    """Add the natural logarithm of ``column``, which is null unless the value is finite and positive."""
    return df.withColumn(output or column, F.expr(f"ln({sql.finite_or_null(column)})"))


def add_intercept(df: DataFrame) -> DataFrame:
    """Put a constant column named ``Intercept`` first."""
    return df.select(F.lit(1.0).alias(INTERCEPT), "*")
