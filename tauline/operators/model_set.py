"""Small sets of models held in driver memory so that their coefficients can be inlined into a query plan."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tauline.functions import sql
from tauline.operators.design import Design, Term
from tauline.operators.encoding import collect_indexed_levels
from tauline.operators.prepare import Formula, is_complete
from tauline.operators.reshape import stack
from tauline.operators.statistics import get_column_statistics
from tauline.plans.materialize import run_concurrently, literal_table

# Coefficients are inlined into the query plan, so stored models are applied in batches of this size.
MODELS_PER_PLAN = 50

MODEL_SCHEMA = (
    "model_id bigint, tau double, bandwidth double, beta array<double>, free array<int>"
)


class SavedModel(NamedTuple):
    """A fitted model. ``beta`` covers all terms in the model set, and ``free`` holds the indices this model uses."""

    model_id: int
    tau: float
    bandwidth: float | None
    beta: list[float]
    free: list[int]


@dataclass(frozen=True)
class ModelSet:
    """Models that share their scaling and levels, though not necessarily their terms, ordered by ``tau``."""

    design: Design
    models: Sequence[SavedModel]

    @classmethod
    def from_tables(
        cls,
        models: DataFrame,
        statistics: DataFrame,
        dictionary: DataFrame,
        formula: Formula,
    ) -> ModelSet:
        """Load models whose statistics and level dictionary are stored in separate tables."""
        collected = run_concurrently(
            models.sparkSession,
            lambda: _sort_by_tau(
                models.select("model_id", "tau", "bandwidth", "terms").collect()
            ),
            lambda: get_column_statistics(statistics, formula.numeric_columns),
            lambda: collect_indexed_levels(dictionary, formula.categories),
        )
        return cls._of(formula, *collected)

    @classmethod
    def in_batches(
        cls,
        models: DataFrame,
        statistics: DataFrame,
        dictionary: DataFrame,
        formula: Formula,
    ) -> Iterator[ModelSet]:
        """Like :meth:`from_tables`, but yield any number of models in batches, loading one partition at a time."""
        metadata = get_column_statistics(
            statistics, formula.numeric_columns
        ), collect_indexed_levels(dictionary, formula.categories)
        for batch in batched(
            models.select("model_id", "tau", "bandwidth", "terms").toLocalIterator(),
            MODELS_PER_PLAN,
        ):
            yield cls._of(formula, _sort_by_tau(batch), *metadata)

    @classmethod
    def from_records(cls, records: DataFrame) -> ModelSet:
        """Load models from model store records, which must have the same formula, statistics and levels."""
        model_rows = _sort_by_tau(records.drop("covariance").collect())
        first = model_rows[0]
        formula = json.loads(model_rows[0].settings)["formula"]
        for other in model_rows:
            metadata_matches = (other.statistics, other.levels) == (
                first.statistics,
                first.levels,
            )
            if not metadata_matches or json.loads(other.settings)["formula"] != formula:
                raise ValueError(
                    f"{first.model_name} and {other.model_name} were prepared differently"
                )
        return cls._of(Formula(**formula), model_rows, first.statistics, first.levels)

    @classmethod
    def from_fit(cls, design: Design, models: DataFrame) -> ModelSet:
        """Build a model set from models newly fitted to ``design``."""
        model_rows = _sort_by_tau(models.select("tau", "bandwidth", "beta").collect())
        free = list(range(len(design.terms)))
        return cls(
            design,
            [
                SavedModel(model_id, *model, free)
                for model_id, model in enumerate(model_rows)
            ],
        )

    @classmethod
    def _of(
        cls,
        formula: Formula,
        model_rows: list[Row],
        statistics: Sequence[Row],
        levels: Sequence[Row],
    ) -> ModelSet:
        betas = [
            {Term(t.term, t.column_name, t.level_name): t.beta for t in model.terms}
            for model in model_rows
        ]
        terms = list(
            dict.fromkeys(term for beta_by_term in betas for term in beta_by_term)
        )
        models = [
            SavedModel(
                m.model_id,
                m.tau,
                m.bandwidth,
                [beta_by_term.get(t, 0.0) for t in terms],
                list(map(terms.index, beta_by_term)),
            )
            for m, beta_by_term in zip(model_rows, betas)
        ]
        return cls(Design(formula, terms, statistics, levels), models)

    @property
    def formula(self) -> Formula:
        return self.design.formula

    def with_bandwidths(self, bandwidth_by_id: Mapping[int, float | None]) -> ModelSet:
        """Return a copy with each model's bandwidth replaced."""
        return ModelSet(
            self.design,
            [
                model._replace(bandwidth=bandwidth_by_id[model.model_id])
                for model in self.models
            ],
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the model table expected by the operators in ``sums`` and ``one_step``."""
        return literal_table(spark, self.models, MODEL_SCHEMA)

    def for_each(self, groups: DataFrame) -> DataFrame:
        """Return a model table that pairs each row of ``groups`` with every model in this set."""
        return groups.selectExpr(
            "*",
            f"inline({sql.records([m._asdict() for m in self.models], MODEL_SCHEMA)})",
        )

    def matrix(self, df: DataFrame, keep_columns: Sequence[str] = ()) -> DataFrame:
        """Build the design matrix for the complete rows."""
        return self.design.matrix(
            self.formula.complete_rows(df, keep_columns), keep_columns
        )

    def with_fitted(self, df: DataFrame, names: Sequence[str]) -> DataFrame:
        """Add each model's fitted quantile under the given names; null where a covariate is missing or invalid."""
        flagged = df.withColumn(
            "_scorable",
            is_complete(df, [*self.formula.measures, *self.formula.categories]),
        )
        fitted = self.design.predict(
            flagged, {name: m.beta for name, m in zip(names, self.models, strict=True)}
        )
        return fitted.withColumns(
            {n: F.expr(f"IF(_scorable, {sql.name(n)}, NULL)") for n in names}
        ).drop("_scorable")

    def residual_columns(
        self, df: DataFrame, keep_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Return ``keep_columns``, ``y`` and one ``residual_<n>`` column per model for the complete rows."""
        betas = {f"_fitted_{n}": model.beta for n, model in enumerate(self.models)}
        fitted = self.design.predict(
            self.formula.complete_rows(df, keep_columns), betas
        ).withColumn("_y", self.formula.y())
        residuals = [
            f"_y - _fitted_{n} AS residual_{n}" for n in range(len(self.models))
        ]
        return fitted.selectExpr(*sql.names(keep_columns), "_y AS y", *residuals)

    def stacked(
        self, wide_residuals: DataFrame, keep_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Unpivot :meth:`residual_columns` to one row per model, with ``model_id``, ``tau`` and ``residual``."""
        stack_exprs = {
            "residual": [f"residual_{n}" for n in range(len(self.models))],
            "model_id": [f"{model.model_id}L" for model in self.models],
            "tau": [sql.double_literal(model.tau) for model in self.models],
        }
        return stack(wide_residuals, stack_exprs, [*keep_columns, "y"])

    def residuals(self, df: DataFrame, keep_columns: Sequence[str] = ()) -> DataFrame:
        """Return one residual per complete row and model, in the long format of :meth:`stacked`."""
        return self.stacked(self.residual_columns(df, keep_columns), keep_columns)


def _sort_by_tau(models: Iterable[Row]) -> list[Row]:
    if sorted_models := sorted(models, key=lambda model: model.tau):
        return sorted_models
    raise ValueError("there is no model to apply")
