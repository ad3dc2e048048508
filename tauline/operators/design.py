"""Map input columns to model terms, to build a design matrix or compute fitted values without one."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tauline.functions import matrices, sql
from tauline.operators.encoding import (
    SPELLED_OUT_ELEMENTS,
    Encoding,
    collect_indexed_levels,
)
from tauline.operators.levels import build_level_dictionary
from tauline.operators.prepare import INTERCEPT, Formula, Scale
from tauline.operators.statistics import (
    profile_columns,
    get_column_scales,
    get_column_statistics,
)
from tauline.plans.materialize import checkpoint


class Term(NamedTuple):
    """A model term. The intercept has no column, a numeric term has no level, and an indicator has both."""

    name: str
    column: str | None = None
    level: str | None = None


@dataclass(frozen=True)
class Design:
    """Model terms, with the column statistics and level dictionary rows used to compute their values."""

    formula: Formula
    terms: Sequence[Term]
    statistics: Sequence[Row] = ()
    levels: Sequence[Row] = ()

    @classmethod
    def of(
        cls,
        formula: Formula,
        statistics: Sequence[Row] = (),
        levels: Sequence[Row] = (),
        all_levels: bool = False,
    ) -> Design:
        """Build a design with intercept, numeric and indicator terms, in order. ``all_levels`` keeps baselines."""
        encoding = Encoding.from_rows(levels, formula.categories)
        drop_last = formula.intercept and not all_levels
        named_indicators = zip(
            encoding.indicator_names(drop_last), encoding.indicators(drop_last)
        )
        terms = [Term(INTERCEPT)] if formula.intercept else []
        terms += [Term(measure, measure) for measure in formula.measures]
        terms += [Term(name, *indicator) for name, indicator in named_indicators]
        return cls(formula, terms, statistics, levels)

    @classmethod
    def load(
        cls, formula: Formula, statistics_df: DataFrame, dictionary_df: DataFrame | None
    ) -> Design:
        """Load a design from saved metadata tables. Raise ``ValueError`` listing any missing model columns."""
        design = cls.of(
            formula, *_collect_design_metadata(formula, statistics_df, dictionary_df)
        )
        for error_prefix, rows, required_columns in (
            ("statistics lack", design.statistics, formula.measures),
            ("level dictionary lacks", design.levels, formula.categories),
        ):
            if missing := [
                column
                for column in required_columns
                if all(row.column_name != column for row in rows)
            ]:
                raise ValueError(f"the {error_prefix} the columns {', '.join(missing)}")
        return design

    @property
    def names(self) -> list[str]:
        return [term.name for term in self.terms]

    @property
    def scales(self) -> dict[str, Scale]:
        measures = [
            term.column for term in self.terms if term.column and term.level is None
        ]
        if not self.formula.standardize:
            return {measure: Scale(0.0, 1.0) for measure in measures}
        return get_column_scales(self.statistics, measures)

    @property
    def encoding(self) -> Encoding:
        categories = dict.fromkeys(
            term.column for term in self.terms if term.level is not None
        )
        return Encoding.from_rows(self.levels, list(categories))

    def matrix(
        self, complete_df: DataFrame, keep_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Return ``keep_columns``, ``y`` and ``features`` for complete rows, with term names in the column metadata."""
        scales, encoding = self.scales, self.encoding

        def build_term_sql(term: Term) -> str:
            if term.column is None:
                return "1D"
            if term.level is None:
                return _scaled_sql(term.column, scales[term.column], 1.0)
            return encoding.indicator_sql(term.column, term.level)

        def build_transform_sql() -> str:
            numeric_entries = ["0, 0D"]
            level_positions = defaultdict(dict)
            for position, term in enumerate(self.terms, start=1):
                if term.level is None:
                    numeric_entries.append(f"{position}, {build_term_sql(term)}")
                else:
                    level_positions[term.column][term.level] = position
            active_positions = sql.array(
                (
                    f"int({encoding.effect_sql(*item)})"
                    for item in level_positions.items()
                ),
                "int",
            )
            element_sql = "coalesce(try_element_at(own.plain, place), double(array_contains(own.ones, place)))"
            row_sql = f"array(struct(map({', '.join(numeric_entries)}) AS plain, {active_positions} AS ones))"
            return f"transform({row_sql}, own -> transform(sequence(1, {len(self.terms)}), place -> {element_sql}))[0]"

        features_sql = (
            build_transform_sql()
            if len(self.terms) > SPELLED_OUT_ELEMENTS
            else sql.array(map(build_term_sql, self.terms), "double")
        )
        features = F.expr(features_sql).alias(
            "features", metadata={"terms": self.names}
        )
        return encoding.index(complete_df).select(
            *keep_columns, self.formula.y().alias("y"), features
        )

    def predict(self, df: DataFrame, betas: Mapping[str, Sequence[float]]) -> DataFrame:
        """Add one column of fitted values for each named list of coefficients.

        No feature array is built: scaling is folded into the coefficients, and each categorical column adds
        the coefficient of the row's level. Predictions are not meaningful for rows with invalid covariates.
        """
        scales, encoding = self.scales, self.encoding

        def build_prediction(beta: Sequence[float]) -> Column:
            term_exprs, effects = ["0D"], defaultdict(dict)
            for term, coefficient in zip(self.terms, beta, strict=True):
                if term.column is None:
                    term_exprs.append(sql.double_literal(coefficient))
                elif term.level is None:
                    term_exprs.append(
                        _scaled_sql(term.column, scales[term.column], coefficient)
                    )
                elif coefficient:
                    effects[term.column][term.level] = (
                        effects[term.column].get(term.level, 0) + coefficient
                    )
            return F.expr(
                " + ".join(
                    term_exprs
                    + [encoding.effect_sql(*effect) for effect in effects.items()]
                )
            )

        return encoding.without_indexes(
            encoding.index(df).withColumns(
                {n: build_prediction(b) for n, b in betas.items()}
            )
        )


@dataclass(frozen=True)
class PreparedDesign:
    """A fitted design, with the statistics and level dictionary tables needed to reload it."""

    design: Design
    statistics: DataFrame
    dictionary: DataFrame | None

    @classmethod
    def fit(cls, complete_df: DataFrame, formula: Formula) -> PreparedDesign:
        """Compute scaling statistics and select categorical levels from complete rows."""
        return cls.from_profile(
            formula,
            *profile_columns(complete_df, formula.numeric_columns, formula.categories),
        )

    @classmethod
    def from_profile(
        cls, formula: Formula, statistics_df: DataFrame, counts_df: DataFrame
    ) -> PreparedDesign:
        """Select categorical levels from the output of ``statistics.profile_columns``."""
        dictionary_df = None
        if formula.categories:
            dictionary_df = checkpoint(
                build_level_dictionary(counts_df, formula.keep_top, formula.intercept)
            )
        return cls(
            Design.of(
                formula,
                *_collect_design_metadata(formula, statistics_df, dictionary_df),
            ),
            statistics_df,
            dictionary_df,
        )

    @property
    def n_rows(self) -> int:
        """Number of rows used to compute the statistics."""
        return self.design.statistics[0].row_count


def build_unscaled_design(response: str, covariates: Sequence[str]) -> Design:
    """Build a design with an intercept, unscaled covariates and an untransformed response."""
    return Design.of(
        Formula(response, covariates, log_response=False, standardize=False)
    )


def explode_terms(
    models_df: DataFrame, term_names: Sequence[str], array_columns: Sequence[str]
) -> DataFrame:
    """Explode to one row per model and ``term``, replacing each of ``array_columns`` with that term's element.

    If a model has a ``free`` list, only those terms are included. ``n_terms`` is the number of rows per model.
    """
    positions = _term_positions(models_df, term_names)
    exploded_df = models_df.selectExpr(
        "*", f"size({positions}) AS n_terms", f"explode({positions}) AS term_no"
    )
    elements = {
        column: F.expr(f"get({sql.name(column)}, term_no)") for column in array_columns
    }
    return exploded_df.withColumns(
        {"term": _term_name(term_names, "term_no"), **elements}
    )


def explode_term_pairs(
    models_df: DataFrame, term_names: Sequence[str], matrix_column: str
) -> DataFrame:
    """Explode the packed ``matrix_column`` to one row per model and ordered pair ``term_i``, ``term_j``."""
    positions = _term_positions(models_df, term_names)
    pairs_df = models_df.selectExpr("*", f"explode({positions}) AS i").selectExpr(
        "*", f"explode({positions}) AS j"
    )
    term_columns = {
        "term_i": _term_name(term_names, "i"),
        "term_j": _term_name(term_names, "j"),
    }
    return pairs_df.withColumns(
        term_columns | {matrix_column: matrices.entry(matrix_column, "i", "j")}
    )


def _collect_design_metadata(
    formula: Formula, statistics_df: DataFrame, dictionary_df: DataFrame | None
) -> tuple[list[Row], list[Row]]:
    levels = (
        []
        if dictionary_df is None
        else collect_indexed_levels(dictionary_df, formula.categories)
    )
    return get_column_statistics(statistics_df, formula.numeric_columns), levels


def _term_positions(models_df: DataFrame, term_names: Sequence[str]) -> str:
    return (
        "free" if "free" in models_df.columns else f"sequence(0, {len(term_names) - 1})"
    )


def _term_name(term_names: Sequence[str], position: str) -> Column:
    return F.expr(f"{sql.array(map(sql.text, term_names), 'string')}[{position}]")


def _scaled_sql(column: str, scale: Scale, factor: float) -> str:
    if not scale.std_dev:
        return "0D"
    return f"({sql.name(column)} - {sql.double_literal(scale.mean)}) * {sql.double_literal(factor / scale.std_dev)}"
