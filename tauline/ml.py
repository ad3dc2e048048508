"""``pyspark.ml`` pipeline stages for category encoding and quantile regression.

The fitted models store all their state in params, so they can be saved and loaded like any other stage.
"""

from __future__ import annotations

from dataclasses import asdict

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFitIntercept,
    HasInputCols,
    HasLabelCol,
    HasOutputCol,
    HasSeed,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Row

from tauline.operators.design import Design
from tauline.operators.encoding import Encoding
from tauline.operators.levels import OTHERS, build_level_dictionary
from tauline.operators.model_set import ModelSet, SavedModel
from tauline.operators.prepare import Formula
from tauline.operators.records import coefficient_table, build_model_records
from tauline.operators.regression import Pilot, quantile_regression
from tauline.operators.sampling import DEFAULT_SEED
from tauline.operators.scoring import quantile_bands
from tauline.operators.statistics import level_counts
from tauline.plans.materialize import checkpoint


def _param(name: str, doc: str, converter=None) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class _EncoderParams(
    HasInputCols, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    keepTop = _param(
        "keepTop",
        "share of rows that kept levels may cover: one number, or one per column by name",
    )
    others = _param(
        "others",
        "name of the level that stands for rare and missing values",
        TypeConverters.toString,
    )
    dropLast = _param(
        "dropLast",
        "leave out each column's least frequent level",
        TypeConverters.toBoolean,
    )
    sparse = _param(
        "sparse",
        "give an ML vector in place of a dense array",
        TypeConverters.toBoolean,
    )

    def __init__(self, **values):
        super().__init__()
        self._setDefault(
            outputCol="indicators",
            keepTop=0.5,
            others=OTHERS,
            dropLast=False,
            sparse=False,
        )
        self._set(**values)


class CategoryEncoder(_EncoderParams, Estimator):
    """Selects the frequent levels of any number of categorical columns in a single scan."""

    def _fit(self, dataset: DataFrame) -> CategoryEncoderModel:
        keep_top, drop_last, others = map(
            self.getOrDefault, ("keepTop", "dropLast", "others")
        )
        counts = level_counts(dataset, self.getInputCols())
        dictionary = checkpoint(
            build_level_dictionary(counts, keep_top, drop_last, others)
        )
        model = CategoryEncoderModel(
            levels=Encoding.from_dictionary(dictionary, self.getInputCols()).levels
        )
        model.dictionary = dictionary
        return self._copyValues(model)


class CategoryEncoderModel(_EncoderParams, Model):
    """Adds one-hot indicators in the fitted order. ``dictionary`` also lists dropped levels, but is not persisted."""

    levels = _param("levels", "the indexed levels of each column")
    dictionary: DataFrame | None = None

    @property
    def indicator_names(self) -> list[str]:
        return self._encoding().indicator_names(self.getOrDefault("dropLast"))

    def _encoding(self) -> Encoding:
        levels = self.getOrDefault("levels")
        return Encoding(
            {column: levels[column] for column in self.getInputCols()},
            self.getOrDefault("others"),
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        assemble = (
            Encoding.assemble_vector
            if self.getOrDefault("sparse")
            else Encoding.assemble
        )
        return assemble(
            self._encoding(),
            dataset,
            self.getOutputCol(),
            self.getOrDefault("dropLast"),
        )


class QuantileRegression(
    Estimator,
    HasLabelCol,
    HasFitIntercept,
    HasSeed,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Fits linear quantile regression models on a pilot sample, then applies a one-step correction over all rows."""

    measureCols = _param(
        "measureCols", "numeric covariates", TypeConverters.toListString
    )
    categoryCols = _param(
        "categoryCols", "categorical covariates", TypeConverters.toListString
    )
    taus = _param("taus", "quantile levels", TypeConverters.toListFloat)
    keepTop = _param(
        "keepTop",
        "share of rows that kept levels may cover: one number, or one per column by name",
    )
    logLabel = _param(
        "logLabel", "model the label's logarithm", TypeConverters.toBoolean
    )
    standardization = _param(
        "standardization", "scale the measures before fitting", TypeConverters.toBoolean
    )
    pilotFraction = _param(
        "pilotFraction",
        "share of rows in the pilot; by default it has sqrt(N) ln(N) rows",
    )

    def __init__(self, **values):
        super().__init__()
        self._setDefault(
            measureCols=[], categoryCols=[], taus=[0.5], keepTop=0.5, logLabel=False
        )
        self._setDefault(standardization=True, pilotFraction=None, seed=DEFAULT_SEED)
        self._set(**values)

    def _fit(self, dataset: DataFrame) -> QuantileRegressionModel:
        params = (
            "labelCol",
            "measureCols",
            "categoryCols",
            "keepTop",
            "logLabel",
            "standardization",
            "fitIntercept",
        )
        formula = Formula(*map(self.getOrDefault, params))
        pilot_config = Pilot(self.getOrDefault("pilotFraction"), self.getSeed())
        fit = quantile_regression(
            dataset, formula, self.getOrDefault("taus"), pilot_config
        )
        model = QuantileRegressionModel(
            formula=asdict(formula),
            statistics=[row.asDict() for row in fit.design.statistics],
            levels=[row.asDict() for row in fit.design.levels],
            coefficients=[
                fitted._asdict()
                for fitted in ModelSet.from_fit(fit.design, fit.models).models
            ],
        )
        model.summary = coefficient_table(
            build_model_records(fit.models, fit.design)
        ).drop("model_id")
        return model


class QuantileRegressionModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds one prediction column per quantile, such as ``price_50``.

    ``summary`` holds the coefficient significance tests, but is not persisted.
    """

    formula = _param("formula", "the roles of the columns")
    statistics = _param("statistics", "the statistics that scale the measures")
    levels = _param("levels", "the indexed levels of the categories")
    coefficients = _param("coefficients", "the fitted model of each quantile level")
    summary: DataFrame | None = None

    def __init__(self, **values):
        super().__init__()
        self._set(**values)

    def model_set(self) -> ModelSet:
        """Return the fitted models as the ``ModelSet`` that ``operators.scoring`` expects."""
        statistics, levels = (
            [Row(**row) for row in self.getOrDefault(name)]
            for name in ("statistics", "levels")
        )
        design = Design.of(Formula(**self.getOrDefault("formula")), statistics, levels)
        return ModelSet(
            design,
            [SavedModel(**fitted) for fitted in self.getOrDefault("coefficients")],
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return quantile_bands(dataset, self.model_set())
