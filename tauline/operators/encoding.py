"""Encode categorical columns with a level dictionary: rare-level lumping, indexing and one-hot encoding.

Indicator order depends only on the dictionary, so feature positions stay consistent across datasets.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField

from tauline.functions import sql
from tauline.operators.levels import OTHERS
from tauline.plans.joins import lookup_join
from tauline.plans.materialize import checkpoint, literal_table

# Maximum number of indexed levels, across all columns, to inline as plan literals. Larger dictionaries are joined.
INLINE_LEVELS = 2000
# Longer arrays are built with a loop, because generated code with one expression per element compiles too slowly.
SPELLED_OUT_ELEMENTS = 300


@dataclass(frozen=True)
class Encoding:
    """Indexed levels of each categorical column, in index order. All other values map to ``others``."""

    levels: Mapping[str, Sequence[str]]
    others: str = OTHERS

    @classmethod
    def from_rows(
        cls, level_rows: Iterable[Row], columns: Sequence[str], others: str = OTHERS
    ) -> Encoding:
        """Build an encoding from the indexed rows of a level dictionary."""
        sorted_rows = sorted(level_rows, key=lambda row: row.level_index)
        return cls(
            {
                c: [row.level_name for row in sorted_rows if row.column_name == c]
                for c in columns
            },
            others,
        )

    @classmethod
    def from_dictionary(
        cls, dictionary_df: DataFrame, columns: Sequence[str], others: str = OTHERS
    ) -> Encoding:
        """Build an encoding by collecting the indexed levels of a dictionary DataFrame."""
        return cls.from_rows(
            collect_indexed_levels(dictionary_df, columns), columns, others
        )

    def indicators(self, drop_last: bool) -> list[tuple[str, str]]:
        """Return the column and level of each indicator. ``drop_last`` omits each column's highest index."""
        return [
            (c, level)
            for c, levels in self.levels.items()
            for level in (levels[:-1] if drop_last else levels)
        ]

    def indicator_names(self, drop_last: bool) -> list[str]:
        """Return the term name of each indicator."""
        return [f"{column}_{level}" for column, level in self.indicators(drop_last)]

    def index(self, df: DataFrame) -> DataFrame:
        """Add temporary level index columns. Unknown values get null if the column has no ``others`` level."""
        if self._is_narrow:
            return df.selectExpr(
                "*",
                *(
                    f"{self._index_sql(df.schema[c])} AS {_quoted_index_column(c)}"
                    for c in self.levels
                ),
            )
        for column, level_indices in self._numbers.items():
            lookup_df = literal_table(
                df.sparkSession,
                level_indices.items(),
                "level_name string, level_index int",
            )
            df = _join_index(df, column, lookup_df, level_indices.get(self.others))
        return df

    def without_indexes(self, df: DataFrame) -> DataFrame:
        """Drop the temporary columns added by :meth:`index`."""
        return df.drop(*map(_temp_index_column, self.levels))

    def indicator_sql(self, column: str, level: str) -> str:
        """Build the SQL for one indicator. Requires the columns added by :meth:`index`."""
        level_index = self._numbers[column].get(level)
        return (
            "0D"
            if level_index is None
            else f"double({_quoted_index_column(column)} <=> {level_index})"
        )

    def effect_sql(self, column: str, effects: Mapping[str, float]) -> str:
        """Build SQL to look up a row's level in ``effects``, defaulting to 0. Requires the :meth:`index` columns."""
        effects_array = sql.array(
            (
                sql.double_literal(effects.get(level, 0))
                for level in self.levels[column]
            ),
            "double",
        )
        return f"coalesce(get({effects_array}, {_quoted_index_column(column)}), 0D)"

    def one_hot(self, df: DataFrame, drop_last: bool = False) -> DataFrame:
        """Add one double column named ``<column>_<level>`` for each indicator."""
        named_indicators = zip(
            self.indicators(drop_last), self.indicator_names(drop_last)
        )
        columns = [
            f"{self.indicator_sql(*indicator)} AS {sql.name(name)}"
            for indicator, name in named_indicators
        ]
        return self.without_indexes(self.index(df).selectExpr("*", *columns))

    def assemble(
        self, df: DataFrame, output: str, drop_last: bool = False
    ) -> DataFrame:
        """Add all indicators as one dense array."""
        if len(self.indicators(drop_last)) > SPELLED_OUT_ELEMENTS:
            sparse_df = self.assemble_vector(df, output, drop_last)
            return sparse_df.withColumn(
                output, vector_to_array(F.col(sql.name(output)))
            )
        array_sql = sql.array(
            (
                self.indicator_sql(*indicator)
                for indicator in self.indicators(drop_last)
            ),
            "double",
        )
        return self.without_indexes(
            self.index(df).withColumn(output, F.expr(array_sql))
        )

    def assemble_vector(
        self, df: DataFrame, output: str, drop_last: bool = False
    ) -> DataFrame:
        """Add all indicators as one sparse ``pyspark.ml`` vector."""
        n_features, active = _active_indices(
            {column: len(levels) for column, levels in self.levels.items()}, drop_last
        )
        return self.without_indexes(
            self.index(df).withColumn(output, sparse_vector(active, n_features))
        )

    @property
    def _is_narrow(self) -> bool:
        return sum(map(len, self.levels.values())) <= INLINE_LEVELS

    @cached_property
    def _numbers(self) -> dict[str, dict[str, int]]:
        return {
            column: {level: i for i, level in enumerate(levels)}
            for column, levels in self.levels.items()
        }

    def _index_sql(self, field: StructField) -> str:
        levels = list(self.levels[field.name])
        fallback = (
            str(levels.index(self.others)) if self.others in levels else "int(NULL)"
        )
        cases = [
            f"WHEN {sql.has_level(field, lv)} THEN {i}"
            for i, lv in enumerate(levels)
            if lv != self.others
        ]
        return f"CASE {' '.join(cases)} ELSE {fallback} END" if cases else fallback


def index_column(column: str) -> str:
    """Return the name of the index column that :func:`index_levels` adds for a categorical column."""
    return f"{column}_index"


def collect_indexed_levels(
    dictionary_df: DataFrame, columns: Sequence[str]
) -> list[Row]:
    """Collect the dictionary rows that have an index, one per indicator of a model or fitted encoder."""
    return _filter_indexed_levels(dictionary_df, columns).collect()


def index_levels(
    df: DataFrame,
    dictionary_df: DataFrame,
    columns: Sequence[str],
    others: str = OTHERS,
) -> DataFrame:
    """Replace each categorical value with its level after lumping, and add the level index as ``<column>_index``."""
    indexed_df, _ = _lump_and_index(df, dictionary_df, columns, others)
    return indexed_df.withColumnsRenamed(
        {_temp_index_column(column): index_column(column) for column in columns}
    )


def encode_sparse(
    df: DataFrame,
    dictionary_df: DataFrame,
    columns: Sequence[str],
    drop_last: bool = False,
    others: str = OTHERS,
) -> DataFrame:
    """Lump rare levels, then add the indicator count ``n_features`` and the nonzero indices ``active``."""
    indexed_df, n_levels = _lump_and_index(df, dictionary_df, columns, others)
    n_features, active = _active_indices(n_levels, drop_last)
    return indexed_df.withColumns({"n_features": n_features, "active": active}).drop(
        *map(_temp_index_column, columns)
    )


def sparse_vector(active: Column, n_features: Column) -> Column:
    """Convert :func:`encode_sparse` output to a ``pyspark.ml`` vector. SQL can only create this type by parsing."""
    values = F.array_repeat(F.lit(1), F.size(active))
    vector_struct = F.struct(
        F.lit(0).alias("type"),
        n_features.alias("size"),
        active.alias("indices"),
        values.alias("values"),
    )
    return F.from_json(F.to_json(F.array(vector_struct)), ArrayType(VectorUDT()))[0]


def dense_indicators(active: str = "active", n_features: str = "n_features") -> Column:
    """Convert :func:`encode_sparse` output to a dense array of doubles."""
    zeros = f"array_repeat(0, {sql.name(n_features)})"
    return F.expr(
        f"transform({zeros}, (unused, place) -> double(array_contains({sql.name(active)}, place)))"
    )


def expand_features(
    df: DataFrame, column: str, names: Sequence[str] | int
) -> DataFrame:
    """Replace an array or vector column with one column per element. An integer ``names`` gives numbered columns."""
    names = [f"{column}_{i}" for i in range(names)] if isinstance(names, int) else names
    if not isinstance(df.schema[column].dataType, ArrayType):
        df = df.withColumn(column, vector_to_array(F.col(sql.name(column))))
    elements = [
        f"get({sql.name(column)}, {i}) AS {sql.name(name)}"
        for i, name in enumerate(names)
    ]
    return df.selectExpr(*sql.names(c for c in df.columns if c != column), *elements)


def _active_indices(
    n_levels: Mapping[str, int], drop_last: bool
) -> tuple[Column, Column]:
    """Return the indicator count and each row's nonzero indices, computed from the temporary index columns."""
    widths = [max(count - drop_last, 0) for count in n_levels.values()]
    index_exprs = [
        f"IF({_quoted_index_column(column)} < {width}, {_quoted_index_column(column)} + {offset}, NULL)"
        for column, width, offset in zip(
            n_levels, widths, accumulate(widths, initial=0)
        )
    ]
    return F.lit(sum(widths)), F.array_compact(F.expr(sql.array(index_exprs, "int")))


def _temp_index_column(column: str) -> str:
    return f"_index_of_{column}"


def _quoted_index_column(column: str) -> str:
    return sql.name(_temp_index_column(column))


def _filter_indexed_levels(
    dictionary_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    column_filter = (
        f"array_contains({sql.array(map(sql.text, columns), 'string')}, column_name)"
    )
    return dictionary_df.filter(
        f"level_index IS NOT NULL AND {column_filter}"
    ).selectExpr("column_name", "level_name", "row_count", "level_index")


def _lump_and_index(
    df: DataFrame, dictionary_df: DataFrame, columns: Sequence[str], others: str
) -> tuple[DataFrame, dict[str, int]]:
    """Return the lumped and indexed DataFrame and the level count per column. Large dictionaries use joins."""
    level_rows = _filter_indexed_levels(dictionary_df, columns).take(INLINE_LEVELS + 1)
    if len(level_rows) > INLINE_LEVELS:
        return _lump_and_index_by_joins(
            df,
            checkpoint(_filter_indexed_levels(dictionary_df, columns)),
            columns,
            others,
        )
    encoding = Encoding.from_rows(level_rows, columns, others)
    indexed_df = encoding.index(df)
    lumped_exprs = {
        column: f"coalesce(get({sql.array(map(sql.text, levels), 'string')}, {_quoted_index_column(column)}), "
        f"{sql.text(others)}) AS {sql.name(column)}"
        for column, levels in encoding.levels.items()
    }
    result_df = indexed_df.selectExpr(
        *(lumped_exprs.get(column, sql.name(column)) for column in indexed_df.columns)
    )
    return result_df, {
        column: len(levels) for column, levels in encoding.levels.items()
    }


def _lump_and_index_by_joins(
    df: DataFrame, levels_df: DataFrame, columns: Sequence[str], others: str
) -> tuple[DataFrame, dict[str, int]]:
    others_index = F.max(F.when(F.col("level_name") == others, F.col("level_index")))
    summary = {
        row[0]: row[1:]
        for row in levels_df.groupBy("column_name")
        .agg(F.count("*"), others_index)
        .collect()
    }
    n_levels = {}
    for column in columns:
        n_levels[column], fallback_index = summary.get(column, (0, None))
        df = _join_index(
            df, column, levels_df.filter(F.col("column_name") == column), fallback_index
        )
        is_retained = F.col(_quoted_index_column(column)) != (
            -1 if fallback_index is None else fallback_index
        )
        df = df.withColumn(
            column,
            F.when(
                is_retained, F.expr(sql.level_to_string(df.schema[column]))
            ).otherwise(others),
        )
    return df, n_levels


def _join_index(
    df: DataFrame, column: str, levels: DataFrame, fallback_index: int | None
) -> DataFrame:
    """Add the temporary index for a categorical column by joining to its level lookup table."""
    lookup_df = levels.selectExpr(
        "level_name AS _level", f"level_index AS {_quoted_index_column(column)}"
    )
    joined_df = lookup_join(
        df.withColumn("_level", F.expr(sql.level_to_string(df.schema[column]))),
        lookup_df,
        ["_level"],
        "left",
    )
    return joined_df.withColumn(
        _temp_index_column(column),
        F.coalesce(_quoted_index_column(column), F.lit(fallback_index)),
    ).drop("_level")
