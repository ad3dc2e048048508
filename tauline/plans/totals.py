"""Element-wise vector aggregation for each model over the rows of its group.

Each task reduces its chunks to *entries*: partial sums stored as ``(slot, amount)`` pairs. Spark sums the entries
by slot, so the merge stays distributed regardless of the partition count. Entries from different days or
streaming micro-batches can be merged in the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tauline.plans.chunks import Model, map_chunks
from tauline.plans.materialize import checkpoint

ENTRY_SCHEMA = "slot int, amount double"

AmountsFunction = Callable[[np.ndarray, np.ndarray, list[Model]], Iterable[np.ndarray]]
Finalizer = Callable[[Model, np.ndarray], Model]


def sum_entries(
    rows: DataFrame,
    models: DataFrame,
    aggregate_chunk: AmountsFunction,
    keys: Sequence[str],
    labels: Sequence[str],
) -> DataFrame:
    """Sum the per-model vectors from ``aggregate_chunk(x, y, models)`` into one entry per model and slot."""

    def emit_entries(x: np.ndarray, y: np.ndarray, group_models: list[Model]):
        for model, vector in zip(
            group_models, aggregate_chunk(x, y, group_models), strict=True
        ):
            yield model, {
                "slot": np.arange(len(vector), dtype=np.int32),
                "amount": vector,
            }

    return merge_entries(
        map_chunks(rows, models, emit_entries, ENTRY_SCHEMA, keys, labels),
        [*keys, *labels],
    )


def merge_entries(entries: DataFrame, id_cols: Sequence[str] = ()) -> DataFrame:
    """Sum the entries by ``id_cols`` and slot."""
    return entries.groupBy(*id_cols, "slot").agg(F.expr("sum(amount) AS amount"))


def finalize_models(
    entries: DataFrame,
    models: DataFrame,
    finalizer: Finalizer,
    schema: str,
    keys: Sequence[str],
    labels: Sequence[str],
) -> DataFrame:
    """Eagerly add or replace each model's ``schema`` columns with the result of ``finalizer(model, totals)``.

    ``totals`` holds the model's sums in slot order and is empty if no rows matched. Without ``keys`` there are only
    a few models, so their totals are collected to the driver. Grouped models are finalized on the executors.
    """
    new_schema = StructType.fromDDL(schema)
    passthrough_fields = [
        field
        for field in models.schema.toNullable()
        if field.name not in new_schema.names
    ]
    output_schema = StructType(passthrough_fields + new_schema.fields)
    arrow_schema = to_arrow_schema(output_schema)

    def finalize(pairs: Iterable[tuple[Model, Sequence[float]]]) -> pa.Table:
        results = [
            model | finalizer(model, np.asarray(totals)) for model, totals in pairs
        ]
        return pa.Table.from_pylist(results, arrow_schema)

    def finalize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from finalize(
                zip(batch["model"].to_pylist(), (t.values for t in batch["totals"]))
            ).to_batches()

    if keys:
        return checkpoint(
            _attach_totals(entries, models, [*keys, *labels]).mapInArrow(
                finalize_batches, output_schema
            )
        )
    return models.sparkSession.createDataFrame(
        finalize(_collect_totals(entries, models, labels)), output_schema
    )


def _attach_totals(
    entries: DataFrame, models: DataFrame, id_cols: Sequence[str]
) -> DataFrame:
    """Pair each ``model`` with its ``totals`` array, which has about p^2 / 2 elements regardless of group size."""
    combined = entries.unionByName(
        models.select(*id_cols, F.struct("*").alias("_model")), allowMissingColumns=True
    )
    totals = "sort_array(collect_list(IF(slot IS NULL, NULL, struct(slot, amount)))).amount AS totals"
    return (
        combined.groupBy(*id_cols)
        .agg(F.expr("any_value(_model, true) AS model"), F.expr(totals))
        .drop(*id_cols)
    )


def _collect_totals(
    entries: DataFrame, models: DataFrame, labels: Sequence[str]
) -> Iterator[tuple[Model, list[float]]]:
    sorted_entries = entries.toArrow().sort_by("slot")
    grouped = sorted_entries.group_by(list(labels), use_threads=False).aggregate(
        [("amount", "list")]
    )
    totals = {
        tuple(group[label] for label in labels): group["amount_list"]
        for group in grouped.to_pylist()
    }
    for model in models.collect():
        yield model.asDict(), totals.get(tuple(model[label] for label in labels), [])
