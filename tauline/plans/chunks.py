"""Process a design matrix in size-bounded NumPy chunks, each paired with its group's models.

A design matrix has a double ``y`` and a dense array ``features``. A model table has one row per model,
with the group keys and an array ``beta``. Sums over a wide design matrix need about p^2 / 2 aggregates, which
is far slower in SQL than one matrix product per chunk.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tauline.plans.joins import SALT, salt_hot_keys

CHUNK_BYTES = 16 * 2**20

# Maximum size of a model table shipped in the task closure, estimated at 100 + p^2 values per model.
SHIPPED_CELLS = 2**21

Model = dict[str, Any]
Columns = Mapping[str, Any]
ChunkFunction = Callable[
    [np.ndarray, np.ndarray, list[Model]], Iterable[tuple[Model, Columns]]
]


def map_chunks(
    rows: DataFrame,
    models: DataFrame,
    func: ChunkFunction,
    schema: str,
    keys: Sequence[str],
    labels: Sequence[str],
) -> DataFrame:
    """Apply ``func(x, y, models)`` to size-bounded chunks of each group, passing that group's models.

    ``func`` yields ``(model, columns)`` pairs, where the columns have equal length and match ``schema``. The output
    prepends the model's ``keys`` and the ``labels`` that identify it within its group. Models without
    coefficients and rows without a matching model are skipped.

    A small model table is shipped to every task to avoid a shuffle. A large one is shuffled together with the
    rows, with hot keys salted. No task needs to hold an entire group in memory.
    """
    models = models.where("beta IS NOT NULL")
    id_cols = [*keys, *labels]
    id_fields = [StructField(name, models.schema[name].dataType) for name in id_cols]
    output_schema = StructType(id_fields + StructType.fromDDL(schema).fields)
    arrow_schema = to_arrow_schema(output_schema)
    rows = rows.select(*keys, "y", "features")
    lookup = _models_by_group(models, keys)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = rechunk(batches)
        pairs = (
            _separate_models(chunks, keys, labels)
            if lookup is None
            else ((c, lookup) for c in chunks)
        )
        for chunk, models_by_key in pairs:
            results = [
                result
                for group_key, x, y in _split_by_group(chunk, keys)
                if group_key in models_by_key
                for result in func(x, y, models_by_key[group_key])
            ]
            if results:
                yield _to_record_batch(results, id_cols, arrow_schema)

    return (_interleave(rows, models, keys) if lookup is None else rows).mapInArrow(
        map_partition, output_schema
    )


def rechunk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine Arrow batches into tables of about ``CHUNK_BYTES``."""
    pending, size = [], 0
    for batch in batches:
        pending.append(batch)
        size += batch.nbytes
        if size >= CHUNK_BYTES:
            yield pa.Table.from_batches(pending)
            pending, size = [], 0
    if pending:
        yield pa.Table.from_batches(pending)


def as_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length numeric lists to a float64 matrix."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    values = np.concatenate(
        [chunk.flatten().to_numpy(zero_copy_only=False) for chunk in chunks],
        dtype=np.float64,
    )
    return values.reshape(len(column), -1)


def rows_as_bytes(matrix: np.ndarray) -> np.ndarray:
    """View each matrix row as a single binary value, for sorting and grouping."""
    return (
        np.ascontiguousarray(matrix)
        .view(f"V{matrix.itemsize * matrix.shape[1]}")
        .ravel()
    )


def _models_by_group(
    models: DataFrame, keys: Sequence[str]
) -> dict[tuple, list[Model]] | None:
    """Collect the models by group key, or return None if they are too large to ship to every task."""
    if not keys:
        return (
            {(): collected}
            if (collected := [model.asDict() for model in models.collect()])
            else {}
        )
    ((n_cells,),) = models.selectExpr("sum(100 + pow(size(beta), 2))").collect()
    if (n_cells or 0) > SHIPPED_CELLS:
        return None
    models_by_key = defaultdict(list)
    for model in models.toArrow().to_pylist():
        models_by_key[_group_key(model, keys)].append(model)
    return dict(models_by_key)


def _group_key(row: Mapping[str, Any], keys: Sequence[str]) -> tuple:
    """Build a hashable group key for a row. As in Spark, NaN equals NaN."""
    return tuple(row[key] if row[key] == row[key] else "NaN" for key in keys)


def _interleave(rows: DataFrame, models: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Union and co-partition rows and models, sorted so that each group's models directly precede its rows."""
    salted_rows, salted_models = salt_hot_keys(
        rows, models.select(*keys, F.struct("*").alias("_model")), keys
    )
    combined = salted_rows.unionByName(salted_models, allowMissingColumns=True)
    return (
        combined.repartition(*keys, SALT)
        .sortWithinPartitions(*keys, F.isnull("_model"))
        .drop(SALT)
    )


def _separate_models(
    chunks: Iterable[pa.Table], keys: Sequence[str], labels: Sequence[str]
) -> Iterator[tuple[pa.Table, dict[tuple, list[Model]]]]:
    """Split :func:`_interleave` output into rows and models. Only a chunk's last group can span into the next."""
    models_by_key: dict[tuple, dict[tuple, Model]] = {}
    for chunk in chunks:
        models_by_key = dict(list(models_by_key.items())[-1:])
        for model in chunk["_model"].drop_null().to_pylist():
            group_models = models_by_key.setdefault(_group_key(model, keys), {})
            group_models[tuple(model[label] for label in labels)] = model
        rows = chunk.drop_columns("_model").filter(chunk["_model"].is_null())
        yield rows, {
            group_key: list(models.values())
            for group_key, models in models_by_key.items()
        }


def _split_by_group(
    chunk: pa.Table, keys: Sequence[str]
) -> Iterator[tuple[tuple, np.ndarray, np.ndarray]]:
    if not len(chunk):
        return
    x = as_matrix(chunk["features"])
    y = chunk["y"].to_numpy()
    if not keys:
        yield (), x, y
        return
    indexed = chunk.select(keys).append_column("_row", pa.array(np.arange(len(chunk))))
    groups = indexed.group_by(list(keys), use_threads=False).aggregate(
        [("_row", "list")]
    )
    for group, row_list in zip(groups.select(keys).to_pylist(), groups["_row_list"]):
        indices = row_list.values.to_numpy()
        yield _group_key(group, keys), x[indices], y[indices]


def _to_record_batch(
    results: list[tuple[Model, Columns]], id_cols: Sequence[str], schema: pa.Schema
) -> pa.RecordBatch:
    lengths = [len(next(iter(columns.values()))) for _, columns in results]
    model_indices = np.repeat(np.arange(len(results)), lengths)
    arrays = [
        (
            pa.array([model[field.name] for model, _ in results], field.type).take(
                model_indices
            )
            if field.name in id_cols
            else pa.concat_arrays(
                [pa.array(columns[field.name], field.type) for _, columns in results]
            )
        )
        for field in schema
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
