"""Shared streaming utilities: deduplication and restart-safe sinks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tauline.sources.versions import publish


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate the stream on the non-null ``key``, regardless of how late duplicates arrive.

    Lateness is unbounded, so there is no watermark and the state retains every key;
    ``session.apply_recommended_settings`` keeps that state on disk. Spark does no partial aggregation before
    this shuffle, so each task deduplicates locally first. This avoids skew when a row is redelivered millions
    of times.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch[key].to_numpy(zero_copy_only=False), return_index=True)[
                    1
                ]
            )

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def append_writer(stream: DataFrame, output_dir: str, table: str) -> DataStreamWriter:
    """Return a writer that appends each row exactly once to the Parquet ``table`` in ``output_dir``."""
    return stream.writeStream.format("parquet").options(
        path=f"{output_dir}/{table}", **_checkpoint_options(output_dir, table)
    )


def snapshot_writer(
    aggregate_df: DataFrame,
    output_dir: str,
    table: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataStreamWriter:
    """Return a writer that publishes a small running aggregate as a new version of ``table`` after each batch.

    ``transform`` is applied before publishing. A batch replayed after a failure republishes the same snapshot.
    """

    def publish_snapshot(batch_df: DataFrame, batch_id: int) -> None:
        publish(transform(batch_df), f"{output_dir}/{table}")

    return (
        aggregate_df.writeStream.outputMode("complete")
        .foreachBatch(publish_snapshot)
        .options(**_checkpoint_options(output_dir, table))
    )


def run_available_now(*writers: DataStreamWriter) -> None:
    """Process all available input, then stop. To run indefinitely, call ``start`` on the writers instead."""
    queries = []
    try:
        queries.extend(writer.trigger(availableNow=True).start() for writer in writers)
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def _checkpoint_options(output_dir: str, table: str) -> dict[str, str]:
    return {"checkpointLocation": f"{output_dir}/progress/{table}"}
