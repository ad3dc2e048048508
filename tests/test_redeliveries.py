from __future__ import annotations

from tauline.streaming.runs import append_writer, deduplicate_stream


def test_hot_key_is_deduplicated_before_shuffle_and_across_restarts(
    spark, tmp_path, output
):
    input_dir = str(tmp_path / "inbox")

    def append_and_process(start: int, end: int) -> int:
        """Stream new rows, every third a duplicate of row 0, and count the duplicates that reach the state store."""
        df = spark.range(start, end, numPartitions=2).selectExpr(
            "IF(id % 3 = 0, 0, id) AS id"
        )
        df.write.parquet(input_dir, mode="append")
        deduplicated_df = deduplicate_stream(
            spark.readStream.schema("id long").parquet(input_dir), "id"
        )
        query = (
            append_writer(deduplicated_df, output, "rows")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return sum(
            batch.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
            for batch in query.recentProgress
        )

    assert 0 < append_and_process(0, 3000) < 10
    assert 0 < append_and_process(3000, 6000) < 10
    written_ids = sorted(
        row.id for row in spark.read.parquet(f"{output}/rows").collect()
    )
    assert written_ids == [n for n in range(6000) if n % 3 or n == 0]
