"""Streaming job that cleans export lines as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tauline.operators.cleaning import ExportFormat, clean_lines
from tauline.sources.lines import with_field_count
from tauline.streaming.runs import append_writer


def clean_stream(
    lines: DataFrame, export_format: ExportFormat, output: str
) -> list[DataStreamWriter]:
    """Return stateless writers that append each non-header line to either ``clean`` or ``quarantine``."""
    malformed = with_field_count(lines).filter(
        F.col("field_count") != len(export_format.header)
    )
    cleaned = clean_lines(lines, export_format, ["file_id", "line_no"])
    return [
        append_writer(cleaned, output, "clean"),
        append_writer(malformed, output, "quarantine"),
    ]
