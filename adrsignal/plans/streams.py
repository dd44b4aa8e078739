"""Streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adrsignal.session import scratch_path
from adrsignal.streaming.latest_case import current_table, run_latest_case_stream
from adrsignal.tables import table_path


def stream_ingest_reports(spark: SparkSession, tables_dir: str,
                          state_dir: str | None = None) -> DataFrame:
    """Stream the demographics table in and return the latest version per case."""
    state_dir = state_dir or scratch_path(spark, "latest_case_stream")
    updates = run_latest_case_stream(spark, table_path(spark, tables_dir, "demo"), state_dir)
    return current_table(spark, updates)
