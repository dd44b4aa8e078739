"""Latest report version per case, maintained from a stream of arriving versions.

The stream is a file source over the demographics table.  Each micro-batch
is reduced to one row per case, the maximum of the ordering struct
``(has_date, parsed date, primaryid, ...)``, and written to its own batch
folder (overwritten on replay), so a restart from the checkpoint neither
loses nor doubles any update.  The current table is the maximum per case
over these updates: a late version with an older date never wins, and no
case has to stay in streaming state.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrsignal.functions.dates import parse_date

DEMO_STREAM_COLUMNS = ["primaryid", "caseid", "caseversion", "quarter", "fda_dt"]


def _order_struct() -> "F.Column":
    date = parse_date("fda_dt")
    return F.struct(date.isNotNull().alias("has_date"),
                    F.coalesce(date, F.lit("0001-01-01").cast("date")).alias("date"),
                    F.col("primaryid"), F.col("quarter"), F.col("caseversion"),
                    F.col("fda_dt"))


def latest_updates(batch: DataFrame) -> DataFrame:
    """The best version per case among the versions that arrived together."""
    return batch.groupBy("caseid").agg(F.max(_order_struct()).alias("best"))


def current_table(spark: SparkSession, updates_dir: str) -> DataFrame:
    """The latest version per case from the update log written by the stream."""
    log = spark.read.parquet(updates_dir)
    return (log.groupBy("caseid").agg(F.max("best").alias("best"))
            .select(F.col("best.primaryid").alias("primaryid"), "caseid",
                    F.col("best.caseversion").alias("caseversion"),
                    F.col("best.quarter").alias("quarter"), F.col("best.fda_dt").alias("fda_dt")))


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def run_latest_case_stream(spark: SparkSession, source_path: str, state_dir: str,
                           max_files_per_trigger: int = 1000, timeout_s: float | None = None) -> str:
    """Process every available file of ``source_path`` and return the update-log folder.

    Uses ``availableNow`` so the query stops when the source is drained;
    running it again resumes from the checkpoint.
    """
    schema = spark.read.parquet(source_path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, source_path):
        # A table stored as one file: watch its folder for that file name.
        folder, name = source_path.rstrip("/").rsplit("/", 1)
        stream = reader.option("pathGlobFilter", name).parquet(folder)
    else:
        stream = reader.parquet(source_path)
    stream = stream.select(*DEMO_STREAM_COLUMNS)
    updates_dir = os.path.join(state_dir, "updates")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (latest_updates(batch).write.mode("overwrite")
         .parquet(os.path.join(updates_dir, f"batch={batch_id}")))

    query = (stream.writeStream
             .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
             .foreachBatch(write_batch).trigger(availableNow=True).start())
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError("latest-case stream did not drain in time")
    return updates_dir
