"""The current version of every case, kept up to date as report versions arrive.

The table lies in buckets of case ids.  New versions are merged into the
buckets of their cases and all other buckets stay untouched, so a new quarter
costs about as much as the cases it changes, not as the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrsignal.operators.clean import latest_case
from adrsignal.session import scratch_path
from adrsignal.tables import exists

BUCKETS = 256


def merge_versions(spark: SparkSession, store_dir: str, arrived: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Merge demographic rows into the table under ``store_dir`` and return the current versions.

    Merging the same rows again changes nothing, so a stopped run is repaired
    by running it once more.  A store must always be given the same number of
    buckets.  Columns that only one side has are null on the other.
    """
    arrived = arrived.withColumn("bucket", F.pmod(F.xxhash64("caseid"), F.lit(buckets)).cast("int"))
    versions = arrived
    if exists(spark, store_dir):
        touched = [row["bucket"] for row in arrived.select("bucket").distinct().collect()]  # one row per bucket at most
        stored = spark.read.parquet(store_dir).where(F.col("bucket").isin(touched))
        versions = stored.unionByName(arrived, allowMissingColumns=True)
    # A table can't be read and overwritten at once.
    path = scratch_path(spark, "merged-cases")
    latest_case(versions).write.parquet(path)
    (spark.read.parquet(path).repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(store_dir))
    return spark.read.parquet(store_dir).drop("bucket")
