"""The bundle of report tables and dictionaries the jobs read.

A case (``caseid``) has one or more report versions (``primaryid``).
Report tables join on ``(primaryid, caseid)``; drug-level tables add the
drug sequence number.  Every table carries the ``quarter`` extract it came
from, which is the partition column of stored copies.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

REPORT_TABLES = ("demo", "drug", "reac", "outc", "ther", "indi", "rpsr")

# Stored name of each report table and dictionary.
TABLE_FILES = {
    "demo": "ae_demo",
    "drug": "ae_drug",
    "reac": "ae_reac",
    "outc": "ae_outc",
    "ther": "ae_ther",
    "indi": "ae_indi",
    "rpsr": "ae_rpsr",
    "extract_lines": "quarter_extract_lines",
    "detail_lines": "quarter_detail_lines",
    "hierarchy": "meddra_hierarchy",
    "llt": "meddra_llt",
    "vocabulary": "drug_vocabulary",
    "term_sets": "term_sets",
}


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists in the file system that Spark resolves it to."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def table_path(spark: SparkSession, base: str, name: str) -> str:
    """Path of a stored table: ``<base>/<name>.parquet`` or ``<base>/<name>``."""
    stored = TABLE_FILES.get(name, name)
    candidate = os.path.join(base, stored + ".parquet")
    return candidate if exists(spark, candidate) else os.path.join(base, stored)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(spark, base, name))


@dataclass(frozen=True)
class ReportTables:
    """Lazy handles on the report tables and dictionaries of one store."""

    spark: SparkSession
    base: str
    _cache: dict = field(default_factory=dict, compare=False, repr=False)

    def _get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name)
        return self._cache[name]

    @property
    def demo(self) -> DataFrame:
        return self._get("demo")

    @property
    def drug(self) -> DataFrame:
        return self._get("drug")

    @property
    def reac(self) -> DataFrame:
        return self._get("reac")

    @property
    def outc(self) -> DataFrame:
        return self._get("outc")

    @property
    def ther(self) -> DataFrame:
        return self._get("ther")

    @property
    def indi(self) -> DataFrame:
        return self._get("indi")

    @property
    def rpsr(self) -> DataFrame:
        return self._get("rpsr")

    @property
    def extract_lines(self) -> DataFrame:
        return self._get("extract_lines")

    @property
    def hierarchy(self) -> DataFrame:
        return self._get("hierarchy")

    @property
    def llt(self) -> DataFrame:
        return self._get("llt")

    @property
    def vocabulary(self) -> DataFrame:
        return self._get("vocabulary")

    @property
    def term_sets(self) -> DataFrame:
        return self._get("term_sets")

    def table(self, name: str) -> DataFrame:
        return self._get(name)

    def with_tables(self, **replaced: DataFrame) -> ReportTables:
        """The same tables with the named ones replaced."""
        return ReportTables(self.spark, self.base, self._cache | replaced)


def load_tables(spark: SparkSession, base: str) -> ReportTables:
    """Handles on every table stored under ``base``; nothing is read yet."""
    return ReportTables(spark, base)
