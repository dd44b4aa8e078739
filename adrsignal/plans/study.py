"""A drug study: the cleaned tables, cohorts and contingency table it needs.

Every member is a lazy DataFrame built once per study, so jobs that need
the same intermediate share one logical plan (and Spark reuses identical
exchanges within a query).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrsignal.operators import clean, cohort, contingency
from adrsignal.session import staged
from adrsignal.tables import ReportTables

DEFAULT_DRUG = "zorvelin"


class Study:
    def __init__(self, tables: ReportTables, drug: str = DEFAULT_DRUG, min_age: float = 0,
                 max_age: float = 100, top_n: int = 10, regex: bool = False,
                 comparator: str = "indication", comparator_base: str = "all",
                 count: str = "reports", zero_cells: str = "drop", min_a: int = 3):
        self.t = tables
        self.drug = drug
        self.min_age = min_age
        self.max_age = max_age
        self.top_n = top_n
        self.regex = regex
        self.comparator_kind = comparator
        self.comparator_base = comparator_base
        self.count = count
        self.zero_cells = zero_cells
        self.min_a = min_a

    def store(self, *members: str) -> None:
        """Write these members to the work folder, in this order; whatever is built on them later reads the copies."""
        for name in members:
            setattr(self, name, staged(getattr(self, name), name.replace("_", "-")))

    @cached_property
    def clean_demo(self) -> DataFrame:
        return clean.clean_demo(self.t.demo)

    @cached_property
    def clean_drug(self) -> DataFrame:
        return clean.clean_drug(self.t.drug)

    @cached_property
    def clean_reac(self) -> DataFrame:
        return clean.clean_reac(self.t.reac)

    @cached_property
    def clean_indi(self) -> DataFrame:
        return clean.clean_indi(self.t.indi)

    @cached_property
    def clean_ther(self) -> DataFrame:
        return clean.clean_ther(self.t.ther)

    @cached_property
    def cohort(self) -> DataFrame:
        return cohort.drug_cohort(self.clean_drug, self.clean_demo, self.clean_indi,
                                  self.drug, self.min_age, self.max_age, self.regex)

    @cached_property
    def reports(self) -> DataFrame:
        return cohort.cohort_reports(self.cohort)

    @cached_property
    def top_indications(self) -> DataFrame:
        return cohort.top_indications(self.cohort, self.top_n)

    @cached_property
    def comparator(self) -> DataFrame:
        if self.comparator_kind == "indication":
            return cohort.comparator_indication(self.clean_drug, self.clean_indi,
                                                self.top_indications, self.cohort)
        if self.comparator_kind == "all":
            return cohort.comparator_all(self.clean_drug, self.cohort, self.clean_demo,
                                         self.comparator_base, self.min_age, self.max_age)
        raise ValueError("comparator must be 'indication' or 'all'")

    def keyed(self, df: DataFrame) -> DataFrame:
        return df.select(F.lit(self.drug).alias("drug"), "primaryid")

    def table(self, zero_cells: str | None = None, count: str | None = None) -> DataFrame:
        """Contingency table per term: pt, a, b, c, d."""
        cells = contingency.contingency(
            self.keyed(self.reports), self.keyed(self.comparator), self.clean_reac,
            keys=["drug"], count=count or self.count, zero_cells=zero_cells or self.zero_cells)
        return cells.drop("drug")

    @cached_property
    def cells(self) -> DataFrame:
        return self.table()

    @cached_property
    def frequent(self) -> DataFrame:
        """Terms with a >= min_a (the family that is scored and fitted)."""
        return self.cells.where(F.col("a") >= self.min_a)
