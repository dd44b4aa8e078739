"""adrsignal: drug-safety signal detection on Spark.

Spontaneous adverse-event reports arrive as quarterly extracts of seven
related tables (demographics, drugs, reactions, outcomes, therapy episodes,
indications and report sources).  This package cleans those tables,
resolves drug names against a vocabulary, builds exposed and comparator
cohorts for a query drug, counts two-by-two tables per reaction term and
scores them with the standard disproportionality measures (reporting odds
ratio, proportional reporting ratio, information component, Fisher's exact
test, Benjamini-Hochberg adjustment and the empirical Bayes geometric mean
of the gamma-Poisson shrinker).

Every step is a lazy DataFrame transformation, so one drug, several drugs
or every drug-event pair of a database share the same code and plans.
"""

import sys

from pyspark import cloudpickle

from adrsignal.tables import ReportTables, load_tables

# Python code sent to executors (UDF bodies and what they call) is pickled
# by value, so executors need only NumPy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["ReportTables", "load_tables"]
