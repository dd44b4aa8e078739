"""Readable labels for outcome and report-source codes."""

from __future__ import annotations

import itertools

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outcome codes and their labels.
OUTCOME_LABELS = {
    "DE": "Death",
    "LT": "Life-Threatening",
    "HO": "Hospitalization",
    "DS": "Disability",
    "CA": "Congenital Anomaly",
    "RI": "Required Intervention",
    "OT": "Other Serious",
}

# Report-source codes and their labels.
SOURCE_LABELS = {
    "CSM": "Consumer",
    "HP": "Health Professional",
    "OT": "Other",
}


def _literal_map(mapping: dict) -> Column:
    return F.create_map(*[F.lit(x) for x in itertools.chain(*mapping.items())])


def label(code, mapping: dict) -> Column:
    """Exact lookup; unknown, padded or lower-case codes give null."""
    c = F.col(code) if isinstance(code, str) else code
    return F.try_element_at(_literal_map(mapping), c)


def outcome_label(code) -> Column:
    return label(code, OUTCOME_LABELS)


def source_label(code) -> Column:
    return label(code, SOURCE_LABELS)


def outcome_labels(codes) -> Column:
    """Parallel array of labels for an array of outcome codes."""
    c = F.col(codes) if isinstance(codes, str) else codes
    m = _literal_map(OUTCOME_LABELS)
    return F.transform(c, lambda x: F.try_element_at(m, x))
