"""Text normalisation of drug names and reaction terms, as Spark columns.

All patterns use Java's ``(?U)`` flag so that white space, word characters,
digits and word boundaries follow Unicode rules (tabs, no-break spaces and
accented letters included), as the free-text fields require.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values treated as "no name given" after normalisation.
UNKNOWN_VALUES = ("", "unknown")

# Units removed after a number by strip_dose_form.
DOSE_UNITS = ("mg", "mcg", "g", "ml", "iu", "unit", "units")

# Dosage-form words removed as whole words by strip_dose_form; plurals survive.
FORM_WORDS = ("tablet", "tab", "capsule", "cap", "injection", "inj", "oral",
              "solution", "suspension", "spray", "patch", "cream", "ointment",
              "drop", "dose", "film")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ustrip(c) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def normalize_text(c, kind: str = "term") -> Column:
    """Trim Unicode white space, lower-case, and drop one final period.

    ``kind="drug"`` also turns every backslash into a slash, the separator
    of combination products.  Null stays null; inner spaces are kept.
    """
    out = F.lower(ustrip(c))
    if kind == "drug":
        out = F.translate(out, "\\", "/")
    elif kind != "term":
        raise ValueError(f"kind must be 'drug' or 'term', not {kind!r}")
    return F.regexp_replace(out, r"\.$", "")


def is_known(c) -> Column:
    """True for a normalised value that names something (not null/empty/unknown)."""
    c = _col(c)
    return c.isNotNull() & ~c.isin(*UNKNOWN_VALUES)


def strip_dose_form(c) -> Column:
    """Reduce a free-text product string to its bare name.

    Steps, in order: null gives ''; lower-case; delete parenthesised text;
    delete a number with at most one space and a dose unit; delete whole
    dosage-form words; collapse white space; trim non-word characters from
    both ends.
    """
    units = "|".join(DOSE_UNITS)
    forms = "|".join(FORM_WORDS)
    out = F.lower(F.coalesce(_col(c), F.lit("")))
    out = F.regexp_replace(out, r"\([^)]*\)", "")
    out = F.regexp_replace(out, rf"(?U)\b\d+(?:\.\d+)?\s?(?:{units})\b", "")
    out = F.regexp_replace(out, rf"(?U)\b(?:{forms})\b", "")
    out = F.regexp_replace(out, r"(?U)\s+", " ")
    return F.regexp_replace(out, r"(?U)^\W+|\W+$", "")


def normalize_terms(terms, kind: str = "term") -> Column:
    """An array column of the given literal terms, normalised like the data."""
    terms = [t for t in (terms or [])]
    if not terms:
        return F.array().cast("array<string>")
    arr = F.array(*[F.lit(t).cast("string") for t in terms])
    return F.filter(F.transform(arr, lambda t: normalize_text(t, kind)),
                    lambda t: t.isNotNull())
