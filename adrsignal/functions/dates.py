"""Dates and ages from the raw report text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Years a report date may carry; outside this range the value is not a date.
MIN_YEAR, MAX_YEAR = 1678, 2261

# Divisors that turn an age in the given unit into years.
AGE_UNIT_DIVISORS = {"MON": 12.0, "WK": 52.0, "DY": 365.0, "HR": 8760.0}
DECADE_FACTOR = 10.0

_PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c) -> Column:
    """First run of eight digits read as yyyyMMdd; partial or impossible gives null."""
    digits = F.regexp_extract(_col(c), r"([0-9]{8})", 1)
    parsed = F.try_to_date(F.nullif(digits, F.lit("")), "yyyyMMdd")
    year = F.year(parsed)
    return F.when(year.between(MIN_YEAR, MAX_YEAR), parsed)


def age_to_years(age, age_cod, decades: str = "multiply") -> Column:
    """Reported age and unit to years.

    The text counts only as a plain decimal number after trimming.  Months,
    weeks, days and hours are divided down; decades are multiplied by ten
    (``decades="drop"`` gives null, ``"as_years"`` leaves the number);
    years, null or any other unit leave the number unchanged.
    """
    text = F.regexp_replace(_col(age), r"(?U)^\s+|\s+$", "")
    number = F.when(text.rlike(_PLAIN_NUMBER), text.try_cast("double"))
    unit = F.upper(F.regexp_replace(_col(age_cod), r"(?U)^\s+|\s+$", ""))
    out = number
    expr = None
    for code, div in AGE_UNIT_DIVISORS.items():
        expr = (F.when(unit == code, number / F.lit(div)) if expr is None
                else expr.when(unit == code, number / F.lit(div)))
    if decades == "multiply":
        expr = expr.when(unit == "DEC", number * F.lit(DECADE_FACTOR))
    elif decades == "drop":
        expr = expr.when(unit == "DEC", F.lit(None).cast("double"))
    elif decades != "as_years":
        raise ValueError("decades must be 'multiply', 'drop' or 'as_years'")
    return expr.otherwise(out)


def days_between(later, earlier) -> Column:
    """Whole days from ``earlier`` to ``later`` (dates); null if either is null."""
    return F.datediff(_col(later), _col(earlier))
