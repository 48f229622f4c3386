"""Column expressions shared by every job.

All parsing is guarded: dirty staging text never raises under ANSI mode, it
turns into NULL. Everything here is a built-in Spark expression, so it stays
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-text patterns. \A and \z anchor the complete value; Java's `$` would
# also accept a trailing line break.
STRICT_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
LENIENT_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
PLAIN_AMOUNT_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"

AMOUNT_TYPE = "decimal(18,2)"
PCT_TYPE = "decimal(6,2)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def space_trim(col: Column | str) -> Column:
    """Remove leading and trailing ordinary spaces (U+0020) only."""
    return F.trim(_c(col), F.lit(" "))


def blank(col: Column | str) -> Column:
    """True when the text is NULL, empty or only ordinary spaces."""
    c = _c(col)
    return c.isNull() | (space_trim(c) == F.lit(""))


def present(col: Column | str) -> Column:
    return ~blank(col)


def normalize_text(col: Column | str) -> Column:
    """Trim ordinary spaces and turn the empty string into NULL."""
    return F.nullif(space_trim(col), F.lit(""))


def normalize_code(col: Column | str) -> Column:
    """Trim ordinary spaces, upper-case, and turn the empty string into NULL."""
    return F.nullif(F.upper(space_trim(col)), F.lit(""))


def strict_date(col: Column | str) -> Column:
    """`yyyy-MM-dd` naming a real calendar day, on the untrimmed text; else NULL."""
    c = _c(col)
    return F.when(c.rlike(STRICT_DATE_PATTERN), c.try_cast("date"))


def lenient_date(col: Column | str) -> Column:
    """Year, then 1- or 2-digit month and day, naming a real calendar day; else NULL."""
    c = _c(col)
    return F.when(c.rlike(LENIENT_DATE_PATTERN), F.try_to_date(c, "yyyy-M-d"))


def is_plain_amount(col: Column | str) -> Column:
    """Optional minus, digits, optional fraction; nothing else. NULL stays NULL."""
    return _c(col).rlike(PLAIN_AMOUNT_PATTERN)


def plain_amount(col: Column | str) -> Column:
    """Plain amount text as decimal(18,2), rounded half away from zero.

    Anything that is not plain, and plain values beyond 16 integer digits,
    become NULL.
    """
    c = _c(col)
    return F.when(is_plain_amount(c), c.try_cast(AMOUNT_TYPE))


def numeric_text(col: Column | str) -> Column:
    """Lenient number reading: surrounding whitespace ignored, exponents allowed."""
    return F.trim(_c(col)).try_cast("double")


def pct_half_up(numerator: Column | str, denominator: Column | str) -> Column:
    """100 * numerator / denominator rounded half up to 2 places, exactly.

    Integer arithmetic only, so no floating-point or intermediate decimal
    rounding can move a value across a boundary. NULL when the denominator is 0.
    """
    num = _c(numerator).cast("long")
    den = _c(denominator).cast("long")
    hundredths = F.call_function("div", num * F.lit(20000) + den, den * F.lit(2))
    return F.when(den > 0, (hundredths.cast("decimal(20,0)") / F.lit(100)).cast(PCT_TYPE))


def severity(pct: Column | str, high: float = 1.00, medium: float = 0.10) -> Column:
    """High / Medium / Low on the already rounded percentage."""
    p = _c(pct)
    return (
        F.when(p >= F.lit(high), F.lit("High"))
        .when(p >= F.lit(medium), F.lit("Medium"))
        .otherwise(F.lit("Low"))
    )


def load_day(col: Column | str = "loaded_at") -> Column:
    return F.to_date(_c(col))
