"""Reading answers that forms store as text.

Exports keep every answer as a string, so numbers, timestamps and coordinates are
parsed where they are used. Blank text, ``NA``, ``NaN`` and other non-numbers become
NULL instead of failing the job (ANSI casts raise on bad text).
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# A plain decimal number, optionally signed, optionally in scientific notation.
_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_ISO_DATE = r"^[+-]?[0-9]{4,6}-[0-9]{1,2}-[0-9]{1,2}"
# Submission timestamps in export text, e.g. "May 5, 2026 3:04:05 PM".
EXPORT_TS_FORMAT = "MMM d, yyyy h:mm:ss a"


def nonblank(c: Column) -> Column:
    """The value trimmed, or NULL when it is NULL or empty after trimming."""
    t = F.trim(c)
    return F.when(t != F.lit(""), t)


def blank_to_null_col(c: Column) -> Column:
    """NULL for exactly '' and the value unchanged otherwise."""
    return F.when(c != F.lit(""), c)


def to_number(c: Column) -> Column:
    """Trimmed text read as a finite double, else NULL ('', 'NA', 'NaN', 'inf' ...)."""
    t = F.trim(c)
    number = F.when(t.rlike(_DECIMAL_TEXT), t.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)  # 1e999 overflows


def parse_export_ts(c: Column) -> Column:
    """'Mon D, YYYY h:mm:ss AM' text as a UTC timestamp; other text gives NULL."""
    return F.try_to_timestamp(F.trim(c), F.lit(EXPORT_TS_FORMAT))


def parse_iso_ts(c: Column) -> Column:
    """ISO-8601 text (zone honoured, none means session UTC) as a timestamp, else NULL.
    Text without a full date is NULL: a cast would read a bare time as today's."""
    t = F.trim(c)
    return F.when(t.rlike(_ISO_DATE), t.try_cast("timestamp"))


def round_half_up(c: Column, scale: int) -> Column:
    """Round half away from zero on the decimal value of ``c``."""
    return F.round(c.cast("decimal(38,12)"), scale)


def ratio_round(num: Column, den: Column, scale: int, factor: int = 1,
                out_type: str = "decimal(10,2)") -> Column:
    """``factor * num / den`` for non-negative counts, rounded half away from zero to
    ``scale`` places with exact integer arithmetic; NULL when the denominator is 0
    or NULL."""
    unit = 10 ** scale
    n = num.cast("long") * F.lit(2 * factor * unit) + den.cast("long")
    q = F.call_function("div", n, den.cast("long") * F.lit(2))
    return F.when(den != 0, (q.cast("decimal(38,0)") / F.lit(unit).cast("decimal(38,0)")).cast(out_type))


def pct(num: Column, den: Column) -> Column:
    """Percentage of two counts, x100, 2 places, NULL on a zero denominator."""
    return ratio_round(num, den, 2, factor=100, out_type="decimal(10,2)")
