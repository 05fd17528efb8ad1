"""Finding answer columns by candidate names.

Forms name the same answer differently (``state``, ``sta``, ``Reg`` ...). The plan is
built against the columns a table actually has: names are resolved on the driver from
the schema, never by scanning data.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, functions as F

from fieldstack.functions.parse import nonblank


def quote(name: str) -> str:
    """Backtick-quote a column name (names may hold dots or spaces)."""
    return "`" + name.replace("`", "``") + "`"


def find_column(columns: Iterable[str], name: str, case_insensitive: bool = True) -> str | None:
    """The actual column matching ``name``; exact match first, then case-insensitive."""
    cols = list(columns)
    if name in cols:
        return name
    if case_insensitive:
        low = name.lower()
        for c in cols:
            if c.lower() == low:
                return c
    return None


def present(columns: Iterable[str], candidates: Sequence[str], case_insensitive: bool = True) -> list[str]:
    """Actual names of the candidates a table has, in candidate order, without repeats."""
    cols = list(columns)
    out: list[str] = []
    for cand in candidates:
        hit = find_column(cols, cand, case_insensitive)
        if hit is not None and hit not in out:
            out.append(hit)
    return out


def first_present_col(df: DataFrame, candidates: Sequence[str], case_insensitive: bool = True) -> str | None:
    """Name of the first candidate column the frame has, or None."""
    hits = present(df.columns, candidates, case_insensitive)
    return hits[0] if hits else None


def first_nonblank_of(df: DataFrame, candidates: Sequence[str], case_insensitive: bool = True) -> Column:
    """First non-blank trimmed value among the candidate columns present (NULL if none)."""
    hits = present(df.columns, candidates, case_insensitive)
    if not hits:
        return F.lit(None).cast("string")
    return F.coalesce(*[nonblank(F.col(quote(h)).cast("string")) for h in hits])
