"""Display names, normalised keys and identifier cleaning."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Runs of letters/digits and runs of anything else; each alphanumeric run is capitalised.
_RUNS = r"([\p{L}\p{N}]+|[^\p{L}\p{N}]+)"


def title_words(c: Column) -> Column:
    """Capitalise each alphanumeric run and lower-case the rest ('ude-okana' -> 'Ude-Okana')."""
    runs = F.regexp_extract_all(F.lower(c), F.lit(_RUNS), 1)
    cap = F.transform(runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.substring(r, 2, 1 << 30)))
    return F.when(c.isNotNull(), F.array_join(cap, ""))


def project_name(form_id: Column) -> Column:
    """Dashboard name of a form: underscores as spaces, words capitalised."""
    return title_words(F.regexp_replace(form_id, "_", " "))


def collapse_spaces(c: Column) -> Column:
    """Trim and collapse inner whitespace runs to one space."""
    return F.trim(F.regexp_replace(c, r"\s+", " "))


def state_key(c: Column) -> Column:
    """Join key for state names typed in different ways: trimmed, collapsed, lower-cased."""
    return F.lower(collapse_spaces(c))


def clean_header(c: Column) -> Column:
    """Upload column name: trimmed, every character outside [A-Za-z0-9_] becomes '_'."""
    return F.regexp_replace(F.trim(c), r"[^A-Za-z0-9_]", "_")


def clean_table_name(c: Column) -> Column:
    """Upload table name from a file stem: lower-cased, other characters to '_',
    runs of '_' collapsed and outer '_' stripped."""
    s = F.regexp_replace(F.lower(F.trim(c)), r"[^a-z0-9_]", "_")
    s = F.regexp_replace(s, r"_+", "_")
    return F.regexp_replace(s, r"^_+|_+$", "")


def mask_reference(c: Column) -> Column:
    """Partly masked respondent key for dashboards (not anonymisation): up to 4
    characters become stars; longer keys keep the first 3 and last 2 characters."""
    n = F.char_length(c)
    return (F.when(c.isNull(), F.lit("Unknown"))
            .when(n <= 4, F.repeat(F.lit("*"), n))
            .otherwise(F.concat(F.substring(c, 1, 3), F.repeat(F.lit("*"), F.greatest(n - 5, F.lit(1))),
                                F.substring(c, -2, 2))))
