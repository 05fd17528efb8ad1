"""Dropped delimited files (CSV/TSV) held as whole-file text.

Each file's text is split into records by a vectorized UDF using the standard
``csv`` module (quoted fields with doubled quotes, embedded separators and
newlines); everything after that -- header cleaning, cell rows, validation, table
naming -- is Spark columns. Files are independent rows, so parsing spreads across
tasks file by file.
"""

from __future__ import annotations

import csv
import io
import sys

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, StringType

from fieldstack.functions import clean_header, clean_table_name
from fieldstack.functions.names import collapse_spaces
from fieldstack.operators.common import spread


def _records(text: str | None, delimiter: str) -> list[list[str]]:
    if text is None:
        return []
    if text.startswith("\ufeff"):
        text = text[1:]
    csv.field_size_limit(sys.maxsize)  # the default of 131,072 characters stops at long answers
    rows = csv.reader(io.StringIO(text, newline=""), delimiter=delimiter, quotechar='"', doublequote=True)
    try:
        return [r for r in rows if r]
    except csv.Error:
        return []  # the file is reported as one without rows; others go on


@F.pandas_udf(ArrayType(ArrayType(StringType())))
def split_records(content: pd.Series, delimiter: pd.Series) -> pd.Series:
    """File text -> list of records (blank lines skipped, leading BOM dropped)."""
    return pd.Series([_records(t, d) for t, d in zip(content, delimiter)])


def unique_names(header: Column) -> Column:
    """Column names of a file: a repeated one gets its number as an ending."""
    def named(name: Column, at: Column) -> Column:
        same = F.size(F.filter(F.slice(header, 1, at + 1), lambda x: x == name))
        return F.when(same > 1, F.concat_ws("_", name, same.cast("string"))).otherwise(name)

    return F.transform(header, named)


def row_cells(names: Column, record: Column) -> Column:
    """Map from column name to text cell; short records have '' at the end, and of equal
    names the first counts."""
    keys = F.array_distinct(names)
    return F.map_from_arrays(keys, F.transform(
        keys, lambda k: F.coalesce(F.get(record, F.array_position(names, k).cast("int") - 1), F.lit(""))))


def file_stem(name: Column) -> Column:
    """Name after the last '/' without its extension."""
    base = F.regexp_extract(name, r"([^/]*)$", 1)
    return F.regexp_replace(base, r"\.[^.]*$", "")


def incoming(files: DataFrame) -> DataFrame:
    """Uploads under 'incoming/' ending .csv (comma) or .tsv (tab)."""
    name = F.col("file_name")
    ext = F.lower(F.regexp_extract(name, r"\.([^./]*)$", 1))
    return (files.where(name.startswith("incoming/") & ext.isin("csv", "tsv"))
            .withColumn("_delim", F.when(ext == "tsv", "\t").otherwise(",")))


def parse_files(files: DataFrame) -> DataFrame:
    """Per file: cleaned header, data records, status and error.

    ``files`` needs file_id, file_name, content, received_at and ``_delim``.
    """
    recs = spread(files).withColumn("_recs", split_records(F.col("content"), F.col("_delim")))
    first = F.get("_recs", F.lit(0))  # NULL for a file without records
    header = F.transform(first, lambda h: clean_header(h))
    data = F.slice(F.col("_recs"), 2, 1 << 30)
    n_cols = F.coalesce(F.size(first), F.lit(0))
    n_rows = F.greatest(F.size("_recs") - 1, F.lit(0))
    error = F.when(n_rows == 0, "no_rows").when(n_cols < 2, "too_few_columns")
    return recs.select("file_id", "file_name", "received_at", F.coalesce(header, F.array().cast("array<string>")).alias("header"),
                       data.alias("records"), n_rows.cast("bigint").alias("data_rows"), error.alias("error"),
                       clean_table_name(file_stem(F.col("file_name"))).alias("table_name"))


def cells(parsed: DataFrame) -> DataFrame:
    """(file_id, row_number, column_name, value) of accepted files; short rows pad ''."""
    ok = parsed.where(F.col("error").isNull())
    rows = ok.select("file_id", "header", F.posexplode("records").alias("i", "rec"))
    cols = rows.select("file_id", (F.col("i") + 1).cast("int").alias("row_number"),
                       F.posexplode("header").alias("j", "column_name"), "rec")
    return cols.select("file_id", "row_number", "column_name",
                       F.coalesce(F.get(F.col("rec"), F.col("j")), F.lit("")).alias("value"))


def clean_cell(c: Column) -> Column:
    """Trim and collapse inner whitespace runs (quota sheet cells)."""
    return collapse_spaces(c)
