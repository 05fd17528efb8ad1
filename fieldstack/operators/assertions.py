"""Data assertions: each returns the offending rows or groups (empty means pass).

Group checks are grouped aggregates (combined map-side), set comparisons are anti
joins and counts are compared through full outer joins, so assertions scale with
the tables they test.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import ArrayType, StructType

from fieldstack.functions import quote
from fieldstack.operators.common import union_all


def key_text(cols: list[str]) -> Column:
    """A row key: the key values as text joined with '|' (NULL shown as empty)."""
    return F.concat_ws("|", *[F.coalesce(F.col(quote(c)).cast("string"), F.lit("")) for c in cols])


# ------------------------------------------------------------------ column tests

def column_tests(df: DataFrame, table: str, rules: list[tuple]) -> DataFrame:
    """Run (column, test[, values]) rules over one table in one pass plus one grouped
    count per unique test. Returns table_name, column_name, test, failures, passed."""
    counts = []
    for i, rule in enumerate(rules):
        col, test = rule[0], rule[1]
        c = F.col(quote(col))
        if test == "not_null":
            counts.append(F.count_if(c.isNull()).alias(f"r{i}"))
        elif test == "accepted_values":
            counts.append(F.count_if(c.isNotNull() & ~c.isin(*rule[2])).alias(f"r{i}"))
    parts = []
    if counts:
        agg = df.agg(*counts)
        for i, rule in enumerate(rules):
            if rule[1] in ("not_null", "accepted_values"):
                parts.append(agg.select(F.lit(table).alias("table_name"), F.lit(rule[0]).alias("column_name"),
                                        F.lit(rule[1]).alias("test"), F.col(f"r{i}").alias("failures")))
    for rule in rules:
        if rule[1] == "unique":
            c = F.col(quote(rule[0]))
            dup = df.where(c.isNotNull()).groupBy(c).count().where(F.col("count") > 1)
            parts.append(dup.agg(F.count("*").alias("failures")).select(
                F.lit(table).alias("table_name"), F.lit(rule[0]).alias("column_name"), F.lit("unique").alias("test"),
                "failures"))
    out = union_all(parts)
    return out.withColumn("passed", F.col("failures") == 0)


# ------------------------------------------------------------------ constraints

def with_broken_rules(df: DataFrame, key: list[str], not_null: list[str] = (),
                      checks: dict[str, Column] | None = None, unique_key: bool = False,
                      accepted: dict[str, tuple] | None = None) -> DataFrame:
    """``df`` with ``_broken``, the list of load rules that each row breaks."""
    rules: list[tuple[str, Column]] = []
    for c in not_null:
        rules.append((f"not_null:{c}", F.col(quote(c)).isNull()))
    for name, cond in (checks or {}).items():
        rules.append((f"check:{name}", F.coalesce(~cond, F.lit(False))))
    for c, values in (accepted or {}).items():
        col = F.col(quote(c))
        rules.append((f"accepted:{c}", col.isNotNull() & ~col.isin(*values)))
    base = df
    if unique_key:
        # Keys seen more than once, found by a grouped count; every such row breaks the rule.
        repeated = df.groupBy(*[quote(k) for k in key]).count().where(F.col("count") > 1) \
            .select(*[F.col(quote(k)).alias(f"_k{i}") for i, k in enumerate(key)], F.lit(True).alias("_dup"))
        cond = None
        for i, k in enumerate(key):
            c = F.col(quote(k)).eqNullSafe(F.col(f"_k{i}"))
            cond = c if cond is None else cond & c
        base = df.join(repeated, cond, "left")
        rules.append(("unique_key", F.coalesce(F.col("_dup"), F.lit(False))))
    broken = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull())
    return base.select(*[df[quote(c)] for c in df.columns], broken.alias("_broken"))


def constraint_violations(judged: DataFrame, table: str, key: list[str]) -> DataFrame:
    """(table_name, row_key, rule) per broken rule per row; a row may break several."""
    return judged.select(F.lit(table).alias("table_name"), key_text(key).alias("row_key"), F.explode("_broken").alias("rule"))


def valid_rows(judged: DataFrame) -> DataFrame:
    """Rows that break no rule, whatever other rows with their key do."""
    return judged.where(F.size("_broken") == 0).drop("_broken")


# ------------------------------------------------------------------ row and group rules

def row_rule(df: DataFrame, rule: str, key: list[str], value: Column, ok: Column) -> DataFrame:
    """Rows where ``ok`` is false (NULL values pass)."""
    return df.where(value.isNotNull() & ~F.coalesce(ok, F.lit(True))).select(
        F.lit(rule).alias("rule"), key_text(key).alias("row_key"), value.cast("string").alias("value"))


def range_rule(df, rule, key, col, lo=None, hi=None, inclusive=True):
    c = F.col(quote(col))
    ok = F.lit(True)
    if lo is not None:
        ok = ok & ((c >= lo) if inclusive else (c > lo))
    if hi is not None:
        ok = ok & ((c <= hi) if inclusive else (c < hi))
    return row_rule(df, rule, key, c, ok)


def forbidden_rule(df, rule, key, col, values):
    c = F.col(quote(col))
    return row_rule(df, rule, key, c, ~c.isin(*values))


def nonempty_rule(df, rule, key, col, trim=True):
    c = F.col(quote(col))
    v = F.trim(c) if trim else c
    return row_rule(df, rule, key, c, v != "")


def at_least_one(df, rule, col, by) -> DataFrame:
    g = df.groupBy(F.col(quote(by)).alias("g")).agg(F.count(F.col(quote(col))).alias("m"))
    return g.where(F.col("m") == 0).select(F.lit(rule).alias("rule"), F.col("g").cast("string").alias("group_value"),
                                           F.col("m").cast("double").alias("measure"))


def not_constant(df, rule, col, by) -> DataFrame:
    g = df.groupBy(F.col(quote(by)).alias("g")).agg(F.countDistinct(F.col(quote(col))).alias("m"))
    return g.where(F.col("m") <= 1).select(F.lit(rule).alias("rule"), F.col("g").cast("string").alias("group_value"),
                                           F.col("m").cast("double").alias("measure"))


def null_share(df, rule, col, by, at_least=0.95) -> DataFrame:
    g = df.groupBy(F.col(quote(by)).alias("g")).agg(
        (F.count(F.col(quote(col))) / F.count("*")).alias("m"))
    return g.where(F.col("m") < at_least).select(F.lit(rule).alias("rule"),
                                                 F.col("g").cast("string").alias("group_value"),
                                                 F.col("m").cast("double").alias("measure"))


def unique_combination(df, rule, cols) -> DataFrame:
    g = df.groupBy(*[quote(c) for c in cols]).count().where(F.col("count") > 1)
    return g.select(F.lit(rule).alias("rule"), key_text(cols).alias("group_value"),
                    F.col("count").cast("double").alias("measure"))


def recency(df: DataFrame, col: str, by: str, as_of: Column, max_age: str = "INTERVAL 1 DAY") -> DataFrame:
    """Groups whose newest value is older than ``as_of - max_age``."""
    g = df.groupBy(by).agg(F.max(col).alias("newest"))
    return g.where(F.col("newest") < as_of - F.expr(max_age))


def missing_references(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Child rows with a non-NULL key that no parent row holds."""
    p = parent.select(F.col(quote(parent_col)).alias("_ref")).distinct()
    c = child.where(F.col(quote(child_col)).isNotNull())
    return c.join(p, c[quote(child_col)] == p["_ref"], "left_anti")


def set_difference(a: DataFrame, b: DataFrame) -> DataFrame:
    """Values in exactly one of two one-column frames, with the side."""
    da = a.toDF("value").distinct()
    db = b.toDF("value").distinct()
    return (da.join(db, da["value"].eqNullSafe(db["value"]), "left_anti").withColumn("side", F.lit("a_only"))
            .unionByName(db.join(da, db["value"].eqNullSafe(da["value"]), "left_anti").withColumn("side", F.lit("b_only"))))


#: Parts that two tables are compared in; only rows of parts that differ are shuffled.
DIFF_PARTS = 1 << 14


def row_differences(a: DataFrame, b: DataFrame, parts: int = DIFF_PARTS) -> DataFrame:
    """Whole rows that one table holds more often than the other: the columns of ``a``, ``side``
    (``a_only`` or ``b_only``) and ``copies``, how many more there are.

    Rows are dealt to parts by a hash, and each part is summed up by its row count and the sum
    of its 64-bit row hashes. Where both agree the part is taken as equal, so nearly equal tables
    of any size are compared by two scans and a small shuffle. NULLs equal each other. ``b``
    needs all columns of ``a``; further ones are ignored. Columns of type map can't be compared.
    """
    columns = [F.col(quote(c)) for c in a.columns]

    def dealt(df: DataFrame) -> DataFrame:
        # A hash passes over NULLs, so their places are hashed too; nested values go as text.
        flat = [F.to_json(F.struct(F.col(quote(f.name))), {"ignoreNullFields": "false"})
                if isinstance(f.dataType, (ArrayType, StructType)) else F.col(quote(f.name)) for f in a.schema.fields]
        key = F.xxhash64(*flat, *[c.isNull() for c in flat])
        return df.select(F.struct(*columns).alias("row"), key.alias("key"), F.pmod(key, F.lit(parts)).alias("part"))

    def summed(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy("part").agg(F.struct(F.count("*"), F.sum(F.col("key").cast("decimal(20,0)"))).alias(side))

    a, b = dealt(a), dealt(b)
    unlike = (summed(a, "in_a").join(summed(b, "in_b"), "part", "full")
              .where(~F.col("in_a").eqNullSafe(F.col("in_b"))).select("part"))
    both = a.withColumn("n", F.lit(1)).unionByName(b.withColumn("n", F.lit(-1)))
    surplus = (both.join(F.broadcast(unlike), "part", "left_semi")  # at most ``parts`` numbers
               .groupBy("row").agg(F.sum("n").alias("n")).where("n != 0"))
    return surplus.select("row.*", F.when(F.col("n") > 0, "a_only").otherwise("b_only").alias("side"),
                          F.abs("n").alias("copies"))


def count_differences(a: DataFrame, b: DataFrame, name: str = "value", fewer: bool = False) -> DataFrame:
    """Per group value (NULL included): counts on each side where they differ or, with
    ``fewer``, where ``a`` doesn't have fewer rows than ``b``."""
    ca = a.toDF("g").groupBy("g").agg(F.count("*").alias("count_a"))
    cb = b.toDF("g").groupBy("g").agg(F.count("*").alias("count_b"))
    j = ca.join(cb, ca["g"].eqNullSafe(cb["g"]), "full")
    z = F.lit(0).cast("bigint")
    out = j.select(F.coalesce(ca["g"], cb["g"]).alias(name), F.coalesce("count_a", z).alias("count_a"),
                   F.coalesce("count_b", z).alias("count_b"))
    return out.where(F.col("count_a") >= F.col("count_b") if fewer else F.col("count_a") != F.col("count_b"))


def sequence_gaps(df: DataFrame, col: str, by: str, step: str = "INTERVAL 1 DAY") -> DataFrame:
    """Rows whose value is not the previous row's value plus ``step`` (first passes)."""
    w = Window.partitionBy(by).orderBy(col)
    j = df.select(by, col, F.lag(col).over(w).alias("previous_date"))
    return j.where(F.col("previous_date").isNotNull() & (F.col(col) != F.col("previous_date") + F.expr(step)))


def range_problems(df: DataFrame, key: str, by: str, start: str, end: str, gaps: str = "allowed",
                   zero_length: bool = True) -> DataFrame:
    """Inverted ranges and ranges overlapping the next range of the same group.

    With ``gaps="forbidden"`` a range that ends before the next begins is a ``gap``; with
    ``gaps="required"`` one that ends where the next begins is ``touching``. Without
    ``zero_length``, ranges that end where they begin are reported as such.

    The next range is found without gathering a group in one task: rows are bucketed
    by the day of their start; within a bucket ``lead`` gives the next start, and the
    first start of the following non-empty bucket (from one summary row per bucket)
    covers the last row of each bucket.
    """
    rows = df.select(key, by, start, end).withColumn("_b", F.to_date(start))
    order = [F.col(start), F.col(end), F.col(key)]
    w = Window.partitionBy(by, "_b").orderBy(*order)
    rows = rows.withColumn("_next_in", F.lead(start).over(w))
    firsts = rows.groupBy(by, "_b").agg(F.min(start).alias("_first"))
    wb = Window.partitionBy(by).orderBy("_b")
    firsts = firsts.withColumn("_next_bucket", F.lead("_first").over(wb)).drop("_first")
    j = rows.join(firsts, [by, "_b"])
    nxt = F.coalesce(F.col("_next_in"), F.col("_next_bucket"))
    probs = F.filter(F.array(F.when(F.col(end) < F.col(start), F.lit("inverted")),
                             F.when(F.col(end) > nxt, F.lit("overlap")),
                             F.when(F.lit(gaps == "forbidden") & (F.col(end) < nxt), F.lit("gap")),
                             F.when(F.lit(gaps == "required") & (F.col(end) == nxt), F.lit("touching")),
                             F.when(F.lit(not zero_length) & (F.col(end) == F.col(start)), F.lit("zero_length"))), lambda x: x.isNotNull())
    return j.select(key, by, F.explode(probs).alias("problem"))


def growth_alerts(sizes: DataFrame, pct: float = 10.0) -> DataFrame:
    """Readings growing more than ``pct`` percent over the previous day's reading.

    ``sizes``: table_name, reading_date, size (one row per table and day).
    """
    w = Window.partitionBy("table_name").orderBy("reading_date")
    j = sizes.select("table_name", "reading_date", "size",
                     F.lag("size").over(w).alias("previous_size"),
                     F.lag("reading_date").over(w).alias("_prev_date"))
    j = j.where(F.col("previous_size").isNotNull() & (F.col("previous_size") != 0)
                & (F.col("_prev_date") == F.date_sub("reading_date", 1)))
    g = (F.col("size") - F.col("previous_size")) * 100.0 / F.col("previous_size")
    return j.select("table_name", "reading_date", "previous_size", "size", g.alias("growth_pct")) \
        .where(F.col("growth_pct") > pct)
