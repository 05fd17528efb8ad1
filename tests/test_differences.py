"""Comparing whole tables and finding frequent values, against plain versions."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fieldstack.operators import assertions


def _table(spark, rows):
    return spark.createDataFrame(rows, "`a b` string, c string, x double, l array<string>, s struct<u:int,v:int>")


def test_row_differences_equal_a_multiset_difference(spark):
    rng = random.Random(5)

    def row():
        pick = lambda *values: rng.choice(values)
        return (pick("p", None, ""), pick("p", None), pick(0.5, None, float("inf")), pick(None, ["q", None], [None, "q"]),
                pick(None, (1, None), (None, 1)))

    common = [row() for _ in range(400)]
    left, right = common + [row() for _ in range(30)], common[5:] + [row() for _ in range(30)]
    rng.shuffle(right)
    plain = lambda r: repr(tuple(tuple(v) if isinstance(v, (list, tuple)) else v for v in r))
    a, b = (Counter(map(plain, rows)) for rows in (left, right))
    want = {(r, "a_only"): n for r, n in (a - b).items()} | {(r, "b_only"): n for r, n in (b - a).items()}
    for parts in (1, 64, 1 << 14):
        found = assertions.row_differences(_table(spark, left).repartition(3), _table(spark, right), parts).collect()
        assert {(plain(r[:-2]), r.side): r.copies for r in found} == want


def test_row_differences_see_nulls_that_change_places(spark):
    a, b = _table(spark, [("p", None, None, None, None)]), _table(spark, [(None, "p", None, None, None)])
    assert assertions.row_differences(a, b).count() == 2
    assert assertions.row_differences(a, a).count() == 0
    assert [r.side for r in assertions.row_differences(a, a.limit(0)).collect()] == ["a_only"]


def test_counts_that_are_not_fewer(spark):
    a, b = (spark.createDataFrame([(v,) for v in x], "v string") for x in (["p", "p", "q", None], ["p", "q", "q", None]))
    assert {r.value for r in assertions.count_differences(a, b, fewer=True).collect()} == {"p", None}


def test_range_options(spark):
    rows = [("a", 1, 3), ("b", 3, 3), ("c", 3, 5), ("d", 7, 6), ("e", 8, 9)]
    table = spark.createDataFrame(rows, "id string, start int, stop int").select(
        "id", F.lit("g").alias("g"), *[F.timestamp_seconds(F.col(c) * 50000).alias(c) for c in ("start", "stop")])

    def problems(**options):
        return {(r.id, r.problem) for r in assertions.range_problems(table, "id", "g", "start", "stop", **options).collect()}

    assert problems() == {("d", "inverted")}
    assert problems(gaps="forbidden") == {("d", "inverted"), ("c", "gap"), ("d", "gap")}
    assert problems(gaps="required", zero_length=False) == {("d", "inverted"), ("a", "touching"), ("b", "touching"),
                                                            ("b", "zero_length")}
