"""Percentiles and ranks found without sorting a whole group, against Spark's own."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window, functions as F

from fieldstack.operators import quality
from fieldstack.operators.marts import score_ranks


@pytest.mark.parametrize("p", [0.0, 0.1, 0.5, 0.99985, 1.0])
def test_percentile_is_exact(spark, monkeypatch, p):
    monkeypatch.setattr(quality, "SKETCH", 200)  # few values between the limits
    rng = random.Random(3)
    rows = [("flat", rng.random()) for _ in range(5000)] + [("same", 7.0)] * 900 + [("one", 3.5), ("none", None)]
    rows += [("few", float(rng.randrange(9))) for _ in range(3000)] + [("skewed", rng.expovariate(1) ** 6) for _ in range(5000)]
    rows += [(f"{n} rows", rng.random()) for n in range(2, 14) for _ in range(n)]
    table = spark.createDataFrame(rows, "g string, x double").repartition(7)
    want = {r["g"]: r["v"] for r in table.groupBy("g").agg(F.percentile("x", F.lit(p)).alias("v")).collect() if r["v"] is not None}
    got = {r["g"]: r["v"] for r in quality.exact_percentile(table, ["g"], "x", p, "v").collect()}
    assert got == pytest.approx(want, rel=1e-12)


def test_ranks_leave_gaps_and_put_nulls_last(spark):
    rows = [(g, x) for g in ("a", None) for x in (5, 5, 3, None, 9, 3, 3, None, 1)]
    table = spark.createDataFrame(rows, "g string, s int")
    want = table.withColumn("r", F.rank().over(Window.partitionBy("g").orderBy(F.col("s").desc_nulls_last())))
    assert sorted(map(str, score_ranks(table, ["g"], "s", "r").collect())) == sorted(map(str, want.collect()))
