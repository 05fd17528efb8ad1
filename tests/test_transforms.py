"""Table transforms against brute-force Python versions on small built rows."""

from __future__ import annotations


def test_valid_rows_are_told_apart_by_their_own_rules(spark):
    from fieldstack.operators import assertions
    table = spark.createDataFrame([(1, "a"), (1, None), (2, "b")], "k int, v string")
    judged = assertions.with_broken_rules(table, ["k"], not_null=["v"])
    assert sorted(map(tuple, assertions.valid_rows(judged).collect())) == [(1, "a"), (2, "b")]
    assert [tuple(r) for r in assertions.constraint_violations(judged, "t", ["k"]).collect()] == [("t", "1", "not_null:v")]
