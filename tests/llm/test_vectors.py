"""Vector codes and hard negatives against brute force, on vectors that the tests make up."""

from __future__ import annotations

import hashlib
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldstack.llm import jobs
from fieldstack.llm.hard_negatives import mine_hard_negatives
from fieldstack.llm.vector_codes import Tree, compress_vectors
from tests.conftest import data_root

SCHEMA = "vec_id long, embedding array<float>, label int, vector string"


def odd_rows(n: int, width: int, seed: int, copies: int = 6) -> list[tuple]:
    """Random vectors with nulls, infinities, zero vectors and many equal ones."""
    rng = random.Random(seed)
    rows = [(i, [rng.gauss(0, 0.3) for _ in range(width)], rng.randrange(4), "x") for i in range(n)]
    for i in range(1, copies):
        rows[7 * i] = (7 * i, rows[0][1], i % 3, "x")
    rows[3] = (3, None, 1, "x")
    rows[4] = (4, [None] * width, 1, "x")
    rows[5] = (5, [math.inf] + rows[5][1][1:], 1, "x")
    rows[6] = (6, [math.nan] + rows[6][1][1:], None, "x")
    rows[8] = (8, [0.0] * width, 2, "x")
    rows[9] = (9, rows[9][1], None, "x")
    return rows


def usable(row: tuple) -> bool:
    return row[1] is not None and all(x is not None and math.isfinite(x) for x in row[1])


def whole(row: tuple, scale: int) -> list[int]:
    return [math.floor(scale * float(x)) for x in np.array(row[1], np.float32)]


def brute_codes(rows: list[tuple], scale: int = 1024):
    rows = sorted((r for r in rows if usable(r)), key=lambda r: r[0])
    vectors = np.array([whole(r, scale) for r in rows])
    quarter = vectors.shape[1] // 4
    cut = [vectors[:, k * quarter:(k + 1) * quarter] for k in range(4)]
    books = [c[:256].copy() for c in cut]

    def assign():
        return [((c[:, None] - b[None]) ** 2).sum(axis=2) for c, b in zip(cut, books)]
    for _ in range(4):
        for c, b, d in zip(cut, books, assign()):
            owner = d.argmin(axis=1)
            for e in set(owner.tolist()):
                b[e] = c[owner == e].sum(axis=0) // (owner == e).sum()
    final = assign()
    codes = ["".join(f"{d[i].argmin():02x}" for d in final) for i in range(len(rows))]
    errors = [int(sum(d[i].min() for d in final)) for i in range(len(rows))]
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel().tolist()).encode()).hexdigest()
    return [r[0] for r in rows], codes, errors, [r[2] for r in rows], digest


def test_codes_equal_brute_force(spark, tmp_path):
    rows = odd_rows(700, 16, 5)
    spark.createDataFrame(rows, SCHEMA).drop("vector").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = {r["vec_id"]: r for r in jobs.compressed_vectors(spark, str(tmp_path)).collect()}
    ids, codes, errors, labels, digest = brute_codes(rows)
    assert sorted(got) == ids
    of_label = {x: sum(e for e, y in zip(errors, labels) if y == x) for x in set(labels)}
    for i, code, error, label in zip(ids, codes, errors, labels):
        r = got[i]
        assert (r["code"], r["error"], r["label_error"], r["codebooks_sha256"]) == (code, error, of_label[label], digest)


@pytest.mark.parametrize("seed", range(5))
def test_tree_finds_the_first_of_equally_near_entries(seed):
    rng = np.random.default_rng(seed)
    entries = rng.integers(-4, 5, (256, 3))  # few values: many entries are equal or equally near
    queries = rng.integers(-6, 7, (2000, 3))
    number, square = Tree.build(np.arange(256), entries).nearest(queries)
    plain = ((queries[:, None] - entries[None]) ** 2).sum(axis=2)
    assert (number == plain.argmin(axis=1)).all() and (square == plain.min(axis=1)).all()


def test_codes_of_few_or_no_rows(spark):
    assert compress_vectors(spark.createDataFrame([], SCHEMA))[0].count() == 0
    coded, books = compress_vectors(spark.createDataFrame([(1, [0.5, 1.0, 2.0, -1.0], None, "x")] * 2, SCHEMA))
    assert [(r["code"], r["error"]) for r in coded.collect()] == [("00000000", 0)] * 2 and books[0].tolist() == [[512], [512]]


def brute_negatives(rows: list[tuple], is_anchor) -> set[tuple]:
    """``rows``: id, label and whole vector."""
    out = set()
    for a, label, vector in rows:
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, own) for i, own, v in rows)
        for s, p, _ in [x for x in scored if x[2] == label and x[1] != a][:5]:
            fits = [x for x in scored if x[2] != label and 80 * -s <= 100 * -x[0] <= 100 * -s][:5]
            out |= {(a, p, k + 1, n, -s, -t) for k, (t, n, _) in enumerate(fits)}
    return out


def test_negatives_equal_brute_force(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("fieldstack.llm.hard_negatives.ROWS", 150)  # several groups
    monkeypatch.setattr("fieldstack.llm.hard_negatives.ANCHORS", 4)
    rows = odd_rows(900, 5, 11, copies=40)
    spark.createDataFrame(rows, SCHEMA).drop("vector").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = [tuple(r) for r in jobs.mined_negatives(spark, str(tmp_path)).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").collect()]
    kept = [(r[0], (r[2] + 1) % 10 if r[0] % 7 == 0 else r[2], whole(r, 256)) for r in rows if usable(r) and r[2] is not None]
    assert len(got) == len(set(got)) and set(got) == brute_negatives(kept, lambda i: i % 100 == 0)


def test_negatives_of_stored_vectors(spark):
    root = os.path.join(data_root(), "sf0.001")
    table = spark.read.parquet(f"{root}/embeddings.parquet").collect()
    kept = [(r["vec_id"], (r["label"] + 1) % 10 if r["vec_id"] % 7 == 0 else r["label"], whole((0, r["embedding"]), 256))
            for r in table if r["label"] is not None and usable((0, r["embedding"]))]
    got = {tuple(r) for r in jobs.mined_negatives(spark, root).collect()}
    assert got == brute_negatives(kept, lambda i: i % 100 == 0)


def test_repeated_ids_count_once_and_empty_tables_give_nothing(spark):
    rows = [(1, 0, [5, 1]), (1, 0, [5, 1]), (2, 0, [4, 1]), (2, 3, [9, 9]), (3, 1, [4, 0]), (4, None, [4, 1]), (5, 1, [4])]
    table = spark.createDataFrame(rows, "vec_id long, label int, vector array<int>")
    got = mine_hard_negatives(table, F.col("vec_id") == 1).collect()
    assert [tuple(r) for r in got] == [(1, 2, 1, 3, 21, 20)]
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") == 1).count() == 0
