"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Every row stores its angle to the nearest of a few reference directions. The angle between
an anchor and a row lies between the difference and the sum of their angles to a common
direction. Its cosine times both norms bounds the row's score, and only rows whose bounds
meet the scores that are looked for are scored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from fieldstack.llm.vectors import matrix, products
from fieldstack.session import stored

#: Reference directions: those of the rows with the smallest ids. They change the speed only.
DIRECTIONS = 16
#: Rows and anchors that are compared with each other in one group.
ROWS, ANCHORS = 16_384, 4_096
#: Room for rounding in angles, far above their error.
ROOM = 1e-6


@dataclass(frozen=True)
class Angles:
    """Rows in the order of reference direction and angle to it."""
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    keys: np.ndarray
    least: np.ndarray
    most: np.ndarray

    @staticmethod
    def of(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, direction: np.ndarray, angle: np.ndarray,
           norm: np.ndarray, directions: int) -> Angles:
        order = np.argsort(4 * direction + angle, kind="stable")  # angles are below 4
        least, most = np.full(directions, np.inf), np.zeros(directions)
        np.minimum.at(least, direction, norm)
        np.maximum.at(most, direction, norm)
        return Angles(ids[order], labels[order], vectors[order], (4 * direction + angle)[order],
                      np.where(np.isfinite(least), least, 0), most)

    def windows(self, angles: np.ndarray, norm: float, low: float, high: float) -> list[slice]:
        """Where rows stand whose score may be from ``low`` to ``high``, for an anchor with
        these angles to the directions and this norm."""
        with np.errstate(divide="ignore", invalid="ignore"):
            # The largest score of a row is norm * its norm * cos(difference of the angles).
            by = norm * (self.most if low > 0 else self.least)
            widest = np.where(by > 0, np.arccos(np.clip(low / by, -1, 1)), np.pi) + ROOM
            # The smallest one is norm * its norm * cos(sum of the angles).
            by = norm * (self.least if high > 0 else self.most)
            closest = np.where(by > 0, np.arccos(np.clip(high / by, -1, 1)), 0) - ROOM
        base = 4.0 * np.arange(len(angles))
        start = np.searchsorted(self.keys, base + np.clip(np.maximum(angles - widest, closest - angles), 0, 3.5), "left")
        end = np.searchsorted(self.keys, base + np.clip(angles + widest, 0, 3.5), "right")
        found: list[slice] = []
        for a, b in zip(start.tolist(), end.tolist()):
            if b > a:
                if found and found[-1].stop == a:
                    found[-1] = slice(found[-1].start, b)
                else:
                    found.append(slice(a, b))
        return found

    def scores(self, anchor: np.ndarray, where: list[slice]) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the rows in these windows."""
        places = [np.arange(w.start, w.stop) for w in where]
        found = [products(self.vectors[w], anchor[None, :])[:, 0] for w in where]
        return np.concatenate([np.zeros(0, np.int64), *places]), np.concatenate([np.zeros(0, np.int64), *found])


def first(scores: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest scores, ties by smaller id."""
    places = np.arange(len(scores))
    if len(scores) > n:
        places = np.flatnonzero(scores >= np.partition(scores, -n)[-n])
    return places[np.lexsort((ids[places], -scores[places]))][:n]


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                        low: int = 80, high: int = 100) -> DataFrame:
    """For every anchor and each of its closest rows of the same label, the closest rows of
    other labels with ``low`` to ``high`` per cent of the positive's score.

    ``rows`` has ``vec_id``, ``label`` and ``vector`` (whole numbers); the score of two rows is
    the inner product. Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``; ties go by smaller id. Anchors
    without a positive, and positives without such a negative, have no row. Rows without
    label or vector, and vectors of another length than that of the smallest id, take no part.
    Of rows that repeat an id the one with the smallest label and vector counts.
    """
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull())
    samples = rows.select("vec_id", "vector").orderBy("vec_id", "vector").limit(DIRECTIONS).collect()
    width = len(samples[0]["vector"]) if samples else 0
    same = [r["vector"] for r in samples if len(r["vector"]) == width]
    directions = np.array(same, float).reshape(len(same), width)
    directions = directions / np.maximum(np.linalg.norm(directions, axis=1), 1e-300)[:, None]
    single = (rows.where(F.size("vector") == width).groupBy("vec_id")
              .agg(F.min(F.struct("label", "vector")).alias("x"))
              .select(F.col("vec_id").cast("long"), F.col("x.label").cast("long").alias("label"), F.col("x.vector").alias("vector")))
    rows = stored(single.mapInArrow(_described(directions, width), "vec_id long, label long, vector array<int>, "
                                    "direction int, angle double, norm double"), "vector-angles")
    anchors = rows.where(is_anchor).select("vec_id", "label", "vector")
    n_rows, n_anchors = rows.count(), anchors.count()
    shards, blocks = -(-n_rows // ROWS) or 1, -(-n_anchors // ANCHORS) or 1
    dealt = (rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))

    def compare(anchors: DataFrame, find: Callable, schema: str) -> DataFrame:
        """``find`` for every block of anchors and shard of rows."""
        sent = (anchors.withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int"))
                .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))
        return (sent.groupBy("shard", "block").cogroup(dealt.groupBy("shard", "block"))
                .applyInArrow(_grouped(find, directions, width, schema), schema))

    near = compare(anchors, _closest(positives), "anchor_id long, positive_id long, positive_score long")
    place = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = (near.withColumn("place", F.row_number().over(place)).where(F.col("place") <= positives)
            .groupBy(F.col("anchor_id").alias("vec_id"))
            .agg(F.collect_list("positive_id").alias("positive_ids"), F.collect_list("positive_score").alias("positive_scores")))
    far = compare(stored(anchors.join(near, "vec_id"), "anchor-positives"), _rivals(negatives, low, high),
                  "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    place = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (far.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def _angles(vectors: np.ndarray, directions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Angles to all directions (a right angle for zero vectors), and norms."""
    norms = np.linalg.norm(vectors.astype(float), axis=1)
    cosines = vectors @ directions.T / np.where(norms > 0, norms, 1)[:, None]
    return np.arccos(np.clip(cosines, -1, 1)), norms


def _described(directions: np.ndarray, width: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            angles, norms = _angles(matrix(batch["vector"], width), directions)
            nearest = angles.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(nearest.astype(np.int32)), pa.array(angles[np.arange(len(angles)), nearest]),
                 pa.array(norms)], [*batch.schema.names, "direction", "angle", "norm"])
    return run


def _grouped(find: Callable, directions: np.ndarray, width: int, schema: str) -> Callable:
    """Run ``find(anchor, its vector, angles and norm, rows)`` for every anchor of a group."""
    names = [x.split()[0] for x in schema.split(", ")]

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if len(anchors) and len(rows):
            columns = [rows[c].to_numpy() for c in ("vec_id", "label")]
            columns += [matrix(rows["vector"], width), *(rows[c].to_numpy() for c in ("direction", "angle", "norm"))]
            vectors = matrix(anchors["vector"], width)
            angles, norms = _angles(vectors, directions)
            found = list(find(anchors.drop_columns(["vector"]).to_pylist(), vectors, angles, norms, columns, len(directions)))
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*found) if found else [[]] * len(names))], names)
    return run


def _closest(n: int) -> Callable:
    """The highest scores among rows of the anchor's label."""
    def find(anchors, vectors, angles, norms, columns, directions) -> Iterator[tuple]:
        labels, alike = columns[1], {}
        for label in {a["label"] for a in anchors}:
            own = labels == label
            if own.any():
                alike[label] = Angles.of(*(c[own] for c in columns), directions)
        for i, anchor in enumerate(anchors):
            rows = alike.get(anchor["label"])
            if rows is None:
                continue
            # The rows nearest to the anchor's own direction set the score to beat.
            start = np.searchsorted(rows.keys, 4 * angles[i].argmin() + angles[i].min())
            sample = slice(max(0, start - 4 * n), start + 4 * n)
            places, scores = rows.scores(vectors[i], [slice(*sample.indices(len(rows.ids)))])
            scores = np.sort(scores[rows.ids[places] != anchor["vec_id"]])
            least = float(scores[-n]) if len(scores) >= n else -np.inf
            places, scores = rows.scores(vectors[i], rows.windows(angles[i], norms[i], least, np.inf))
            other = rows.ids[places] != anchor["vec_id"]
            places, scores = places[other], scores[other]
            for k in first(scores, rows.ids[places], n).tolist():
                yield anchor["vec_id"], int(rows.ids[places[k]]), int(scores[k])
    return find


def _rivals(n: int, low: int, high: int) -> Callable:
    """The highest scores among rows of other labels within each positive's limits."""
    def find(anchors, vectors, angles, norms, columns, directions) -> Iterator[tuple]:
        rows = Angles.of(*columns, directions)
        for i, anchor in enumerate(anchors):
            wanted = [(p, s) for p, s in zip(anchor["positive_ids"], anchor["positive_scores"]) if low * s <= high * s]
            if not wanted:
                continue
            ends = [s for _, s in wanted]
            places, scores = rows.scores(vectors[i], rows.windows(
                angles[i], norms[i], min(ends) * low / 100, max(ends) * high / 100))
            other = rows.labels[places] != anchor["label"]
            places, scores = places[other], scores[other]
            for positive, score in wanted:
                fits = np.flatnonzero((100 * scores >= low * score) & (100 * scores <= high * score))
                for k in fits[first(scores[fits], rows.ids[places[fits]], n)].tolist():
                    yield anchor["vec_id"], positive, score, int(rows.ids[places[k]]), int(scores[k])
    return find
