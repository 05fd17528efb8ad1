"""Compressing vectors to short codes with one codebook for each part of the vector.

The codebook entries are kept in a near-neighbour tree: each node has a few entries as split
points, every other entry belongs to its nearest split point, and for every pair of split
point and child the node stores how near and how far the child's entries are. A query's
distances to the split points then rule out whole children.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from fieldstack.llm.vectors import matrix, scaled, squared_distances
from fieldstack.session import stored

#: Split points of a node; nodes with fewer entries than LEAF are not split.
SPLITS, LEAF = 12, 24
#: Relative room for rounding when distances are compared; children at the edge are searched.
ROOM = 1e-9


@dataclass(frozen=True)
class Tree:
    """Entries ``numbers`` (ascending) with their ``points``; inner nodes have children, and
    ``near[i, j]`` and ``far[i, j]`` bound the distances of child j from split point i."""
    numbers: np.ndarray
    points: np.ndarray
    children: tuple[Tree | None, ...] = ()
    near: np.ndarray | None = None
    far: np.ndarray | None = None

    @staticmethod
    def build(numbers: np.ndarray, points: np.ndarray) -> Tree:
        if len(numbers) < LEAF:
            return Tree(numbers, points)
        chosen = [0]  # each further split point is the entry farthest from those before it
        gaps = squared_distances(points, points[:1])[:, 0]
        while len(chosen) < SPLITS and gaps.max() > 0:
            chosen.append(int(gaps.argmax()))
            gaps = np.minimum(gaps, squared_distances(points, points[chosen[-1:]])[:, 0])
        if len(chosen) == 1:  # all entries are equal
            return Tree(numbers, points)
        chosen.sort()
        distances = np.sqrt(squared_distances(points, points[chosen]))
        owner = distances.argmin(axis=1)
        owner[chosen] = -1
        groups = [np.flatnonzero(owner == j) for j in range(len(chosen))]
        near, far = (np.stack([pick(distances[g], axis=0) if len(g) else np.zeros(len(chosen)) for g in groups], axis=1)
                     for pick in (np.min, np.max))
        return Tree(numbers[chosen], points[chosen],
                    tuple(Tree.build(numbers[g], points[g]) if len(g) else None for g in groups), near, far)

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every query the number of the nearest entry (of equally near ones the smallest)
        and its squared distance."""
        best = np.full(len(queries), np.iinfo(np.int64).max)
        number = np.full(len(queries), np.iinfo(np.int64).max)
        self._search(queries, np.arange(len(queries)), number, best)
        return number, best

    def _search(self, queries: np.ndarray, rows: np.ndarray, number: np.ndarray, best: np.ndarray) -> None:
        squares = squared_distances(queries[rows], self.points)
        column = squares.argmin(axis=1)  # the first of equal ones, and numbers ascend
        found, at = squares[np.arange(len(rows)), column], self.numbers[column]
        better = (found < best[rows]) | ((found == best[rows]) & (at < number[rows]))
        best[rows[better]], number[rows[better]] = found[better], at[better]
        distances = np.sqrt(squares)
        for own in (True, False):  # the likeliest child first: it narrows the others
            for j, child in enumerate(self.children):
                if child is None:
                    continue
                going = (column == j) == own
                if not own:
                    reach = np.sqrt(best[rows])[:, None]
                    room = ROOM * (distances + reach + self.far[:, j]) + ROOM
                    going &= ((distances - reach <= self.far[:, j] + room)
                              & (distances + reach >= self.near[:, j] - room)).all(axis=1)
                if going.any():
                    child._search(queries, rows[going], number, best)


def compress_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4,
                     scale: int = 1024) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of ``vectors`` (``vec_id``, ``embedding``, ``label``) and the final codebooks.

    Vectors are scaled to whole numbers and cut into ``parts`` consecutive parts. Each part's
    codebook starts as the parts of the smallest ids and is moved ``rounds`` times to the
    rounded-down means of the parts nearest to its entries; entries that no part uses stay.
    Returns ``vec_id``, ``label``, ``code`` (two hex digits a part), ``error`` (squared
    distance from the coded vector).

    Rows whose vector is null, has unusable components or another length than the vector of
    the smallest id are left out. Repeated rows each get their code; an empty table gives an
    empty result and codebooks without entries.
    """
    rows = stored(vectors.select("vec_id", "label", scaled(F.col("embedding"), scale).alias("vector"))
                  .where(F.col("vector").isNotNull()), "whole-vectors")
    first = rows.select("vec_id", "vector").orderBy("vec_id", "vector").limit(entries).collect()
    width = len(first[0]["vector"]) if first else 0
    edges = [width * k // parts for k in range(parts + 1)]
    same = [r["vector"] for r in first if len(r["vector"]) == width]
    start = np.array(same, np.int64).reshape(len(same), width)
    books = [start[:, a:b] for a, b in zip(edges, edges[1:])]
    rows = rows.where(F.size("vector") == width)
    for _ in range(rounds):
        books = _moved(rows, books, edges)
    return _coded(rows, books, edges), books


def fingerprint(books: list[np.ndarray]) -> str:
    """SHA-256 of all components in order, as decimal numbers with commas between them."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()


def _trees(rows: DataFrame, books: list[np.ndarray]):
    return rows.sparkSession.sparkContext.broadcast([Tree.build(np.arange(len(b)), b) for b in books])


def _moved(rows: DataFrame, books: list[np.ndarray], edges: list[int]) -> list[np.ndarray]:
    """The codebooks after one round. Tasks add up what they assign, so that only sums leave them."""
    trees, width = _trees(rows, books), edges[-1]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = [np.zeros(b.shape, np.int64) for b in books], [np.zeros(len(b), np.int64) for b in books]
        for batch in batches:
            vectors = matrix(batch["vector"], width)
            for k, tree in enumerate(trees.value):
                own = vectors[:, edges[k]:edges[k + 1]]
                number, _ = tree.nearest(own)
                np.add.at(totals[k], number, own)
                counts[k] += np.bincount(number, minlength=len(counts[k]))
        for k, (total, count) in enumerate(zip(totals, counts)):
            entry, place = np.nonzero(np.broadcast_to(count[:, None] > 0, total.shape))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(entry), k, np.int32)), pa.array(entry.astype(np.int32)),
                 pa.array(place.astype(np.int32)), pa.array(total[entry, place]), pa.array(count[entry])],
                ["part", "entry", "place", "total", "n"])

    moved = [b.copy() for b in books]
    summed = (rows.select("vector").mapInArrow(sums, "part int, entry int, place int, total long, n long")
              .groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")))
    for part, entry, place, total, n in summed.collect():  # at most as many rows as the codebooks have components
        moved[part][entry, place] = total // n
    return moved


def _coded(rows: DataFrame, books: list[np.ndarray], edges: list[int]) -> DataFrame:
    trees, width = _trees(rows, books), edges[-1]
    digits = max(2, len(f"{max((len(b) for b in books), default=1) - 1:x}"))

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch["vector"], width)
            found = [tree.nearest(vectors[:, edges[k]:edges[k + 1]]) for k, tree in enumerate(trees.value)]
            text = ["".join(f"{n:0{digits}x}" for n in row) for row in zip(*(number.tolist() for number, _ in found))]
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], pa.array(text, pa.string()), pa.array(sum(d for _, d in found))],
                ["vec_id", "label", "code", "error"])

    kinds = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in ("vec_id", "label"))
    return rows.mapInArrow(codes, f"{kinds}, code string, error long")
