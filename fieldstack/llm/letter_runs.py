"""Hashed letter runs of words, the features of the language and quality models."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def letter_runs(words: pa.Array, sizes: tuple[int, ...], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all byte runs of these sizes in every word, with a space at both ends, and
    of the whole word; and where each word's buckets start."""
    empty, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    padded = pc.binary_join_element_wise(empty, words.cast(pa.large_string()), empty, space)
    ends = np.frombuffer(padded.buffers()[1], np.int64, len(padded) + 1)
    data = np.frombuffer(padded.buffers()[2] or b"", np.uint8)[:ends[-1]].astype(np.uint64)
    n = ends[-1]
    word = np.repeat(np.arange(len(words)), np.diff(ends))
    kept, owners = [], []
    code = np.zeros(n, np.uint64)
    for size in range(1, max(sizes) + 1):
        code[:n - size + 1] = (code[:n - size + 1] << np.uint64(8)) | data[size - 1:]
        if size in sizes:
            inside = word[size - 1:] == word[:n - size + 1]
            kept.append(_bucket(code[:n - size + 1][inside] + np.uint64(size << 56), buckets))
            owners.append(word[:n - size + 1][inside])
    # The whole word: its bytes weighted by their places.
    place = (np.arange(n) - np.repeat(ends[:-1], np.diff(ends))).astype(np.uint64)
    terms = (data + np.uint64(1)) * (place * np.uint64(2) + np.uint64(0x9E3779B97F4A7C15)) ** np.uint64(3)
    kept.append(_bucket(np.add.reduceat(terms, ends[:-1]) if len(words) else terms, buckets))
    owners.append(np.arange(len(words)))
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(kept)[order], np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(words)))])


def _bucket(codes: np.ndarray, buckets: int) -> np.ndarray:
    return ((codes ^ codes >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64) % buckets
