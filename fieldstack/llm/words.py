"""Splitting text batches into hashed words with Arrow and numpy.

A word is a run of characters other than space and ``\\x09``-``\\x0D``; only A-Z are
lower-cased. All functions work on one Arrow batch, so memory follows the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Characters of text handled at once inside a task; longer texts form their own slice.
SLICE_CHARS = 8_000_000


@dataclass(frozen=True)
class Words:
    """Words of several texts: text ``i`` has ``codes[starts[i]:starts[i + 1]]``, each a
    position in ``vocabulary`` (the distinct words of the batch)."""
    codes: np.ndarray
    starts: np.ndarray
    vocabulary: pa.Array

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.starts)

    def text_ids(self) -> np.ndarray:
        """For every word, the position of the text it belongs to."""
        return np.repeat(np.arange(len(self.starts) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every distinct word."""
        digest = xxhash.xxh3_64_intdigest
        return np.fromiter((digest(w) for w in self.vocabulary.cast(pa.large_binary()).to_pylist()),
                           np.uint64, len(self.vocabulary))


def split_words(texts: pa.Array, lower: bool = True) -> Words:
    """The words of every text; null and empty texts have none."""
    # take() copies: text functions misread the cast of an array that is a slice
    texts = pc.fill_null(texts.take(pa.array(np.arange(len(texts)))).cast(pa.large_string()), "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    offsets = np.asarray(lists.offsets).astype(np.int64)
    flat = lists.values.slice(offsets[0], offsets[-1] - offsets[0])
    offsets = offsets - offsets[0]
    filled = np.asarray(pc.greater(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False), bool)
    if not filled.all():  # leading and trailing white space leave empty strings
        flat = flat.filter(pa.array(filled))
        offsets = np.concatenate([[0], np.cumsum(filled)])[offsets]
    encoded = flat.dictionary_encode()
    return Words(np.asarray(encoded.indices).astype(np.int64), offsets, encoded.dictionary)


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", chars: int = SLICE_CHARS) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``chars`` bytes of text, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // chars
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(edges, edges[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64 bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words within a text, and where each text's runs
    start. A text with fewer words has one run of all its words; one without words, none."""
    counts = words.counts
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    starts = np.concatenate([[0], np.cumsum(runs)])
    first = np.repeat(words.starts[:-1] - starts[:-1], runs) + np.arange(starts[-1])
    out = np.zeros(starts[-1], np.uint64)
    vocabulary, codes, short = words.hashes(), words.codes, bool((counts < width).any())
    last = np.repeat(words.starts[1:], runs) if short else None
    for k in range(width if len(codes) else 0):
        term = mix(vocabulary + np.uint64((k + 1) * 0x9E3779B97F4A7C15 % 2**64))
        at = first + k
        if short:
            out += np.where(at < last, term[codes[np.minimum(at, len(codes) - 1)]], np.uint64(0))
        else:
            out += term[codes[at]]
    return mix(out), starts
