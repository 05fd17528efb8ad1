"""Documents that contain test passages, found by greedy string tiling.

Seeds (short word runs that a document shares with a test item) select the pairs to look
at. Each pair is tiled: the longest common run that overlaps no earlier tile is marked,
again and again, with rolling Karp-Rabin hashes finding the runs. The share of the item
that tiles cover tells a leak, whatever the order of its parts in the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from fieldstack.llm.words import Words, slices, split_words

#: Words of the shortest tile. Items with fewer words are phrases of everyday text and aren't searched
#: for; those with fewer than twice as many count only as one run of all their words.
MIN_TILE = 5
#: Scripts that put no space between words; each of their characters counts as a word.
UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
#: Share of an item's words that tiles must cover.
MIN_COVERAGE = 0.5
#: Characters of test items that are sent to the executors at a time.
BLOCK_CHARS = 20_000_000
_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Items:
    """Test items as word hashes, with an index from every seed to the items that have it."""
    ids: list
    words: list[np.ndarray]
    seeds: np.ndarray
    owners: np.ndarray
    places: np.ndarray
    filled: np.ndarray

    @staticmethod
    def of(ids: list, texts: list) -> Items:
        found = _hashed(_split(pa.array(texts, pa.string())))
        pairs = [(i, w) for i, w in zip(ids, found) if len(w) >= MIN_TILE]
        runs = [rolling(w, MIN_TILE) for _, w in pairs]
        seeds = np.concatenate([np.zeros(0, np.uint64), *runs])
        owners = np.repeat(np.arange(len(runs)), [len(r) for r in runs]).astype(np.int64)
        places = np.concatenate([np.zeros(0, np.int64), *[np.arange(len(r)) for r in runs]])
        order = np.argsort(seeds, kind="stable")
        filled = np.zeros(1 << 22, bool)
        filled[(seeds >> np.uint64(42)).astype(np.int64)] = True
        return Items([i for i, _ in pairs], [w for _, w in pairs], seeds[order], owners[order], places[order], filled)


def contaminated_documents(docs: DataFrame, items: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """One row per document and test item found in it: ``doc_id``, ``item_id``, ``coverage``
    (share of the item's words in tiles) and ``n_tiles``. Documents without a leak have no row.

    Words are compared without case and punctuation; characters of scripts without spaces are
    words of their own. Items of fewer than ten words must occur as one run. Null and empty texts match nothing;
    repeated documents or items repeat their rows. Items are searched in blocks of bounded
    size, every block against all documents.
    """
    items = items.select("item_id", "text").where(F.length("text") > 0)
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_CHARS) or 1
    parts = [_search(docs, items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k), min_coverage)
             for k in range(blocks)]
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    return found


def drop_contaminated(docs: DataFrame, items: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """``docs`` without the documents that contain a test item."""
    leaks = contaminated_documents(docs, items, min_coverage).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def _search(docs: DataFrame, block: DataFrame, min_coverage: float) -> DataFrame:
    rows = block.collect()  # at most about BLOCK_CHARS characters
    kind = block.schema["item_id"].dataType
    shared = docs.sparkSession.sparkContext.broadcast(
        Items.of([r["item_id"] for r in rows], [r["text"] for r in rows]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        for batch in slices(batches):
            found = [(batch["doc_id"][at].as_py(), items.ids[item], covered, tiles)
                     for at, item, covered, tiles in leaks(_split(batch["text"]), items, min_coverage)]
            if found:
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(("doc_id", "item_id", "coverage", "n_tiles"), x)) for x in found],
                    pa.schema([("doc_id", pa.int64()), ("item_id", to_arrow(kind)), ("coverage", pa.float64()),
                               ("n_tiles", pa.int32())]))

    from pyspark.sql.pandas.types import to_arrow_type as to_arrow
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        search, f"doc_id long, item_id {kind.simpleString()}, coverage double, n_tiles int")


def leaks(words: Words, items: Items, min_coverage: float) -> Iterator[tuple[int, int, float, int]]:
    """Text position, item position, coverage and number of tiles of every leak."""
    if not len(words.codes) or not len(items.seeds):
        return
    hashes, starts = _plain(words)
    runs = rolling(hashes, MIN_TILE)
    hits = np.flatnonzero(items.filled[(runs >> np.uint64(42)).astype(np.int64)])
    low = np.searchsorted(items.seeds, runs[hits], "left")
    many = np.searchsorted(items.seeds, runs[hits], "right") - low
    text = np.searchsorted(starts, hits, "right") - 1
    good = (many > 0) & (hits + MIN_TILE <= starts[text + 1])
    low, many, text = low[good], many[good], text[good]
    entry = np.repeat(low, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    # Distinct (text, item, place in the item): what tiles can cover at most.
    seen = np.unique(np.stack([np.repeat(text, many), items.owners[entry], items.places[entry]]), axis=1)
    edges = np.flatnonzero(np.any(np.diff(seen[:2], axis=1) != 0, axis=0)) + 1
    for part in np.split(seen, edges, axis=1):
        if not part.shape[1]:
            continue
        at, item = int(part[0, 0]), int(part[1, 0])
        own = items.words[item]
        needed = (min_coverage if len(own) >= 2 * MIN_TILE else 1) * len(own)
        reach = np.zeros(len(own), bool)
        for k in range(MIN_TILE):
            reach[part[2] + k] = True
        if reach.sum() < needed:
            continue
        tiles = tile(own, hashes[starts[at]:starts[at + 1]])
        covered = sum(n for _, _, n in tiles)
        if covered >= needed:
            yield at, item, covered / len(own), len(tiles)


def tile(item: np.ndarray, text: np.ndarray, least: int = MIN_TILE) -> list[tuple[int, int, int]]:
    """Greedy tiles ``(place in item, place in text, length)``, longest first, no two of
    which overlap on either side."""
    free_item, free_text = np.ones(len(item), bool), np.ones(len(text), bool)
    tiles, length = [], max(least, len(item))
    while True:
        found = _common(item, text, free_item, free_text, length)
        for i, t in found:
            if free_item[i:i + length].all() and free_text[t:t + length].all():
                tiles.append((int(i), int(t), length))
                free_item[i:i + length] = free_text[t:t + length] = False
        if length == least:
            return tiles
        length = _longest(item, text, free_item, free_text, least, length - 1)
        if not length:
            return tiles


def _common(item, text, free_item, free_text, length) -> list[tuple[int, int]]:
    """Places of common free runs of this length, by their rolling hashes."""
    if length > min(len(item), len(text)):
        return []
    a, b = (rolling(x, length) for x in (item, text))
    for runs, free in ((a, free_item), (b, free_text)):
        taken = np.concatenate([[0], np.cumsum(~free)])
        runs[taken[length:] > taken[:-length]] = 0
    places = np.flatnonzero(np.isin(b, a[a != 0]) & (b != 0))
    by_hash: dict[int, list[int]] = {}
    for i, h in enumerate(a.tolist()):
        by_hash.setdefault(h, []).append(i)
    out, used = [], {}
    for t in places.tolist():
        same = by_hash[int(b[t])]
        k = used.get(int(b[t]), 0)
        if k < len(same):  # later copies in the text take later places of the item
            out.append((same[k], t))
            used[int(b[t])] = k + 1
    return out


def _longest(item, text, free_item, free_text, low, high) -> int:
    """Length of the longest common free run within the limits, or 0; common runs of one
    length contain those of every smaller one, so halving finds it."""
    if not _common(item, text, free_item, free_text, low):
        return 0
    while low < high:
        middle = (low + high + 1) // 2
        if _common(item, text, free_item, free_text, middle):
            low = middle
        else:
            high = middle - 1
    return low


def rolling(words: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hashes of all runs of ``length`` words, by doubling shorter runs."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    part, size, power = words, 1, _BASE
    out, done = None, 0
    with np.errstate(over="ignore"):
        while True:
            if length & size:
                out = part.copy() if out is None else out[:len(words) - done - size + 1] * power + part[done:][:len(words) - done - size + 1]
                done += size
            if size * 2 > length:
                return out
            part = part[:-size] * power + part[size:]
            size, power = size * 2, power * power


def _split(texts: pa.Array) -> Words:
    """The words of every text, with the characters of unspaced scripts apart."""
    return split_words(pc.replace_substring_regex(texts, UNSPACED, r" \1 "))


def _plain(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words without punctuation (words of marks only drop out), and where
    the words of each text start."""
    plain = pc.replace_substring_regex(pc.utf8_lower(words.vocabulary), r"[^\pL\pN]+", "")
    hashes = Words(words.codes, words.starts, plain).hashes() | np.uint64(1)
    filled = pc.greater(pc.binary_length(plain), 0).to_numpy(zero_copy_only=False)[words.codes]
    starts = np.concatenate([[0], np.cumsum(filled)])[words.starts]
    return hashes[words.codes[filled]], starts


def _hashed(words: Words) -> list[np.ndarray]:
    if not len(words.codes):
        return [np.zeros(0, np.uint64)] * (len(words.starts) - 1)
    hashes, starts = _plain(words)
    return [hashes[a:b] for a, b in zip(starts[:-1], starts[1:])]
