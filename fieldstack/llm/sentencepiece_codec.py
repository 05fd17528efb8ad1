"""Byte-pair encoding with a SentencePiece model and seeded merge dropout, and decoding.

Symbols merge in the order of the model's scores. With dropout, a hash of the seed, the
document and the place in its text decides for each candidate merge on the agenda whether it
is skipped: every occurrence of a word is split by draws of its own, and a rerun gives the
same pieces. Every segmentation decodes to the text it came from.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import chain
from math import log1p

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, functions as F

from fieldstack.llm.words import mix, slices

SPACE = "▁"
#: Bytes of text encoded at once; with the segmentations that its words share, they bound a task's memory.
AT_ONCE = 1_000_000
#: Characters of units that are merged many at a time; longer ones take an agenda of their own.
SHORT = 40
#: Units merged at a time: few enough that their tables stay in the processor's cache.
AT_A_TIME = 4_000
_NONE, _GONE, _STEP = 1 << 30, -2, np.uint64(0x9E3779B97F4A7C15)
#: A bit for each of the first 64 candidate merges of a unit, none for later ones.
_BITS = np.array([1 << k if k < 64 else 0 for k in range(3 * SHORT)], np.uint64)


@dataclass
class Codec:
    """The tables of a byte-pair model with byte fallback."""
    ids: dict[str, int]
    merges: dict[tuple[int, int], tuple[float, int]]
    first_byte: int
    units: str
    table: tuple[np.ndarray, np.ndarray, np.ndarray]
    #: Piece of every single character, -1 without one.
    symbols: np.ndarray
    dropout: float = 0.0

    @staticmethod
    def load(model: bytes, dropout: float = 0.0) -> Codec:
        p = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = p.get_piece_size()
        special = [p.is_control(i) or p.is_unknown(i) or p.is_byte(i) or p.is_unused(i) for i in range(n)]
        pieces = [p.id_to_piece(i) for i in range(n)]
        # Text that has the space mark itself is spelled in bytes: the mark decodes to a space.
        ids = {x.replace(SPACE, " "): i for i, x in enumerate(pieces) if not special[i]}
        merges = {}
        for text, i in ids.items():
            for k in range(1, len(text)):
                left, right = ids.get(text[:k]), ids.get(text[k:])
                if left is not None and right is not None:
                    merges[left, right] = (-p.get_score(i), i)
        # The same merges as arrays: sorted pairs, the place of each in the order of merging,
        # and the piece made at every place.
        places = sorted(set(merges.values()))
        place = {x: k for k, x in enumerate(places)}
        ranked = sorted((a << 32 | b, place[x]) for (a, b), x in merges.items())
        table = tuple(np.array(x or [0], kind) for x, kind in
                      (([p for p, _ in ranked], np.int64), ([k for _, k in ranked], np.int32), ([i for _, i in places], np.int64)))
        symbols = np.full(0x110000, -1, np.int32)
        for text, i in ids.items():
            if len(text) == 1:
                symbols[ord(text)] = i
        # No piece goes on after a space that follows other text, or past a line end, so
        # such stretches can be encoded one by one.
        apart = not any(re.search(r"[^ ] |\n.|.\n", x, re.S) for x in ids)
        return Codec(ids, merges, pieces.index("<0x00>"), r" *[^ \n]+| +|\n" if apart else r"(?s).+", table, symbols, dropout)

    def encode(self, texts: list[str | None], keys: np.ndarray) -> list[np.ndarray | None]:
        """Piece ids of every text; None stays None. ``keys`` (64 bits a text) decide what is skipped."""
        split = [re.findall(self.units, " " + t) if t else [] for t in texts]
        sizes = np.array([len(x) for x in split], np.int64)
        ends = np.cumsum(sizes)
        units = list(chain.from_iterable(split))
        places = np.arange(len(units)) - np.repeat(ends - sizes, sizes)
        draws = mix(np.repeat(keys, sizes) + places.astype(np.uint64) * _STEP)
        numbers = {u: k for k, u in enumerate(dict.fromkeys(units))}
        work = _Slice(self, list(numbers), np.fromiter(map(numbers.__getitem__, units), np.int64, len(units)), draws)
        ids, lengths = work.segment()
        at = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], ends])].tolist()
        return [None if t is None else ids[a:b] for t, a, b in zip(texts, at, at[1:])]

    def _gaps(self, draws: np.ndarray, nth: np.ndarray | int) -> np.ndarray:
        """Candidates that pass between the skipped one number ``nth`` and the one before it."""
        x = mix(draws + np.asarray(nth + 1).astype(np.uint64) * _STEP)
        share = ((x >> np.uint64(11)).astype(np.float64) + 1) * 2.0 ** -53
        return (np.log(share) / log1p(-self.dropout)).astype(np.int64) if self.dropout < 1 else np.zeros(len(x), np.int64)

    def skips(self, draw: np.uint64) -> Iterator[int]:
        """Numbers of the candidate merges to skip, in order and without end."""
        at, nth = -1, np.arange(64)
        while self.dropout:
            for gap in self._gaps(np.full(64, draw), nth).tolist():
                at += gap + 1
                yield at
            nth = nth + 64

    def merge_rows(self, letters: np.ndarray, sizes: np.ndarray, skips: np.ndarray) -> tuple[np.ndarray, ...]:
        """``merge`` for many short units at once: each step applies every unit's best merge.
        ``letters`` has the characters of all units, ``skips`` a row of ascending candidate
        numbers for each, ended by _NONE. Returns all ids, how many each unit has, how many
        candidates came up, and which of the first 64 were applied, as bits."""
        n, width = len(sizes), int(sizes.max()) + 2  # one column before and one after the symbols
        columns = np.arange(width)
        inside = np.flatnonzero((columns > 0) & (columns <= sizes[:, None]))
        ids = np.full(n * width, _GONE, np.int64)
        ids[inside] = self.symbols[letters]
        after, before = np.arange(1, n * width + 1), np.arange(-1, n * width - 1)
        rank = np.full(n * width, _NONE, np.int32)
        rank[inside] = self._ranks(ids[inside], ids[inside + 1])
        real = np.flatnonzero(rank < _NONE)
        offered = np.bincount(real // width, minlength=n)
        first = np.cumsum(offered) - offered
        number = np.zeros(n * width, np.int64)
        number[real] = np.arange(len(real)) - np.repeat(first, offered)
        rows, nth = np.nonzero(skips < offered[:, None])
        rank[real[first[rows] + skips[rows, nth]]] = _NONE
        coming = np.arange(n) * skips.shape[1] + np.bincount(rows, minlength=n)  # the next skip of each unit
        skips, applied, table = skips.ravel(), np.zeros(n, np.uint64), rank.reshape(n, width)

        def offer(rows: np.ndarray, at: np.ndarray, found: np.ndarray) -> None:
            count = offered[rows]
            number[at] = count
            offered[rows] = count + (found < _NONE)
            skipped = np.flatnonzero((skips[coming[rows]] == count) & (found < _NONE))
            found[skipped] = _NONE
            coming[rows[skipped]] += 1
            rank[at] = found

        rows = np.arange(n)
        while len(rows):
            i = table[rows].argmin(axis=1) + rows * width
            best = rank[i]
            going = np.flatnonzero(best < _NONE)
            rows, i, best = rows[going], i[going], best[going]
            j, h = after[i], before[i]
            k = after[j]
            applied[rows] |= _BITS[number[i]]
            ids[i] = piece = self.table[2][best]
            ids[j], rank[j] = _GONE, _NONE
            after[i], before[k] = k, i
            found = self._ranks(np.concatenate([piece, ids[h]]), np.concatenate([ids[k], piece]))
            offer(rows, i, found[:len(rows)])
            offer(rows, h, found[len(rows):])
        left = ids[inside]
        alive = np.flatnonzero(left != _GONE)
        out, owner = left[alive].astype(np.int32), inside[alive] // width
        if (out < 0).any():  # some symbols are spelled in bytes
            spelled = [self._spell(chr(c), x) for c, x in zip(letters[alive].tolist(), out.tolist())]
            out, owner = np.array(list(chain.from_iterable(spelled)), np.int32), np.repeat(owner, [len(x) for x in spelled])
        return out, np.bincount(owner, minlength=n), offered, applied

    def _spell(self, symbol: str, piece: int) -> list[int]:
        return [piece] if piece >= 0 else [self.first_byte + b for b in symbol.encode()]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Places of the pairs in the order of merging; _NONE if they don't merge."""
        pairs, order, _ = self.table
        wanted = left << 32 | right  # below zero if one of them is
        place = np.minimum(np.searchsorted(pairs, wanted), len(pairs) - 1)
        return np.where(pairs[place] == wanted, order[place], np.int32(_NONE))

    def merge(self, unit: str, skips: Iterable[int] = ()) -> bytes:
        """Ids of one unit: the best merge on the agenda is applied until none is left.
        Candidates for the agenda are numbered as they come up; those in ``skips`` stay off it."""
        look, merges = self.ids.get, self.merges
        ids = [-1 if c == SPACE else look(c, -1) for c in unit]
        n = len(ids)
        after, before, alive = list(range(1, n + 1)), list(range(-1, n - 1)), ids[:]
        skips, number = iter(skips), -1
        skip = next(skips, -1)

        def offered(left: int, right: int) -> tuple[float, int] | None:
            nonlocal number, skip
            found = merges.get((left, right))
            if found:
                number += 1
                if number == skip:
                    skip, found = next(skips, -1), None
            return found

        agenda = []
        for i in range(n - 1):
            found = offered(ids[i], ids[i + 1])
            if found:
                agenda.append((found[0], i, i + 1, ids[i], ids[i + 1], found[1]))
        heapify(agenda)
        while agenda:
            _, i, j, left, right, piece = heappop(agenda)
            if alive[i] != left or j >= n or alive[j] != right or after[i] != j:
                continue  # one of its symbols has merged meanwhile
            alive[i], alive[j] = piece, None
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                found = offered(piece, alive[k])
                if found:
                    heappush(agenda, (found[0], i, k, piece, alive[k], found[1]))
            h = before[i]
            if h >= 0:
                found = offered(alive[h], piece)
                if found:
                    heappush(agenda, (found[0], h, i, alive[h], piece, found[1]))
        out = []
        for c, x in zip(unit, alive):
            if x is not None:
                out += self._spell(c, x)
        return np.array(out, np.int32).tobytes()


class _Slice:
    """The units of some texts (``codes``: each occurrence's place in ``units``) while they are segmented.

    What comes up before a skipped candidate doesn't depend on it, and skips of candidates that are
    not applied anyway change nothing. So occurrences of a unit share a segmentation until one of
    its applied candidates is skipped, and go on with those that have had the same skips until
    then. One without such company is merged by all its draws at once.
    """

    def __init__(self, codec: Codec, units: list[str], codes: np.ndarray, draws: np.ndarray) -> None:
        self.codec, self.units, self.codes, self.draws = codec, units, codes, draws
        self.sizes = np.fromiter(map(len, units), np.int64, len(units))
        self.letters = np.frombuffer("".join(units).encode("utf-32-le"), np.uint32)
        self.starts = np.cumsum(self.sizes) - self.sizes
        #: Segmentations made: ids, their number, candidates that came up, applied ones.
        self.ids: list[np.ndarray] = []
        self.lengths = self.offered = np.zeros(0, np.int64)
        self.applied = np.zeros(0, np.uint64)

    def segment(self) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all occurrences in a row, and how many each has."""
        codes, draws, dropout = self.codes, self.draws, self.codec.dropout
        found = np.full(len(codes), -1)
        short = self.sizes[codes] <= SHORT
        shared = np.flatnonzero(short & (np.bincount(codes, minlength=1)[codes] > 1)) if dropout else np.flatnonzero(short)
        kinds, first, which = np.unique(codes[shared], return_index=True, return_inverse=True)
        found[shared] = self._make(shared[first], np.zeros(len(kinds), np.int64))[which]
        at, nth, skipped = np.full(len(codes), -1), np.zeros(len(codes), np.int64), np.zeros(len(codes), np.uint64)
        while dropout and len(shared):
            shared = self._next_skip(shared, found, at, nth, skipped)
            found[shared] = -1
            shared = shared[at[shared] < 64]  # later skips have no bits to compare
            sets = np.unique(skipped[shared], return_inverse=True)[1]
            _, first, which, times = np.unique(codes[shared] << 32 | sets, return_index=True, return_inverse=True, return_counts=True)
            again = times > 1
            made = np.full(len(times), -1)
            made[again] = self._make(shared[first[again]], nth[shared[first[again]]])
            found[shared] = made[which]
            shared = shared[again[which]]
        alone = np.flatnonzero(short & (found < 0))
        found[alone] = self._make(alone, np.full(len(alone), _NONE))
        long = np.flatnonzero(~short)
        merged = [np.frombuffer(self.codec.merge(self.units[codes[i]], self.codec.skips(draws[i])), np.int32) for i in long.tolist()]
        found[long] = np.arange(len(long)) + len(self.lengths)
        lengths = np.concatenate([self.lengths, np.array([len(x) for x in merged], np.int64)])
        ids = np.concatenate([np.zeros(0, np.int32), *self.ids, *merged])
        return ids[_runs((np.cumsum(lengths) - lengths)[found], lengths[found])], lengths[found]

    def _next_skip(self, going: np.ndarray, found: np.ndarray, at: np.ndarray, nth: np.ndarray,
                   skipped: np.ndarray) -> np.ndarray:
        """Move on to the next skip of an applied candidate; returns the occurrences that have one.
        ``at`` is their last skip, ``nth`` how many they had, and ``skipped`` has a bit for each."""
        out = []
        while len(going):
            at[going] += 1 + self.codec._gaps(self.draws[going], nth[going])
            nth[going] += 1
            going = going[at[going] < self.offered[found[going]]]
            number = at[going]
            skipped[going] |= _BITS[number]
            matters = (number >= 64) | (self.applied[found[going]] & _BITS[number] > 0)
            out.append(going[matters])
            going = going[~matters]
        return np.concatenate([np.zeros(0, np.int64), *out])

    def _make(self, which: np.ndarray, skips: np.ndarray) -> np.ndarray:
        """Merge the units of some occurrences under the first ``skips`` of their draws; returns
        the numbers of the segmentations."""
        order = np.argsort(self.sizes[self.codes[which]], kind="stable")
        made = [(self.lengths, self.offered, self.applied)]
        for a in range(0, len(order), AT_A_TIME):
            part = which[order[a:a + AT_A_TIME]]
            code = self.codes[part]
            sizes = self.sizes[code]
            ids, *rest = self.codec.merge_rows(self.letters[_runs(self.starts[code], sizes)], sizes,
                                               self._skips(part, skips[order[a:a + AT_A_TIME]], 3 * int(sizes.max())))
            self.ids.append(ids)
            made.append(rest)
        numbers = np.empty(len(which), np.int64)
        numbers[order] = np.arange(len(which)) + len(self.lengths)
        self.lengths, self.offered, self.applied = map(np.concatenate, zip(*made))
        return numbers

    def _skips(self, which: np.ndarray, most: np.ndarray, end: int) -> np.ndarray:
        """Candidates below ``end`` that the first ``most`` draws skip, a row for each occurrence."""
        columns, at = [], np.full(len(which), -1)
        while self.codec.dropout and len(columns) < most.max() and at.min() < end:
            at = at + 1 + self.codec._gaps(self.draws[which], len(columns))
            columns.append(np.where(len(columns) < most, at, _NONE))
        return np.stack([*columns, np.full(len(which), _NONE)], axis=1)


def _runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions of all items of runs that begin at ``starts``."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _codec(spark: SparkSession, model_path: str) -> bytes:
    """The model file's bytes; any path that Spark can read."""
    return bytes(spark.read.format("binaryFile").load(model_path).select("content").first()[0])


def encode_documents(docs: DataFrame, model_path: str, dropout: float = 0.0, seed: int = 0) -> DataFrame:
    """``docs`` with a column ``piece_ids``. Null texts get null, empty ones no ids; other
    columns stay as they are (an older ``piece_ids`` is replaced). ``dropout`` is the share
    of candidate merges skipped, drawn by ``seed``, ``doc_id`` (without one, the text) and the
    place in the text."""
    docs = docs.drop("piece_ids")
    model = docs.sparkSession.sparkContext.broadcast(_codec(docs.sparkSession, model_path))
    draw = max(docs.columns, key=len) + "_draw"  # a name that no column has

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec.load(model.value, dropout)
        for batch in slices(batches, chars=AT_ONCE):
            ids = codec.encode(batch["text"].to_pylist(), batch[draw].to_numpy().view(np.uint64))
            sizes = [0 if x is None else len(x) for x in ids]
            flat = np.concatenate([np.zeros(0, np.int32), *[x for x in ids if x is not None]])
            starts = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32),
                              mask=np.array([x is None for x in ids] + [False]))
            rest = batch.select([c for c in batch.schema.names if c != draw])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.ListArray.from_arrays(starts, pa.array(flat))],
                                             [*rest.schema.names, "piece_ids"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), "piece_ids array<int>"])
    key = F.xxhash64(F.lit(seed), "doc_id" if "doc_id" in docs.columns else "text")
    return docs.withColumn(draw, key).mapInArrow(run, schema)


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` with ``piece_ids`` replaced by the text they spell in ``decoded``."""
    model = encoded.sparkSession.sparkContext.broadcast(_codec(encoded.sparkSession, model_path))
    rest = [f for f in encoded.drop("decoded").schema if f.name != "piece_ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = spellings(model.value)
        for batch in batches:
            texts = decode(batch["piece_ids"], spelled)
            yield pa.RecordBatch.from_arrays([*(batch[f.name] for f in rest), pa.array(texts, pa.string())],
                                             [*(f.name for f in rest), "decoded"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rest), "decoded string"])
    return encoded.drop("decoded").mapInArrow(run, schema)


def spellings(model: bytes) -> pa.Array:
    """What each piece of a model spells, by id."""
    p = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [p.id_to_piece(i) for i in range(p.get_piece_size())]
    spelled = [b"" if p.is_control(i) or p.is_unknown(i) or p.is_unused(i) else x.replace(SPACE, " ").encode()
               for i, x in enumerate(pieces)]
    first = pieces.index("<0x00>")
    spelled[first:first + 256] = [bytes([b]) for b in range(256)]
    return pa.array(spelled, pa.large_binary())


def decode(ids: pa.ListArray, spelled: pa.Array) -> list[str | None]:
    """The text of every list of ids, without the space that encoding puts in front."""
    sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
    found = spelled.take(ids.flatten())
    ends = np.frombuffer(found.buffers()[1], np.int64, len(found) + 1)
    data, at = memoryview(found.buffers()[2] or b""), np.concatenate([[0], np.cumsum(sizes)])
    return [None if not ok else bytes(data[ends[a]:ends[b]])[1:].decode("utf-8", "replace")
            for ok, a, b in zip(ids.is_valid().to_pylist(), at[:-1], at[1:])]
