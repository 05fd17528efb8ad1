"""Removing long passages that an earlier document already has, wherever they begin and end.

Lines and paragraphs are too coarse where a copied passage starts inside one. Texts are
therefore cut after words that are picked by the words around them, so that copies are cut
alike. Each piece is normalised and hashed; of equal pieces in the corpus the earliest stays.
Runs of later pieces are then compared word by word with what surrounds the earliest ones,
and go if they are long enough.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window, functions as F

from fieldstack.functions import quote
from fieldstack.llm.unit_dedup import cut, join_by_text, repeated_units
from fieldstack.llm.words import mix, slices
from fieldstack.session import stored

#: Words of the shortest passage that is removed.
MIN_PASSAGE = 50
#: A text is cut after a word whose hash is the smallest among this many words on either side,
#: and after LONGEST words at the latest.
AROUND, LONGEST = 4, 64
#: Words beyond a run that can belong to the same passage: one piece, and cuts that differ near its end.
REACH = LONGEST + 2 * AROUND
#: Scripts without spaces between words: each character counts as a word.
_SINGLE = "฀-໿က-႟ក-៿぀-ヿ㐀-䶿一-鿿豈-﫿\U00020000-\U0003ffff"
WORD = re.compile(rf"[{_SINGLE}]|[^\W{_SINGLE}]+")
_STEP = np.uint64(0x9E3779B97F4A7C15)
SPAN = "struct<start:int,end:int,first_doc_id:bigint>"


def remove_repeats(docs: DataFrame, min_passage: int = MIN_PASSAGE, line_words: int = 10) -> DataFrame:
    """``docs`` with the same rows, each text without what earlier documents have, and a column
    ``removed``: the spans taken out, ``[start, end)`` in characters of the original text, with a
    document that has the same text earlier.

    Passages of at least ``min_passage`` words go, and whole lines of at least ``line_words``
    words. Words are compared without case and marks. The occurrence with the smallest
    ``doc_id``, then the first in the text, stays. Null texts stay null; rows without an id lose
    nothing, and repeated rows lose nothing to each other. An older ``removed`` is replaced.
    """
    docs = docs.drop("removed")
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").where("doc_id is not null and text is not null")
    lines = repeated_units(docs, "line", line_words).withColumnRenamed("removed", "lines")
    joined, (runs, lines) = join_by_text(docs, _repeated_runs(texts).join(lines, ["doc_id", "text_hash"], "full"))
    some = runs.isNotNull() | lines.isNotNull()
    spans = F.coalesce(_spans(min_passage)(F.when(some, F.col("text")), runs, lines), F.array().cast(f"array<{SPAN}>"))
    result = joined.withColumn("removed", spans)
    text = F.when(F.size("removed") == 0, F.col("text")).otherwise(cut(F.col("text"), F.col("removed")))
    return result.select(*[text.alias(c) if c == "text" else F.col(quote(c)) for c in docs.columns], "removed")


def _repeated_runs(texts: DataFrame) -> DataFrame:
    """Per text the runs of pieces that an earlier place has, with the words around that place."""
    key = ["doc_id", "text_hash"]
    pieces = stored(texts.mapInArrow(_pieces, "doc_id long, text_hash long, start int, size int, digest long"), "text-pieces")
    place = F.struct(*key, "start")
    first = (pieces.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last"))
             .where("first != last").select("digest", "first"))
    later = pieces.join(first, "digest").where(place != F.col("first"))
    order = Window.partitionBy(*key).orderBy("start")
    end = F.col("start") + F.col("size")
    later = later.select(
        *key, "start", end.alias("end"), "first",
        (F.coalesce(F.lag(end).over(order), F.lit(-1)) != F.col("start")).alias("opens"),
        (F.coalesce(F.lead("start").over(order), F.lit(-1)) != end).alias("closes"))
    # Only the ends of runs need the words around the earlier place.
    before = F.when(F.col("opens"), F.col("first.start"))
    after = F.when(F.col("closes"), F.col("first.start") + F.col("end") - F.col("start"))
    later = stored(later.select(*key, "start", "end", F.col("first.doc_id").alias("source_id"),
                                F.col("first.text_hash").alias("source_hash"), before.alias("before"), after.alias("after")), "repeated-pieces")
    sides = F.array(F.struct(F.col("before").alias("at"), F.lit(True).alias("left")), F.struct(F.col("after").alias("at"), F.lit(False).alias("left")))
    wanted = (later.select("source_id", "source_hash", F.explode(F.filter(sides, lambda x: x["at"].isNotNull())).alias("place"))
              .groupBy("source_id", "source_hash").agg(F.collect_set("place").alias("places")))
    around = (texts.join(wanted, (texts["doc_id"] == wanted["source_id"]) & (texts["text_hash"] == wanted["source_hash"]))
              .select("doc_id", "text_hash", "text", "places")
              .mapInArrow(_surroundings, "source_id long, source_hash long, at int, left boolean, words array<int>"))
    around = stored(around, "surroundings")
    source = ["source_id", "source_hash"]
    later = (later.join(around.where("left").select(*source, F.col("at").alias("before"), F.col("words").alias("left")), [*source, "before"], "left")
             .join(around.where("not left").select(*source, F.col("at").alias("after"), F.col("words").alias("right")), [*source, "after"], "left"))
    return later.groupBy(*key).agg(F.sort_array(F.collect_set(F.struct("start", "end", "source_id", "left", "right"))).alias("runs"))


def _hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in lower case, and where those of each text start."""
    words = [WORD.findall(t) if t else [] for t in texts]
    starts = np.concatenate([[0], np.cumsum([len(w) for w in words])]).astype(np.int64)
    known: dict[str, int] = {}
    flat = np.fromiter((known.setdefault(w, len(known)) for ws in words for w in ws), np.int64, int(starts[-1]))
    each = np.fromiter((xxhash.xxh3_64_intdigest(w.lower()) for w in known), np.uint64, len(known))
    return each[flat], starts


def cut_pieces(hashes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the pieces of all texts start, and how many words they have."""
    n, texts = len(hashes), len(starts) - 1
    text = np.repeat(np.arange(texts), np.diff(starts))
    # Room between texts, so that none is cut by the words of another.
    at = np.arange(n) + (text + 1) * AROUND
    padded = np.full(n + (texts + 1) * AROUND, np.iinfo(np.uint64).max, np.uint64)
    padded[at] = hashes
    smallest = np.ones(n, bool)
    for k in range(1, AROUND + 1):
        smallest &= (hashes < padded[at - k]) & (hashes <= padded[at + k])
    cuts = np.union1d(np.flatnonzero(smallest) + 1, starts)
    sizes = np.diff(cuts)
    parts = -(-sizes // LONGEST)
    first = np.cumsum(parts) - parts
    begin = np.repeat(cuts[:-1], parts) + LONGEST * (np.arange(parts.sum()) - np.repeat(first, parts))
    return begin, np.diff(np.append(begin, n))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        hashes, starts = _hashes(batch["text"].to_pylist())
        if not len(hashes):
            continue
        begin, sizes = cut_pieces(hashes, starts)
        place = np.arange(len(hashes)) - np.repeat(begin, sizes)
        digest = np.add.reduceat(mix(hashes + (place + 1).astype(np.uint64) * _STEP), begin)
        text = np.searchsorted(starts, begin, "right") - 1
        rows = pa.array(text)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"].take(rows), batch["text_hash"].take(rows), pa.array((begin - starts[text]).astype(np.int32)),
             pa.array(sizes.astype(np.int32)), pa.array(digest.view(np.int64))], ["doc_id", "text_hash", "start", "size", "digest"])


def _short(hashes: np.ndarray) -> np.ndarray:
    """Half of each hash: enough to compare neighbouring words, and half as much to send."""
    return hashes.astype(np.uint32).view(np.int32)


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words before (nearest first) or after each wanted place."""
    names = ["source_id", "source_hash", "at", "left", "words"]
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.list_(pa.int32())]
    for batch in slices(batches):
        hashes, starts = _hashes(batch["text"].to_pylist())
        hashes = _short(hashes)
        rows = [(doc, same, at, left, own[max(0, at - REACH):at][::-1] if left else own[at:at + REACH])
                for i, (doc, same, places) in enumerate(zip(*(batch[c].to_pylist() for c in ("doc_id", "text_hash", "places"))))
                for own in [hashes[starts[i]:starts[i + 1]]] for at, left in [(p["at"], p["left"]) for p in places]]
        for k in range(0, len(rows), 10_000):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows[k:k + 10_000]), kinds)], names)


def _spans(min_passage: int):
    @F.pandas_udf(f"array<{SPAN}>")
    def spans(texts: pd.Series, runs: pd.Series, lines: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else removed_spans(t, r, x, min_passage) for t, r, x in zip(texts, runs, lines)], dtype=object)
    return spans


def removed_spans(text: str, runs: list[dict] | None, lines: list[dict] | None, min_passage: int) -> list[dict]:
    """Spans to take out of one text: long runs, with all words around them that the earlier
    place has too, and whole lines; those that meet are joined."""
    found = [(x["start"], x["end"], x["first_doc_id"]) for x in (lines if lines is not None else [])]
    if runs is not None and len(runs):
        hashes = _short(_hashes([text])[0])
        passages: list[list[int]] = []
        for run in runs:
            start, end = run["start"], run["end"]
            start -= _alike(hashes[max(0, start - REACH):start][::-1], run["left"])
            end += _alike(hashes[end:end + REACH], run["right"])
            if passages and start <= passages[-1][1]:
                passages[-1][1] = max(end, passages[-1][1])
            else:
                passages.append([start, end, run["source_id"]])
        long = [p for p in passages if p[1] - p[0] >= min_passage]
        places = [m.span() for m in WORD.finditer(text)] if long else []
        for start, end, source in long:
            # Marks that hang on the last word, and one space, go with it.
            last = re.compile(r"[^\w\s]*\s?").match(text, places[end - 1][1]).end()
            found.append((places[start][0], last, source))
    out: list[dict] = []
    for start, end, source in sorted(found):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(end, out[-1]["end"])
        else:
            out.append({"start": start, "end": end, "first_doc_id": source})
    return out


def _alike(own: np.ndarray, other: np.ndarray | None) -> int:
    """How many words at the beginning are equal."""
    if other is None:
        return 0
    n = min(len(own), len(other))
    differ = np.flatnonzero(own[:n] != np.asarray(other[:n], np.int32))
    return int(differ[0]) if len(differ) else n
