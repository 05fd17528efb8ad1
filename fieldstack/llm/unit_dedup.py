"""Removing lines or paragraphs that an earlier document already has.

Every unit is normalised and hashed; of equal units in the whole corpus the earliest
ranked one stays. Removed units are reported with their offsets in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from fieldstack.functions import quote
from fieldstack.llm.words import slices

#: Shorter units (headings, list marks, set phrases) may recur.
MIN_WORDS = 10
SEPARATORS = {"line": "\n", "paragraph": "\n\n"}
SPAN = "array<struct<start:int,end:int,first_doc_id:long,first_start:int>>"


def repeated_units(docs: DataFrame, unit: str = "line", min_words: int = MIN_WORDS) -> DataFrame:
    """Units to remove, one row per text that loses any: ``doc_id``, ``text_hash`` and ``removed``, a
    list of spans ``[start, end)`` in code points, each with the document and offset of the
    occurrence that stays (the smallest ``doc_id``, then the smallest offset).

    Units are compared by their lower-case letters and digits. Null and empty texts have no
    units; rows without an id are ignored, and repeated rows lose nothing to each other.
    """
    mark = SEPARATORS[unit]

    def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [(*key, *x) for *key, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "text_hash", "text")))
                     for x in hashed_units(text or "", mark, min_words)]
            columns = list(zip(*found)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()))],
                ["doc_id", "text_hash", "start", "end", "digest"])

    found = (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").where(F.col("doc_id").isNotNull())
             .mapInArrow(units, "doc_id long, text_hash long, start int, end int, digest binary"))
    place = F.struct("doc_id", "text_hash", "start")
    first = (found.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last"))
             .where("first != last").select("digest", "first"))
    spare = found.join(first, "digest").where(place != F.col("first"))
    span = F.struct("start", "end", F.col("first.doc_id").alias("first_doc_id"), F.col("first.start").alias("first_start"))
    return spare.groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set(span)).cast(SPAN).alias("removed"))


def drop_repeated_units(docs: DataFrame, unit: str = "line", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with the same rows and columns, each text without its repeated units."""
    joined, (spans,) = join_by_text(docs, repeated_units(docs, unit, min_words))
    text = F.when(spans.isNull(), F.col("text")).otherwise(cut(F.col("text"), spans))
    return joined.select(*[text.alias(c) if c == "text" else F.col(quote(c)) for c in docs.columns])


def join_by_text(docs: DataFrame, found: DataFrame) -> tuple[DataFrame, list[Column]]:
    """``docs`` with what was ``found`` for their ``doc_id`` and ``text_hash``, and its other
    columns, named apart from those of ``docs``."""
    taken, names = {c.lower() for c in docs.columns}, {}
    for c in found.columns:
        names[c] = c
        while names[c].lower() in taken:
            names[c] += "_found"
        taken.add(names[c].lower())
    found = found.select(*[F.col(c).alias(n) for c, n in names.items()])
    same = (F.col("doc_id") == F.col(names["doc_id"])) & (F.xxhash64("text") == F.col(names["text_hash"]))
    return docs.join(found, same, "left"), [F.col(n) for c, n in names.items() if c not in ("doc_id", "text_hash")]


def cut(text: Column, spans: Column) -> Column:
    """What lies between the spans."""
    def end(i: Column) -> Column:
        return F.coalesce(F.get(spans, i)["end"], F.lit(0))

    def kept(i: Column) -> Column:
        return F.substring(text, end(i - 1) + 1, F.coalesce(F.get(spans, i)["start"], F.length(text)) - end(i - 1))
    return F.array_join(F.transform(F.sequence(F.lit(0), F.size(spans)), kept), "")


def hashed_units(text: str, mark: str, min_words: int) -> Iterator[tuple[int, int, bytes]]:
    """Start, end (with the separator) and digest of every unit with enough words."""
    at = 0
    for part in text.split(mark):
        end = min(at + len(part) + len(mark), len(text))
        words = re.findall(r"\w+", part.lower())
        if len(words) >= min_words:
            yield at, end, xxhash.xxh3_128_digest(" ".join(words))
        at = end
