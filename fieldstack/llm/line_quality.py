"""Quality rules on whole texts and on lines that recur across a host's documents.

Everything here is DataFrame functions. A line is boilerplate when more than a limit of
unrelated documents of one host hold it; a document that consists mostly of such lines is
depleted and rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from fieldstack.functions import quote
from fieldstack.operators.common import bounded_broadcast
from fieldstack.session import stored

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
#: Fewest words of a document, and largest share of words in repeated three-word runs.
MIN_WORDS, MAX_REPEATED = 50, 0.5
#: Documents of one host that may share a line, and the share of words that must be left.
LINE_DOCUMENTS, MIN_LEFT = 200, 0.3


def quality_verdicts(docs: DataFrame, host: str = "source", line_documents: int = LINE_DOCUMENTS,
                     min_left: float = MIN_LEFT) -> DataFrame:
    """One row per row of ``docs``: its statistics and whether it is kept.

    Columns: ``doc_id``, ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines equal to an earlier one), ``n_repeat_words`` (words in three-word
    runs that occur at least twice), ``base_failed`` (too short or too repetitive),
    ``boilerplate_words`` (words in lines that too many documents of the host share) and
    ``kept``. Null and empty texts have no words and fail. Rows without a host form one
    host; rows that repeat are judged alike. Copies of one document count once for a line, and so
    do near copies while no more documents than the limit share their lines.
    """
    return _judged(docs, host, line_documents, min_left)[0]


def clean_documents(docs: DataFrame, host: str = "source", line_documents: int = LINE_DOCUMENTS,
                    min_left: float = MIN_LEFT) -> DataFrame:
    """The kept rows of ``docs``, with the same columns and their boilerplate lines removed."""
    verdicts, frequent = _judged(docs, host, line_documents, min_left)
    verdicts = verdicts.where("kept").select("doc_id", "text_hash").distinct()
    lines = frequent.groupBy("doc_id", "text_hash").agg(F.collect_set("line").alias("boilerplate"))
    good = verdicts.join(lines, ["doc_id", "text_hash"], "left")
    # Packed, the columns of documents can't clash with those of the verdicts.
    packed = docs.select(F.struct(*[F.col(quote(c)) for c in docs.columns]).alias("row"))
    kept = packed.join(good, F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("row.text") == F.col("text_hash")))
    cleaned = F.array_join(F.filter(F.split("row.text", "\n"),
                                    lambda x: ~F.array_contains("boilerplate", _line_hash(x))), "\n")
    text = F.when(F.col("boilerplate").isNull(), F.col("row.text")).otherwise(cleaned)
    return kept.select(*[(text if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns])


def _line_hash(line: Column) -> Column:
    """Hash of a line's letters in lower case: digits, marks and spacing don't matter. Lines
    without letters, such as rows of numbers, are told apart by their exact trimmed text."""
    letters = F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}]+", " "))
    return F.xxhash64(F.when(letters != "", letters).otherwise(F.regexp_replace(line, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")))


def _judged(docs: DataFrame, host: str, line_documents: int, min_left: float) -> tuple[DataFrame, DataFrame]:
    """The verdicts, and the (document, line) pairs of lines above the limit."""
    rows = docs.select("doc_id", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
                       F.coalesce("text", F.lit("")).alias("body"), F.xxhash64("text").alias("text_hash"))
    rows = rows.withColumns({
        "words": F.regexp_extract_all("body", F.lit(WORD), F.lit(0)),
        "filled": F.filter(F.split("body", "\n"), lambda x: x.rlike(WORD))})
    rows = rows.withColumns({
        "n_words": F.size("words").cast("long"),
        "bits": F.length(F.bin(F.size("words").cast("long")))})
    rows = rows.withColumn("runs", _runs())
    # Blank lines are never boilerplate, whatever kind of space they hold.
    lines = F.transform(F.filter("filled", lambda x: x.rlike(r"[^\s\p{Z}]")), lambda x: F.struct(
        _line_hash(x).alias("line"), F.regexp_count(x, F.lit(WORD)).alias("words")))
    stats = rows.select(
        "doc_id", "text_hash", "host", "n_words",
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("body", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        (F.size("filled") - F.size(F.array_distinct("filled"))).cast("long").alias("n_dup_lines"),
        _covered().alias("n_repeat_words"), lines.alias("lines"))
    stats = stored(stats.withColumn("row", F.monotonically_increasing_id()), "text-statistics")

    seen = stats.select("row", "host", "doc_id", "text_hash", F.explode("lines").alias("x")) \
        .select("row", "host", "doc_id", "text_hash", "x.line", "x.words")
    hits = stored(seen.join(_shared(seen, "text_hash", line_documents), ["host", "line"]), "shared-lines")
    # Near copies are told by the lines that few documents have. Two of these must agree, so
    # that no single line stands for all documents holding it.
    own = (stats.select("row", "text_hash", F.col("lines.line").alias("all"))
           .join(hits.groupBy("row").agg(F.collect_set("line").alias("shared")), "row")
           .select("row", "text_hash", F.array_except("all", "shared").alias("own")))
    signature = F.when(F.size("own") > 0, F.xxhash64(F.array_min("own"), F.array_max("own"))).otherwise(F.col("text_hash"))
    signed = hits.select("row", "host", "line").join(own.select("row", signature.alias("signature")), "row")
    hits = hits.join(_shared(signed, "signature", line_documents), ["host", "line"])
    lost = hits.groupBy("row").agg(F.sum("words").alias("boilerplate_words"))

    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    left = F.col("n_words") - F.col("boilerplate_words")
    verdicts = (stats.drop("lines").join(lost, "row", "left").fillna(0, ["boilerplate_words"])
                .withColumn("base_failed", failed)
                .withColumn("kept", ~failed & (left >= min_left * F.col("n_words")))
                .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        "base_failed", "kept", "boilerplate_words", "text_hash"))
    return verdicts, hits.select("doc_id", "text_hash", "line")


def _shared(lines: DataFrame, by: str, limit: int) -> DataFrame:
    """Lines that more than ``limit`` different values of ``by`` have on one host. They are few, so
    they are sent to all tasks if their checked number allows it: a line that fills a host then
    stays spread over the tasks that hold its documents."""
    frequent = (lines.select("host", "line", by).distinct().groupBy("host", "line").count()
                .where(F.col("count") > limit).select("host", "line"))
    return bounded_broadcast(stored(frequent, "frequent-lines"))


def _runs() -> Column:
    """Sorted hashes of all three-word runs, each with its position in the lowest bits."""
    return F.expr("""
        CASE WHEN n_words < 3 THEN array(0L) ELSE sort_array(transform(sequence(0, int(n_words) - 3), i ->
            coalesce(shiftleft(xxhash64(get(words, i), get(words, i + 1), get(words, i + 2)), bits) | i, 0L))) END""")


def _covered() -> Column:
    """Words in runs whose hash has an equal neighbour in the sorted list."""
    return F.expr("""
        size(array_distinct(flatten(transform(
            filter(runs, (x, i) -> coalesce(shiftright(x, bits) = shiftright(get(runs, i - 1), bits), false)
                                or coalesce(shiftright(x, bits) = shiftright(get(runs, i + 1), bits), false)),
            x -> array(x & (shiftleft(1L, bits) - 1), (x & (shiftleft(1L, bits) - 1)) + 1,
                       (x & (shiftleft(1L, bits) - 1)) + 2)))))""").cast("long")
