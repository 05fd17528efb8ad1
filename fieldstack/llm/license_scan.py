"""Licence phrases and notices in texts, found by voting on diagonals.

Every run of words that a text shares with a notice votes for the offset between the two (the
diagonal). A notice that stands in the text collects its votes on one diagonal, or on
neighbouring ones where words were put in or left out. All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from fieldstack.operators.common import bounded_broadcast

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words of the runs by which notices are found. Phrases are one run each.
RUN = 4
#: Words that may be put in or left out within a notice, and the share of its runs that must be there.
SHIFT, MIN_SHARE = 5, 0.6
#: Phrases that name a licence by themselves.
PHRASES = [("gpl", "gnu general public license"), ("apache", "apache license"), ("cc-by", "cc by"), ("mit", "mit license")]
#: Usual notices, with a label for each licence and version.
NOTICES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("cc-by-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0"),
    ("gpl-3.0", "licensed under the GNU General Public License, version 3"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]


def scan_licenses(docs: DataFrame, phrases: list[tuple[str, str]] = PHRASES, notices: list[tuple[str, str]] = NOTICES,
                  min_share: float = MIN_SHARE) -> DataFrame:
    """One row per row of ``docs``: which licences its text names.

    Columns: ``doc_id``, ``n_words``, ``n_base`` (places where a phrase stands), ``first_word``
    and ``last_word`` (where the first and last of them start, in words), ``base_labels`` (of
    the phrases), ``labels`` (also of notices of which at least ``min_share`` is there),
    ``score`` (largest share found of any phrase or notice) and ``notices`` (label, start and
    end in words, and share of every notice found). Words are runs of letters and digits; only
    A-Z are lower-cased. Null and empty texts have no words and no labels; repeated rows
    each have their own.
    """
    known = _known(docs.sparkSession, phrases, notices)
    sizes = sorted({RUN, *(len(text.split()) for _, text in phrases)})
    texts = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), _words(F.coalesce("text", F.lit(""))).alias("words"))
    # One more run, with a hash of its own, stands for the document itself: it keeps those without a match.
    whole = F.array(F.struct(_whole_hash().alias("run"), F.lit(-1).alias("place")))
    # explode_outer, as explode adds a filter that works out all runs a second time.
    runs = (texts.select("doc_id", "row", F.size("words").cast("long").alias("n_words"),
                         F.concat(whole, *(_runs(F.col("words"), k) for k in sizes)).alias("runs"))
            .select("doc_id", "row", "n_words", F.explode_outer("runs").alias("x"))
            .select("doc_id", "row", "n_words", "x.run", "x.place"))
    shared = runs.join(bounded_broadcast(known), "run")
    text = ["doc_id", "row", "n_words"]
    votes = (shared.groupBy(*text, "source", "label", "phrase", "n_runs",
                            F.when(F.col("phrase"), 0).otherwise(F.col("place") - F.col("at")).alias("diagonal"))
             .agg(F.count("*").alias("votes"), F.min("place").alias("start"), F.max("place").alias("end")))
    near = Window.partitionBy("doc_id", "row", "source").orderBy("diagonal").rangeBetween(-SHIFT, SHIFT)
    strongest = F.max(F.struct("votes", -F.col("diagonal"))).over(near)
    merged = votes.select(
        *text, "label", "phrase", "votes", F.col("start").alias("own_start"), F.col("end").alias("own_end"),
        F.min("start").over(near).alias("start"), (F.max("end").over(near) + RUN).alias("end"),
        F.least(F.lit(1.0), F.sum("votes").over(near) / F.col("n_runs")).alias("share"),
        (F.struct("votes", -F.col("diagonal")) == strongest).alias("strongest"))
    base = F.col("phrase")
    notice = ~base & F.col("label").isNotNull() & F.col("strongest") & (F.col("share") >= min_share)
    return merged.groupBy(*text).agg(
        F.coalesce(F.sum(F.when(base, F.col("votes"))), F.lit(0)).alias("n_base"),
        F.min(F.when(base, F.col("own_start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("own_end"))).cast("long").alias("last_word"),
        _joined(F.when(base, F.col("label"))).alias("base_labels"),
        _joined(F.when(base | notice, F.col("label"))).alias("labels"),
        F.coalesce(F.max(F.when(F.col("label").isNotNull(), F.col("share"))), F.lit(0.0)).alias("score"),
        F.sort_array(F.collect_set(F.when(notice, F.struct("label", "start", "end", "share")))).alias("notices"),
    ).drop("row")


def _joined(label: Column) -> Column:
    return F.array_join(F.sort_array(F.collect_set(label)), ",")


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(WORD), F.lit(0))


def _runs(words: Column, k: int) -> Column:
    """Hash and place of every run of ``k`` words."""
    hashed = F.transform(F.sequence(F.lit(0), F.size(words) - k), lambda i: F.struct(
        F.xxhash64(F.lit(k), *(F.get(words, i + j) for j in range(k))).alias("run"), i.alias("place")))
    return F.when(F.size(words) >= k, hashed).otherwise(F.array().cast("array<struct<run:bigint,place:int>>"))


def _whole_hash() -> Column:
    return F.xxhash64(F.lit(0))


def _known(spark, phrases: list[tuple[str, str]], notices: list[tuple[str, str]]) -> DataFrame:
    """Every run of the phrases and notices, with its place in them."""
    parts = []
    for k in sorted({len(text.split()) for _, text in phrases}):
        parts.append((k, True, [(label, text) for label, text in phrases if len(text.split()) == k]))
    parts.append((RUN, False, notices))
    found = spark.range(1).select(_whole_hash().alias("run"), F.lit(-1).alias("at"), F.lit("").alias("source"),
                                  F.lit(None).cast("string").alias("label"), F.lit(False).alias("phrase"), F.lit(1).alias("n_runs"))
    for k, phrase, texts in parts:
        if texts:
            rows = spark.createDataFrame(texts, "label string, source string")
            rows = rows.withColumn("runs", _runs(_words(F.col("source")), k)).withColumn("n_runs", F.size("runs"))
            found = found.union(rows.select(F.explode_outer("runs").alias("x"), "source", "label", "n_runs").select(
                "x.run", "x.place", "source", "label", F.lit(phrase), "n_runs"))
    return found
