"""The licence scan against a plain search of the same words."""

from __future__ import annotations

import re

from fieldstack.llm.license_scan import PHRASES, WORD, scan_licenses


def plain(text: str | None) -> tuple:
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for label, phrase in PHRASES for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


# Made-up texts: licences at both ends, split by marks, repeated, and near misses.
TEXTS = [
    None, "", "...", "mit", "MIT License", "the MIT-license and the mit license; CC\nBY", "Permit license by cc",
    "Licensed under the Apache License, Version 2.0. " * 3, "GNU General Public", "gnu GNU General Public License gnu",
    "ÀMIT license é mit license", "word " * 30_000 + "apache license",
]


def test_phrases_equal_a_plain_search(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, run string")
    rows = scan_licenses(docs.union(docs)).collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(rows) == 2 * len(found) == 2 * len(TEXTS) and len({str(r) for r in rows}) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        r = found[i]
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) == plain(text), text
        assert set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(","))


def test_notices_with_changed_words_are_found(spark):
    notice = ("permission is hereby granted free of charge to any person obtaining a copy of this software").split()
    inserted = notice[:7] + ["dear", "reader"] + notice[7:]
    texts = [" ".join(["before"] * 9 + notice), " ".join(inserted), " ".join(notice[:6]), " ".join(reversed(notice))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in scan_licenses(docs).collect()}
    assert [rows[i]["labels"] for i in range(4)] == ["mit", "mit", "", ""]
    assert (rows[0]["notices"][0]["start"], rows[0]["notices"][0]["end"], rows[0]["score"]) == (9, 9 + len(notice), 1.0)
    assert len(rows[1]["notices"]) == 1 and 0.6 <= rows[1]["score"] < 1
    assert 0 < rows[2]["score"] < 0.6 and rows[3]["score"] == 0


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
