"""Corpus operators on small made-up tables, against brute force, round trips and known answers."""

from __future__ import annotations

import hashlib
import os
import random
import tempfile

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fieldstack.llm import (bilinear_lm, components, decontaminate, language_id, line_quality, near_dedup,
                            quality_model, sentencepiece_codec, unit_dedup, url_filter, warc)
from fieldstack.llm.jobs import model_path

DOCS = "doc_id long, text string, lang string, source string, node string, word string"
WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "sa") for b in ("da", "fe", "gi", "po", "tu", "ve")]
ODD = [None, "", "  \n\t ", "x" * 30_000, "one", "é ▁ 中𐍈\x00 \r\n\r\n"]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def table(spark, texts, **columns):
    """Documents with columns whose names operators use inside."""
    rows = [(i, t, columns.get("lang", {}).get(i), None if i % 2 else "h", "n", "w") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def test_components(spark):
    chain = [(i, i + 1) for i in range(1, 40)] + [(50, 51), (60, 60), (None, 3), (50, 51)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, 50: 50, 51: 50}


def test_near_duplicates_match_brute_force(spark):
    base = prose(1, 120).split()
    texts = [" ".join(base)] * 3
    for k in range(40):  # copies with a few words changed
        words = base[:]
        for at in random.Random(k).sample(range(120), k % 7):
            words[at] = f"new{k}"
        texts.append(" ".join(words))
    texts += [prose(s, 60) for s in range(2, 12)] + ODD + ["a b c"] * 2
    sets = [None if not (t or "").split() else {tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))}
            for t in texts for w in [(t or "").split()]]
    parent = list(range(len(texts)))

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                x, y = sorted((root(i), root(j)))
                parent[y] = x
    got = near_dedup.near_duplicates(table(spark, texts), 4, 80).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: root(i) for i in range(len(texts))}
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(s or ()) for i, s in enumerate(sets)}


def test_quality_statistics(spark):
    text = "a b c d\na b c x\n a # é\n\n a # é\n" + prose(3, 60)
    rows = {r.doc_id: r for r in line_quality.quality_verdicts(table(spark, [text, *ODD, "r s t " * 30])).collect()}
    assert (rows[0].n_words, rows[0].n_symbols, rows[0].n_dup_lines) == (74, 2, 1)
    words = text.split()
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(3)}
    assert rows[0].n_repeat_words == len(covered) and rows[0].word_chars == sum(map(len, words))
    assert rows[0].kept and not any(rows[i].kept for i in range(1, 8)) and rows[7].n_repeat_words == 90


def test_boilerplate_lines_go(spark):
    menu = "Home news about contact imprint terms privacy"
    texts = [f"{menu}\n{prose(s, 60)}" for s in range(8)] + [f"{menu}\n" * 9 + "own words " + prose(99, 3)]
    docs = table(spark, texts).withColumn("source", F.lit("h"))
    kept = {r.doc_id: r.text for r in line_quality.clean_documents(docs, line_documents=5).collect()}
    assert kept == {i: prose(i, 60) for i in range(8)}
    clash = docs.withColumns({"_id": F.lit(1), "_hash": F.lit(2), "boilerplate": F.lit("x"), "text_hash": F.lit(3)})
    again = line_quality.clean_documents(clash, line_documents=5)
    assert again.columns == clash.columns and {r.doc_id: r.text for r in again.collect()} == kept


def test_pages_that_are_mainly_template_are_rejected(spark):
    template = "\n".join(prose(s, 8) for s in range(200, 220))
    texts = [f"{template}\n{prose(s, 9)}\n{prose(s + 500, 9)}" for s in range(40)]
    copied = "\n".join(prose(s, 12) for s in range(300, 306))
    docs = table(spark, texts + [copied] * 40).withColumn("source", F.lit("h"))
    rows = line_quality.quality_verdicts(docs, line_documents=30).collect()
    assert {r.doc_id: (r.boilerplate_words, r.kept) for r in rows} == {
        i: (160, False) if i < 40 else (0, True) for i in range(80)}


def test_number_rows_and_blank_lines_stay(spark):
    texts = [f"{prose(s, 60)}\n\n{s} {s + 1}.5 | 7\n\u00a0\n-----\n{s * 3}" for s in range(12)]
    docs = table(spark, texts).withColumn("source", F.lit("h"))
    kept = {r.doc_id: r.text for r in line_quality.clean_documents(docs, line_documents=5).collect()}
    assert kept == {i: t.replace("-----\n", "") for i, t in enumerate(texts)}


def test_repeated_lines(spark):
    line = prose(5, 20)
    docs = table(spark, [f"{line}\nfirst", f"second\n{line.upper()}\nend", line, None, ""])
    got = {r.doc_id: r.text for r in unit_dedup.drop_repeated_units(docs).collect()}
    assert got == {0: f"{line}\nfirst", 1: "second\nend", 2: "", 3: None, 4: ""}
    spans = {r.doc_id: r.removed for r in unit_dedup.repeated_units(docs).collect()}
    assert [tuple(x) for x in spans[1]] == [(7, 8 + len(line), 0, 0)]
    # Rows that share an id keep texts of their own, whatever the other columns are called.
    twins = spark.createDataFrame([(1, line, "a"), (2, f"x\n{line}", "b"), (2, "quite another text", "c")], "doc_id long, text string, removed string")
    assert sorted(map(tuple, unit_dedup.drop_repeated_units(twins).collect())) == [
        (1, line, "a"), (2, "quite another text", "c"), (2, "x\n", "b")]


def test_reordered_test_items_are_found(spark):
    item = prose(7, 40).split()
    moved = " ".join(item[20:] + ["gap"] + item[:20])
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short")], "item_id int, text string")
    docs = table(spark, [f"{prose(8, 30)} {moved.upper()}, {prose(9, 30)}", prose(10, 90), *ODD])
    got = decontaminate.contaminated_documents(docs, items).collect()
    assert [(r.doc_id, r.item_id, r.coverage, r.n_tiles) for r in got] == [(0, 1, 1.0, 2)]
    assert decontaminate.drop_contaminated(docs, items).count() == docs.count() - 1
    assert decontaminate.contaminated_documents(docs, items.where("item_id > 1")).count() == 0


def test_short_and_unspaced_test_items_are_found(spark):
    items = spark.createDataFrame([(1, "Which gas do green plants take up?"), (2, "植物在光合作用中吸收哪一种气体？"), (3, "true or false")],
                                  "item_id int, text string")
    docs = table(spark, ["He asked: which gas do green plants take up -- and why?", "问题：植物在光合作用中吸收哪一种气体？请回答。",
                         "which gas do green animals take up, true or false", "which gas do green plants need to take up",
                         "植物的种类很多，气体也是。"])
    got = decontaminate.contaminated_documents(docs, items).collect()
    assert {(r.doc_id, r.item_id, r.coverage) for r in got} == {(0, 1, 1.0), (1, 2, 1.0)}


def test_pieces_spell_their_text(spark):
    import sentencepiece
    path = model_path()
    docs = table(spark, [*ODD, "  Two  words\n", prose(1, 50)])
    for dropout in (0.0, 0.3):
        encoded = sentencepiece_codec.encode_documents(docs, path, dropout, seed=3)
        back = sentencepiece_codec.decode_documents(encoded, path).collect()
        assert len(back) == 8 and all(r.decoded == r.text for r in back)
    plain = sentencepiece.SentencePieceProcessor(model_file=path.removeprefix("file://"))
    same = sentencepiece_codec.encode_documents(docs, path).where("doc_id > 5").collect()
    assert all(r.piece_ids == plain.encode(r.text) for r in same)


def test_merging_many_units_equals_the_agenda():
    model = open(model_path().removeprefix("file://"), "rb").read()
    codec = sentencepiece_codec.Codec.load(model, 0.2)
    units = [" " + w for w in WORDS] + [" über", "中", "   ", " aaaaaaa", " international", " x" + "ab" * 40]
    texts, keys = ["".join(units)[1:]] * 30, np.arange(30).astype(np.uint64)
    for ids, key in zip(codec.encode(texts, keys), keys):
        draws = sentencepiece_codec.mix(key + np.arange(200).astype(np.uint64) * sentencepiece_codec._STEP)
        split = sentencepiece_codec.re.findall(codec.units, " " + texts[0])
        assert ids.tobytes() == b"".join(codec.merge(u, codec.skips(d)) for u, d in zip(split, draws))


def test_skips_take_little_more_merging(monkeypatch):
    rng, looked_up = random.Random(6), []
    text = " ".join("".join(rng.choices(WORDS, k=3)) for _ in range(5_000)) + " kada mife" * 2_000
    codec = sentencepiece_codec.Codec.load(open(model_path().removeprefix("file://"), "rb").read(), 0.1)
    look = sentencepiece_codec.Codec._ranks
    monkeypatch.setattr(sentencepiece_codec.Codec, "_ranks", lambda self, a, b: looked_up.append(len(a)) or look(self, a, b))
    keys = np.arange(3).astype(np.uint64)
    ids, nothing, empty = codec.encode([text, None, ""], keys)
    assert nothing is None and len(empty) == 0 and codec.encode([None], keys[:1]) == [None]
    assert sum(looked_up) < 40 * 5_000  # pairs of pieces; a rare word is merged once, not once for each skip
    units = sentencepiece_codec.re.findall(codec.units, " " + text)
    draws = sentencepiece_codec.mix(np.arange(len(units)).astype(np.uint64) * sentencepiece_codec._STEP)
    assert ids.tobytes() == b"".join(codec.merge(u, codec.skips(d)) for u, d in zip(units, draws))


def test_every_occurrence_is_split_by_its_own_draws(spark):
    docs = table(spark, ["\n".join(["international"] * 400)] * 2)
    runs = [{r.doc_id: r.piece_ids for r in sentencepiece_codec.encode_documents(docs, model_path(), 0.1, s).collect()}
            for s in (3, 3, 4)]
    assert runs[0] == runs[1] and runs[0][0] != runs[0][1] and runs[0][0] != runs[2][0]
    end = runs[0][0][[i for i, x in enumerate(runs[0][0]) if runs[0][0].count(x) == 399][0]]
    lines = " ".join(map(str, runs[0][0])).split(f" {end} ")
    assert len(lines) == 400 and len(set(lines[1:])) > 10
    assert max(map(lines.count, set(lines))) > 100  # most often little or nothing is skipped


def test_url_rules_and_aliases(spark):
    link = '<link rel="canonical" href="{}">'
    rows = [(1, "http://A.bad.org/x/1?q#f", None), (2, "https://ok.net/a", link.format("http://a.bad.org/x/1?q")),
            (3, "https://good.net/b", link.format("https://ok.net/a")), (4, None, ""), (5, "no scheme", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    rules = [("bad.org", "/", "allow"), ("bad.org", "/x", "block")]

    def verdicts(extra=()):
        got = url_filter.judge_urls(pages, spark.createDataFrame([*rules, *extra], url_filter.RULES)).collect()
        return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got}

    assert verdicts() == {1: ("a.bad.org", "/x/1", "bad.org/x", "block"), 2: ("ok.net", "/a", None, "block"),
                          3: ("good.net", "/b", None, "block"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow")}
    assert verdicts([("good.net", "/", "allow")])[2][3] == "allow"


def test_links_are_resolved_like_in_a_browser(spark):
    page = "https://www.a.org/x/y/page.html?q=1#top"
    links = ["other.html", "./other.html", "../up", "../../../up?n=../1", "?id=3", "#part", "/root", "//b.net/c", "http://b.net/c",
             "mailto:someone", "", "a?u=http://c.net/"]
    rows = [(page, link) for link in links] + [(None, "other.html"), ("no scheme", "other.html"), ("http://a.org", "p"), (page, None)]
    df = spark.createDataFrame(rows, "url string, link string")
    got = [r[0] for r in df.select(url_filter.address_of(url_filter.absolute(F.col("url"), F.col("link")))).collect()]
    assert got == ["a.org/x/y/other.html", "a.org/x/y/other.html", "a.org/x/up", "a.org/up?n=../1", "a.org/x/y/page.html?id=3",
                   "a.org/x/y/page.html?q=1", "a.org/root", "b.net/c", "b.net/c", None, None, "a.org/x/y/a?u=http://c.net/",
                   None, None, "a.org/p", None]
    link = '<link rel="canonical" href="{}">'
    pages = spark.createDataFrame([(1, "http://a.org/bad/1", None), (2, "http://a.org/b/2?p=1", link.format("../bad/1"))],
                                  "page_id long, url string, html string")
    rules = spark.createDataFrame([("a.org", "/bad", "block")], url_filter.RULES)
    assert {r.page_id: r.verdict for r in url_filter.judge_urls(pages, rules).collect()} == {1: "block", 2: "block"}


def test_archives_round_trip(spark):
    big = "é\r\n\r\nWARC/1.1\r\n" * 9_000  # holds the separator of records
    pages = {1: "same" * 300, 2: "same" * 300, 3: big, 4: None, 5: "small", 6: "small"}
    df = spark.createDataFrame([(i, "http://x/\n", h) for i, h in pages.items()], "page_id long, url string, html string")
    path = os.path.join(tempfile.mkdtemp(), "archives")
    warc.write_archives(df, path)
    got = {r.record_id[10:-1]: r for r in warc.reassemble(warc.read_records(spark, path)).collect()}
    assert len(got) == 6 and all(r.complete for r in got.values())
    assert got["1"].record_type == "revisit" and got["1"].refers_to == "<urn:page:2>" and got["1"].declared_bytes == 1200
    assert got["1"].payload_digest == "sha1:" + hashlib.sha1(b"same" * 300).hexdigest()
    assert all(bytes(got[str(i)].payload) == (pages[i] or "").encode() for i in range(2, 7))
    lost = warc.read_records(spark, path).where("coalesce(segment, 1) != 2")
    assert [r.record_id for r in warc.reassemble(lost).where("not complete").collect()] == ["<urn:page:3>"]


def test_repeated_long_records_are_whole(spark):
    big = "".join(f"{i} é\n" for i in range(9_000))
    df = spark.createDataFrame([(1, "http://x/", big)] * 2, "page_id long, url string, html string")
    path = os.path.join(tempfile.mkdtemp(), "archives")
    warc.write_archives(df, path)
    got = warc.reassemble(warc.read_records(spark, path)).where("record_type != 'revisit'").collect()
    assert got and all(r.complete and bytes(r.payload) == big.encode() for r in got)


def test_language_model_normalises_and_beats_word_counts(spark):
    counts = np.random.default_rng(0).poisson(2.0, (8 + bilinear_lm.ENDINGS, 8)).astype(np.float32)
    table_ = bilinear_lm._log_table(bilinear_lm.contrast(counts))
    assert np.allclose((10.0 ** table_).sum(axis=1), 1, atol=1e-4)
    texts = [" ".join(["north south"] * 20 + ["east west"] * 20) for _ in range(20)] + [None, "unseen word"]
    got = bilinear_lm.score_documents(table(spark, texts), F.col("doc_id") < 10).collect()
    assert all(r.score > r.base_score for r in got if r.doc_id < 20)
    by = {r.doc_id: r for r in got}
    assert (by[0].n_tokens, by[0].n_known, by[0].train_tokens) == (81, 81, 810)
    assert by[20].base_score == pytest.approx(np.log10(11 / (810 + 5 + 1))) and by[21].n_known == 1


@pytest.mark.parametrize("sent", [500_000, 10])
def test_context_tells_rare_words_apart(spark, monkeypatch, sent):
    monkeypatch.setattr(bilinear_lm, "FREQUENT", 2)
    monkeypatch.setattr(bilinear_lm, "SENT_COUNTS", sent)
    rng = random.Random(4)
    texts = [" ".join(f"{side} {side}{rng.randrange(20)}" for side in rng.choices(["north", "south"], k=60)) for _ in range(60)]
    kinds = [f"{side}{i}" for side in ("north", "south") for i in range(20)]
    docs = table(spark, [*texts, "north", *(f"north {w}" for w in [*kinds, "north", "south", "unseen"])])
    got = {r.doc_id: r.score for r in bilinear_lm.score_documents(docs, F.col("doc_id") < 60).collect()}
    assert min(got[61 + i] for i in range(20)) > max(got[81 + i] for i in range(20))


def test_weights_are_the_sums_of_all_words():
    rng = np.random.default_rng(3)
    axes, vectors, n = rng.normal(size=(5, 32)).astype(np.float32), (rng.normal(size=(9, 32)) / 9).astype(np.float16), np.arange(1, 10)
    batch = pa.record_batch({"n": n, "words": np.ones(9, np.int64), "vector": pa.array([v.tobytes() for v in vectors])})
    weights = next(bilinear_lm._weights(iter([batch]), axes))["weight"].to_pylist()
    assert weights == pytest.approx([((n + 1) * 10 ** bilinear_lm._lifts(vectors, np.tile(x, (9, 1)))).sum() for x in axes], rel=1e-4)


def test_languages_and_spans(spark):
    german, english = "der hund und die katze schlafen nicht", "the dog and the cat are not asleep"
    lang = {i: "de" if i % 2 else "en" for i in range(20)}
    texts = [german if i % 2 else english for i in range(20)] + [f"{english} {english} {german}", None, "12 -", "Жук"]
    got = {r.doc_id: r for r in language_id.identify_languages(table(spark, texts, lang=lang), F.col("doc_id") < 20).collect()}
    assert all(got[i].lang_pred == lang[i] for i in range(20))
    assert [tuple(x) for x in got[20].spans] == [("en", 16), ("de", 7)] and got[20].lang_pred == "en"
    assert got[21].lang_pred == got[22].lang_pred == "und" and got[23].lang_pred in ("de", "en")


def test_best_path_is_the_best():
    rng = np.random.default_rng(2)
    scores, starts = rng.normal(size=(9, 2)).astype(np.float32), np.array([0, 5, 5, 9])
    labels = language_id.best_path(scores, starts, 0.7)
    for a, b in ((0, 5), (5, 9)):
        def total(path):
            return sum(scores[a + i, x] for i, x in enumerate(path)) - 0.7 * sum(x != y for x, y in zip(path, path[1:]))
        every = [[k >> i & 1 for i in range(b - a)] for k in range(1 << (b - a))]
        assert total(labels[a:b].tolist()) == pytest.approx(max(map(total, every)))


def test_quality_scores(spark):
    texts = [prose(i, 40) if i % 2 else "### BUY!! *** NOW!! $$$ " * 8 for i in range(80)] + ODD
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)] + [(3, None)], "doc_id long, quality int")
    got = {r.doc_id: r.score for r in quality_model.score_quality(table(spark, texts), labels, F.col("doc_id") < 60).collect()}
    assert min(got[i] for i in range(61, 80, 2)) > max(got[i] for i in range(60, 80, 2)) and len(got) == 86
    none = quality_model.score_quality(table(spark, texts), labels, F.lit(False)).collect()
    assert {r.score for r in none} == {0.5}


def test_empty_tables(spark):
    docs = table(spark, ["x"]).where("doc_id < 0")
    items = spark.createDataFrame([], "item_id int, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert near_dedup.near_duplicates(docs).count() == 0
    assert line_quality.clean_documents(docs).count() == 0
    assert unit_dedup.drop_repeated_units(docs).count() == 0
    assert decontaminate.drop_contaminated(docs, items).count() == 0
    assert bilinear_lm.score_documents(docs, F.lit(True)).count() == 0
    assert language_id.identify_languages(docs, F.lit(True)).count() == 0
    assert quality_model.score_quality(docs, labels, F.lit(True)).count() == 0


def test_similar_sets_share_a_list():
    """Sets at exactly the threshold, small ones included, must meet in some list."""
    random = np.random.default_rng(5)
    for size in (5, 9, 20, 65, 150, 600):
        common = -(-80 * 2 * size // 180)  # equal sizes with similarity 0.8 or just above
        for _ in range(100):
            values = random.integers(0, 2**63, 2 * size - common).astype(np.uint64)
            keys = [{int(k) for c in near_dedup.class_counts(size, 80) for k in near_dedup._list_keys(np.sort(part), c)}
                    for part in (values[:size], values[size - common:])]
            assert keys[0] & keys[1]


def test_paths_over_many_languages():
    scores = np.zeros((6, 300), np.float32)
    scores[:3, 299], scores[3:, 200] = 5, 5
    assert language_id.best_path(scores, np.array([0, 6]), 1.0).tolist() == [299] * 3 + [200] * 3
