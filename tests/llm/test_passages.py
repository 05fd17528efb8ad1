"""Repeated passages against a plain search for word runs that an earlier text has."""

from __future__ import annotations

import random

import numpy as np

from fieldstack.llm.passages import MIN_PASSAGE, WORD, cut_pieces, remove_repeats

WORDS = [a + b + c for a in ("ka", "lo", "mi", "ne") for b in ("da", "fe", "gi", "po") for c in ("tu", "ve", "sa", "ri")]


def prose(rng: random.Random, n: int) -> str:
    """Made-up sentences of uneven length over several lines."""
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", "", ",", ".", ".\n"]) for _ in range(n))


def words(text: str | None) -> list[str]:
    return [w.lower() for w in WORD.findall(text or "")]


def plain(texts: list[str | None]) -> list[set[int]]:
    """Words of every text that lie in a run of MIN_PASSAGE words which an earlier place has."""
    seen, out = set(), []
    for text in texts:
        w, covered = words(text), set()
        for i in range(len(w) - MIN_PASSAGE + 1):
            run = tuple(w[i:i + MIN_PASSAGE])
            covered |= set(range(i, i + MIN_PASSAGE)) if run in seen else set()
            seen.add(run)
        out.append(covered)
    return out


def test_passages_inside_lines_are_removed_to_the_word(spark):
    rng = random.Random(4)
    shared = [prose(rng, n) for n in (51, 55, 60, 75, 120, 400)]
    texts = [f"{prose(rng, 30)} {p} {prose(rng, 20)}" for p in shared]
    for p in shared * 8:
        texts.append(f"{prose(rng, rng.randrange(90))} {p.upper() if rng.random() < 0.3 else p} {prose(rng, rng.randrange(1, 60))}")
    texts += [None, "", "。", "x" * 50_000, shared[0], f"{shared[2]} {shared[2]}", prose(rng, 30), "好" * 20 + "天地玄黄" * 30]
    docs = spark.createDataFrame([(i, t, "k", "v") for i, t in enumerate(texts)], "doc_id long, text string, runs string, first string")
    rows = {r["doc_id"]: r for r in remove_repeats(docs.union(docs)).collect()}
    assert set(rows) == set(range(len(texts))) and docs.columns + ["removed"] == list(rows[0].asDict())
    missed = extra = total = 0
    for i, (text, repeated) in enumerate(zip(texts, plain(texts))):
        r = rows[i]
        if text is None:
            assert r["text"] is None and r["removed"] == []
            continue
        assert r["text"] == "".join(text[a:b] for a, b in zip([0, *(x["end"] for x in r["removed"])],
                                                               [*(x["start"] for x in r["removed"]), len(text)]))
        assert all(x["first_doc_id"] <= i for x in r["removed"])
        spans = [m.start() for m in WORD.finditer(text)]
        gone = {k for k, at in enumerate(spans) if any(x["start"] <= at < x["end"] for x in r["removed"])}
        missed, extra, total = missed + len(repeated - gone), extra + len(gone - repeated), total + len(repeated)
    assert total > 4000 and missed <= 0.02 * total and extra <= 0.02 * total


def test_rows_that_share_an_id_lose_only_their_own_text(spark):
    rng = random.Random(9)
    passage, other = prose(rng, 80), prose(rng, 100)
    docs = spark.createDataFrame([(1, passage), (2, f"{other} {passage}"), (2, other[::-1]), (None, passage)], "doc_id long, text string")
    got = sorted((str(r["doc_id"]), len(words(r["text"]))) for r in remove_repeats(docs).collect())
    assert got == sorted([("1", 80), ("2", 100), ("2", len(words(other[::-1]))), ("None", 80)])
    assert remove_repeats(docs.limit(0)).count() == 0


def test_copies_are_cut_alike_whatever_surrounds_them():
    rng = np.random.default_rng(3)
    passage = rng.integers(0, 2**60, 70).astype(np.uint64)
    cuts = []
    for _ in range(20):
        before = rng.integers(0, 2**60, rng.integers(0, 40)).astype(np.uint64)
        text = np.concatenate([before, passage, rng.integers(0, 2**60, 9).astype(np.uint64)])
        start, _size = cut_pieces(np.concatenate([before, text]), np.array([0, len(before), len(before) + len(text)]))
        own = start - 2 * len(before)
        cuts.append(set(own[(own > 4) & (own < 66)].tolist()))
    assert all(c == cuts[0] for c in cuts) and len(cuts[0]) > 3
