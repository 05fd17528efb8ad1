"""Languages of texts, span by span, learned from labelled documents.

The script of a word narrows the candidate languages; hashed letter runs score those that
are left; a Viterbi pass over the words, with a penalty for every switch, turns the scores
into spans. The language of most words is the text's.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from fieldstack.llm.letter_runs import letter_runs
from fieldstack.llm.words import Words, slices, split_words

#: Scripts told apart by their code point ranges; letters outside them count as "other".
SCRIPTS = ("Latin", "Greek", "Cyrillic", "Armenian", "Hebrew", "Arabic", "Devanagari", "Bengali", "Tamil",
           "Thai", "Georgian", "Hangul", "Hiragana", "Katakana", "Han")
RUNS, BUCKETS = (2, 3, 4), 1 << 15
#: Cost of changing the language between two words, and least share of a language's words
#: in a script for the language to be a candidate there.
SWITCH, MIN_SHARE = 8.0, 0.001
UNKNOWN = "und"


@dataclass(frozen=True)
class Languages:
    names: list[str]
    weights: np.ndarray  # log-probability of each letter run (row) in each language
    barred: np.ndarray  # by script and language: not a candidate


def learn_languages(docs: DataFrame, lang: str = "lang") -> Languages:
    """Count the letter runs and scripts of every labelled text. Rows without a label or
    text add nothing. What reaches the driver is one count per language and bucket."""
    width = BUCKETS + len(SCRIPTS) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in slices(batches):
            words = _lower(batch["text"])
            runs, starts, scripts = _features(words)
            labels = batch["lang"].dictionary_encode()
            of_word = np.repeat(np.asarray(labels.indices), words.counts)
            for k, name in enumerate(labels.dictionary.to_pylist()):
                n = np.bincount(words.codes[of_word == k], minlength=len(scripts)).astype(float)
                total = sums.setdefault(name, np.zeros(width))
                total[:BUCKETS] += np.bincount(runs, np.repeat(n, np.diff(starts)), BUCKETS)
                total[BUCKETS:] += np.bincount(scripts[scripts >= 0], n[scripts >= 0], len(SCRIPTS) + 1)
        for name, total in sums.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(total[at])],
                                             ["lang", "bucket", "n"])

    rows = (docs.select(F.col(lang).alias("lang"), "text").where("lang is not null and text is not null")
            .mapInArrow(count, "lang string, bucket long, n double").groupBy("lang", "bucket")
            .agg(F.sum("n").alias("n")).toArrow())
    names = sorted(set(rows["lang"].to_pylist()))
    counts = np.zeros((width, len(names)))
    where = pc.index_in(rows["lang"], pa.array(names, pa.string())).to_numpy()
    counts[rows["bucket"].to_numpy(), where] = rows["n"].to_numpy()
    runs, scripts = counts[:BUCKETS] + 0.5, counts[BUCKETS:]
    barred = scripts < MIN_SHARE * np.maximum(scripts.sum(axis=0), 1)
    barred[barred.all(axis=1)] = False  # a script that no language uses rules none out
    return Languages(names, np.log(runs / runs.sum(axis=0)).astype(np.float32), barred)


def identify_languages(docs: DataFrame, training: Column, lang: str = "lang") -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``spans`` for every row of ``docs``, with what
    the ``training`` rows teach.

    ``score`` is the share of the text's words in the predicted language; ``spans`` lists
    the language and number of words of each stretch. Null texts and texts without a letter
    are ``und`` with score 0; so is every text if no row has a label.
    """
    model = docs.sparkSession.sparkContext.broadcast(learn_languages(docs.where(training), lang))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = model.value
        for batch in slices(batches):
            found = [label(languages, _lower(batch["text"]))] if languages.names else []
            names, scores, spans = found[0] if found else ([UNKNOWN] * len(batch), [0.0] * len(batch), [[]] * len(batch))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(spans, pa.list_(pa.struct([("lang", pa.string()), ("words", pa.int64())])))],
                ["doc_id", "lang_pred", "score", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double, spans array<struct<lang:string,words:long>>")


def label(languages: Languages, words: Words) -> tuple[list[str], list[float], list[list[dict]]]:
    """Language, share of words and spans of every text."""
    runs, starts, scripts = _features(words)
    n, kinds = len(words.starts) - 1, len(languages.names)
    scores = np.zeros((len(scripts), kinds), np.float32)
    if len(scripts):
        scores = np.add.reduceat(languages.weights[runs], starts[:-1]) / len(RUNS)
        scores -= scores.max(axis=1, keepdims=True)
        scores[languages.barred[scripts]] = -1e3
        scores[scripts < 0] = 0
    labels = best_path(scores[words.codes], words.starts, SWITCH)
    lettered = scripts[words.codes] >= 0 if len(scripts) else np.zeros(0, bool)
    votes = np.bincount((words.text_ids() * kinds + labels)[lettered], minlength=n * kinds).reshape(n, kinds)
    best, total = votes.argmax(axis=1), votes.sum(axis=1)
    names = [languages.names[b] if t else UNKNOWN for b, t in zip(best.tolist(), total.tolist())]
    spans = []
    for a, b in zip(words.starts[:-1], words.starts[1:]):
        cut = np.flatnonzero(np.diff(labels[a:b])) + 1
        edges = [0, *cut.tolist(), int(b - a)] if b > a else []
        spans.append([{"lang": languages.names[labels[a + x]], "words": y - x} for x, y in zip(edges, edges[1:])])
    return names, (votes.max(axis=1) / np.maximum(total, 1)).tolist(), spans


def best_path(scores: np.ndarray, starts: np.ndarray, switch: float) -> np.ndarray:
    """For each text, the labels with the highest sum of scores less ``switch`` for every
    change. All texts advance together, the longest ones alone at the end."""
    counts = np.diff(starts)
    order = np.argsort(-counts, kind="stable")
    first, sizes = starts[:-1][order], counts[order]
    active = np.searchsorted(-sizes, -np.arange(1, (sizes[0] if len(sizes) else 0) + 1), "right")
    came = np.zeros(scores.shape, np.min_scalar_type(scores.shape[1]))  # the label before, by label
    total = np.zeros((len(order), scores.shape[1]), np.float32)
    own = np.arange(scores.shape[1], dtype=came.dtype)
    for t, m in enumerate(active.tolist()):
        at, now = first[:m] + t, total[:m]
        if t:
            top = now.argmax(axis=1)
            other = now[np.arange(m), top] - switch
            moved = other[:, None] > now
            came[at] = np.where(moved, top[:, None], own)
            now = np.where(moved, other[:, None], now)
        total[:m] = now + scores[at]
    labels = np.zeros(len(scores), np.int64)
    state = total.argmax(axis=1) if scores.shape[1] else np.zeros(len(order), np.int64)
    for t in range(len(active) - 1, -1, -1):
        m = active[t]
        at = first[:m] + t
        labels[at] = state[:m]
        state[:m] = came[at, state[:m]]
    return labels


def _lower(texts: pa.Array) -> Words:
    words = split_words(texts)
    return Words(words.codes, words.starts, pc.utf8_lower(words.vocabulary))


def _features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letter runs of every distinct word, where they start, and its script (-1: no letter)."""
    vocabulary = words.vocabulary
    scripts = np.where(pc.match_substring_regex(vocabulary, r"\pL").to_numpy(zero_copy_only=False), len(SCRIPTS), -1)
    plain = pc.string_is_ascii(vocabulary).to_numpy(zero_copy_only=False).astype(bool)
    scripts[plain & (scripts >= 0)] = 0
    rest = np.flatnonzero(~plain & (scripts >= 0))
    for k, name in reversed(list(enumerate(SCRIPTS))):
        if len(rest):
            hit = pc.match_substring_regex(vocabulary.take(pa.array(rest)), rf"\p{{{name}}}").to_numpy(zero_copy_only=False)
            scripts[rest[hit.astype(bool)]] = k
    return *letter_runs(vocabulary, RUNS, BUCKETS), scripts
