"""A quality classifier: averaged vectors of hashed words and letter runs, and a softmax."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from fieldstack.llm.letter_runs import letter_runs
from fieldstack.llm.words import Words, slices, split_words

RUNS, BUCKETS, DIM = (2, 3, 4), 1 << 16, 8
#: Labelled documents that the model is fitted on, at most, and their characters together.
SAMPLE_DOCUMENTS, SAMPLE_CHARS = 4_000, 12_000_000
EPOCHS, RATE = 8, 4.0


def score_quality(docs: DataFrame, labels: DataFrame, training: Column, sample: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """``doc_id`` and ``score`` (probability of label 1) for every row of ``docs``.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; others and null are ignored). The
    model is fitted on at most ``sample`` labelled ``training`` rows, chosen by a hash of
    their id. Null and empty texts get the score of a text without features; without any
    label all scores are 0.5.
    """
    chosen = (labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality").distinct()
              .where(training).orderBy(F.xxhash64("doc_id"), "quality").limit(sample))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most `sample` rows
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    part = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1000)) < int(1000 * min(1, SAMPLE_CHARS / max(size, 1)))
    rows = texts.where(part).toArrow().combine_chunks().sort_by("doc_id")
    words = split_words(rows["text"].combine_chunks() if len(rows) else pa.array([], pa.string()), lower=False)
    model = docs.sparkSession.sparkContext.broadcast(fit(words, rows["quality"].to_numpy()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = model.value
        for batch in slices(batches):
            scores = predict(split_words(batch["text"], lower=False), weights, bias)
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), pa.array(scores, pa.float64())],
                                             ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def fit(words: Words, labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Stochastic gradient descent over documents. Returned are what each bucket's vector
    adds to the difference of the two outputs, and the difference of their biases."""
    rng = np.random.default_rng(5)
    vectors = rng.uniform(-1 / DIM, 1 / DIM, (BUCKETS, DIM)).astype(np.float32)
    output, bias = np.zeros((2, DIM), np.float32), np.zeros(2, np.float32)
    if not len(labels):
        return np.zeros(BUCKETS, np.float32), 0.0
    runs, starts = letter_runs(words.vocabulary, RUNS, BUCKETS)
    features = []
    for a, b in zip(words.starts[:-1], words.starts[1:]):
        kinds, n = np.unique(words.codes[a:b], return_counts=True)
        sizes = starts[kinds + 1] - starts[kinds]
        at = np.repeat(starts[kinds] - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum()) if len(kinds) else kinds
        sums = np.bincount(runs[at], np.repeat(n, sizes), BUCKETS)
        used = np.flatnonzero(sums)
        features.append((used.astype(np.int32), (sums[used] / max(sums.sum(), 1)).astype(np.float32)))
    steps = EPOCHS * len(labels)
    for step in range(steps):
        if step % len(labels) == 0:
            order = rng.permutation(len(labels))
        at = order[step % len(labels)]
        used, share = features[at]
        mean = share @ vectors[used]
        raw = output @ mean + bias
        wrong = np.exp(raw - raw.max())
        wrong /= wrong.sum()
        wrong[labels[at]] -= 1
        rate = RATE * (1 - step / steps)
        vectors[used] -= rate * share[:, None] * (wrong @ output)
        output -= 0.1 * rate * wrong[:, None] * mean
        bias -= 0.01 * rate * wrong
    return vectors @ (output[1] - output[0]), float(bias[1] - bias[0])


def predict(words: Words, weights: np.ndarray, bias: float) -> np.ndarray:
    """Softmax output for label 1: the average over a text's features, word by word."""
    n = len(words.starts) - 1
    if not len(words.codes):
        return np.full(n, 1 / (1 + np.exp(-bias)))
    runs, starts = letter_runs(words.vocabulary, RUNS, BUCKETS)
    sums, sizes = np.add.reduceat(weights[runs], starts[:-1]), np.diff(starts)
    text = words.text_ids()
    total = np.bincount(text, sums[words.codes], n)
    return 1 / (1 + np.exp(-(total / np.maximum(np.bincount(text, sizes[words.codes], n), 1) + bias)))
