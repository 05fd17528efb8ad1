"""A log-bilinear language model and the log-probabilities it gives to whole texts.

Frequent words are predicted one by one from the word before; for all others the model first
predicts their class and then the word in it. A context's vector times the vectors of all
outcomes gives the model's scores. Training contrasts real continuations with noise words.
Every word of the class has a vector too, the shrunken mean of the contexts it follows, which
raises or lowers its smoothed corpus count by context. Scoring uses the exact normalisation
over all words, so the probabilities of all word types (unseen ones counting as one type) sum
to one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from fieldstack.llm.words import Words, slices, split_words
from fieldstack.session import stored

#: Words with vectors of their own, and classes of other context words by their last letters.
FREQUENT, ENDINGS = 2048, 1024
#: Vector length, noise words for every real one, steps, learning rate, pull of vectors to zero.
DIM, NOISE, STEPS, RATE, PULL = 32, 10, 60, 0.08, 4.0
#: Pull of the other words' vectors to zero, in occurrences.
SHRINK = 30.0
#: Most word counts sent to the executors (80 bytes each, with vectors); rarer words are joined instead.
SENT_COUNTS = 500_000


@dataclass(frozen=True)
class Lexicon:
    """The most frequent words by hash: counts, and places among the outcomes of the model."""
    hashes: np.ndarray
    counts: np.ndarray
    outcomes: np.ndarray
    end: int

    @staticmethod
    def of(hashes: np.ndarray, counts: np.ndarray) -> Lexicon:
        order = np.argsort(hashes)
        hashes, counts = hashes[order], counts[order]
        best = np.lexsort((hashes, -counts))[:FREQUENT]
        outcomes = np.full(len(hashes), len(best) + 1, np.int64)  # after the end comes the class of all others
        outcomes[best] = np.arange(len(best))
        return Lexicon(hashes, counts, outcomes, len(best))

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count (-1: not in this lexicon) and outcome of every word."""
        if not len(self.hashes):
            return np.full(len(hashes), -1), np.full(len(hashes), self.end + 1)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        found = self.hashes[at] == hashes
        return np.where(found, self.counts[at], -1), np.where(found, self.outcomes[at], self.end + 1)

    def steps(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Context and outcome of every token, where each text's tokens start, and the hash
        and count of every distinct word. The end follows each text's last word."""
        hashes = words.hashes().view(np.int64)
        counts, outcomes = self.look_up(hashes)
        endings = pc.utf8_slice_codeunits(words.vocabulary, -3).dictionary_encode()
        kinds = np.array([xxhash.xxh3_64_intdigest(x) % ENDINGS for x in endings.dictionary.to_pylist()], np.int64)
        contexts = outcomes if not len(kinds) else np.where(
            outcomes < self.end, outcomes, self.end + 2 + kinds[np.asarray(endings.indices)])
        n = len(words.starts) - 1
        starts = words.starts + np.arange(n + 1)
        ends = starts[1:] - 1
        is_word = np.ones(starts[-1], bool)
        is_word[ends] = False
        outcome, context = np.full(starts[-1], self.end), np.full(starts[-1], self.end)
        outcome[is_word] = outcomes[words.codes]
        after = np.zeros(starts[-1], bool)  # tokens that follow a word
        after[1:] = is_word[:-1]
        context[after] = contexts[words.codes]
        return context, outcome, starts, hashes, counts


def score_documents(docs: DataFrame, training: Column) -> DataFrame:
    """Log10 probability of every text under a model of the ``training`` rows.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (smoothed single-word counts) and ``score``
    (this model), one row per row of ``docs``. Null and empty texts are an end alone; a null
    condition means no training. Words are compared by 64-bit hashes, and every row counts.
    """
    docs = docs.select("doc_id", "text", training.alias("training"))
    train = docs.where("training").select("text")
    counts = stored(train.mapInArrow(_word_counts, "word long, n long").groupBy("word")
                    .agg(F.sum("n").alias("n")), "word-counts")
    ends = train.count()
    sizes = counts.groupBy(F.floor(16 * F.log2("n")).alias("size")).agg(
        F.count("*").alias("kinds"), F.sum("n").alias("n"), F.min("n").alias("least")).orderBy(F.desc("size")).collect()
    tokens, kinds = sum(r["n"] for r in sizes) + ends, sum(r["kinds"] for r in sizes) + (ends > 0)
    least, sent = 1 << 62, 0
    for r in sizes:
        sent += r["kinds"]
        if sent > SENT_COUNTS:
            break
        least = r["least"]
    top = counts.where(F.col("n") >= least).toArrow()  # at most SENT_COUNTS rows
    lexicon = Lexicon.of(top["word"].to_numpy(), top["n"].to_numpy())
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    pairs = stored(train.mapInArrow(lambda b: _pair_counts(b, shared.value), "context int, outcome int, n long")
                   .groupBy("context", "outcome").agg(F.sum("n").alias("n")), "pair-counts")
    model, followed = train_vectors(pairs, lexicon.end + 2)
    axes = context_axes(model[0], followed)
    vectors = stored(
        train.mapInArrow(lambda b: _other_pairs(b, shared.value), "word long, context int, n long")
        .repartition("word").sortWithinPartitions("word")
        .mapInArrow(lambda b: _word_vectors(b, axes, SHRINK), "word long, n long, vector binary"), "word-vectors")
    # Words seen once after the same context have equal vectors: each is weighed only once.
    alike = vectors.groupBy("n", "vector").agg(F.count("*").alias("words"))
    others = np.ones(len(axes))  # the type of all unseen words
    for r in alike.mapInArrow(lambda b: _weights(b, axes), "context int, weight double") \
            .groupBy("context").agg(F.sum("weight").alias("weight")).collect():
        others[r["context"]] += r["weight"]
    sent = vectors.where(F.col("n") >= least).select("word", "vector").toArrow()
    own = np.zeros((len(lexicon.hashes) + 1, DIM), np.float16)  # frequent and unknown words have none here
    own[np.searchsorted(lexicon.hashes, sent["word"].to_numpy())] = _matrix(sent["vector"])
    table = docs.sparkSession.sparkContext.broadcast((_log_table(model), own, axes, np.log10(others)))

    scored = docs.mapInArrow(lambda b: _scores(b, shared.value, *table.value, ends),
                             "doc_id long, n_tokens long, n_known long, base double, score double, "
                             "rare array<struct<word: long, context: int>>")
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scores")
    rare = (scored.select("row", F.explode("rare").alias("x")).select("row", "x.word", "x.context")
            .join(vectors.where(F.col("n") < least), "word")
            .mapInArrow(lambda b: _rare_scores(b, axes), "row long, log double, lift double")
            .groupBy("row").agg(F.count("*").alias("more"), F.sum("log").alias("logs"), F.sum("lift").alias("lifts")))
    more = F.coalesce("logs", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(int(tokens)).cast("long").alias("train_tokens"),
        (F.col("base") + more - F.col("n_tokens") * float(np.log10(tokens + kinds + 1))).alias("base_score"),
        (F.col("score") + more + F.coalesce("lifts", F.lit(0.0))).alias("score"))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = split_words(batch["text"])
        n = np.bincount(words.codes, minlength=len(words.vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(words.hashes().view(np.int64)), pa.array(n)], ["word", "n"])


def _pair_counts(batches: Iterator[pa.RecordBatch], lexicon: Lexicon) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        context, outcome, *_ = lexicon.steps(split_words(batch["text"]))
        pairs, n = np.unique(context << 32 | outcome, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array((pairs >> 32).astype(np.int32)), pa.array(pairs.astype(np.int32)),
                                          pa.array(n)], ["context", "outcome", "n"])


def _other_pairs(batches: Iterator[pa.RecordBatch], lexicon: Lexicon) -> Iterator[pa.RecordBatch]:
    """How often each word without an outcome of its own follows each context."""
    for batch in slices(batches):
        words = split_words(batch["text"])
        context, outcome, _, hashes, _ = lexicon.steps(words)
        codes = words.codes[outcome[outcome != lexicon.end] == lexicon.end + 1]
        pairs, n = np.unique(codes << 32 | context[outcome == lexicon.end + 1], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(hashes[pairs >> 32]), pa.array(pairs.astype(np.int32)), pa.array(n)],
                                         ["word", "context", "n"])


def context_axes(vectors: np.ndarray, followed: np.ndarray) -> np.ndarray:
    """Context vectors turned and scaled so that, over the words of the shared class that
    follow them, they have mean zero and no correlation; outliers are shortened."""
    share = followed.astype(np.float64) / max(followed.sum(), 1)
    centred = vectors - share @ vectors
    spread, turn = np.linalg.eigh((centred * share[:, None]).T @ centred)
    axes = centred @ turn / np.sqrt(np.maximum(spread, 0) + 1e-3)
    return (axes / np.maximum(1, np.linalg.norm(axes, axis=1, keepdims=True) / np.sqrt(DIM))).astype(np.float32)


def _word_vectors(batches: Iterator[pa.RecordBatch], axes: np.ndarray, shrink: float) -> Iterator[pa.RecordBatch]:
    """Count and vector of every word, from rows sorted by word."""

    def rows(word: np.ndarray, n: np.ndarray, total: np.ndarray) -> pa.RecordBatch:
        vectors = (total / (n[:, None] + shrink)).astype(np.float16)
        return pa.RecordBatch.from_arrays([pa.array(word), pa.array(n), pa.array([v.tobytes() for v in vectors], pa.binary())],
                                          ["word", "n", "vector"])

    last = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, DIM))  # may go on in the next batch
    for batch in batches:
        if batch.num_rows:
            word, n = (np.concatenate([x, batch[c].to_numpy()]) for x, c in zip(last, ("word", "n")))
            total = np.concatenate([last[2], axes[batch["context"].to_numpy()] * batch["n"].to_numpy()[:, None]])
            starts = np.concatenate([[0], np.flatnonzero(np.diff(word)) + 1])
            word, n, total = word[starts], np.add.reduceat(n, starts), np.add.reduceat(total, starts)
            yield rows(word[:-1], n[:-1], total[:-1])
            last = word[-1:], n[-1:], total[-1:]
    yield rows(*last)


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(vectors.to_pylist()), np.float16).reshape(-1, DIM)


def _weights(batches: Iterator[pa.RecordBatch], axes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sum of all words' smoothed counts after every context, as their vectors change them."""
    total = np.zeros(len(axes))
    for batch in batches:
        n = (batch["n"].to_numpy() + 1.0) * batch["words"].to_numpy()
        vectors = _matrix(batch["vector"]).astype(np.float32)
        for at in range(0, len(n), 1000):
            total += np.exp(axes @ vectors[at:at + 1000].T) @ n[at:at + 1000].astype(np.float32)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(axes), dtype=np.int32)), pa.array(total)], ["context", "weight"])


def _lifts(vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Log10 of the factors by which contexts change the counts of words."""
    return np.einsum("ij,ij->i", vectors.astype(np.float32), axes) / np.log(10)


def _rare_scores(batches: Iterator[pa.RecordBatch], axes: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lifts = _lifts(_matrix(batch["vector"]), axes[batch["context"].to_numpy()])
        yield pa.RecordBatch.from_arrays([batch["row"], pa.array(np.log10(batch["n"].to_numpy() + 1.0)),
                                          pa.array(lifts.astype(np.float64))], ["row", "log", "lift"])


def train_vectors(pairs: DataFrame, outcomes: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Context vectors, outcome vectors and outcome biases from the pair counts, a table
    whose size is bounded by the numbers of contexts and outcomes; and how often the class of
    other words follows each context."""
    rows = pairs.toArrow()
    counts = np.zeros((outcomes + ENDINGS, outcomes), np.float32)
    counts[rows["context"].to_numpy(), rows["outcome"].to_numpy()] = rows["n"].to_numpy()
    return contrast(counts), counts[:, -1]


def contrast(counts: np.ndarray) -> list[np.ndarray]:
    """Noise-contrastive estimation: tell each context's outcomes from NOISE times as many
    words drawn by their overall shares. All noise words enter with their expected counts,
    so no sampling error disturbs rare contexts; a pull to zero keeps those at the shares."""
    share = counts.sum(axis=0) + 1
    share /= share.sum()
    odds, expected = np.log(NOISE * share), counts.sum(axis=1, keepdims=True) * (NOISE * share)
    rng = np.random.default_rng(1)
    model = [rng.normal(0, 0.1, (len(counts), DIM)), rng.normal(0, 0.1, (len(share), DIM)), np.log(share)]
    model = [x.astype(np.float32) for x in model]
    slopes, sizes = [np.zeros_like(x) for x in model], [np.zeros_like(x) for x in model]
    for step in range(1, STEPS + 1):
        c, r, b = model
        real = c @ r.T
        real += b - odds
        np.exp(-real, out=real)
        real += 1
        np.reciprocal(real, out=real)  # probability of being a real outcome
        wrong = counts - (counts + expected) * real
        for k, g in enumerate((wrong @ r - PULL * c, wrong.T @ c - PULL * r, wrong.sum(axis=0))):
            slopes[k] = 0.8 * slopes[k] + 0.2 * g
            sizes[k] = 0.95 * sizes[k] + 0.05 * g * g
            rate = RATE * (1 - step / (STEPS + 1))
            model[k] = model[k] + rate * slopes[k] / (1 - 0.8 ** step) / (np.sqrt(sizes[k] / (1 - 0.95 ** step)) + 1e-3)
    return model


def _log_table(model: list[np.ndarray]) -> np.ndarray:
    """Normalised log10 probabilities of all outcomes (columns) after every context (rows)."""
    c, r, b = model
    scores = c @ r.T + b
    scores -= scores.max(axis=1, keepdims=True)
    return ((scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))) / np.log(10)).astype(np.float32)


def _scores(batches: Iterator[pa.RecordBatch], lexicon: Lexicon, table: np.ndarray, own: np.ndarray,
            axes: np.ndarray, others: np.ndarray, ends: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = split_words(batch["text"])
        context, outcome, starts, hashes, counts = lexicon.steps(words)
        steps = table[context, outcome].astype(np.float64)
        logs, other = np.zeros(len(outcome)), outcome == lexicon.end + 1
        is_word = outcome != lexicon.end
        seen = counts[words.codes]
        logs[is_word] = np.log10(np.maximum(seen, 0) + 1.0)
        steps[other] += logs[other] - others[context[other]]
        place = np.where(counts < 0, len(own) - 1, np.searchsorted(lexicon.hashes, hashes))
        places, at = place[words.codes], np.flatnonzero(is_word)
        lifted = np.flatnonzero(other[at] & (places < len(own) - 1))
        for k in range(0, len(lifted), 100_000):
            part = lifted[k:k + 100_000]
            steps[at[part]] += _lifts(own[places[part]], axes[context[at[part]]])
        logs[~is_word] = np.log10(ends + 1.0)
        unsent = seen < 0
        per_text = np.concatenate([[0], np.cumsum(unsent)])[words.starts]
        known = np.concatenate([[0], np.cumsum(~unsent)])[words.starts]
        rare = pa.ListArray.from_arrays(pa.array(per_text.astype(np.int32)), pa.StructArray.from_arrays(
            [pa.array(hashes[words.codes[unsent]]), pa.array(context[is_word][unsent].astype(np.int32))], ["word", "context"]))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"].cast(pa.int64()), pa.array(np.diff(starts)), pa.array(np.diff(known) + (ends > 0)),
             pa.array(np.add.reduceat(logs, starts[:-1])), pa.array(np.add.reduceat(steps, starts[:-1])), rare],
            ["doc_id", "n_tokens", "n_known", "base", "score", "rare"])
