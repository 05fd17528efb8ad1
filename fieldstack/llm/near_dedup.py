"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles. A document retains its smallest hashes, spread
over ``CLASSES`` residue classes; inverted lists of the retained values bring together
documents that overlap, union sketches estimate how similar they are, and exact Jaccard
similarity on whole shingle sets decides every link.

Groups of any size stay spread out. Documents with equal sets are handled once. A list
meets its smallest member first, so documents that resemble it form a cluster with a few
rows each; a cluster is then compared in blocks of bounded size that report only the
links needed to connect it, never all its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from fieldstack.llm.components import connected_components
from fieldstack.llm.words import mix, shingle_hashes, slices, split_words
from fieldstack.session import stored

#: Residue classes of the hash, and smallest values per class that form one list key. Sets
#: of similarity 0.8 share each key with probability 0.8**6, so 10 of 40 lists on average.
#: Small sets use fewer classes, see class_counts.
CLASSES, DEPTH, SPARE = 40, 6, 5
#: Lists that two documents of different clusters must share at least if their sets fill all
#: classes; similarity 0.8 gives fewer in 1 of 12,000 cases. For small sets one is enough.
SHARED_LISTS = 2
#: Smallest hashes kept for estimating similarity; the standard error at 0.8 is 0.035.
SKETCH = 128
#: Estimated similarity from which documents of a list join the same cluster.
CLUSTER_AT = 0.5
#: Estimated similarity below the threshold that still gets an exact check (5 errors).
MARGIN = 0.18
#: Shingles of one block; two blocks are compared at a time.
BLOCK_SHINGLES = 2_000_000


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Classes of documents whose shingle sets have a Jaccard similarity of at least
    ``percent`` / 100, directly or through other documents.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    row with an id: ``doc_id``, ``n_shingles`` (distinct runs of ``width`` words; a shorter text is
    one run), ``component_id`` (smallest id of the class) and ``kept`` (whether it is that
    document). Null, empty and wordless texts have no shingles and stand alone; rows with a
    null id are left out, and repeated rows repeat their result.
    """
    docs = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    sets = stored(docs.mapInArrow(lambda b: _sketches(b, width, percent),
                                  "doc_id long, n_shingles long, digest binary, keys array<long>, sketch binary"),
                  "sketches")
    classes = (sets.where("n_shingles > 0").groupBy("digest")
               .agg(F.min("doc_id").alias("class_id"), F.max("n_shingles").alias("n")))
    classes = stored(classes, "set-classes")
    chosen = sets.join(classes.select(F.col("class_id").alias("doc_id"), "digest", "n"), ["doc_id", "digest"])
    chosen = chosen.select("doc_id", "n", "keys", "sketch")

    lists = _shared_lists(chosen)
    sketches = chosen.select("doc_id", "sketch")
    stars = lists.where("doc_id != first_id").select(F.col("first_id").alias("a"), F.col("doc_id").alias("b")).distinct()
    near = _estimated(stars, sketches, CLUSTER_AT)
    clusters = stored(connected_components(near), "clusters")

    members = stored(lists.join(clusters, lists.doc_id == clusters.node, "left")
                     .select("key", "doc_id", "n", F.coalesce("component", "doc_id").alias("cluster")), "members")
    across = _estimated(_across(members, percent), sketches, percent / 100 - MARGIN)
    pairs = stored(across.select("a", "b", F.concat_ws("-", "a", "b").alias("grp")), "pairs")
    links = _verified(docs, chosen, clusters, pairs, width, percent)

    linked = connected_components(links)
    found = (classes.join(linked, classes.class_id == linked.node, "left")
             .select("digest", F.coalesce("component", "class_id").alias("component_id")))
    out = sets.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("digest")).alias("digest"))
    return (out.join(found, "digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without the documents whose class has one with a smaller id. Rows without an
    id stay."""
    dropped = near_duplicates(docs, width, percent).where(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def _shared_lists(chosen: DataFrame) -> DataFrame:
    """Members of every list that has at least two, with the list's smallest member."""
    postings = chosen.select("doc_id", "n", F.explode("keys").alias("key"))
    first = (postings.groupBy("key").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
             .where("first_id < last_id").select("key", "first_id"))
    return stored(postings.join(first, "key"), "lists")


def _across(members: DataFrame, percent: int) -> DataFrame:
    """Pairs in different clusters that share enough lists for a link."""
    mixed = (members.groupBy("key").agg(F.min("cluster").alias("low"), F.max("cluster").alias("high"))
             .where("low < high").select("key"))
    left = members.join(mixed, "key").select("key", F.col("doc_id").alias("a"), F.col("n").alias("na"),
                                             F.col("cluster").alias("ca"))
    right = members.select("key", F.col("doc_id").alias("b"), F.col("n").alias("nb"), F.col("cluster").alias("cb"))
    smaller, larger = F.least("na", "nb"), F.greatest("na", "nb")
    least = F.when(smaller < CLASSES * DEPTH, 1).otherwise(SHARED_LISTS)
    return (left.join(right, "key")
            .where((F.col("a") < F.col("b")) & (F.col("ca") != F.col("cb")) & (100 * smaller >= percent * larger))
            .groupBy("a", "b").agg(F.count("*").alias("lists"), F.max(least).alias("least"))
            .where("lists >= least").select("a", "b"))


def _estimated(pairs: DataFrame, sketches: DataFrame, least: float) -> DataFrame:
    """The pairs whose union sketch shows at least this share of common values."""
    both = (pairs.join(sketches.select(F.col("doc_id").alias("a"), F.col("sketch").alias("sa")), "a")
            .join(sketches.select(F.col("doc_id").alias("b"), F.col("sketch").alias("sb")), "b"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [union_estimate(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)) >= least
                    for x, y in zip(batch["sa"].to_pylist(), batch["sb"].to_pylist())]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both.select("a", "b", "sa", "sb").mapInArrow(run, "a long, b long")


def union_estimate(x: np.ndarray, y: np.ndarray) -> float:
    """Jaccard similarity estimated from two sorted sketches: of the smallest values of
    their union, the share that both have."""
    merged = np.sort(np.concatenate([x, y]))
    twice = merged[1:] == merged[:-1]
    size = min(SKETCH, len(merged) - int(twice.sum()))
    # the size-th distinct value ends the union's own sketch
    order = np.cumsum(np.concatenate([[True], ~twice]))
    return int((twice & (order[1:] <= size)).sum()) / size if size else 0.0


def _sketches(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        hashes, starts = shingle_hashes(split_words(batch["text"]), width)
        sizes, digests, keys, sketches = [], [], [], []
        for a, b in zip(starts[:-1], starts[1:]):
            own = np.unique(hashes[a:b])
            sizes.append(len(own))
            digests.append(xxhash.xxh3_128_digest(own.tobytes()))
            keys.append(np.concatenate([_list_keys(own, c) for c in class_counts(len(own), percent)] or [own.view(np.int64)]))
            sketches.append(own[:SKETCH].tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"].cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
             pa.array(keys, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
            ["doc_id", "n_shingles", "digest", "keys", "sketch"])


def class_counts(size: int, percent: int) -> list[int]:
    """Into how many classes a set of this size is split, once for each size that the smaller
    set of a similar pair may have.

    Similar sets differ in at most ``(100 - percent) / percent`` of the smaller one's values.
    With one class more than that, some class has no difference. From about ten differences,
    half as many classes and ``SPARE`` more leave one in all but 1 of 3,000 cases. Classes
    stay so large that sets which only share a passage rarely agree on one. Where that one
    may well be empty, in very small sets, further splits are added.
    """
    if not size or percent >= 100:
        return [1] if size else []
    band = math.floor(math.log(size) / math.log(100 / percent))
    differing = [int((100 / percent) ** (b + 1) * (100 - percent) / percent) for b in (band - 1, band)]
    return sorted({min(CLASSES, d + 1, int(0.55 * d) + SPARE) + more
                   for d in differing for more in range(3 if d < 10 else 1)})


def _list_keys(own: np.ndarray, classes: int) -> np.ndarray:
    """A key for every residue class that has values: its smallest ``DEPTH`` ones together,
    or all of them where the set is so small that it has fewer than ``CLASSES`` classes."""
    depth = DEPTH if classes >= CLASSES else len(own)
    # The smallest values of a large set fill all classes; the rest can't be retained.
    for share in (classes * depth * 4, len(own)):
        part = own[:share]
        kind = (part % np.uint64(classes)).astype(np.int64)
        counts = np.bincount(kind, minlength=classes)
        if share >= len(own) or counts.min() >= depth:
            break
    order = np.argsort(kind, kind="stable")
    ends = np.cumsum(counts)
    rank = np.arange(len(part)) - np.repeat(ends - counts, counts)
    terms = part[order] * (2 * rank.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    terms[rank >= depth] = 0
    filled = np.flatnonzero(counts)
    sums = np.add.reduceat(terms, (ends - counts)[filled])
    return mix(sums + (filled + classes * CLASSES).astype(np.uint64)).view(np.int64)


def _verified(docs: DataFrame, chosen: DataFrame, clusters: DataFrame, pairs: DataFrame,
              width: int, percent: int) -> DataFrame:
    """Links that connect the documents of every cluster, and of every pair across clusters,
    whose whole sets are similar enough."""
    sized = clusters.join(chosen.select(F.col("doc_id").alias("node"), "n"), "node")
    total = sized.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    sized = sized.join(total, "component")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    blocks = sized.select("node", "component", own.alias("own"), other.alias("other")).select(
        F.col("node").alias("doc_id"),
        F.concat_ws("/", "component", F.least("own", "other"), F.greatest("own", "other")).alias("grp"))
    ends = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"), "grp")
    needed = stored(blocks.union(ends), "comparisons")
    texts = docs.join(needed.select("doc_id").distinct(), "doc_id", "left_semi")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, starts = shingle_hashes(split_words(batch["text"]), width)
            own = [np.unique(hashes[a:b]).tobytes() for a, b in zip(starts[:-1], starts[1:])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), pa.array(own, pa.binary())],
                                             ["doc_id", "hashes"])

    whole = texts.mapInArrow(sets, "doc_id long, hashes binary").join(needed, "doc_id")

    def connect(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        a, b = spanning_links([np.frombuffer(x, np.uint64) for x in table["hashes"].to_pylist()], percent)
        return pa.table({"a": pa.array(ids[a], pa.int64()), "b": pa.array(ids[b], pa.int64())})

    return whole.groupBy("grp").applyInArrow(connect, "a long, b long")


def spanning_links(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of linked sets, enough to connect all that are linked, by exact Jaccard
    similarity. Each set is compared only with those not reached yet."""
    sizes = np.array([len(s) for s in sets])
    flat = np.unique(np.concatenate(sets), return_inverse=True)[1] if len(sets) else np.zeros(0, np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    left, found_a, found_b = np.flatnonzero(sizes > 0), [], []
    rest = np.concatenate([flat[starts[i]:starts[i + 1]] for i in left]) if len(left) else flat
    marked = np.zeros(int(flat.max()) + 1 if len(flat) else 1, bool)
    queue: list[int] = []
    while len(left):
        if not queue:
            queue.append(int(left[0]))
            rest, left = rest[sizes[left[0]]:], left[1:]
            continue
        at = queue.pop()
        mine = flat[starts[at]:starts[at + 1]]
        marked[mine] = True
        common = np.add.reduceat(marked[rest], np.cumsum(sizes[left]) - sizes[left], dtype=np.int64)
        marked[mine] = False
        linked = 100 * common >= percent * (sizes[at] + sizes[left] - common)
        if linked.any():
            new = left[linked]
            found_a += [at] * len(new)
            found_b += new.tolist()
            queue += new.tolist()
            rest, left = rest[np.repeat(~linked, sizes[left])], left[~linked]
    return np.array(found_a, np.int64), np.array(found_b, np.int64)
