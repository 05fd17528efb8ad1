"""Warehouse tables that runs replace in part and that become valid together.

A run writes new folders only. The marker that it writes last names the folders which make
up every table from then on. A run that stops before leaves the tables as they were; what it
had written is never read. One run at a time may write to a folder.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from fieldstack.sources.files import list_dirs, path_exists

#: Rows that a table's buckets hold on average when the table is first stored. One task sorts a
#: bucket in memory, so tables with more than NARROW columns get fewer rows in each.
ROWS_PER_BUCKET = 1_000_000
NARROW = 5
BUCKET = "_bucket"


@dataclass(frozen=True)
class Entry:
    """A table's schema and folders. ``buckets`` is 0 for logs, which only grow."""
    schema: str
    buckets: int = 0
    folders: dict[str, str] = field(default_factory=dict)


class CommittedTables:
    """The tables of the newest marker under ``root``, and what a run changes in them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.writes = 0
        numbers = sorted(int(d) for d in list_dirs(spark, f"{self.root}/_commits"))
        self._next = numbers[-1] + 1 if numbers else 1
        valid = [n for n in reversed(numbers) if path_exists(spark, f"{self.root}/_commits/{n}/_SUCCESS")]
        lines = spark.read.text(f"{self.root}/_commits/{valid[0]}").collect() if valid else []
        self.entries = {name: Entry(**entry) for r in lines for name, entry in [json.loads(r[0])]}

    def is_log(self, name: str) -> bool:
        return self.entries[name].buckets == 0

    def read(self, name: str, buckets: list[int] | None = None) -> DataFrame | None:
        """A table, or only the given buckets of it; None where it isn't stored here."""
        entry = self.entries.get(name)
        if entry is None:
            return None
        wanted = entry.folders if buckets is None else {str(b) for b in buckets} & entry.folders.keys()
        schema = StructType.fromJson(json.loads(entry.schema))
        if not wanted:
            return self.spark.createDataFrame([], schema)
        base = f"{self.root}/data/{name}"
        paths = sorted(f"{base}/{entry.folders[b]}" for b in wanted)
        return self.spark.read.schema(schema).option("basePath", base).parquet(*paths).select(
            *[F.col(f"`{c.replace('`', '``')}`") for c in schema.names])

    def touched(self, name: str, keys: DataFrame, key: str) -> list[int] | None:
        """The buckets that hold any of these keys (None: the table isn't stored yet)."""
        entry = self.entries.get(name)
        if entry is None:
            return None
        return sorted(r[0] for r in keys.select(bucket_of(key, entry.buckets)).distinct().collect())

    def bucket_count(self, name: str, touched: list[int] | None, size: int, columns: int = NARROW) -> int:
        """The buckets that a table has, or gets for ``size`` rows when all of it is written."""
        entry = self.entries.get(name)
        return max(1, -(-size * max(columns, NARROW) // (ROWS_PER_BUCKET * NARROW))) if touched is None or entry is None else entry.buckets

    def replace(self, name: str, rows: DataFrame, key: str, touched: list[int] | None = None, size: int = 0,
                buckets: int = 0, placed: bool = False) -> DataFrame:
        """Make ``rows`` the whole content of the ``touched`` buckets (None: of the table, which
        gets ``buckets``, or as many as ``size`` rows need) and return the rows as stored. With ``key`` BUCKET, the
        rows say themselves which bucket they belong to; ``placed`` rows lie bucket by bucket already."""
        entry = self.entries.get(name)
        if touched is None or entry is None:
            entry = Entry("", buckets or self.bucket_count(name, touched, size, len(rows.columns)))
        dealt = rows if key == BUCKET else rows.withColumn(BUCKET, bucket_of(key, entry.buckets))
        folder = self._write(name, dealt if placed else dealt.repartition(BUCKET), [BUCKET])
        kept = {b: f for b, f in entry.folders.items() if int(b) not in (touched or [])}
        written = {d.removeprefix(f"{BUCKET}="): f"{folder}/{d}"
                   for d in list_dirs(self.spark, f"{self.root}/data/{name}/{folder}") if d.startswith(f"{BUCKET}=")}
        self.entries[name] = replace(entry, schema=rows.drop(BUCKET).schema.json(), folders=kept | written)
        return self.read(name, [int(b) for b in written])

    def append(self, name: str, rows: DataFrame, partitions: list[str] | None = None) -> None:
        """Add rows to a log."""
        folder = self._write(name, rows, partitions or [])
        before = self.entries.get(name)
        self.entries[name] = Entry(rows.schema.json(), 0, (before.folders if before else {}) | {folder: folder})

    def _write(self, name: str, rows: DataFrame, partitions: list[str]) -> str:
        folder = f"load={uuid.uuid4().hex}"
        rows.write.partitionBy(*partitions).parquet(f"{self.root}/data/{name}/{folder}")
        self.writes += 1
        return folder

    def commit(self) -> None:
        """Make everything written since the last marker valid."""
        lines = [(json.dumps([name, vars(entry)]),) for name, entry in sorted(self.entries.items())]
        self.spark.createDataFrame(lines, "value string").coalesce(1).write.text(f"{self.root}/_commits/{self._next}")
        self._next += 1


def bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias(BUCKET)
