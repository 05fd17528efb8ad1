"""Small plan-building helpers shared by operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

#: Largest control table broadcast to every task; beyond it a shuffle join is used.
BROADCAST_ROW_LIMIT = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only after checking it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows; a larger side is returned as is and
    joined by shuffle (adaptive execution may still broadcast it if it turns out small).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def union_all(frames: list[DataFrame], allow_missing: bool = False) -> DataFrame | None:
    """Union by column name; None when there is nothing to union."""
    frames = [f for f in frames if f is not None]
    if not frames:
        return None
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=allow_missing), frames)


def empty(spark, ddl: str) -> DataFrame:
    """An empty frame of the given schema (used where no form qualifies)."""
    return spark.createDataFrame([], ddl)


def with_form(df: DataFrame, form_id: str, client_schema: str) -> DataFrame:
    return df.withColumn("form_id", F.lit(form_id)).withColumn("client_schema", F.lit(client_schema))


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over every core before CPU-heavy per-row work (JSON bodies, file
    texts, signatures) when the scan yields fewer partitions than the cluster has
    cores; a scan that is already wide is left alone (no extra shuffle)."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def with_highest_before(df: DataFrame, keys: list[str], slot: Column, order: list[str], value: Column,
                        name: str) -> DataFrame:
    """Adds ``name``: the highest ``value`` among the rows before this one in its group.

    ``slot`` must rise with ``order``. Each slot of a group is ordered on its own and only
    the slots' highest values are carried on, so a group of any size is spread over tasks.
    """
    df = df.withColumn("_slot", slot).withColumn("_value", value)
    by = [*keys, "_slot"]
    before = F.max("_value").over(Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    earlier = Window.partitionBy(*keys).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = df.groupBy(*by).agg(F.max("_value").alias("_top")).select(*by, F.max("_top").over(earlier).alias("_carried"))
    return (df.withColumn("_before", before).join(carried, by)
            .withColumn(name, F.greatest("_before", "_carried")).drop("_slot", "_value", "_before", "_carried"))
