"""Looking at folders, local or on any filesystem that Spark reaches."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def path_exists(spark: SparkSession, p: str) -> bool:
    """Whether a local or Hadoop-filesystem path exists."""
    if "://" not in p:
        return os.path.exists(p)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(p)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def list_dirs(spark: SparkSession, p: str) -> list[str]:
    """Names of the sub-folders of a local or Hadoop-filesystem folder ([] if absent)."""
    if "://" not in p:
        return sorted(d for d in os.listdir(p) if os.path.isdir(os.path.join(p, d))) if os.path.isdir(p) else []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(p)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())
