"""Cleans a document corpus stage by stage and turns it into token ids.

Every stage is ``(spark, docs, root) -> DataFrame`` over what the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldstack.llm import decontaminate, jobs, line_quality, near_dedup, passages, sentencepiece_codec
from fieldstack.session import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules, without boilerplate lines."""
    return line_quality.clean_documents(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word runs."""
    return near_dedup.drop_near_duplicates(docs, width=5, percent=80)


def keep_first_of_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without the passages and lines that an earlier one has."""
    return passages.remove_repeats(docs).drop("removed")


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without items of the folder's ``benchmark`` table."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents with their piece ids."""
    return sentencepiece_codec.encode_documents(docs, jobs.model_path(), jobs.MERGE_DROPOUT, jobs.SEED)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated lines", keep_first_of_repeats),
    ("decontamination", keep_uncontaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is stored."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
