"""Corpus jobs ``(spark, root)`` over the tables ``documents``, ``pages``, ``benchmark``,
``labels`` and ``embeddings`` of a warehouse folder, each with production settings and whole rows."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from fieldstack.llm import (bilinear_lm, decontaminate, hard_negatives, language_id, license_scan, line_quality,
                            near_dedup, passages, quality_model, sentencepiece_codec, url_filter, vector_codes, warc)
from fieldstack.llm.vectors import scaled
from fieldstack.operators.common import bounded_broadcast
from fieldstack.session import scratch_dir, stored

#: Address rules: host, path start and verdict.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]
MERGE_DROPOUT, SEED = 0.1, 17


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _fold(parts: int) -> Column:
    """A document's part of a fixed split by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def model_path() -> str:
    """The byte-pair model in the tokenizer folder (environment variable TOKENIZER_DIR)."""
    return f"file://{os.path.join(os.environ['TOKENIZER_DIR'], 'piece_bpe_32k.model')}"


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of every document under seeded merge dropout, and whether they spell it."""
    docs = _table(spark, root, "documents").select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    encoded = sentencepiece_codec.encode_documents(docs, model_path(), MERGE_DROPOUT, SEED).drop("text")
    decoded = sentencepiece_codec.decode_documents(encoded.withColumn("ids", F.col("piece_ids")), model_path())
    return decoded.select("doc_id", F.col("ids").alias("piece_ids"), F.size("ids").alias("n_pieces"),
                          (F.xxhash64("decoded") == F.col("text_hash")).alias("lossless"))


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Every page's address, the rule that fits it and whether it may be used."""
    return url_filter.judge_urls(_table(spark, root, "pages"), spark.createDataFrame(URL_RULES, url_filter.RULES))


def document_log_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document; one in seven is held out of training."""
    docs = _table(spark, root, "documents")
    scored = bilinear_lm.score_documents(docs, _fold(7) != 2)
    return scored.select("doc_id", (_fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """What the web archives written from all pages hold, read back record by record."""
    path = scratch_dir(spark, "archives")
    warc.write_archives(_table(spark, root, "pages"), path)
    found = warc.reassemble(warc.read_records(spark, path))
    number = r"urn:page:(-?\d+)"
    revisit = F.col("record_type") == "revisit"
    return found.select(
        F.regexp_extract("record_id", number, 1).cast("long").alias("page_id"),
        F.when(revisit, F.col("declared_bytes")).otherwise(F.octet_length("payload")).cast("long").alias("payload_bytes"),
        F.when(revisit, F.regexp_replace("payload_digest", "^sha1:", "")).otherwise(F.sha1("payload")).alias("payload_digest"),
        "record_type", F.when(revisit, F.regexp_extract("refers_to", number, 1).cast("long")).alias("refers_to"), "complete")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Classes of documents that share four fifths of their four-word shingles."""
    return near_dedup.near_duplicates(_table(spark, root, "documents"), width=4, percent=80)


def document_quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics and the quality verdict of every document."""
    return line_quality.quality_verdicts(_table(spark, root, "documents")).drop("text_hash")


def leaked_test_items(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain benchmark items, with the share of the item they cover."""
    return decontaminate.contaminated_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def texts_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages and lines that an earlier one has, and their offsets."""
    return passages.remove_repeats(_table(spark, root, "documents").select("doc_id", "text"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; one in five is held out of training."""
    docs = _table(spark, root, "documents")
    found = language_id.identify_languages(docs, _fold(5) != 0)
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score", "spans")


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Classifier score of every document; one in five is held out of training."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    scored = quality_model.score_quality(docs, labels, _fold(5) != 0)
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences that every document names."""
    return license_scan.scan_licenses(_table(spark, root, "documents"))


def mined_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every hundredth vector. Every seventh row's label moves to the next
    of ten, so that some close rows disagree."""
    number = F.col("vec_id")
    label = F.when(number % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = _table(spark, root, "embeddings").select("vec_id", label.alias("label"), scaled(F.col("embedding"), 256).alias("vector"))
    return hard_negatives.mine_hard_negatives(rows, number % 100 == 0)


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Four-byte codes of all vectors, with their errors and the errors of each label."""
    coded, books = vector_codes.compress_vectors(_table(spark, root, "embeddings"))
    coded = stored(coded, "vector-codes")
    of_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return (coded.join(bounded_broadcast(of_label), F.col("label").eqNullSafe(F.col("of_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(vector_codes.fingerprint(books)).alias("codebooks_sha256")))
