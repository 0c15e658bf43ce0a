"""Prepares a corpus for training: clean, drop repeated lines and near copies, pack.

Each stage takes ``(spark, docs, source)`` and returns the documents it keeps, with
the same columns; the last returns the packed pieces. Between stages the documents
are written and read again, so a lost executor repeats at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dexlens.llm import packing, quality, simhash, templates
from dexlens.llm.queries import MAX_BITS, SHINGLE_WORDS, read, vocabulary
from dexlens.session import scratch_path


def _counted(docs: DataFrame) -> DataFrame:
    """``n_chars`` follows the changed text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def quality_rules(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Removes bad lines, and documents that fail a gate."""
    return _counted(quality.clean_documents(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Removes lines whose template an earlier document has, and documents of which nothing is left."""
    cleaned = templates.drop_repeated_lines(docs)
    left = (F.col("n_lines_dropped") == 0) | F.col("text").rlike(r"\S")
    return _counted(cleaned.where(left).select(*docs.columns))


def near_dedup(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies.

    Documents without an id come last. Different texts under one id are separate
    documents, named by id and text; rows equal in both count as one.
    """
    name = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("text").alias("text"))
    rows = docs.select(name.alias("name"), "text", F.struct(*docs.columns).alias("row"))
    groups = simhash.near_duplicates(rows, SHINGLE_WORDS, MAX_BITS, doc_id="name")
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("name"))
    return rows.join(first, "name", "left_semi").dropDuplicates(["name"]).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Token ids of all documents, packed into training sequences."""
    return packing.pack_documents(docs, vocabulary("byte_bpe_50k.json"))


STAGES = [("quality_rules", quality_rules), ("line_dedup", line_dedup), ("near_dedup", near_dedup), ("packing", pack)]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Applies all stages to the documents in ``source``."""
    docs = read(spark, source, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, source).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
