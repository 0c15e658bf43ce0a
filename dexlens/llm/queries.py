"""Ready-made jobs over a folder of corpus tables; each takes ``(spark, source)``.

``source`` holds ``documents``, ``pages``, ``embeddings`` and ``benchmark`` as Parquet. Vocabulary
files are read from the folder named by the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dexlens.llm import archives, grammar, licenses, neighbours, packing, pieces, quality, search, sharding, simhash, templates, token_counts
from dexlens.session import scratch_path

SHARDS = 24
NEIGHBOURS = 20
QUERY_EVERY = 20
SHINGLE_WORDS = 4
MAX_BITS = 4
BEST_DOCUMENTS = 10
CONTEXT_TOKENS = 1024


def read(spark: SparkSession, source: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source.rstrip('/')}/{table}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def line_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Every document without the lines whose template an earlier document has."""
    return templates.drop_repeated_lines(read(spark, source, "documents")).select("doc_id", "text", "n_lines_dropped")


def web_archive(spark: SparkSession, source: str) -> DataFrame:
    """Writes all pages as archives, repeated payloads once, and lists the records read back."""
    packages = archives.write_archives(read(spark, source, "pages"), scratch_path(spark, "archives"))
    return archives.read_archives(packages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def sequence_packing(spark: SparkSession, source: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    packed = packing.pack_documents(read(spark, source, "documents"), vocabulary("byte_bpe_50k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def byte_shards(spark: SparkSession, source: str) -> DataFrame:
    """A shard and slot for every document, shards being equal in bytes and copies staying together."""
    placed = sharding.balanced_shards(read(spark, source, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """The vectors with the highest inner products for every twentieth one."""
    return neighbours.top_inner_products(read(spark, source, "embeddings"), lambda i: i % QUERY_EVERY == 0, NEIGHBOURS)


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Each document's fingerprint and the smallest id of its group of near copies."""
    return simhash.near_duplicates(read(spark, source, "documents"), SHINGLE_WORDS, MAX_BITS)


def quality_rules(spark: SparkSession, source: str) -> DataFrame:
    """Measures of every document and whether its prose survives line-first cleaning."""
    return quality.clean_lines(read(spark, source, "documents")).drop("clean_text")


def license_scan(spark: SparkSession, source: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.scan_licenses(read(spark, source, "documents"))


def token_store(spark: SparkSession, source: str) -> DataFrame:
    """Writes all documents' token ids as compressed shards and lists the documents read back."""
    docs = read(spark, source, "documents")
    files = grammar.write_ids(docs, scratch_path(spark, "ids"), vocabulary("word_bpe_49k.json"), keeps_space=False)
    return grammar.read_ids(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def piece_encoding(spark: SparkSession, source: str) -> DataFrame:
    """The piece ids of every document, and whether decoding them restores its text."""
    path = vocabulary("piece_bpe_32k.model")
    docs = read(spark, source, "documents").select("doc_id", "text").withColumn("ids", pieces.encode_pieces(F.col("text"), path))
    restored = pieces.decode_pieces(F.col("ids"), path) == F.coalesce("text", F.lit(""))
    return docs.select("doc_id", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_pieces"), restored.alias("restored"))


def ranked_search(spark: SparkSession, source: str) -> DataFrame:
    """Indexes all documents and lists the best ones for each benchmark item."""
    index = search.index_documents(read(spark, source, "documents"), scratch_path(spark, "index"))
    return search.search(index, read(spark, source, "benchmark"), BEST_DOCUMENTS)


def document_tokens(spark: SparkSession, source: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context; counts start from an empty table."""
    docs = read(spark, source, "documents")
    counts = token_counts.count_tokens(docs, vocabulary("byte_bpe_50k.json"), scratch_path(spark, "token_counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
