"""Shards of equal size in bytes, with copies of a text kept together, by differencing.

Sizes are added up for each text. Texts that weigh much are items of their own; all
others fall into a fixed number of bundles by their hash. So however large the
corpus, a bounded number of sizes is left, and those are split by the
Karmarkar-Karp method: the two partial partitions with the largest spread are
combined in opposite order until one is left. The rows then take the shard of their item.

A text whose copies together outweigh a fair share of a shard cannot stay whole; it is cut by row into
equal parts, each smaller than that.

Defined cases: a null text has the size of an empty one. Repeated rows each take a
slot. With fewer items than shards some shards stay empty.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dexlens.session import checkpoint_root

BUNDLES = 512
#: Numbering groups within each shard.
BUCKETS = 1024
ROW_BYTES = 8


def difference(sizes: list[int], shards: int) -> list[int]:
    """The shard of each size, by Karmarkar-Karp differencing.

    A partial partition is a list of ``(sum, members)`` in descending order of sums;
    members are nested pairs, so that combining two takes constant time for each shard.
    """
    heap = [(-size, i, [(size, i)] + [(0, None)] * (shards - 1)) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, order, large = heapq.heappop(heap)
        _, _, small = heap[0]
        joined = [(a + b, (m, n) if m is not None and n is not None else n if m is None else m)
                  for (a, m), (b, n) in zip(large, reversed(small))]
        joined.sort(key=lambda part: -part[0])
        heapq.heapreplace(heap, (joined[-1][0] - joined[0][0], order, joined))
    found = [0] * len(sizes)
    for shard, (_, members) in enumerate(heap[0][2] if heap else []):
        stack = [members]
        while stack:
            member = stack.pop()
            if isinstance(member, tuple):
                stack.extend(member)
            elif member is not None:
                found[member] = shard
    return found


def balanced_shards(docs: DataFrame, shards: int, bundles: int = BUNDLES, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row; slots count from 0 in each shard without gaps."""
    spark = docs.sparkSession
    checkpoint_root(spark)
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(doc_id).alias("doc_id"), (F.octet_length(body) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"), F.xxhash64(body).alias("content"),
    ).checkpoint()
    # Bounded: each of the heavy texts weighs more than one of shards * bundles equal parts of all.
    total = rows.agg(F.sum("size")).first()[0] or 0
    heavy = rows.groupBy("content").agg(F.sum("size").alias("weight")).where(F.col("weight") * shards * bundles > total)
    share = max(1, total // shards)
    cuts = F.when(F.col("weight") > share, F.ceil(F.col("weight") * 8 / share)).otherwise(1)
    rows = rows.join(F.broadcast(heavy.select("content", cuts.cast("long").alias("cuts"))), "content", "left")
    spread = F.xxhash64("doc_id", "size", "content")
    item = F.when(F.col("cuts").isNull(), F.pmod("content", F.lit(shards * bundles))).otherwise(
        F.xxhash64("content", F.pmod(spread, "cuts")).bitwiseOR(1 << 62))
    rows = rows.select("doc_id", "size", "text_crc32", item.alias("item"), F.pmod(spread, F.lit(BUCKETS)).alias("bucket"))
    items = rows.groupBy("item").agg(F.sum("size").alias("size")).orderBy("item").collect()
    placed = spark.createDataFrame(list(zip([r.item for r in items], difference([r.size for r in items], shards))), "item long, shard int")
    rows = rows.join(F.broadcast(placed), "item")
    # A bounded table of shards * BUCKETS counts gives each bucket its first slot.
    counts = rows.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("n"))
    first = counts.select("shard", "bucket", (F.sum("n").over(Window.partitionBy("shard").orderBy("bucket")) - F.col("n")).alias("first"))
    within = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("doc_id", "text_crc32")) - 1
    rows = rows.withColumn("within", within).join(F.broadcast(first), ["shard", "bucket"])
    return rows.select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("within")).alias("slot"))
