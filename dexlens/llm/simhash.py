"""SimHash near-duplicates: fingerprints, a grid of bit counts, exact links, components.

A fingerprint is cut into 32 segments of two bits, and each segment is mapped to the
number of its set bits. The Manhattan distance of two such vectors is never larger
than the number of differing bits. The segments form groups, some more than the allowed
distance, so vectors within it must agree wholly in that many groups: each choice of
groups is a grid whose cells are joined, and the fingerprints in a cell are compared
bit by bit. More fingerprints get more groups, hence more grids of finer cells, so the
comparisons of one fingerprint hardly grow with their number.

Copies share one fingerprint and are one node. In a cell, a link is written only when
it joins parts not yet linked there, so a large group of near copies costs a few rows
for each member, not one for each pair. A large cell is cut into blocks, and
every two blocks meet in one task.

Defined cases: texts are read whole. A null or blank text has fingerprint zero, which links like
any other. A null id never names a component unless no member has an id. Repeated rows are all returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dexlens.functions.graph import components
from dexlens.session import checkpoint_root

SEGMENTS = 32
#: Time to write and sort a fingerprint in one more cell, in comparisons.
CELL_COST = 50
#: Most fingerprints of one cell that one block holds.
BLOCK_ROWS = 4096
#: Shingles whose bits are counted at a time.
_CHUNK = 1 << 16


def fingerprint(text: str | None, width: int, seed: int = 42) -> int:
    """The 64-bit SimHash of ``text`` over shingles of ``width`` lower-cased words, repeats included."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    count = max(1, len(words) - width + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, _CHUNK):
        hashes = np.array([xxh64_intdigest(b" ".join(words[i:i + width]), seed) for i in range(at, min(at + _CHUNK, count))], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, width: int) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, width) for t in texts], np.uint64).view(np.int64))

    return of(text)


def agreeing_groups(prints: int, max_bits: int) -> int:
    """In how many groups two fingerprints must agree, so that ``prints`` of them take the least work.

    The bit counts of a segment of two random fingerprints agree with a chance of 3/8.
    """
    def work(agree: int) -> float:
        met = prints * (3 / 8) ** (SEGMENTS * agree / (max_bits + agree))
        return comb(max_bits + agree, agree) * (CELL_COST + met)

    return min(range(2, max(3, min(9, SEGMENTS - max_bits + 1))), key=work)


def _cells(prints: DataFrame, max_bits: int, agree: int) -> DataFrame:
    """``cell, print`` for each fingerprint and each choice of ``agree`` groups."""
    groups = np.array_split(np.arange(SEGMENTS), max_bits + agree)
    masks = [sum(3 << int(2 * s) for g in chosen for s in g) for chosen in combinations(groups, agree)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    # Two bits hold the count of a two-bit segment: 00, 01, 01, 10.
    upper = F.call_function("shiftrightunsigned", F.col("print"), F.lit(1)).bitwiseAND(0x5555555555555555)
    odd = F.col("print").bitwiseAND(0x5555555555555555)
    both = upper.bitwiseAND(odd)
    packed = upper.bitwiseXOR(odd).bitwiseOR(F.call_function("shiftleft", both, F.lit(1)))
    cells = F.array(*[F.xxhash64(F.lit(i), F.col("bit_counts").bitwiseAND(F.lit(m).cast("long"))) for i, m in enumerate(signed)])
    return prints.select("print", packed.alias("bit_counts")).select("print", F.explode(cells).alias("cell"))


def _blocks(cells: DataFrame, block_rows: int) -> DataFrame:
    """``cell, low, high, print``: every two fingerprints of a cell meet under some ``low, high``."""
    sizes = cells.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / block_rows).cast("int")
    rows = cells.join(sizes, "cell").withColumn("own", F.pmod(F.xxhash64("print"), blocks).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    return rows.select("cell", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "print")


def _close(prints: np.ndarray, starts: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within each group of ``prints`` that together join all that are linked there."""
    bits, ends = prints.view(np.uint64), np.append(starts[1:], len(prints))
    room = np.repeat(ends, ends - starts) - np.arange(len(prints))
    part, at, step, found = np.arange(len(prints)), np.arange(len(prints)), 0, []
    while True:
        step += 1
        at = at[room[at] > step]
        if not len(at):
            break
        left = at[(part[at] != part[at + step]) & (np.bitwise_count(bits[at] ^ bits[at + step]) <= max_bits)]
        if len(left):
            found.append((left, left + step))
            a, b = part[left], part[left + step]
            np.minimum.at(part, np.maximum(a, b), np.minimum(a, b))
            while (part != (part := part[part])).any():
                pass
    if not found:
        return prints[:0], prints[:0]
    return prints[np.concatenate([a for a, _ in found])], prints[np.concatenate([b for _, b in found])]


def _links(blocks: DataFrame, max_bits: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((0, 4), np.int64)

        def linked(rows: np.ndarray) -> pa.RecordBatch:
            starts = np.flatnonzero(np.append(True, (rows[1:, :3] != rows[:-1, :3]).any(axis=1)))
            a, b = _close(np.ascontiguousarray(rows[:, 3]), starts, max_bits)
            return pa.record_batch({"a": a, "b": b})

        for batch in batches:
            rows = np.concatenate([held, np.column_stack([np.asarray(c, np.int64) for c in batch.columns])])
            last = np.flatnonzero((rows[:, :3] != rows[-1, :3]).any(axis=1)) if len(rows) else []
            cut = last[-1] + 1 if len(last) else 0
            if cut:
                yield linked(rows[:cut])
            held = rows[cut:]
        if len(held):
            yield linked(held)

    keys = ["cell", "low", "high"]
    return blocks.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, width: int, max_bits: int, doc_id: str = "doc_id", text: str = "text",
                    block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row; the component is named by its smallest id."""
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(doc_id).alias("doc_id"), fingerprint_column(F.col(text), width).alias("print")).checkpoint()
    prints = rows.groupBy("print").agg(F.min("doc_id").alias("least_id"))
    cells = _cells(prints, max_bits, agreeing_groups(prints.count(), max_bits))
    roots = components(_links(_blocks(cells, block_rows), max_bits))
    named = prints.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("root", "print")).checkpoint()
    names = named.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = named.join(names, "root").select("print", "component_id")
    return rows.join(named, "print").select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
