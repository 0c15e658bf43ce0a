"""Exact search for the highest inner products, by an index of pivots and distances.

Vectors are read as whole numbers, ``floor(scale * x)``, and lifted by one coordinate
to equal length; then the highest inner product is the nearest vector. Every vector
is keyed by its nearest pivot and its distance from it. A query starts in the
annulus at its own distance from a pivot and expands outwards; by the triangle
inequality it stops where no vector can beat its worst score so far, and it skips
pivots for which that already holds.

Pivots, and each query's first bound, come from a fixed number of sample vectors. The search itself
is exact. Pivots with many vectors and long lists of queries are cut into blocks, so
a task's memory is bounded.

Defined cases: vectors that are null, or hold a null or a number that is not finite,
take no part, nor do null ids. Missing components of shorter vectors count as zero. An id that repeats
has one vector, the least. Ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dexlens.session import checkpoint_root

SAMPLE_ROWS = 4096
PIVOTS = 32
BLOCK_ROWS = 32768
QUERY_ROWS = 8192
ANNULUS_ROWS = 1024


def _matrix(values, width: int) -> np.ndarray:
    rows = [np.frombuffer(v, "<f8") for v in values]
    out = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    return out


def best(found: np.ndarray, k: int) -> np.ndarray:
    """Of ``(query, score, id)`` rows, the k with the highest score for each query; ties to smaller ids."""
    found = found[np.lexsort((found[:, 2], -found[:, 1], found[:, 0]))]
    first = np.maximum.accumulate(np.where(np.append(True, found[1:, 0] != found[:-1, 0]), np.arange(len(found)), 0)) if len(found) else []
    return found[np.arange(len(found)) - first < k]


def expand(queries: np.ndarray, ids: np.ndarray, bounds: np.ndarray, from_pivot: np.ndarray, square: float,
           vectors: np.ndarray, names: np.ndarray, distances: np.ndarray, k: int) -> np.ndarray:
    """The k best ``(query, score, id)`` of each query among one pivot's vectors, which are sorted by distance."""
    bounds, found, norms = bounds.copy(), np.empty((0, 3), np.int64), (queries ** 2).sum(axis=1)
    rings = [slice(a, a + ANNULUS_ROWS) for a in range(0, len(vectors), ANNULUS_ROWS)]
    inner, outer = np.array([distances[r][0] for r in rings]), np.array([distances[r][-1] for r in rings])
    gaps = np.maximum(0, np.maximum(inner - from_pivot[:, None], from_pivot[:, None] - outer))
    order = np.argsort(gaps, axis=1, kind="stable")
    for turn in range(len(rings)):  # each query visits its own nearest ring first
        reach = np.sqrt(np.maximum(0, norms + square - 2 * bounds)) + 1e-6 * (1 + np.sqrt(square))
        open_ = gaps[np.arange(len(queries)), order[:, turn]] <= reach
        if not open_.any():
            break
        for ring in np.unique(order[open_, turn]):
            at = np.flatnonzero(open_ & (order[:, turn] == ring))
            scores = queries[at] @ vectors[rings[ring]].T
            own = ids[at][:, None] == names[rings[ring]][None, :]
            q, v = np.nonzero((scores >= bounds[at][:, None]) & ~own)
            found = np.concatenate([found, np.column_stack([at[q], scores[q, v].astype(np.int64), names[rings[ring]][v]])])
        found = best(found, k)
        full = np.flatnonzero(np.bincount(found[:, 0], minlength=len(queries)) == k)
        last = np.searchsorted(found[:, 0], full, side="right") - 1
        bounds[full] = np.maximum(bounds[full], found[last, 1])
    return found


def top_inner_products(vectors: DataFrame, is_query, k: int, scale: int = 64, vec_id: str = "vec_id", embedding: str = "embedding",
                       pivots: int = PIVOTS, block_rows: int = BLOCK_ROWS, query_rows: int = QUERY_ROWS) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row for which the column ``is_query`` of ``id`` holds, its k best others.

    ``is_query`` is a function from the id column to a condition.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    fine = F.col("v").isNotNull() & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(embedding).cast("array<double>").alias("v")).where(fine & F.col("id").isNotNull())

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = [np.floor(scale * np.asarray(v.values, float)) for v in batch.column(1)]
            yield pa.record_batch({"id": batch.column(0), "v": pa.array([x.astype("<f8").tobytes() for x in whole], pa.binary()),
                                   "square": pa.array([float(x @ x) for x in whole], pa.float64()), "width": pa.array([len(x) for x in whole], pa.int64())})

    rows = rows.groupBy("id").agg(F.min("v").alias("v")).mapInArrow(packed, "id long, v binary, square double, width long").checkpoint()
    square, width = rows.agg(F.max("square"), F.max("width")).first()
    if width is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).collect()
    known, known_ids = _matrix([r.v for r in sample], width), np.array([r.id for r in sample])
    lift = lambda m: np.column_stack([m, np.sqrt(np.maximum(0, square - (m ** 2).sum(axis=1)))])
    centres = lift(known)[:pivots]
    for _ in range(5):  # a few rounds of k-means on the sample
        nearest = np.argmin((centres ** 2).sum(axis=1) - 2 * lift(known) @ centres.T, axis=1)
        centres = np.array([lift(known)[nearest == c].mean(axis=0) if (nearest == c).any() else centres[c] for c in range(len(centres))])

    def far(m: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(0, (m ** 2).sum(axis=1)[:, None] + (centres ** 2).sum(axis=1) - 2 * m @ centres.T))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = far(lift(_matrix(batch.column(1).to_pylist(), width)))
            pivot = np.argmin(distances, axis=1)
            yield pa.record_batch({"id": batch.column(0), "v": batch.column(1), "pivot": pivot, "distance": distances[np.arange(len(pivot)), pivot]})

    index = rows.select("id", "v").mapInArrow(keyed, "id long, v binary, pivot long, distance double").checkpoint()
    # One row for each pivot.
    stats = {r.pivot: r for r in index.groupBy("pivot").agg(F.min("distance").alias("least"), F.max("distance").alias("most"), F.count(F.lit(1)).alias("n")).collect()}
    blocks = {p: -(-r.n // block_rows) for p, r in stats.items()}

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query, with its first bound, for every block of each pivot that may hold better."""
        for batch in batches:
            names, values = np.asarray(batch.column(0)), batch.column(1).to_pylist()
            m = _matrix(values, width)
            scores = np.where(names[:, None] == known_ids[None, :], -np.inf, m @ known.T)
            bounds = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] >= k else np.full(len(m), -np.inf)
            reach = np.sqrt(np.maximum(0, (m ** 2).sum(axis=1) + square - 2 * bounds)) + 1e-6 * (1 + np.sqrt(square))
            distances = far(np.column_stack([m, np.zeros(len(m))]))
            for p, r in stats.items():
                near = np.flatnonzero((distances[:, p] - reach <= r.most) & (distances[:, p] + reach >= r.least))
                for block in range(blocks[p]) if len(near) else []:
                    yield pa.record_batch({"pivot": np.full(len(near), p), "block": np.full(len(near), block), "id": names[near],
                                           "v": pa.array([values[i] for i in near], pa.binary()), "bound": bounds[near], "distance": distances[near, p]})

    queries = rows.where(is_query(F.col("id"))).select("id", "v")
    lists = max(1, -(-queries.count() // query_rows))
    queries = queries.mapInArrow(sent, "pivot long, block long, id long, v binary, bound double, distance double").withColumn("list", F.pmod(F.xxhash64("id"), F.lit(lists)))
    per_pivot = F.element_at(F.create_map(*[F.lit(x).cast("long") for pair in blocks.items() for x in pair]), F.col("pivot"))
    index = index.withColumn("block", F.pmod(F.xxhash64("id"), per_pivot)).withColumn("list", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lists - 1).cast("long"))))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(held):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        held, ids = held.sort_values("distance"), asked.id.to_numpy()
        found = expand(_matrix(asked.v, width), ids, asked.bound.to_numpy(), asked.distance.to_numpy(), square,
                       _matrix(held.v, width), held.id.to_numpy(), held.distance.to_numpy(), k)
        return pd.DataFrame({"query_id": ids[found[:, 0]], "vec_id": found[:, 2], "score": found[:, 1]})

    keys = ["pivot", "block", "list"]
    found = queries.groupBy(*keys).cogroup(index.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
