import math
import random

import pytest

from dexlens.llm.neighbours import top_inner_products


def brute(rows, k, every):
    whole = {i: [math.floor(64 * x) for x in v] for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q in (i for i in whole if i % every == 0):
        scored = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:k]
        out |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scored)}
    return out


@pytest.mark.parametrize("block_rows,query_rows", [(32768, 8192), (50, 7)])
def test_equals_brute_force(spark, block_rows, query_rows):
    rng = random.Random(8)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(6)]
    rows = [(i, [c + rng.gauss(0, 0.2) for c in rng.choice(centres)]) for i in range(600)]
    rows += [(600 + i, centres[0]) for i in range(60)]  # ties
    rows += [(700, None), (720, [1.0, None]), (740, [float("nan")] * 8), (760, [float("inf")] * 8), (780, [0.5, 2.0]), (800, [])]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, score int")
    got = top_inner_products(table, lambda i: i % 20 == 0, 20, pivots=5, block_rows=block_rows, query_rows=query_rows).collect()
    assert {tuple(r) for r in got} == brute(rows, 20, 20) and len(got) == len(set(got))


def test_few_rows(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (1, [2.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in top_inner_products(table, lambda i: i % 20 == 0, 20).collect()] == [(0, 1, 1, 64 * 128)]
    assert top_inner_products(table.where("false"), lambda i: i % 20 == 0, 20).collect() == []
