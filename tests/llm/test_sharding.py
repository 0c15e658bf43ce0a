import random
import zlib

from dexlens.llm.sharding import balanced_shards, difference


def test_differencing():
    assert {frozenset(s for s, p in zip([8, 7, 6, 5, 4], difference([8, 7, 6, 5, 4], 2)) if p == k) for k in (0, 1)} == {frozenset({8, 6}), frozenset({7, 5, 4})}
    rng = random.Random(4)
    sizes = [int(rng.paretovariate(1.2) * 100) for _ in range(3000)]
    sizes = [min(s, 20000) for s in sizes]
    totals = [0] * 24
    for size, shard in zip(sizes, difference(sizes, 24)):
        totals[shard] += size
    assert max(totals) - min(totals) <= 5
    assert difference([], 3) == [] and difference([5], 3) == [0]


def test_rows_keep_groups_and_balance(spark):
    rng = random.Random(6)
    texts = [None, ""] + [f"text {i} " * rng.randint(1, 60) for i in range(1500)] + ["copy " * 20] * 40 + ["Ä"] * 3
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, shard int")
    got = balanced_shards(docs, 24).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    totals, slots, homes = {}, {}, {}
    for r in got:
        body = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(body) + 8, zlib.crc32(body))
        totals[r.shard] = totals.get(r.shard, 0) + r.size
        slots.setdefault(r.shard, []).append(r.slot)
        homes.setdefault(body, set()).add(r.shard)
    assert all(len(h) == 1 for h in homes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(totals) == 24 and max(totals.values()) - min(totals.values()) < 0.01 * max(totals.values())


def test_a_text_larger_than_a_shard_is_cut(spark):
    docs = spark.createDataFrame([(i, "x" * 100 if i % 3 else f"text {i} " * 12) for i in range(3000)], "doc_id long, text string")
    totals = [r.n for r in balanced_shards(docs, 8).groupBy("shard").agg({"size": "sum"}).withColumnRenamed("sum(size)", "n").collect()]
    assert len(totals) == 8 and max(totals) < 1.03 * min(totals)
    assert balanced_shards(docs.where("false"), 8).collect() == []
