import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from dexlens.llm import search


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def brute(docs, items, k):
    held = {i: Counter(words(t)) for i, t in docs if words(t)}
    n, length = len(held), sum(sum(c.values()) for c in held.values())
    df = Counter(term for c in held.values() for term in c)
    rows = []
    for item, text in items:
        scores = []
        for doc, c in held.items():
            m = 10 + 90 * sum(c.values()) * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(words(text)) if t in c)
            if score:
                scores.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


def found(spark, tmp_path, docs, items, k=10, parts=3):
    docs = spark.createDataFrame([(i, t, b"x") for i, t in docs], "doc_id long, text string, term binary").repartition(parts)
    items = spark.createDataFrame(items, "item_id long, text string")
    return sorted(tuple(r) for r in search.search(search.index_documents(docs, str(tmp_path / "index")), items, k).collect())


@pytest.mark.parametrize("segment, query_words", [(4_000_000, 100_000), (3000, 5)])
def test_results_equal_brute_force(spark, tmp_path, monkeypatch, segment, query_words):
    monkeypatch.setattr(search, "QUERY_WORDS", query_words)
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(300)] + ["Ünder", "日本", "MiXed", "a1"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    texts = [" ".join(rng.choices(vocabulary, weights, k=rng.choice([1, 5, 40, 400]))) for _ in range(900)]
    docs = list(enumerate([None, "", " .,", "w1 " * 30_000, *texts, *texts[:40]]))
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(1, 30)))) for i in range(12)] + [(90, None), (91, "unknown"), (92, "")]
    assert found(spark, tmp_path, docs, items) == brute(docs, items, 10)


def test_unread_blocks_change_nothing():
    """One long list and one rare word: most blocks of the long list can be left out."""
    docs = [["common"] * (1 + i % 7) + (["rare"] * 3 if i % 997 == 0 else []) for i in range(40_000)]
    numbers = search._Numbers()
    [head, *rest] = search._segment(list(range(40_000)), [np.array([numbers[w] for w in d]) for d in docs], numbers)
    factor = lambda n: 10 + 90 * n * 40_000 // sum(map(len, docs))
    factors = factor(np.array([len(d) for d in docs]))
    lists = {r["term"]: search._Postings(r, factor, factors) for batch in rest for r in batch.to_pylist()}
    ids, scores = search.best_documents([(10, lists[b"common"]), (9000, lists[b"rare"])], np.arange(40_000), 5)
    every = sorted((-(10 * int(search.impact(d.count("common"), f)) + 9000 * int(search.impact(d.count("rare"), f) if "rare" in d else 0)), i)
                   for i, (d, f) in enumerate(zip(docs, factors.tolist())))
    assert list(zip((-scores).tolist(), ids.tolist())) == every[:5]
    assert lists[b"common"].is_read.mean() < 0.5


def test_empty_tables(spark, tmp_path):
    assert found(spark, tmp_path / "a", [], [(1, "word")], parts=1) == []
    assert found(spark, tmp_path / "b", [(1, "word")], [], parts=1) == []
    assert found(spark, tmp_path / "c", [(1, "word"), (None, "word"), (2, "word"), (2, "word")], [(None, "Word"), (None, "word")], 2)[0][:3] == (None, 1, 1)
