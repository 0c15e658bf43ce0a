import random
from math import comb

import numpy as np
import pytest
import xxhash

from dexlens.functions.graph import components
from dexlens.llm.simhash import SEGMENTS, _blocks, _cells, _links, agreeing_groups, fingerprint, near_duplicates


def brute_print(text, width=4):
    words = (text or "").lower().split(" ") if (text or "").strip() else []
    grams = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64(g.encode(), seed=42).intdigest() for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints, max_bits):
    roots = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if bin(prints[i] ^ prints[j]).count("1") <= max_bits:
                old, new = max(roots[i], roots[j]), min(roots[i], roots[j])
                roots = [new if r == old else r for r in roots]
    return roots


def test_fingerprint():
    for text in [None, "", " ", "one", "One two THREE", "a b c d e f g h", "a b " * 50]:
        assert fingerprint(text, 4) == brute_print((text or "").strip())


@pytest.mark.parametrize("block_rows,agree", [(7, 2), (4096, 2), (4096, 4)])
def test_links_join_what_brute_force_joins(spark, block_rows, agree):
    rng = random.Random(5)
    prints = [rng.getrandbits(64) for _ in range(60)] + [0, 2**64 - 1]
    for _ in range(240):  # chains and clusters around them
        x = rng.choice(prints)
        for _ in range(rng.randint(1, 6)):
            x ^= 1 << rng.randrange(64)
        prints.append(x)
    prints = list(dict.fromkeys(prints))
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    table = spark.createDataFrame([(p,) for p in signed], "print long")
    roots = {r.node: r.root for r in components(_links(_blocks(_cells(table, 4, agree), block_rows), 4)).collect()}
    mine = [roots.get(p, p) for p in signed]
    want = brute_components(prints, 4)
    assert len(set(zip(mine, want))) == len(set(mine)) == len(set(want))


def test_comparisons_of_a_fingerprint_hardly_grow():
    def met(n):
        agree = agreeing_groups(n, 4)
        return comb(4 + agree, agree) * n * (3 / 8) ** (SEGMENTS * agree / (4 + agree))

    assert agreeing_groups(1000, 4) == 2
    assert met(10**10) < 100 * met(10**6)


def test_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(300)], "a long, b long")
    assert {r.root for r in components(chain).collect()} == {0}


def test_rows(spark):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(5, text), (3, text), (9, text + " more"), (None, text), (7, None), (8, " "), (4, "something else entirely"), (4, "something else entirely")]
    got = near_duplicates(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, print int"), 4, 4).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.component_id for r in got} == {5: 3, 3: 3, 9: 3, None: 3, 7: 7, 8: 7, 4: 4}
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string"), 4, 4).collect() == []
