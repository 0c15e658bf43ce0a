"""Connected components against a plain union-find, and attacker clusters on a hand-built block."""

import random

from dexlens.functions.graph import connected_components
from dexlens.operators import mev
from tests.test_sandwiches import frame


def union_find(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_group = {}
    for m, g in links:
        find(m)
        by_group.setdefault(g, []).append(m)
    for members in by_group.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for m in parent:
        comps.setdefault(find(m), []).append(m)
    return {m: min(ms) for ms in comps.values() for m in ms}


def test_components_match_union_find(spark):
    rnd = random.Random(3)
    links = [(f"w{rnd.randint(0, 60):02d}", f"g{rnd.randint(0, 45)}") for _ in range(90)]
    links += [(f"w{i:02d}", f"chain{i}") for i in range(70, 90)] + [(f"w{i + 1:02d}", f"chain{i}") for i in range(70, 89)]
    df = spark.createDataFrame(links, "member string, group string")
    got = {r.member: r.component for r in connected_components(df).collect()}
    assert got == union_find(links)


def test_long_chain_is_one_component(spark):
    links = [(f"w{i + end:03d}", i) for i in range(300) for end in (0, 1)] + [("x", 999)]
    got = {r.member: r.component for r in connected_components(spark.createDataFrame(links, "member string, group long")).collect()}
    assert len(got) == 302 and got.pop("x") == "x" and set(got.values()) == {"w000"}


def test_handoff_links_two_attackers(spark):
    # Wallets a, b and c sandwich v, u and x back to back in one pool and block;
    # d sandwiches y after a gap, so it stays on its own.
    block = ["a:B", "v:B", "a:S", "b:S", "u:S", "b:B", "c:B", "x:B", "c:S", "z:S", "d:B", "y:B", "d:S"]
    rows = {r.attacker_wallet: r for r in mev.attacker_wallet_clusters(frame(spark, block)).collect()}
    assert rows["a"].cluster_id == rows["b"].cluster_id == rows["c"].cluster_id == "a"
    assert rows["a"].cluster_wallets == 3 and rows["a"].cluster_sandwiches == 3
    assert (rows["d"].cluster_id, rows["d"].cluster_wallets) == ("d", 1)
