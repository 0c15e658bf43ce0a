"""The window form of the sandwich labels against a brute-force reading of the rule."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dexlens.operators import mev
from tests.test_sandwiches import COLUMNS

ROW = st.tuples(
    st.sampled_from(["M1", "M2", None]),  # pool
    st.integers(1, 2),  # slot
    st.integers(0, 6),  # tx_idx (ties allowed)
    st.sampled_from(["a", "b", "c"]),  # wallet
    st.sampled_from(["B", "S"]),  # direction
)


def brute_force(rows):
    """Labels by walking each pool's whole sequence, as the rule is stated."""
    out = {}
    by_pool = {}
    for r in rows:
        by_pool.setdefault(r[0], []).append(r)
    victims, fronts, backs = {}, {}, {}
    for pool, seq in by_pool.items():
        seq.sort(key=lambda r: (r[1], r[2], r[3]))
        for i in range(1, len(seq) - 1):
            p, v, n = seq[i - 1], seq[i], seq[i + 1]
            if pool is None:
                continue
            if (p[5] == v[5] != n[5] and p[4] == n[4] != v[4] and p[1] == v[1] == n[1]
                    and v[2] - p[2] == 1 and n[2] - v[2] == 1):
                victims[v[3]] = v[5]
                fronts[p[3]] = v[5]
                backs[n[3]] = v[5]
    for r in rows:
        rid = r[3]
        if rid in victims:
            out[rid] = (0, 1, victims[rid])
        elif rid in fronts or rid in backs:
            out[rid] = (1, 0, fronts.get(rid, backs.get(rid)))
        else:
            out[rid] = (0, 0, "")
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=3, max_size=24))
def test_labels_match_brute_force(spark, raw):
    rows = [(m, s, i, f"id{k:03d}", w, d, f"sig{k}", "C") for k, (m, s, i, w, d) in enumerate(raw)]
    got = {
        r.transaction_id: (r.mev_transactio_flg, r.mev_victim_flg, r.mev_type)
        for r in mev.label_mev(spark.createDataFrame(rows, COLUMNS)).collect()
    }
    assert got == brute_force([(m, s, i, t, w, d) for m, s, i, t, w, d, _, _ in rows])
    victims = {r.victim_signature for r in mev.find_sandwiches(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert len(victims) == sum(1 for v in got.values() if v[1] == 1)
