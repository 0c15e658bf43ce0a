"""All turns here are made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest

from dexlens.llm import dialogues
from dexlens.llm.dialogues import cheapest, repair_reports, repaired_turns


def brute(turns: str, limit: int):
    """Every way to edit ``turns`` with up to ``limit`` insertions."""
    best = None
    for inserts in range(limit + 1):
        for where in itertools.combinations_with_replacement(range(len(turns) + 1), inserts):
            steps = [c for i in range(len(turns) + 1) for c in ["I"] * where.count(i) + list(turns[i:i + 1])]
            ways = [[("I", 5, r) for r in "ua"] if s == "I" else [("D", 2, "")] + (
                [] if s == "-" else [(a, b + 5 * s.isupper(), r) for a, b, r in (("K", 0, s.lower()), ("R", 1, "u"), ("R", 1, "a"))]) for s in steps]
            for way in itertools.product(*ways):
                if re.fullmatch("(s?(ua)+)?", "".join(r for _, _, r in way)):
                    found = sum(c for _, c, _ in way), "".join(a for a, _, _ in way)
                    best = found if best is None else min(best, found)
    return best


def test_cheapest_edits_equal_brute_force():
    rng = random.Random(4)
    for turns in ["", *("".join(rng.choice("suaxSUA-") for _ in range(rng.randint(1, 5))) for _ in range(250))]:
        assert cheapest(turns, "0", "0a") == brute(turns, 2), turns


@pytest.mark.parametrize("slice_turns", [3, 256])
def test_slices_change_nothing(spark, monkeypatch, slice_turns):
    rng = random.Random(2)
    rows = [(c, t, rng.choice(["user", "assistant", "assistant", "system", "tool"]), rng.choice(["Yes.", f"No {t}!", "cut off", " ", f"Go {t}?"]))
            for c in range(60) for t in range(rng.randint(1, 14))]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    whole = {r.conv_id: r for r in repair_reports(turns).collect()}
    for c, report in whole.items():
        seen, marks = set(), ""
        for _, _, role, text in (r for r in rows if r[0] == c):
            marks += dialogues.mark(role, text, (role, text) in seen)
            seen.add((role, text))
        assert (report.cost, report.audit) == cheapest(marks, "0", "0a")
    monkeypatch.setattr(dialogues, "SLICE_TURNS", slice_turns)
    reports = repair_reports(turns)
    assert {r.conv_id: r for r in reports.collect()} == whole
    texts = {}
    for r in sorted(repaired_turns(turns, reports).collect(), key=lambda r: (r.conv_id, r.place)):
        texts.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    for c, report in whole.items():
        assert hashlib.sha256("\n".join(texts.get(c, [])).encode()).hexdigest() == report.repaired_sha256


def test_counts_and_odd_rows(spark):
    rows = [
        (1, 3, "user", "Hi."), (1, 5, "assistant", "Hello."), (1, 5, "assistant", "Hello."), (1, None, None, None),
        (None, 0, "user", "Hm"), (2, None, "system", "Be kind."), (3, 0, "user", "word " * 100_000 + "."), (3, 1, "assistant", "Long! \n"),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, audit string")
    got = {r[0]: tuple(r[1:8]) for r in repair_reports(turns).collect()}
    assert got == {
        1: (1, 1, 1, 0, 2, 4, "DKKD"), None: (0, 0, 0, 1, 0, 2, "D"),
        2: (0, 0, 0, 0, 0, 2, "D"), 3: (0, 0, 0, 0, 0, 0, "KK"),
    }
    assert repair_reports(turns.where("false")).collect() == []
