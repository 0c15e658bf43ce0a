"""Repairs the structure of conversations with the cheapest edits.

A conversation should be an optional system turn, then user and assistant turns in
alternation, ending with the assistant. Each turn may be kept (K), given another role
(R) or deleted (D), and empty turns may be inserted (I). The edits form a lattice: one
step per turn, one state per last role written. Two searches in order of cost, one from
each end, meet in it. They go on until no path of equal cost can be missing; of those,
the one whose letters come first is taken.

Turns stream through a task in order. A long conversation is searched slice by slice, for
every state at a slice's ends, so memory is bounded by a slice and one letter per turn.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from heapq import heappop, heappush
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

SPACES = " \t\n\x0b\x0c\r"
SLICE_TURNS = 256
#: Roles by initial that may follow each last role written; "0": nothing is written yet.
AFTER = {"0": "su", "s": "u", "u": "a", "a": "u"}
BEFORE = {"0": "", "s": "0", "u": "0sa", "a": "u"}
ENDS = "0a"
ROLES = {"u": "user", "a": "assistant"}
RELABEL, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
BATCH_ROWS = 1000


def _written(turn: str):
    """``(letter, cost, initial)`` of the ways to write a turn; see ``mark`` for ``turn``."""
    if turn != "-":
        extra = TRUNCATED if turn.isupper() else 0
        yield from (("K", extra, turn.lower()), ("R", RELABEL + extra, "u"), ("R", RELABEL + extra, "a"))


def _onward(turns: str, i: int, last: str):
    if i < len(turns):
        yield "D", DELETE, (i + 1, last)
        yield from ((letter, cost, (i + 1, role)) for letter, cost, role in _written(turns[i]) if role in AFTER[last])
    yield from (("I", INSERT, (i, role)) for role in AFTER[last] if role != "s")


def _backward(turns: str, i: int, last: str):
    if i:
        yield "D", DELETE, (i - 1, last)
        for letter, cost, role in _written(turns[i - 1]):
            if role == last:
                yield from ((letter, cost, (i - 1, before)) for before in BEFORE[last])
    if last in ROLES:
        yield from (("I", INSERT, (i, before)) for before in BEFORE[last])


@lru_cache(maxsize=100_000)
def cheapest(turns: str, start: str, ends: str) -> tuple[int, str] | None:
    """Cost and letters of the cheapest edits of ``turns`` that lead from state ``start`` to one of ``ends``."""
    # Nodes of one cost are settled in the order of turns: keeping one may cost nothing.
    sides = ({}, [], _onward, 1), ({}, [], _backward, -1)
    best = None

    def reach(side: int, node, cost: int, letters: str):
        nonlocal best
        labels, heap, _, way = sides[side]
        if node not in labels or (cost, letters) < labels[node]:
            labels[node] = cost, letters
            heappush(heap, (cost, way * node[0], node[1]))
            if other := sides[1 - side][0].get(node):
                path = cost + other[0], other[1] + letters if side else letters + other[1]
                best = path if best is None else min(best, path)

    reach(0, (0, start), 0, "")
    for end in ends:
        reach(1, (len(turns), end), 0, "")
    settled = set()
    while sides[0][1] and sides[1][1] and (best is None or sides[0][1][0][0] + sides[1][1][0][0] <= best[0]):
        side = int(sides[1][1][0][0] < sides[0][1][0][0])
        labels, heap, steps, way = sides[side]
        _, place, last = heappop(heap)
        node = way * place, last
        if (side, node) in settled:
            continue
        settled.add((side, node))
        cost, letters = labels[node]
        for letter, more, target in steps(turns, *node):
            reach(side, target, cost + more, letter + letters if side else letters + letter)
    return best


def mark(role: str, text: str, repeated: bool) -> str:
    """A turn as one letter: its role's initial, in upper case if its text is cut off; ``-`` if it must go."""
    end = text.rstrip(SPACES)
    if not end or repeated:
        return "-"
    initial = role[:1] if role[:1] in {"s", "u", "a"} else "x"
    return initial if end[-1] in ".!?" else initial.upper()


def edited(turns: list[tuple[str, str]], letters: str, last: str):
    """``(role, text)`` of the turns that the edits ``letters`` leave, from state ``last`` on."""
    rest = iter(turns)
    for letter in letters:
        role, text = ("", "") if letter == "I" else next(rest)
        if letter in "IR":
            role = ROLES["a" if last == "u" else "u"]
        if letter != "D":
            last = role[:1]
            yield role, text


class _Conversation:
    """Counts and cheapest edits of one conversation, fed slice by slice."""

    def __init__(self):
        self.paths = {"0": (0, "", hashlib.sha256())}
        self.first = self.last = self.initial = None
        self.turns = self.blank = self.duplicate = self.truncated = self.illegal = 0

    def add(self, rows, ends: str):
        """``rows``: (turn, role, text, repeated); ``ends``: the states that may follow them."""
        marks = "".join(mark(*row[1:]) for row in rows)
        for (turn, role, text, repeated), letter in zip(rows, marks):
            blank = not text.strip(SPACES)
            self.blank += blank
            self.duplicate += repeated and not blank
            self.truncated += letter.isupper()
            self.illegal += self.initial is not None and self.initial + role[:1] not in ("su", "ua", "au")
            self.initial = role[:1]
            if turn is not None and turn != self.last:
                self.first, self.last, self.turns = turn if self.first is None else self.first, turn, self.turns + 1
        texts, paths = [row[1:3] for row in rows], {}
        for goal in [ends] if ends == ENDS else ends:
            found = [(cost + more[0], letters + more[1], start, more[1])
                     for start, (cost, letters, _) in self.paths.items() if (more := cheapest(marks, start, goal))]
            if found:
                cost, letters, start, new = min(found)
                digest, last = self.paths[start][2].copy(), start
                for role, text in edited(texts, new, start):
                    digest.update(("" if last == "0" else "\n").encode() + f"{role}:{text}".encode())
                    last = role[:1]
                paths[goal] = cost, letters, digest
        self.paths = paths

    def report(self) -> tuple:
        [(cost, letters, digest)] = self.paths.values()
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return gaps, self.blank, self.duplicate, self.truncated, self.illegal, cost, letters, digest.hexdigest()


def _rows(batches):
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows, schema: StructType):
    """Record batches of the tuples ``rows``."""
    shape = to_arrow_schema(schema)
    while part := list(islice(rows, BATCH_ROWS)):
        yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*part), shape.types)], schema=shape)


def _with_id(turns: DataFrame, columns: str) -> StructType:
    return StructType([StructField("conv_id", turns.schema["conv_id"].dataType), *StructType.fromDDL(columns)])


def _in_order(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, repeated``, each conversation whole and in order within one task."""
    filled = [F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    rows = turns.select("conv_id", F.col("turn").cast("long"), *filled).repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    return rows.withColumn("repeated", F.row_number().over(same) > 1).sortWithinPartitions("conv_id", "turn", "role", "text")


def repair_reports(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id``: faults found, cost and letters of the edits, SHA-256 of the repaired ``role:text`` lines.

    Turns follow ``turn`` (nulls first), then role and text, so repeated rows lie side by
    side. A null role or text counts as one space; null ids form one conversation. A turn
    counts under its first fault: blank, duplicate (same role and text before), truncated
    (does not end in ``.``, ``!`` or ``?``). Blank and duplicate turns are deleted. A digest
    has to read its conversation in order, so one task takes each, a slice at a time.
    """
    schema = _with_id(turns, "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")

    def reports(rows):
        for conv_id, turns in groupby(rows, key=lambda row: row[0]):
            talk, part = _Conversation(), [row[1:] for row in islice(turns, SLICE_TURNS)]
            while len(part) == SLICE_TURNS and (more := [row[1:] for row in islice(turns, SLICE_TURNS)]):
                talk.add(part, "0sua")
                part = more
            talk.add(part, ENDS)
            yield conv_id, *talk.report()

    return _in_order(turns).mapInArrow(lambda batches: _batches(reports(_rows(batches)), schema), schema)


def repaired_turns(turns: DataFrame, reports: DataFrame) -> DataFrame:
    """``conv_id, place, role, text``: the turns that the edits in ``reports`` leave, numbered from 0.

    Each conversation's edits travel in front of its turns, which stream past them.
    """
    schema = _with_id(turns, "place long, role string, text string")
    nothing = [F.lit(None).cast(kind) for kind in ("long", "string", "string")]
    rows = _in_order(turns).select("conv_id", "turn", "role", "text", F.lit(None).cast("string").alias("audit"))
    both = rows.union(reports.select("conv_id", *nothing, "audit")).repartition("conv_id")

    def left(rows):
        for conv_id, turns in groupby(rows, key=lambda row: row[0]):
            letters = next(turns)[4]
            for place, turn in enumerate(edited((row[2:4] for row in turns), letters, "0")):
                yield conv_id, place, *turn

    ordered = both.sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "text")
    return ordered.mapInArrow(lambda batches: _batches(left(_rows(batches)), schema), schema)
