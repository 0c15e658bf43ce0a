"""Token ids of a corpus in grammar-compressed files with random access.

Documents are put in the order of their ids and cut into shards. In each shard the
pairs of neighbouring ids that occur most often are replaced by new symbols, again
and again (Re-Pair); the rules and the number of ids each symbol stands for are
stored beside the shortened sequence. A document starts at its own symbol, so one
document is decoded from its symbols and the rules alone.

A shard file holds, little-endian: eight unsigned longs (mark, documents, rules,
symbols, first rule, bytes per symbol, tokens, 0); per document its id, whether it has one, its first
symbol and its first token; the rules as pairs of symbols; per rule its number of
ids; the sequence.

Defined cases: every document ends with the end id, so a null or empty text has one
token. Null ids come last; equal ids are ordered by their texts' hash. An empty
table writes no file and reads back as an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dexlens.llm.encoding import loaded_encoder
from dexlens.llm.files import new_file, open_file, read_range
from dexlens.session import checkpoint_root

MARK = int.from_bytes(b"idsgram1", "little")
SHARD_TOKENS = 1 << 21
ROUNDS = 6
#: A pair must occur so often to become a rule.
LEAST_COUNT = 16
_SLOTS = 1 << 20


def _frequent(pairs: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(places, number of the pair there, pairs)`` for the at most ``most`` pairs that occur most often, ties by pair."""
    slots = (pairs * 0x9E3779B97F4A7C15 >> np.uint64(44)).astype(np.int64)
    counts = np.bincount(slots, minlength=_SLOTS)
    least = max(LEAST_COUNT, int(np.partition(counts, -most)[-most]))
    at = np.flatnonzero(counts[slots] >= least)
    found, back, n = np.unique(pairs[at], return_inverse=True, return_counts=True)
    keep = n >= LEAST_COUNT
    if keep.sum() > most:
        keep = np.zeros(len(n), bool)
        keep[np.argsort(-n, kind="stable")[:most]] = True
    here = keep[back]
    return at[here], (np.cumsum(keep) - 1)[back[here]], found[keep]


def compress(ids: np.ndarray, first_rule: int, end_id: int, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """``(symbols, rules)``; rule k is the pair of symbols that ``first_rule + k`` stands for."""
    symbols, rules, room = ids.astype(np.uint64), [], (1 << 16) - first_rule if first_rule < 1 << 16 else 1 << 16
    for round_ in range(rounds):
        most = min(_SLOTS, room // (rounds - round_))
        if len(symbols) < 2 or most < 1:
            break
        inner = (symbols[:-1] != end_id) & (symbols[1:] != end_id)
        starts = np.flatnonzero(inner)
        at, back, pairs = _frequent(symbols[starts] << np.uint64(32) | symbols[starts + 1], most)
        if not len(at):
            break
        at = starts[at]
        # Of overlapping places, every other one from the first of their run on.
        index = np.arange(len(at))
        run = np.maximum.accumulate(np.where(np.append(True, np.diff(at) != 1), index, 0))
        take = (index - run) % 2 == 0
        at, back = at[take], back[take]
        used = np.bincount(back, minlength=len(pairs)) > 0
        new = pairs[used]
        symbols[at] = first_rule + sum(map(len, rules)) + (np.cumsum(used) - 1)[back]
        symbols = np.delete(symbols, at + 1)
        rules.append(np.column_stack([new >> np.uint64(32), new & np.uint64(0xFFFFFFFF)]))
        room -= len(new)
    return symbols, np.concatenate(rules) if rules else np.empty((0, 2), np.uint64)


def expansion_lengths(rules: np.ndarray, first_rule: int) -> np.ndarray:
    lengths = [1] * len(rules)
    for k, (a, b) in enumerate(rules.tolist()):
        lengths[k] = sum(lengths[s - first_rule] if s >= first_rule else 1 for s in (a, b))
    return np.array(lengths, np.int64)


def write_shard(stream, names: list[int | None], documents: list[np.ndarray], first_rule: int, end_id: int) -> None:
    """``documents`` are arrays of ids, each ending with ``end_id``."""
    tokens = np.cumsum([0, *map(len, documents)])
    symbols, rules = compress(np.concatenate(documents), first_rule, end_id)
    lengths = expansion_lengths(rules, first_rule)
    ends = np.cumsum(np.append(np.ones(first_rule, np.int64), lengths)[symbols.astype(np.int64)])
    kind = np.dtype("<u2" if first_rule + len(rules) <= 1 << 16 else "<u4")
    parts = [
        np.array([MARK, len(names), len(rules), len(symbols), first_rule, kind.itemsize, tokens[-1], 0], "<u8"),
        np.array([n or 0 for n in names], "<i8"), np.array([n is not None for n in names], "<i8"),
        np.searchsorted(ends, tokens[:-1], side="right").astype("<i8"), tokens[:-1].astype("<i8"),
        rules.astype("<u4"), lengths.astype("<u4"), symbols.astype(kind),
    ]
    for part in parts:
        stream.write(part.tobytes())


class Shard:
    """Reads a shard file; only its tables are held, the sequence is read by range."""

    def __init__(self, stream):
        self.stream = stream
        mark, n, rules, self.n_symbols, first, self.width, self.n_tokens, _ = np.frombuffer(read_range(stream, 0, 64), "<u8").tolist()
        if mark != MARK:
            raise ValueError("not a shard of token ids")
        table = np.frombuffer(read_range(stream, 64, 32 * n), "<i8").reshape(4, n)
        self.names = [int(i) if known else None for i, known in zip(table[0], table[1])]
        self.symbols_at, self.tokens_at = (np.append(row, end) for row, end in zip(table[2:], (self.n_symbols, self.n_tokens)))
        self.body = 64 + 32 * n + 12 * rules
        tail = read_range(stream, 64 + 32 * n, 12 * rules)
        pairs, lengths = np.frombuffer(tail[:8 * rules], "<u4").reshape(-1, 2), np.frombuffer(tail[8 * rules:], "<u4").astype(np.int64)
        # All expansions behind one another: first each id itself, then what each rule stands for.
        self.lengths = np.append(np.ones(first, np.int64), lengths)
        self.at = np.cumsum(self.lengths) - self.lengths
        self.expanded = np.arange(int(self.lengths.sum()), dtype=np.uint32)
        for k, (a, b) in enumerate(pairs.tolist()):
            to, middle = self.at[first + k], self.at[first + k] + self.lengths[a]
            self.expanded[to:middle] = self.expanded[self.at[a]:self.at[a] + self.lengths[a]]
            self.expanded[middle:middle + self.lengths[b]] = self.expanded[self.at[b]:self.at[b] + self.lengths[b]]

    def ids(self, first: int, last: int) -> np.ndarray:
        """The ids of documents ``first`` up to, not including, ``last``, behind one another."""
        start, end = int(self.symbols_at[first]), int(self.symbols_at[last])
        symbols = np.frombuffer(read_range(self.stream, self.body + self.width * start, self.width * (end - start)), f"<u{self.width}")
        lengths = self.lengths[symbols]
        ends = np.cumsum(lengths)
        return self.expanded[np.repeat(self.at[symbols] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


def write_ids(docs: DataFrame, folder: str, tokenizer_path: str, keeps_space: bool, end_id: int = 1,
              shard_tokens: int = SHARD_TOKENS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Writes shard files into ``folder``; returns ``path, start, n_tokens`` of each, ``start`` counting the ids before it."""
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = loaded_encoder(tokenizer_path, keeps_space)
        first_rule, part, number = encoder.tokenizer.get_vocab_size(), TaskContext.get().partitionId(), 0
        names, ids, held = [], [], 0

        def written() -> pa.RecordBatch:
            uri, stream = new_file(folder, ".ids")
            with stream:
                write_shard(stream, names, ids, first_rule, end_id)
            return pa.record_batch({"part": pa.array([part], pa.int64()), "number": pa.array([number], pa.int64()), "path": [uri], "n_tokens": pa.array([held], pa.int64())})

        for batch in batches:
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                names.append(name)
                ids.append(np.frombuffer(encoder.encode(value.as_py()) + end, "<u4"))
                held += len(ids[-1])
                if held >= shard_tokens:
                    yield written()
                    names, ids, held, number = [], [], 0, number + 1
        if ids:
            yield written()

    checkpoint_root(docs.sparkSession)
    order = [F.col("id").asc_nulls_last(), F.xxhash64("text")]
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).repartitionByRange(*order).sortWithinPartitions(*order)
    files = rows.mapInArrow(run, "part long, number long, path string, n_tokens long").checkpoint()
    before = F.sum("n_tokens").over(Window.orderBy("part", "number")) - F.col("n_tokens")  # one row for each file
    return files.select("path", before.alias("start"), "n_tokens")


def read_ids(files: DataFrame, documents_at_once: int = 256) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document; ``ids`` are little-endian unsigned 32-bit integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with open_file(path) as stream:
                    shard = Shard(stream)
                    for a in range(0, len(shard.names), documents_at_once):
                        b = min(a + documents_at_once, len(shard.names))
                        at, ids = shard.tokens_at[a:b + 1], shard.ids(a, b)
                        yield pa.record_batch({
                            "doc_id": pa.array(shard.names[a:b], pa.int64()), "start": before + at[:-1], "n_tokens": np.diff(at),
                            "ids": pa.array([ids[i - at[0]:j - at[0]].tobytes() for i, j in zip(at[:-1], at[1:])], pa.binary()),
                        })

    return files.select("path", "start").repartition(max(1, files.count())).mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")
