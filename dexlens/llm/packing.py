"""Cost-balanced packing of tokenized documents into training sequences.

The time a sequence takes grows with its tokens and, in attention, with the square
of each document's length. Documents are packed by descending cost, each into the
sequence with the lowest cost so far that still has room for it; sequences that the
document almost fills up come first, since gaps of medium size would fit nothing later.
Only documents longer than a sequence, and what fits nowhere whole, are cut.

Each task packs its own documents in windows of a bounded number of tokens, so
memory is bounded and nothing is shuffled. A little spare room lets documents stay
whole; the rest of a sequence is padding. A window too small for that has none: its
sequences hold exactly its tokens, the last few with powers of two as their lengths.

Defined cases: every document ends with ``end_id``, so a null or empty text is one
token. Repeated rows are packed each on its own. An empty table gives no pieces.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dexlens.llm.encoding import loaded_encoder

SEQUENCE_TOKENS = 2048
WINDOW_TOKENS = 1 << 22
#: Cost of a piece of n tokens: n + QUADRATIC * n * n.
QUADRATIC = 1 / 4096
#: Room beyond the tokens at first, and the most padding once documents fit nowhere whole, as shares of the tokens.
SPARE_ROOM = 0.005
MOST_PADDING = 0.01
#: Free tokens with which a sequence counts as filled up.
CLOSED_TOKENS = 64


def exact_room(tokens: int, size: int) -> np.ndarray:
    """Capacities that add up to ``tokens``: ``size`` as often as it fits, then powers of two."""
    rest = tokens % size
    return np.array([size] * (tokens // size) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1], np.int64)


def pack(lengths: list[int], size: int, quadratic: float = QUADRATIC) -> list[tuple[int, int, int, int, int]]:
    """``(document, start, length, sequence, offset)`` of each piece."""
    pieces, rests, full = [], [], 0
    for document, n in enumerate(lengths):  # the costliest pieces fill a sequence each
        for start in range(0, n - n % size, size):
            pieces.append((document, start, size, full, 0))
            full += 1
        if n % size:
            rests.append((n % size, document, n - n % size))
    tokens = sum(r[0] for r in rests)
    used, most = math.ceil(tokens * (1 + SPARE_ROOM) / size), int((tokens + MOST_PADDING * sum(lengths)) / size)
    room = np.full(most, size, np.int64) if used <= most else exact_room(tokens, size)
    free, cost = room.copy(), np.zeros(len(room))
    if used <= most:
        free[used:] = 0  # sequences in reserve
    for left, document, start in sorted(rests, key=lambda r: (-r[0], r[1])):
        while left:
            fits = free >= left
            if used < most and not fits.any():
                free[used] = size
                fits[used] = True
                used += 1
            closed = fits & (free <= left + CLOSED_TOKENS)
            at = int(np.argmin(np.where(closed if closed.any() else fits, cost, np.inf))) if fits.any() else int(np.argmax(free))
            n = min(left, int(free[at]))
            pieces.append((document, start, n, full + at, int(room[at] - free[at])))
            free[at] -= n
            cost[at] += n + quadratic * n * n
            start, left = start + n, left - n
    return pieces


def pack_documents(docs: DataFrame, tokenizer_path: str, keeps_space: bool = True, end_id: int = 1, size: int = SEQUENCE_TOKENS,
                   window_tokens: int = WINDOW_TOKENS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, start, length, ids, doc_tokens, sequence_id, offset`` for each piece of a document.

    ``ids`` are the piece's token ids as little-endian unsigned 32-bit integers.
    """
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = loaded_encoder(tokenizer_path, keeps_space)
        sequence = TaskContext.get().partitionId() << 40
        names, ids, held = [], [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            pieces = pack([len(x) // 4 for x in ids], size)
            for i in range(0, len(pieces), 4096):
                document, start, length, at, offset = zip(*pieces[i:i + 4096])
                yield pa.record_batch({
                    "doc_id": pa.array([names[d] for d in document], pa.int64()), "start": pa.array(start, pa.int64()), "length": pa.array(length, pa.int64()),
                    "ids": pa.array([ids[d][4 * s:4 * (s + n)] for d, s, n in zip(document, start, length)], pa.binary()),
                    "doc_tokens": pa.array([len(ids[d]) // 4 for d in document], pa.int64()),
                    "sequence_id": pa.array([sequence + a for a in at], pa.int64()), "offset": pa.array(offset, pa.int64()),
                })
            sequence += 1 + max(p[3] for p in pieces)

        for batch in batches:
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                names.append(name)
                ids.append(encoder.encode(value.as_py()) + end)
                held += len(ids[-1]) // 4
                if held >= window_tokens:
                    yield from packed()
                    names, ids, held = [], [], 0
        if ids:
            yield from packed()

    rows = docs.select(F.col(doc_id).cast("long"), text)
    return rows.mapInArrow(run, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
