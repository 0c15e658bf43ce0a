"""Ranked word search over an index of compressed postings, by Block-Max MaxScore.

The index is a Parquet table. Its segments hold some millions of words each; a segment
has one row per word, with the documents that have it in blocks of 128, and for each
block the (length, count) pairs from which the highest score in it follows, whatever the
size of the corpus turns out to be. A query searches all segments at once. In each, only
the lists that can lift a document into the best ones by themselves are read through; the
others are looked up for the documents still in question, and blocks that cannot help
are not decompressed. The segments' best documents are then merged.
"""

from __future__ import annotations

import math
import uuid
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEGMENT_WORDS = 4_000_000
SEGMENT_DOCUMENTS = 100_000
BLOCK = 128
#: Queries are answered in blocks of about this many words, so that those of one block fit in memory.
QUERY_WORDS = 100_000
FIRST_DOCUMENTS, NEXT_DOCUMENTS = 2048, 16_384
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z are lower-cased.
_LETTERS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
#: The row without a term holds its segment's documents: their ids in ``postings``, their lengths in ``last_documents``.
INDEX = ("segment string, term binary, documents long, words long, postings binary, block_ends binary,"
         "last_documents binary, bounds binary, bound_ends binary")
HITS = "query int, doc_id long, score long"


def terms_of(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text."""
    return text.translate(_LETTERS).split()


class _Numbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _compress(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Seven bits of a number a byte, lowest first; also where each number ends."""
    sizes = np.ones(len(values), np.int64)
    for bits in (7, 14, 21, 28):
        sizes += values >> bits > 0
    ends = np.cumsum(sizes)
    data = np.zeros(ends[-1], np.uint8)
    for place in range(sizes.max()):
        has = sizes > place
        more = np.where(sizes[has] > place + 1, 128, 0)
        data[(ends - sizes)[has] + place] = values[has] >> 7 * place & 127 | more
    return data, ends


def _decompress(data: bytes) -> np.ndarray:
    data = np.frombuffer(data, np.uint8)
    ends = np.flatnonzero(data < 128) + 1
    starts = np.r_[0, ends[:-1]]
    place = np.arange(len(data)) - np.repeat(starts, ends - starts)
    return np.add.reduceat((data & 127).astype(np.int64) << 7 * place, starts)


def _numbers(data: bytes) -> np.ndarray:
    return np.frombuffer(data, "<u4").astype(np.int64)


def _cells(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """One binary value per entry of ``ends``, which counts items of ``data``."""
    offsets = np.r_[0, ends * data.itemsize].astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def _segment(ids: list[int], words: list[np.ndarray], numbers: dict) -> pa.RecordBatch:
    """The rows of one segment; ``words`` holds the word numbers of each document."""
    lengths = np.array([len(w) for w in words])
    pairs, counts = np.unique(np.concatenate(words) << 32 | np.repeat(np.arange(len(ids)), lengths), return_counts=True)
    term, document = pairs >> 32, pairs & 0xFFFFFFFF
    sizes = np.bincount(term)
    ends = np.cumsum(sizes)
    place = np.arange(len(pairs)) - np.repeat(ends - sizes, sizes)

    steps = np.where(place > 0, np.diff(document, prepend=0), document)
    data, data_ends = _compress(np.stack([steps, counts], 1).ravel())
    data_ends = data_ends[1::2]
    starts = np.flatnonzero(place % BLOCK == 0)
    lasts = np.r_[starts[1:], len(pairs)] - 1
    blocks = np.cumsum(-(-sizes // BLOCK))
    term_ends = data_ends[ends - 1]
    block_ends = data_ends[lasts] - np.r_[0, term_ends[:-1]][term[lasts]]

    # Of a block's postings those count that are shorter than all with more occurrences.
    block = np.repeat(np.arange(len(starts)), lasts - starts + 1)
    order = np.lexsort((-counts, lengths[document], block))
    most = np.maximum.accumulate(block[order] << 32 | counts[order])
    kept = order[np.r_[True, most[1:] > most[:-1]]]
    bounds = np.stack([lengths[document[kept]], counts[kept]], 1).astype("<u4")
    bound_ends = np.cumsum(np.bincount(block[kept]))
    term_bounds = bound_ends[blocks - 1]
    block_bounds = bound_ends - np.r_[0, term_bounds[:-1]][term[lasts]]

    segment = uuid.uuid4().hex
    names = [field.split()[0] for field in INDEX.split(",")]
    lists = pa.record_batch([
        pa.array([segment] * len(sizes)), pa.array(list(numbers), pa.binary()), pa.array(sizes), pa.array(np.bincount(term, counts).astype(np.int64)),
        _cells(data, term_ends), _cells(block_ends.astype("<u4"), blocks), _cells(document[lasts].astype("<u4"), blocks),
        _cells(bounds.ravel(), 2 * term_bounds), _cells(block_bounds.astype("<u4"), blocks),
    ], names)
    itself = [segment, None, len(ids), int(lengths.sum()), np.array(ids, "<i8").tobytes(), None, lengths.astype("<u4").tobytes(), None, None]
    yield pa.record_batch([pa.array([value], kind) for value, kind in zip(itself, lists.schema.types)], names)
    for first in range(0, lists.num_rows, 20_000):
        yield lists.slice(first, 20_000)


def index_documents(docs: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Writes the index of all ``docs`` to the new folder ``path`` and reads it back.

    Documents without a word (null and empty texts among them) and rows without an id are left out.
    """

    def segments(batches):
        ids, words, numbers, total = [], [], _Numbers(), 0
        for batch in batches:
            for number, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                if terms := terms_of(content.as_py()):
                    ids.append(number)
                    words.append(np.fromiter(map(numbers.__getitem__, terms), np.int64, len(terms)))
                    total += len(terms)
                    if total >= SEGMENT_WORDS or len(ids) >= SEGMENT_DOCUMENTS:
                        yield from _segment(ids, words, numbers)
                        ids, words, numbers, total = [], [], _Numbers(), 0
        if ids:
            yield from _segment(ids, words, numbers)

    texts = docs.where(F.col(doc_id).isNotNull() & F.col(text).isNotNull()).select(F.col(doc_id).cast("long"), F.col(text).cast("binary"))
    texts.mapInArrow(segments, INDEX).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def impact(count, length_factor):
    """How much ``count`` occurrences weigh in a document, in millionths; both may be arrays."""
    return 10**9 * count // (1000 * count + 8 * length_factor)


class _Postings:
    """One word's documents in a segment, decompressed block by block as they are needed."""

    def __init__(self, row: dict, factor_of_length, factors: np.ndarray):
        self.data, self.size, self.factors = row["postings"], row["documents"], factors
        self.ends, self.last, bound_ends = map(_numbers, (row["block_ends"], row["last_documents"], row["bound_ends"]))
        lengths, counts = _numbers(row["bounds"]).reshape(-1, 2).T
        self.highest = np.maximum.reduceat(impact(counts, factor_of_length(lengths)), np.r_[0, bound_ends[:-1]])
        # Until a block is read, its last document stands for all of them, which keeps the list in order.
        self.documents = np.repeat(self.last, BLOCK)[:self.size]
        self.impacts = np.zeros(self.size, np.int64)
        self.is_read = np.zeros(len(self.ends), bool)

    def read(self, blocks: np.ndarray):
        blocks = blocks[~self.is_read[blocks]]
        if not len(blocks):
            return
        starts = np.where(blocks > 0, self.ends[blocks - 1], 0)
        steps, counts = _decompress(b"".join(self.data[a:b] for a, b in zip(starts, self.ends[blocks]))).reshape(-1, 2).T
        sizes = np.minimum(BLOCK, self.size - blocks * BLOCK)
        first = np.cumsum(sizes) - sizes
        sums = np.cumsum(steps)
        before = np.where(blocks > 0, self.last[blocks - 1], 0) - sums[first] + steps[first]
        documents = sums + np.repeat(before, sizes)
        places = np.arange(len(steps)) + np.repeat(blocks * BLOCK - first, sizes)
        self.documents[places] = documents
        self.impacts[places] = impact(counts, self.factors[documents])
        self.is_read[blocks] = True

    def between(self, low: int, high: int):
        """Documents from ``low`` up to ``high`` and their impacts."""
        first, last = np.searchsorted(self.last, [low, high])
        self.read(np.arange(first, min(last + 1, len(self.last))))
        part = slice(*np.searchsorted(self.documents, [low, high]))
        return self.documents[part], self.impacts[part]

    def bounds_of(self, documents: np.ndarray):
        """Each document's block, and the highest impact there (0 beyond the last block)."""
        blocks = np.searchsorted(self.last, documents)
        return blocks, np.append(self.highest, 0)[blocks]

    def impacts_of(self, documents: np.ndarray, blocks: np.ndarray):
        self.read(np.unique(blocks[blocks < len(self.last)]))
        places = np.minimum(np.searchsorted(self.documents, documents), self.size - 1)
        return np.where(self.documents[places] == documents, self.impacts[places], 0)


def best_documents(lists: list[tuple[int, _Postings]], ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """``(doc ids, scores)`` of a segment's ``k`` highest scores above 0; ``lists`` pairs weights with postings."""
    lists = sorted(lists, key=lambda pair: pair[0] * int(pair[1].highest.max()))
    reach = np.cumsum([0] + [weight * int(postings.highest.max()) for weight, postings in lists])
    found, scores, least, low = np.empty(0, np.int64), np.empty(0, np.int64), 1, 0
    while low < len(ids):
        high = min(len(ids), low + (NEXT_DOCUMENTS if low else FIRST_DOCUMENTS))
        # The lists before this one cannot reach the least score together.
        essential = int(np.searchsorted(reach, least)) - 1
        if essential == len(lists):
            break
        sums = np.zeros(high - low, np.int64)
        for weight, postings in lists[essential:]:
            documents, impacts = postings.between(low, high)
            sums[documents - low] += weight * impacts
        documents = np.flatnonzero(sums)
        sums, documents = sums[documents], documents + low
        for i in range(essential - 1, -1, -1):
            weight, postings = lists[i]
            blocks, highest = postings.bounds_of(documents)
            left = sums + weight * highest + reach[i] >= least
            documents, sums, blocks = documents[left], sums[left], blocks[left]
            if not len(documents):
                break
            sums = sums + weight * postings.impacts_of(documents, blocks)
        found, scores = np.r_[found, ids[documents]], np.r_[scores, sums]
        order = np.lexsort((found, -scores))[:k]
        found, scores = found[order], scores[order]
        if len(scores) == k:
            least = max(1, int(scores[-1]))
        low = high
    return found[scores > 0], scores[scores > 0]


def _query_blocks(queries: DataFrame, item_id: str, text: str):
    """The queries as ``(id, distinct words)``, in lists of about ``QUERY_WORDS`` words."""
    texts = queries.groupBy(F.col(item_id).alias("id")).agg(F.collect_set(F.col(text).cast("binary")).alias("texts"))
    block, words = [], 0
    for row in texts.toLocalIterator():
        terms = sorted({term for content in row.texts for term in terms_of(bytes(content))})
        block.append((row.id, terms))
        words += len(terms)
        if words >= QUERY_WORDS:
            yield block
            block, words = [], 0
    yield block


def search(index: DataFrame, queries: DataFrame, k: int, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents for each query; equal scores by ascending id.

    A word counts once per query. Rare words weigh more, and so do occurrences in short
    documents. Rows with one ``item_id`` (null too) form one query. A query without a word
    in the index has no result.
    """
    spark = index.sparkSession
    itself = index.where("term is null")
    n, length = itself.agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    results = []
    for block in _query_blocks(queries, item_id, text):
        terms = sorted({term for _, words in block for term in words})
        wanted = F.broadcast(spark.createDataFrame([(term,) for term in terms], "term binary"))
        rows = index.join(wanted, "term", "left_semi")
        held = {bytes(row.term): row.held for row in rows.groupBy("term").agg(F.sum("documents").alias("held")).collect()}
        weights = {term: math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for term, df in held.items()}
        found = rows.select(index.columns).union(itself).groupBy("segment").applyInArrow(_searcher(block, weights, n, length, k), HITS)
        names = spark.createDataFrame([(i, name) for i, (name, _) in enumerate(block)], f"query int, item_id {queries.schema[item_id].dataType.simpleString()}")
        best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        results.append(ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    union = results[0]
    for result in islice(results, 1, None):
        union = union.union(result)
    return union


def _searcher(block, weights: dict, n: int, length: int, k: int):
    """Searches one segment for all queries of ``block``."""

    def factor_of_length(words):
        return 10 + 90 * words * n // length

    def find(rows: pa.Table) -> pa.Table:
        rows = rows.to_pylist()
        itself = next(row for row in rows if row["term"] is None)
        ids, factors = np.frombuffer(itself["postings"], "<i8"), factor_of_length(_numbers(itself["last_documents"]))
        lists = {row["term"]: _Postings(row, factor_of_length, factors) for row in rows if row["term"] is not None}
        hits = []
        for query, (_, terms) in enumerate(block):
            if known := [(weights[term], lists[term]) for term in terms if term in lists]:
                found, scores = best_documents(known, ids, k)
                hits.append((np.full(len(found), query, np.int32), found, scores))
        columns = [np.concatenate(c) for c in zip(*hits)] or [np.empty(0, t) for t in (np.int32, np.int64, np.int64)]
        return pa.table(dict(zip(("query", "doc_id", "score"), columns)))

    return find
