import os
import random

import numpy as np
from tokenizers import Tokenizer

from dexlens.llm.encoding import Encoder
from dexlens.llm.packing import pack, pack_documents

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, WORDS = (os.path.join(FOLDER, f) for f in ("byte_bpe_50k.json", "word_bpe_49k.json"))


def odd_texts(n=300):
    rng = random.Random(3)
    parts = ["the", "Ünder", "it's", "we'll", " ", "  ", "\n", "\r\n", "\t", "\xa0", "　", "\x1c", "\x85", "42", "a1b2", "...", "!?", "é", "́", "日本", "😀", "<|endoftext|>", "", "'S", "\x00"]
    return ["".join(rng.choice(parts) + rng.choice(["", " ", " "]) for _ in range(rng.randint(0, 30))) for _ in range(n)]


def test_encoder_equals_the_library():
    for path, keeps_space in ((BYTES, True), (WORDS, False)):
        plain, mine = Tokenizer.from_file(path), Encoder(path, keeps_space)
        plain.encode_special_tokens = True
        for text in odd_texts():
            assert np.frombuffer(mine.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def packed(lengths):
    """Tokens in each sequence and the number of pieces of each document, after checking that nothing overlaps or is missing."""
    filled, seen = {}, {}
    for document, start, n, sequence, offset in pack(lengths, 2048):
        filled.setdefault(sequence, []).append((offset, n))
        seen.setdefault(document, []).append((start, n))
    for parts in (*filled.values(), *seen.values()):
        parts.sort()
        assert all(a + n == b for (a, n), (b, _) in zip([(0, 0), *parts], parts))
    assert [sum(n for _, n in seen[d]) for d in range(len(lengths))] == lengths
    return [sum(n for _, n in parts) for parts in filled.values()], [len(seen[d]) for d in range(len(lengths))]


def test_small_windows_fill_sequences_exactly():
    rng = random.Random(1)
    for lengths in ([1], [5], [2048], [5000, 1], [rng.randint(1, 700) for _ in range(80)]):
        totals, _ = packed(lengths)
        assert all(t == 2048 or (t < 2048 and t & (t - 1) == 0) for t in totals)


def test_documents_that_fit_stay_whole():
    rng = random.Random(2)
    for lengths in ([min(30000, int(rng.lognormvariate(6.6, 1))) + 1 for _ in range(3000)], [rng.randint(1, 6000) for _ in range(1000)]):
        totals, pieces = packed(lengths)
        assert max(totals) <= 2048 and 2048 * len(totals) - sum(lengths) <= 0.01 * sum(lengths)
        fitting = [p for n, p in zip(lengths, pieces) if n <= 2048]
        assert sum(p > 1 for p in fitting) < 0.01 * len(fitting)


def test_documents_come_back_from_their_pieces(spark):
    texts = [None, "", "one two", "one two", "long text " * 4000, *odd_texts(60)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, start int")
    found = {}
    for r in sorted(pack_documents(docs, BYTES, window_tokens=3000).collect(), key=lambda r: r.start):
        assert len(found.get(r.doc_id, b"")) == 4 * r.start and len(r.ids) == 4 * r.length
        found[r.doc_id] = found.get(r.doc_id, b"") + r.ids
    encoder = Encoder(BYTES, True)
    assert found == {i: encoder.encode(t) + b"\1\0\0\0" for i, t in enumerate(texts)}
    assert pack_documents(docs.where("false"), BYTES).collect() == []
