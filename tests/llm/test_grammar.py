import io
import os
import random

import numpy as np
import pytest

from dexlens.llm.encoding import Encoder
from dexlens.llm.grammar import Shard, read_ids, write_ids, write_shard
from dexlens.session import scratch_path

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("first_rule", [50, 70000])
def test_shard_round_trip_and_random_access(first_rule):
    rng = random.Random(2)
    phrases = [[rng.randrange(2, 50) for _ in range(rng.randint(1, 9))] for _ in range(20)] + [[7] * 9, [1]]
    documents = [np.array([i for _ in range(rng.randint(0, 40)) for i in rng.choice(phrases)] + [1], "<u4") for _ in range(300)]
    names = [None, *range(1, 300)]
    out = io.BytesIO()
    write_shard(out, names, documents, first_rule, 1)
    shard = Shard(io.BytesIO(out.getvalue()))
    assert shard.names == names and shard.n_symbols < 0.7 * sum(map(len, documents))
    for k in (0, 299, 17, 5):
        assert shard.ids(k, k + 1).tolist() == documents[k].tolist()
    assert shard.ids(0, 300).tolist() == np.concatenate(documents).tolist()


def test_documents_round_trip_in_order(spark):
    texts = {9: "the cat sat on the mat " * 300, 4: None, 2: "", None: "last one", 30: "the cat sat", 7: "the cat sat"}
    docs = spark.createDataFrame([(t, i, "x") for i, t in texts.items()], "text string, doc_id long, path string")
    files = write_ids(docs, scratch_path(spark, "ids"), WORDS, keeps_space=False, shard_tokens=500)
    got, encoder, start = sorted(read_ids(files).collect(), key=lambda r: r.start), Encoder(WORDS, False), 0
    assert [r.doc_id for r in got] == [2, 4, 7, 9, 30, None]
    for r in got:
        assert bytes(r.ids) == encoder.encode(texts[r.doc_id]) + b"\1\0\0\0" and (r.start, 4 * r.n_tokens) == (start, len(r.ids))
        start += r.n_tokens
    assert read_ids(write_ids(docs.where("false"), scratch_path(spark, "ids"), WORDS, keeps_space=False)).collect() == []
