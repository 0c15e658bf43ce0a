import os

from tokenizers import Tokenizer

from dexlens.llm import token_counts
from dexlens.llm.token_counts import count_tokens

FOLDER = os.environ["TOKENIZER_DIR"]


def counted(df):
    return sorted(tuple(r) for r in df.collect())


def test_counts_equal_the_library_and_are_kept(spark, tmp_path, monkeypatch):
    texts = ["", "one two", "one two", "ONE two", "a <|endoftext|> b", "<|endoftext|>", "日本 \xa0é", "long text, " * 30_000, " \n\n x"]
    docs = spark.createDataFrame([(1, None, 0), *[(i, t, 0) for i, t in enumerate(texts)], (None, "one two", 0)], "doc_id long, text string, digest int")
    docs = docs.where("doc_id is not null")
    cache = str(tmp_path / "counts")
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"):
        path = os.path.join(FOLDER, name)
        if name.endswith("json"):
            library = Tokenizer.from_file(path)
            size = lambda t: len(library.encode(t, add_special_tokens=False).ids)
        else:
            size = token_counts.token_counter(path)
        expected = sorted([(1, 0, 0), *[(i, len(t.encode()), size(t)) for i, t in enumerate(texts)]])
        assert counted(count_tokens(docs, path, cache)) == expected
    stored = spark.read.parquet(cache)
    assert stored.count() == 3 * len(set(texts))
    assert counted(count_tokens(docs, path, cache)) == expected
    monkeypatch.setattr(token_counts, "BROADCAST_DIGESTS", 0)
    more = docs.union(spark.createDataFrame([(50, "new", 0), (50, "new", 0)], docs.schema))
    assert counted(count_tokens(more, path, cache))[-2:] == [(50, 3, size("new"))] * 2
    assert spark.read.parquet(cache).count() == 3 * len(set(texts)) + 1


def test_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert counted(count_tokens(docs, os.path.join(FOLDER, "byte_bpe_50k.json"), str(tmp_path / "counts"))) == []
