import os
import random

import numpy as np
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from dexlens.llm.pieces import Pieces, decode_pieces, encode_pieces
from tests.llm.test_packing import odd_texts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def best_score(mine, text):
    """The highest sum of scores over all segmentations, by trying every piece at every place."""
    scores = {name: value[2] for name, value in mine.automaton.items()}
    best = [0.0]
    for end in range(1, len(text) + 1):
        found = [best[start] + scores[text[start:end]] for start in range(max(0, end - 50), end) if text[start:end] in scores]
        best.append(max(found + ([] if text[end - 1] in scores else [best[end - 1] + mine.unknown])))
    return best[-1]


TEXTS = ["The quick brown fox jumped over it. " * 5, "unbelievably", " lead", "trail  ", "a\n\nb", "▁▁x ▁"]


def test_ids_are_those_of_the_library():
    """On odd texts, and on random words made of frequent letters, whose merges compete."""
    rng, mine = random.Random(8), Pieces(PATH)
    words = ["".join(rng.choices("theinrasod.'-é", k=rng.randint(1, 14))) for _ in range(20_000)]
    for text in [*odd_texts(300), *TEXTS, *(" ".join(words[i:i + 50]) for i in range(0, len(words), 50))]:
        assert np.frombuffer(mine.encode(text), "<u4").tolist() == mine.model.encode(text), repr(text)


def test_unigram_search_finds_the_best_segmentation(tmp_path):
    """The same pieces marked as a unigram model, whose scores add up; also no worse than the library's search."""
    model = sentencepiece_model_pb2.ModelProto()
    with open(PATH, "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = 1
    path = tmp_path / "unigram.model"
    path.write_bytes(model.SerializeToString())
    library, mine = SentencePieceProcessor(model_file=str(path)), Pieces(str(path))

    def score(text, ids):
        spelled = sum(c not in mine.single for c in text)
        return sum(library.get_score(i) for i in ids if not library.is_byte(i)) + mine.unknown * spelled

    for text in odd_texts(150) + TEXTS:
        normal = mine.model.normalize(text)
        ids = np.frombuffer(mine.encode(text), "<u4").tolist()
        assert score(normal, ids) == best_score(mine, normal) >= score(normal, library.encode(text)), repr(text)


def test_round_trip_in_tables(spark):
    texts = [None, "", "plain words", "  spaces   inside ", "日本 😀 é\n\ttab", "long text " * 9000]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = rows.withColumn("ids", encode_pieces(F.col("text"), PATH)).withColumn("back", decode_pieces(F.col("ids"), PATH))
    assert {r.doc_id: r.back for r in rows.collect()} == {i: t or "" for i, t in enumerate(texts)}
