"""Encoding by pieces gives the ids of encoding whole texts."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from dexlens.llm.encoding import Encoder

#: Made up to meet at every kind of boundary.
PARTS = ["word", "Été", "İ", "ŉ", "don't", "'s", "'", ",", "***", "=", "̸", "́", "<|endoftext|>", "<", "|", ">", "…", "。", "“", "7", "½", "漢字",
         " ", "  ", "\n", "\t", " ", "_", "ǅ", "×", "😀"]


@pytest.mark.parametrize("name, keeps_space", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_pieces_give_the_ids_of_whole_texts(name, keeps_space):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    whole, encoder, draw = Tokenizer.from_file(path), Encoder(path, keeps_space), random.Random(5)
    whole.encode_special_tokens = True
    for _ in range(20_000):
        text = "".join(draw.choices(PARTS, k=draw.randint(0, 6)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)
