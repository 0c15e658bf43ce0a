"""Encoding and decoding with a SentencePiece vocabulary.

The pieces form an Aho-Corasick automaton. One pass over a text finds, at each
position, every piece that ends there, from the longest on through the output links,
and relaxes the best score of that position: a Viterbi search for the segmentation
with the highest sum of scores. A character without a piece is spelled in bytes.

The scores of a byte-pair vocabulary are the order of its merges, not likelihoods. There
a piece may follow another only if merging the two from their characters on leaves just
them. One piece at each position does, so the search gives what all merges would.

Where no piece joins two words, or a letter and another character, the best
segmentation of a text is that of its words and runs of marks, one after the other,
and each distinct one is searched once while it is cached.

Defined cases: texts are read whole; null and empty texts have no pieces. On equal
scores the longer last piece wins. Vocabularies whose pieces cross such borders are searched text by text.
"""

from __future__ import annotations

import re
from operator import itemgetter

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

MARK = "▁"
_LETTER = r"[^\W\d_¹²³¼½¾]"
#: Letters or other characters, with the word marks before them.
_WORDS = re.compile(f"{MARK}*{_LETTER}+|{MARK}*(?:(?!{_LETTER})[^{MARK}])+|{MARK}+")
#: In each of three caches; some 250 bytes each.
CACHED_WORDS = 500_000
#: How much worse than the worst piece an unknown character scores.
UNKNOWN_PENALTY = 10.0


class _Found(dict):
    """Values found by ``find`` when they are first looked up."""

    def __init__(self, find):
        self.find = find

    def __missing__(self, key):
        self[key] = value = self.find(key)
        return value


class Pieces:
    def __init__(self, path: str):
        self.model = model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        names = {i: model.id_to_piece(i) for i in plain}
        self.automaton = ahocorasick.Automaton()
        for i, name in names.items():
            self.automaton.add_word(name, (len(name), self._stored([i]), model.get_score(i), name))
        self.automaton.make_automaton()
        self.single = {name for name in names.values() if len(name) == 1}
        self.unknown = min(model.get_score(i) for i in plain) - UNKNOWN_PENALTY
        self.byte_ids = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
        self.bytes_of = [b""] * len(ids)
        for i in ids:
            self.bytes_of[i] = names[i].replace(MARK, " ").encode() if i in names else b""
        for byte, i in self.byte_ids.items():
            self.bytes_of[i] = bytes([byte])
        self.by_word = all(_WORDS.fullmatch(name) for name in names.values())
        self.words = _WORDS.findall if self.by_word else lambda text: [text]
        proto = ModelProto.FromString(model.serialized_model_proto())
        self.by_merges = proto.trainer_spec.model_type == proto.trainer_spec.BPE
        self.scores = {name: model.get_score(i) for i, name in names.items()}
        self.merges, self.stay_apart = _Found(self._merges), _Found(self._stay_apart)
        self.known, self.after_mark = _Found(self.search), _Found(self._after_mark)

    @staticmethod
    def _stored(ids: list[int]) -> bytes:
        return np.array(ids, "<u4").tobytes()

    def _spelled(self, character: str) -> tuple[int, bytes, float]:
        return 1, self._stored([self.byte_ids.get(b, self.model.unk_id()) for b in character.encode()]), self.unknown, character

    def _merges(self, name: str) -> list[tuple[float, str, str]]:
        """How the characters of ``name`` merge, the best piece first: each step's score, and the outer parts before it."""
        parts, steps = list(name), []
        while joined := [(self.scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]:
            score, at = max(joined)
            steps.append((score, parts[0], parts[-1]))
            parts[-at:2 - at] = [parts[-at] + parts[1 - at]]
        return [*steps, (float("-inf"), parts[0], parts[-1])]

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        """Whether merging the characters of two pieces leaves just these two; the first may be missing."""
        before, piece = pair
        right = self.merges[piece]
        if right[-1][1] != piece:  # its own characters merge in another way
            return False
        left = self.merges[before] if before else [(float("-inf"), "", "")]
        i = j = 0
        while True:
            (next_left, _, end), (next_right, start, _) = left[i], right[j]
            across = self.scores.get(end + start) if end else None
            if across is not None and across > next_left and across >= next_right:
                return False
            if max(next_left, next_right) == float("-inf"):
                return True
            i, j = (i + 1, j) if next_left >= next_right else (i, j + 1)

    def search(self, text: str) -> bytes:
        """The ids of the best segmentation of ``text``, which is normalized."""
        matches = self.automaton.iter(text)
        if not self.single.issuperset(text):
            spelled = [(at, self._spelled(c)) for at, c in enumerate(text) if c not in self.single]
            matches = sorted([*matches, *spelled], key=itemgetter(0))
        if self.by_merges:
            return self._merged_ids(text, matches)
        best, ids = [float("-inf")] * len(text) + [0.0], [b""] * (len(text) + 1)  # the last entries stand before the text
        for at, piece in matches:
            score = best[at - piece[0]] + piece[2]
            if score > best[at]:
                best[at], ids[at] = score, ids[at - piece[0]] + piece[1]
        return ids[len(text) - 1]

    def _merged_ids(self, text: str, matches) -> bytes:
        names, ids, stay_apart = [""] * (len(text) + 1), [b""] * (len(text) + 1), self.stay_apart
        for at, (length, stored, _, name) in matches:
            if not names[at] and stay_apart[names[at - length], name]:
                names[at], ids[at] = name, ids[at - length] + stored
        return ids[len(text) - 1]

    def _after_mark(self, chunk: str) -> bytes:
        """The ids of a chunk of text with the word mark before it."""
        words = self.words(MARK + chunk)
        return self.search(words[0]) if len(words) == 1 else b"".join(map(self.known.__getitem__, words))

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        for cache in (self.known, self.after_mark, self.stay_apart):
            if len(cache) > CACHED_WORDS:
                cache.clear()
        text = self.model.normalize(text)
        if self.by_word and text[:1] == MARK and text[-1] != MARK and MARK * 2 not in text:
            return b"".join(map(self.after_mark.__getitem__, text[1:].split(MARK)))
        return b"".join(map(self.known.__getitem__, self.words(text)))

    def decode(self, ids: bytes) -> str:
        text = b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")
        return text[1:] if text[:1] == " " else text


_LOADED: dict[str, Pieces] = {}


def _loaded(path: str) -> Pieces:
    """One model for each Python process."""
    if path not in _LOADED:
        _LOADED[path] = Pieces(path)
    return _LOADED[path]


def encode_pieces(text: Column, path: str) -> Column:
    """The piece ids of ``text`` as little-endian unsigned 32-bit integers."""
    @F.pandas_udf("binary")
    def ids(texts: pd.Series) -> pd.Series:
        return texts.map(_loaded(path).encode)

    return ids(text)


def decode_pieces(ids: Column, path: str) -> Column:
    """The text that piece ids stand for."""
    @F.pandas_udf("string")
    def text(values: pd.Series) -> pd.Series:
        return values.map(_loaded(path).decode)

    return text(ids)
