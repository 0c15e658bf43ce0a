"""Token ids of whole texts, by the tokenizers library, one distinct word at a time.

The tokenizers used here never join characters across white space, nor a letter with
a punctuation mark, so a text can be cut there and each distinct piece encoded once.
Ids are kept as little-endian unsigned 32-bit integers, which join as bytes.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

from tokenizers import Tokenizer

_SPACE = r" \t\n\r\f\v"
#: Latin letters that stay one letter in lower case.
_LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ɏ"
#: ASCII marks but for the apostrophe of "don't" and those of special tokens like "<|endoftext|>".
_MARKS = r"!-&(-/:;=?@\[-`{}~"
_END_MARKS = {b".", b",", b":", b";", b"!", b"?"}
#: Letters before a mark or space, marks before a letter or space, or else all up to the next space.
_WORD = [rf"[{_LETTERS}]++(?=[{_SPACE}{_MARKS}]|\Z)", rf"[{_MARKS}]++(?=[{_SPACE}{_LETTERS}]|\Z)", rf"[^{_SPACE}]+"]
_WITHOUT_SPACE = re.compile("|".join(_WORD))
#: A word with the space before it; white space before such a word; other white space.
_WITH_SPACE = re.compile("|".join([*(" ?" + word for word in _WORD), rf"[{_SPACE}]+(?![^{_SPACE}])", rf"[{_SPACE}]+"]))
#: Pieces that the tokenizers split no further.
_ONE_WORD = re.compile(f" ?([{_LETTERS}]+|[{_MARKS}]+)")
#: Byte-level vocabularies write printable Latin-1 bytes as themselves, and the others as the characters from 256 on.
_BYTES = {byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}
#: Other characters that count as white space; a text that has one is encoded in one piece.
_OTHER_SPACE = re.compile(r"[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
#: Some 200 bytes each.
CACHED_PIECES = 1_400_000


class _Known(dict):
    """Ids by piece (text, or UTF-8 between white space); a piece is encoded when it is first looked up."""

    def __init__(self, encode):
        self.encode = encode

    def __missing__(self, piece: str | bytes) -> bytes:
        self[piece] = ids = self.encode(piece)
        return ids


class Encoder:
    """``encode(texts)`` gives the ids of each text as bytes; strings of special tokens are ordinary text.

    ``keeps_space`` says whether the vocabulary encodes white space (byte-level) or drops it.
    The cache is emptied when it is full, which bounds its memory and changes no result.
    """

    def __init__(self, path: str, keeps_space: bool):
        # Spark runs a task on every core already; more threads in each would only wait for one another.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.merges = self.tokenizer.model.tokenize
        self.lowers = self.tokenizer.normalizer is not None and self.tokenizer.normalizer.normalize_str("A") == "a"
        self.keeps_space = keeps_space
        self.pieces = (_WITH_SPACE if keeps_space else _WITHOUT_SPACE).findall
        self.bytes_of = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.known = _Known(self.ids_of if keeps_space else self.ids_between_spaces)

    def ids_of(self, piece: str) -> bytes:
        """The ids of one piece, without looking at the known ones."""
        if _ONE_WORD.fullmatch(piece):  # straight to the merges, which takes half the time
            word = (piece.lower() if self.lowers else piece).encode().decode("latin-1").translate(_BYTES)
            return b"".join([self.bytes_of[token.id] for token in self.merges(word)])
        return b"".join(map(self.bytes_of.__getitem__, self.tokenizer.encode(piece, add_special_tokens=False).ids))

    def ids_between_spaces(self, piece: bytes) -> bytes:
        """The ids of a piece without white space; words and marks in it that stand alone are looked up in turn."""
        if self.lowers and piece.isalpha():  # ASCII letters only
            return b"".join([self.bytes_of[token.id] for token in self.merges(piece.lower().decode())])
        if piece[-1:] in _END_MARKS and piece[:-1].isalpha():
            return self.known[piece[:-1]] + self.known[piece[-1:]]
        parts = self.pieces(piece.decode())
        return self.ids_of(parts[0]) if len(parts) == 1 else b"".join([self.known[part.encode()] for part in parts])

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if self.keeps_space and _OTHER_SPACE.search(text):
            return self.ids_of(text)
        if len(self.known) > CACHED_PIECES:
            self.known.clear()
        pieces = self.pieces(text) if self.keeps_space else text.encode().split()
        return b"".join(map(self.known.__getitem__, pieces))


@lru_cache(maxsize=1)
def loaded_encoder(path: str, keeps_space: bool) -> Encoder:
    """The encoder of this Python process, which later tasks use with the words that earlier ones met."""
    return Encoder(path, keeps_space)
