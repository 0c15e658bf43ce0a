"""License scans by a positional index of rare words.

How rare a license word is, is counted over all documents. Each notice below is
indexed by its rarest words and their places in it. In a document, every such word
points to where the notice would begin; where enough of a notice's rare words point
to neighbouring places, its words are compared there and its key phrase must stand
whole at its place. Up to ``SHIFT`` words may be inserted or missing. Beside that, a few
short phrases are looked up exactly, wherever they stand.

Notices are opening words of licences, licence names and SPDX lines. A name without a
version gives the label of the current one. A longer name also gives the labels of the
shorter names in it: Attribution-ShareAlike can give cc-by beside cc-by-sa.

Texts are read whole. Only the word counts, one row for each word of the notices,
reach the driver.

Defined cases: a null text is empty. Repeated rows are scanned alike. A document
without any notice has a score of 0.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases found exactly, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: (label, notice, key phrase): opening words of widely used notices.
OPENINGS = [
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "free of charge"),
    ("gpl", "licensed under the gnu general public license version", "gnu general public license"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation", "general public license"),
    ("lgpl", "under the terms of the gnu lesser general public license", "lesser general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "source and binary forms"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "with or without fee"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license", "creative commons attribution"),
    ("cc-by-nc", "licensed under cc by nc", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered software"),
    ("agpl", "under the terms of the gnu affero general public license as published by the free software foundation", "affero general public license"),
    ("cc0", "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work", "waived all copyright"),
    ("epl", "this program and the accompanying materials are made available under the terms of the eclipse public license", "eclipse public license"),
    ("bsl-1.0", "distributed under the boost software license version 1 0", "boost software license"),
    ("zlib", "this software is provided as is without any express or implied warranty in no event will the authors be held liable for any damages arising from the use of this software",
     "in no event will the authors be held liable"),
]
#: Licence names and their labels.
NAMES = {
    "apache license": "apache-2.0", "mit license": "mit", "bsd license": "bsd", "isc license": "isc", "zlib license": "zlib",
    "gnu affero general public license": "agpl", "gnu lesser general public license": "lgpl", "mozilla public license": "mpl-2.0",
    "eclipse public license": "epl", "boost software license": "bsl-1.0", "cc0 1 0 universal": "cc0",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa", "creative commons attribution share alike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc", "creative commons attribution non commercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd", "creative commons attribution noderivs": "cc-by-nd",
    "creative commons attribution noncommercial sharealike": "cc-by-nc-sa", "creative commons attribution noncommercial noderivatives": "cc-by-nc-nd",
}
#: Identifiers in SPDX lines, as words, and their labels.
SPDX = {
    "apache 2 0": "apache-2.0", "mit": "mit", "bsd": "bsd", "isc": "isc", "zlib": "zlib", "gpl": "gpl", "agpl": "agpl", "lgpl": "lgpl",
    "mpl 2 0": "mpl-2.0", "epl": "epl", "bsl 1 0": "bsl-1.0", "cc0": "cc0", "unlicense": "unlicense",
    "cc by sa": "cc-by-sa", "cc by nc": "cc-by-nc", "cc by nd": "cc-by-nd", "cc by nc sa": "cc-by-nc-sa", "cc by nc nd": "cc-by-nc-nd",
}
NOTICES = [
    *OPENINGS,
    *((label, name, name) for name, label in NAMES.items()),
    *((label, line, line) for line, label in ((f"spdx license identifier {words}", label) for words, label in SPDX.items())),
]
#: Words that may be inserted into a notice or be missing from it.
SHIFT = 2
RARE_WORDS = 4
#: Share of a notice's words, weighed by rarity, that must agree at their places.
LEAST_AGREEMENT = 0.75

#: Lower-cased ASCII letters, digits and all bytes of other characters stay; the rest separates words.
_KEPT = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_KEPT).split()


def word_weights(docs: DataFrame, text: str = "text") -> dict[bytes, float]:
    """Inverse document frequency of each word of the notices, over all of ``docs``."""
    vocabulary = frozenset(w for _, notice, _ in NOTICES for w in words_of(notice))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, total = dict.fromkeys(vocabulary, 0), 0
        for batch in batches:
            for value in batch.column(0):
                total += 1
                for word in vocabulary.intersection(words_of(value.as_py())):
                    counts[word] += 1
        yield pa.record_batch({"word": pa.array([b"", *counts], pa.binary()), "n": pa.array([total, *counts.values()], pa.int64())})

    found = {bytes(r.word): r.n for r in docs.select(text).mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()}
    total = found.get(b"", 0)
    return {w: math.log((total + 1) / (found.get(w, 0) + 0.5)) for w in vocabulary}


class Index:
    def __init__(self, weights: dict[bytes, float], rare_words: int = RARE_WORDS):
        self.notices, self.postings = [], defaultdict(list)
        for k, (label, notice, key) in enumerate(NOTICES):
            words, key = words_of(notice), words_of(key)
            key_at = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
            self.notices.append((label, words, [weights[w] for w in words], key, key_at))
            rare = sorted(set(words), key=lambda w: (-weights[w], w))[:rare_words]
            for at, word in enumerate(words):
                if word in rare:
                    self.postings[word].append((k, at))
        self.anchors = frozenset(self.postings)
        self.phrases = [(words_of(p), label) for p, label in PHRASES.items()]
        self.starts = frozenset(p[0] for p, _ in self.phrases)

    def agreement(self, words: list[bytes], k: int, start: int) -> float:
        """Share of notice ``k`` that ``words`` hold from ``start`` on, each up to ``SHIFT`` words late; 0 without its key phrase."""
        _, notice, weights, key, key_at = self.notices[k]
        if not any(at >= 0 and words[at:at + len(key)] == key for at in range(start + key_at, start + key_at + SHIFT + 1)):
            return 0.0
        return sum(x for i, x in enumerate(weights) if notice[i] in words[max(0, start + i):max(0, start + i + SHIFT + 1)]) / sum(weights)

    def scan(self, text: str | None) -> dict:
        words = words_of(text)
        places, base, labels, score = [], set(), set(), 0.0
        here = self.starts.intersection(words)
        for phrase, label in self.phrases if here else []:
            if phrase[0] in here:
                at = [i for i, w in enumerate(words) if w == phrase[0] and words[i:i + len(phrase)] == phrase]
                places += at
                base |= {label} if at else set()
        if len(self.anchors.intersection(words)) > 1:
            votes = defaultdict(set)
            for i, word in enumerate(words):
                for k, at in self.postings.get(word, ()):
                    votes[k, i - at].add(at)
            for k, start in list(votes):
                label = self.notices[k][0]
                if len(set().union(*(votes.get((k, start + d), ()) for d in range(SHIFT + 1)))) > 1:
                    share = self.agreement(words, k, start)
                    if share >= LEAST_AGREEMENT:
                        labels.add(label)
                        score = max(score, min(1.0, share))
        return {
            "n_words": len(words), "n_base": len(places), "first_word": min(places, default=None), "last_word": max(places, default=None),
            "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(base | labels)), "score": score,
        }


def scan_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score`` for every row.

    ``n_base`` counts the places of :data:`PHRASES`; ``first_word`` and ``last_word`` are where the
    first and last of them begin; ``score`` is how fully the best notice agrees.
    """
    weights = word_weights(docs, text)
    kinds = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                       ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Index(weights)
        for batch in batches:
            rows = [{"doc_id": name} | index.scan(value.as_py()) for name, value in zip(batch.column(0).to_pylist(), batch.column(1))]
            yield pa.RecordBatch.from_pylist(rows, schema=kinds)

    return docs.select(F.col(doc_id).cast("long"), text).mapInArrow(
        run, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")
