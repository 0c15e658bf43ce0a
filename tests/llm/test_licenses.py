import re

from dexlens.llm.licenses import NOTICES, PHRASES, scan_licenses

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
TEXTS = [
    None, "", "...", "cc by", "CC-BY, all rights reserved. cc by cc by", "All rights\nreserved", "accc by", "the general public licenses",
    "Çc by é", "Released under the MIT License.", "Licensed under the Apache License, Version 2.0.", "we teach the mit students about a license",
    "intro words " * 5000 + "This work is licensed under the GNU General Public License, version 3.", "cc cc by", "K CC\x00BY",
    *(notice for _, notice, _ in NOTICES),
]


#: Notices as documents word them, and a label that each must give.
WORDED = {
    "This work is shared as Creative Commons Attribution-ShareAlike 4.0.": "cc-by-sa",
    "// SPDX-License-Identifier: Apache-2.0": "apache-2.0",
    "# SPDX-License-Identifier: GPL-2.0-or-later": "gpl",
    "It now comes under the new Apache License.": "apache-2.0",
    "Permission is hereby granted, entirely free of charge, to any person obtaining a copy of this software and its associated documentation files": "mit",
    "Redistribution and use in source and binary forms, with or without modification, are permitted if the following conditions are met": "bsd",
    "under the terms of the GNU Affero General Public License": "agpl",
    "CC0 1.0 Universal": "cc0",
    "Distributed under the Boost Software License, Version 1.0.": "bsl-1.0",
    "available under the terms of the Eclipse Public License 2.0": "epl",
}
UNRELATED = ["The apache flew past; no license was needed.", "the creative team commons room attribution", "an identifier for each license mit", "free of charge for any person"]


def test_notices_with_other_words_between(spark):
    texts = [*WORDED, *UNRELATED, *(f"filler text number {i} of the set" for i in range(300))]
    got = {r.doc_id: r.labels.split(",") for r in scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [text for i, (text, label) in enumerate(WORDED.items()) if label not in got[i]] == []
    assert all(got[i] == [""] for i in range(len(WORDED), len(texts)))


def test_documents(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(100 + i, f"filler text number {i} of the set", "x") for i in range(300)]
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, labels string")).collect()}
    for i, text in enumerate(TEXTS):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        at = [(k, label) for p, label in PHRASES.items() for k in range(len(words)) if words[k:k + len(p.split())] == p.split()]
        places = [k for k, _ in at]
        assert (got[i].n_words, got[i].n_base, got[i].first_word, got[i].last_word) == (len(words), len(at), min(places, default=None), max(places, default=None))
        assert got[i].base_labels == ",".join(sorted({label for _, label in at}))
        assert set(got[i].base_labels.split(",")) <= {*got[i].labels.split(","), ""}
    assert [got[i].labels for i in (9, 10, 11, 12)] == ["mit", "apache-2.0", "", "gpl"]
    for k, (label, _, _) in enumerate(NOTICES):
        assert label in got[len(TEXTS) - len(NOTICES) + k].labels.split(",")
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).collect() == []
