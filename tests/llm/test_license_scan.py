import random
import re

from lexiroute.llm.license_scan import BASE_PHRASES, FAMILIES, PASSAGES, RULES, detections, license_mentions, matches, without_contained
from tests.llm.rows import ODD_TEXTS, documents

SAMPLES = ["Released under the MIT License.", "mit\n\nlicense MIT-License, emit license, mit licenses", "GNU General Public License, version 3",
           "Licensed under the Apache License, Version 2.0.", "É mit license; apache_license x general  public/license", "SPDX-License-Identifier: BSD-3-Clause"]


def expected(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    places = [(label, i) for p, label in BASE_PHRASES.items() for i in range(len(words)) if words[i: i + len(p.split())] == p.split()]
    return len(words), sorted(places)


def test_words_and_base_places_match_a_plain_scan(spark):
    texts = SAMPLES + ODD_TEXTS + [" ".join(SAMPLES * 30)]
    docs = documents(spark, texts)
    got = {r.doc_id: (r.n_words, sorted((s.label, s.word) for s in r.base)) for r in license_mentions(docs.withColumn("base", docs.text)).collect()}
    assert got == {i: expected(t) for i, t in enumerate(texts)}
    assert license_mentions(docs.limit(0)).count() == 0


BSD = """Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright notice in the
 * documentation and/or other materials provided with the distribution.\n"""
ADVERTISING = "3. All advertising materials mentioning features or use of this software must display this.\n"
ENDORSE = "Neither the name of X nor the names of its contributors may be used to endorse or promote products.\n"
AS_IS = "THIS SOFTWARE IS PROVIDED BY X"


def test_texts_and_notices_are_found_without_a_name():
    labels = lambda t: [d[2] for d in detections(t.lower().encode())]
    assert labels(BSD + AS_IS) == ["bsd-2-clause"] and labels(BSD + ENDORSE + AS_IS) == ["bsd-3-clause"]
    assert labels(BSD + ADVERTISING + ENDORSE + AS_IS) == ["bsd-4-clause"]
    assert labels(BSD + AS_IS + "\n" + BSD + ENDORSE) == ["bsd-2-clause", "bsd-3-clause"]
    assert labels("subject to the terms of the Mozilla Public License, v. 2.0.") == ["mpl-2.0"]
    assert labels("the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1") == ["lgpl-2.1"]
    assert labels("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
                  "is hereby granted, provided that the above") == ["isc"]
    assert labels("Permission is hereby granted, free of charge, to any person obtaining a copy of this software. The above copyright notice and "
                  "this permission notice shall be included in all copies or substantial portions of the Software.") == ["mit"]


def test_the_most_specific_rule_wins():
    assert len(RULES) > 200
    labels = lambda t: [d[2] for d in detections(t.lower().encode())]
    assert labels(SAMPLES[3]) == ["apache-2.0"] and labels(SAMPLES[0]) == ["mit"] and labels(SAMPLES[5]) == ["bsd-3-clause"]
    assert labels("licensed under the GNU General Public License, version 3.") == ["gpl-3.0"]
    assert labels("license: MIT. Distributed under BSD 3-clause") == ["mit", "bsd-3-clause"]
    assert labels("nothing of this kind is available") == []


def labels(text):
    return [d[2] for d in detections(text.lower().encode())]


def test_products_and_organisations_are_no_licences():
    assert labels("published by ISC in 2003") == labels("a PostgreSQL license server") == labels("available under Ruby 3") == []
    assert labels("released under the PostgreSQL License") == ["postgresql"] and labels("License: ISC") == ["isc"]


def test_passages_identify_their_licence():
    assert labels("This is free and unencumbered software released into the public domain.") == ["unlicense"]
    for label, _, _, words in PASSAGES:
        if "(" not in words:
            assert labels(words.replace(" ", "\n* ")) == [label]


def test_passages_of_one_licence_may_stand_far_apart():
    assert labels(BSD + "x " * 50_000 + ENDORSE + AS_IS) == ["bsd-3-clause"]
    deal = "Permission is hereby granted, free of charge, to any person obtaining a copy, to deal %s the Software without restriction. "
    notice = "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."
    assert labels(deal % "in" + notice + deal % "with") == ["mit", "ncsa"]


def test_the_gate_hides_no_match():
    # Made-up texts from the words and phrases of the rules.
    rng = random.Random(1)
    parts = [*SAMPLES, BSD, ADVERTISING, ENDORSE, AS_IS, "license", "the", "zero", "v2.0", "released under", "covered by", "creative commons attribution 4.0",
             *[w for _, _, _, w in PASSAGES], *[f.opening for f in FAMILIES], *[w for f in FAMILIES for m in f.members for w in m[2]]]
    for k in range(300):
        text = " ".join(rng.choices(parts, k=1 + k % 8)).lower().encode()
        assert sorted(matches(text)) == sorted(matches(text, gated=False))


def test_contained_detections_match_a_plain_comparison():
    rng = random.Random(2)
    for _ in range(300):
        found = [(a, a + rng.randint(1, 9), rng.choice("xyz"), rng.choice([0.7, 0.9])) for a in rng.choices(range(20), k=12)]
        kept = []
        for d in sorted(found, key=lambda d: (-d[3], d[0] - d[1], d)):
            if not any(k[0] <= d[0] and d[1] <= k[1] for k in kept):
                kept.append(d)
        assert without_contained(found) == sorted(kept)


def test_texts_with_very_many_mentions():
    assert len(detections(b"the mit license, " * 100_000)) == 100_000
