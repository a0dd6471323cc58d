"""Licences in documents, found by ordered signature rules.

Each rule is a regular expression for one way of naming one licence, for its standard notice or for
a passage of its text.  Licences that begin alike are told apart by the passages that follow, however
far apart these are.  Only the rules whose key word occurs in a text are tried on it.  Where
detections overlap, one that lies within another of the same or a higher priority is dropped."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiroute.llm.bytewords import NOT_ALPHANUMERIC, split_words, text_blocks
from lexiroute.sources.tables import read_table

#: Phrases that are reported wherever their words stand one after another, with their labels.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Names of licences by label, as words.
NAMES = {
    "mit": ["mit", "expat"], "mit-0": ["mit no attribution", "mit 0"], "apache-1.1": ["apache 1 1", "apache software 1 1"],
    "apache-2.0": ["apache 2 0", "apache version 2 0", "apache license version 2 0"],
    "gpl-2.0": ["gpl 2 0", "gplv2", "gnu gpl version 2", "gnu general public license version 2"],
    "gpl-3.0": ["gpl 3 0", "gplv3", "gnu gpl version 3", "gnu general public license version 3"],
    "lgpl-2.1": ["lgpl 2 1", "lgplv2 1", "gnu lesser general public license version 2 1"],
    "lgpl-3.0": ["lgpl 3 0", "lgplv3", "gnu lesser general public license version 3"],
    "agpl-3.0": ["agpl 3 0", "agplv3", "gnu affero general public license version 3"],
    "gfdl-1.3": ["gfdl 1 3", "gnu free documentation license version 1 3"],
    "bsd-2-clause": ["bsd 2 clause", "simplified bsd", "freebsd"], "bsd-3-clause": ["bsd 3 clause", "new bsd", "modified bsd"],
    "bsd-4-clause": ["bsd 4 clause", "original bsd"], "0bsd": ["0bsd", "zero clause bsd"], "isc": ["isc"],
    "mpl-1.1": ["mpl 1 1", "mozilla public license version 1 1"], "mpl-2.0": ["mpl 2 0", "mozilla public license version 2 0"],
    "epl-1.0": ["epl 1 0", "eclipse public license version 1 0"], "epl-2.0": ["epl 2 0", "eclipse public license version 2 0"],
    "cddl-1.0": ["cddl 1 0", "common development and distribution license version 1 0"],
    "cc0-1.0": ["cc0 1 0", "cc0", "creative commons zero"], "cc-by-3.0": ["cc by 3 0", "creative commons attribution 3 0"],
    "cc-by-4.0": ["cc by 4 0", "creative commons attribution 4 0"], "cc-by-sa-3.0": ["cc by sa 3 0", "creative commons attribution sharealike 3 0"],
    "cc-by-sa-4.0": ["cc by sa 4 0", "creative commons attribution sharealike 4 0"],
    "cc-by-nc-4.0": ["cc by nc 4 0", "creative commons attribution noncommercial 4 0"],
    "cc-by-nd-4.0": ["cc by nd 4 0", "creative commons attribution noderivatives 4 0"],
    "unlicense": ["unlicense"], "wtfpl": ["wtfpl", "do what the fuck you want to public license"], "zlib": ["zlib"],
    "bsl-1.0": ["bsl 1 0", "boost software license version 1 0"], "artistic-1.0": ["artistic 1 0"], "artistic-2.0": ["artistic 2 0"],
    "python-2.0": ["python 2 0", "psf"], "postgresql": ["postgresql"], "openssl": ["openssl"], "php-3.01": ["php 3 01"],
    "ruby": ["ruby"], "vim": ["vim"], "ncsa": ["ncsa", "university of illinois ncsa"], "afl-3.0": ["afl 3 0", "academic free 3 0"],
    "osl-3.0": ["osl 3 0", "open software license version 3 0"], "ofl-1.1": ["ofl 1 1", "sil open font license version 1 1"],
    "eupl-1.2": ["eupl 1 2", "european union public licence version 1 2"], "ms-pl": ["ms pl", "microsoft public"],
    "ms-rl": ["ms rl", "microsoft reciprocal"], "odbl-1.0": ["odbl 1 0", "open database license version 1 0"],
    "busl-1.1": ["busl 1 1", "business source license 1 1"], "sspl-1.0": ["sspl 1 0", "server side public license version 1"],
    "elastic-2.0": ["elastic 2 0"], "ecl-2.0": ["ecl 2 0", "educational community 2 0"], "upl-1.0": ["upl 1 0", "universal permissive 1 0"],
}

#: Names that also mean a product or an organisation.  They count only next to the word licence.
ALSO_OTHERWISE = {"mit", "expat", "isc", "zlib", "freebsd", "psf", "python 2 0", "postgresql", "openssl", "php 3 01", "ruby", "vim", "ncsa", "elastic 2 0", "ms pl", "ms rl"}

#: Ways of naming a licence as patterns over words, the surest first, with the confidence each gives.
GRANT = "(?:(?:licensed|released|distributed|available|published) under|(?:licensed|covered|governed) by) (?:the )?(?:terms of )?(?:the )?"
LICENSE = "licen[sc]e(?! (?:server|key|keys|manager|fee|fees|number|plate|file)(?![0-9a-z]))"
WAYS = [("spdx license identifier {name}", 1.0), (GRANT + "{name} " + LICENSE, 0.9), (GRANT + "{name}", 0.9),
        ("{name} " + LICENSE + "|licen[sc]e (?:is )?(?:the )?{name}", 0.7), ("{name}", 0.7)]
#: Names that say by themselves that a licence is meant.
FULL_NAME = re.compile("licen[sc]e|^creative commons ")

_FSF = "general public license as published by the free software foundation (?:either )?(?:version |v |v)"
_ISC = "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted "
#: Passages that only one licence or its notice has: label, key word, confidence and words.
PASSAGES = [
    ("isc", "hereby", 0.95, _ISC + "provided that"), ("0bsd", "hereby", 0.95, _ISC + "the software is"),
    ("zlib", "plainly", 0.95, "altered source versions must be plainly marked as such and must not be misrepresented as being the original software"),
    ("gpl-2.0", "foundation", 0.95, "gnu " + _FSF + "2"), ("gpl-3.0", "foundation", 0.95, "gnu " + _FSF + "3"),
    ("lgpl-2.1", "lesser", 0.95, "gnu lesser " + _FSF + "2 1"), ("lgpl-3.0", "lesser", 0.95, "gnu lesser " + _FSF + "3"),
    ("agpl-3.0", "affero", 0.95, "gnu affero " + _FSF + "3"),
    ("gpl-2.0", "freedom", 0.95, "the licenses for most software are designed to take away your freedom to share and change it "
     "by contrast the gnu general public license is intended"),
    ("gpl-3.0", "copyleft", 0.95, "the gnu general public license is a free copyleft license for software and other kinds of works"),
    ("agpl-3.0", "copyleft", 0.95, "the gnu affero general public license is a free copyleft license for software and other kinds of works"),
    ("lgpl-2.1", "designated", 0.95, "the lesser general public license applies to some specially designated software packages"),
    ("lgpl-3.0", "incorporates", 0.95, "this version of the gnu lesser general public license incorporates the terms and conditions of version 3"),
    ("mpl-2.0", "exhibit", 0.95, "covered software means source code form to which the initial contributor has attached the notice in exhibit a"),
    ("apache-2.0", "reproduction", 0.95, "license shall mean the terms and conditions for use reproduction and distribution as defined by sections 1 through 9 of this document"),
    ("apache-2.0", "apache", 0.9, "apache org licenses license 2 0"),
    ("unlicense", "unencumbered", 0.95, "free and unencumbered software released into the public domain"),
    ("bsl-1.0", "organization", 0.95, "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("cc0-1.0", "affirmer", 0.95, "affirmer hereby overtly fully permanently irrevocably and unconditionally waives"),
    ("artistic-1.0", "semblance", 0.95, "the copyright holder maintains some semblance of artistic control"),
    ("artistic-2.0", "establishes", 0.95, "this license establishes the terms under which a given free software package may be copied modified distributed and or redistributed"),
    ("postgresql", "agreement", 0.95, "permission to use copy modify and distribute this software and its documentation for any purpose without fee "
     "and without a written agreement is hereby granted"),
    ("openssl", "toolkit", 0.9, "includes software developed by the openssl project for use in the openssl toolkit"),
    ("python-2.0", "psf", 0.95, "this license agreement is between the python software foundation psf and the individual or organization"),
    ("ofl-1.1", "stimulate", 0.95, "the goals of the open font license ofl are to stimulate worldwide development of collaborative font projects"),
    ("wtfpl", "fuck", 0.95, "you just do what the fuck you want to"),
    ("json", "evil", 0.95, "the software shall be used for good not evil"),
]


class Family(NamedTuple):
    """Licences with the same ``opening``.  Each has a label, a confidence and the passages that must
    follow in this order before the next opening; the first that fits is taken."""

    key: str
    opening: str
    members: list[tuple[str, float, list[str]]]


_ENDORSE = "be used to endorse or promote products"
FAMILIES = [
    Family("redistribution", "redistribution and use in source and binary forms with or without modification are permitted", [
        ("bsd-4-clause", 1.0, ["all advertising materials mentioning features", _ENDORSE]),
        ("apache-1.1", 1.0, ["apache software foundation must not " + _ENDORSE]),
        ("bsd-3-clause", 0.95, [_ENDORSE]), ("bsd-2-clause", 0.95, ["provided with the distribution this software is provided"]), ("bsd", 0.8, [])]),
    Family("hereby", "permission is hereby granted free of charge to any person obtaining a copy", [
        ("ncsa", 0.95, ["to deal with the software without restriction"]),
        ("mit", 0.95, ["the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"]),
        ("mit-0", 0.95, ["to permit persons to whom the software is furnished to do so the software is provided as is"])]),
    Family("eclipse", "provided under the terms of this eclipse public license", [
        ("epl-2.0", 0.95, ["form of secondary licenses notice"]),
        ("epl-1.0", 0.95, ["this agreement is governed by the laws of the state of new york"]), ("epl", 0.8, [])]),
]

_WORD, _GAP = rb"[0-9a-z\x80-\xff]", rb"[^0-9a-z\x80-\xff]+"


def phrase_pattern(words: str) -> re.Pattern:
    """A pattern over whole words, whatever stands between them."""
    return re.compile(rb"(?<!%s)(?:%s)(?!%s)" % (_WORD, words.encode().replace(b" ", _GAP), _WORD))


class Rule(NamedTuple):
    label: str
    key: bytes
    confidence: float
    pattern: re.Pattern


def _named(way: str, name: str) -> re.Pattern:
    """A way of naming a licence, with "version" also written as "v"."""
    return phrase_pattern(way.replace("{name}", name.replace("version ", "(?:version |v |v)?")))


def _fits(way: str, name: str) -> bool:
    return way.startswith("spdx") or (FULL_NAME.search(name) if way == "{name}" else name not in ALSO_OTHERWISE or "licen[sc]e" in way)


RULES = [Rule(label, max(name.replace("version", "").split(), key=len).encode(), confidence, _named(way, name))
         for way, confidence in WAYS for label, names in NAMES.items() for name in names if _fits(way, name)]
RULES += [Rule(label, key.encode(), confidence, phrase_pattern(words)) for label, key, confidence, words in PASSAGES]
BASE_RULES = [(label, phrase_pattern(phrase)) for phrase, label in BASE_PHRASES.items()]
_FAMILY_PATTERNS = {words: phrase_pattern(words) for f in FAMILIES for words in [f.opening, *(w for m in f.members for w in m[2])]}
_KEYS = {r.key for r in RULES} | {f.key.encode() for f in FAMILIES}
#: Without one of these no rule can match.
ANCHORS = sorted({b"licen", b"released", b"distributed", b"available", b"published", b"covered", b"governed", b"commons"}
                 | {key.encode() for _, key, _, _ in PASSAGES} | {f.key.encode() for f in FAMILIES})

Detection = tuple[int, int, str, float]


def _family_members(text: bytes, family: Family) -> Iterator[Detection]:
    places = {words: [m.span() for m in _FAMILY_PATTERNS[words].finditer(text)]
              for words in {family.opening, *(w for m in family.members for w in m[2])}}
    openings = places[family.opening]
    for (start, opened), (limit, _) in zip(openings, [*openings[1:], (len(text), 0)]):
        for label, confidence, passages in family.members:
            end = opened
            for words in passages:
                k = bisect_left(places[words], (end, 0))
                end = places[words][k][1] if k < len(places[words]) else len(text) + 1
                if end > limit:
                    break
            else:
                yield start, end, label, confidence
                break


def matches(text: bytes, gated: bool = True) -> Iterator[Detection]:
    """All matches of all rules in a lower-case text: start, end, label and confidence.

    The gate leaves out rules whose key word is missing, which cannot match."""
    if gated and not any(a in text for a in ANCHORS):
        return
    present = {key: not gated or key in text for key in _KEYS}
    for rule in RULES:
        if present[rule.key]:
            for m in rule.pattern.finditer(text):
                yield *m.span(), rule.label, rule.confidence
    for family in FAMILIES:
        if present[family.key.encode()]:
            yield from _family_members(text, family)


def without_contained(found: list[Detection]) -> list[Detection]:
    """Drop each detection within another of the same or a higher confidence; of equal spans one stays."""
    kept: list[Detection] = []
    starts: list[int] = []  # of kept spans that lie in no other kept one, and their ends; both ascend
    ends: list[int] = []
    for d in sorted(found, key=lambda d: (-d[3], d[0] - d[1], d)):
        start, end = d[:2]
        before = bisect_right(starts, start)
        if not before or ends[before - 1] < end:
            kept.append(d)
            inside = slice(bisect_left(starts, start), bisect_right(ends, end))
            starts[inside], ends[inside] = [start], [end]
    return sorted(kept)


def detections(text: bytes) -> list[Detection]:
    """Start, end, label and confidence of the licences named in a lower-case text."""
    return without_contained(list(matches(text)))


_SPAN = pa.struct([("label", pa.string()), ("word", pa.int64()), ("confidence", pa.float64())])
_SCHEMA = ("doc_id long, n_words long, base array<struct<label:string,word:long,confidence:double>>, "
           "detected array<struct<label:string,word:long,confidence:double>>")


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in text_blocks(batches):
        texts = piece.column("text").to_pylist()
        words = split_words(texts, NOT_ALPHANUMERIC)
        first = np.searchsorted(words.text, np.arange(len(texts) + 1))
        data, begin = words.joined.tobytes(), 0
        base, detected = [], []
        for i, end in enumerate(words.text_end.tolist()):
            text, starts = data[begin:end], words.start[first[i]: first[i + 1]]

            def at(offset: int) -> int:
                return int(np.searchsorted(starts, begin + offset))

            base.append([{"label": label, "word": at(m.start()), "confidence": 0.7} for label, p in BASE_RULES
                         for m in p.finditer(text)] if b"license" in text else [])
            detected.append([{"label": label, "word": at(a), "confidence": c} for a, _, label, c in detections(text)])
            begin = end + 1
        yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(np.diff(first), pa.int64()), pa.array(base, pa.list_(_SPAN)),
                                          pa.array(detected, pa.list_(_SPAN))], ["doc_id", "n_words", "base", "detected"])


def license_mentions(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, the places of the ``base`` phrases and what the
    rules ``detected``, each with ``label``, ``word`` (where it starts, from 0) and ``confidence``.

    Words are runs of digits, letters and characters beyond ASCII, A-Z in lower case.  Null and
    empty texts have no words."""
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(_scan, _SCHEMA)


def licenses_by_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document names."""
    places = F.transform("base", lambda s: s.word)

    def labels(spans):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s.label))), ",")

    every = F.concat("base", "detected")
    return license_mentions(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"), labels(F.col("base")).alias("base_labels"), labels(every).alias("labels"),
        F.coalesce(F.array_max(F.transform(every, lambda s: s.confidence)), F.lit(0.0)).alias("score"))
