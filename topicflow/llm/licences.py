"""Licences that documents state, found by their sentences.

Method: sentence-rule recognition. A text is cut into sentences, each is normalised, and the
known ones get an identifier. The sequence of identifiers is then matched against licence rules,
which name the sentences that must follow each other closely. Longer rules come first, and a
sentence serves one rule only. So a full licence text is found as a whole and not once per clause.
SPDX tags and fields such as ``License: MIT`` are read by themselves, as they name their licences.
A sentence that denies a licence states none.

Known sentences that no rule uses give the licence ``unknown``: the text speaks of a licence that
isn't listed. A null or empty text states none. Each row is judged by itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Identifiers of known sentences, each with a pattern for the whole normalised sentence.
SENTENCES = {
    "mit-name": r".*\bunder (the |a )?(terms of the )?(mit|expat|x11) licen[cs]e\b.*",
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files.*",
    "mit-notice": r"the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "as-is": r".*\bthe software is provided as is without warranty of any kind.*",
    "apache2-name": r".*\bunder (the |a )?(terms of the )?apache (software )?(licen[cs]e (version |v ?)?2( 0)?|(version |v ?)?2( 0)? licen[cs]e)\b.*",
    "apache2-compliance": r"you may not use this file except in compliance with the licen[cs]e",
    "apache2-copy": r"you may obtain a copy of the licen[cs]e at.*",
    "bsd-grant": r"redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met.*",
    "bsd-source": r"(1 )?redistributions of source code must retain the above copyright notice.*",
    "bsd-binary": r"(2 )?redistributions in binary form must reproduce the above copyright notice.*",
    "bsd-endorse": r"(3 )?neither the name of .* nor the names of its contributors may be used to endorse or promote products.*",
    "bsd-name": r".*\bunder (the |a )?(terms of the )?(new |modified |simplified )?((2|3) clause )?bsd( (2|3) clause)?( style)? licen[cs]e\b.*",
    "gpl-name": r".*\bunder (the |a )?(terms of the )?(gnu general public licen[cs]e|(gnu )?gpl)\b.*",
    "gpl2-name": r".*\b(gnu general public licen[cs]e.*\bv(ersion )? ?2|under (the )?(terms of the )?(gnu )?gpl ?(v|version)? ?2)( 0)?\b.*",
    "gpl3-name": r".*\b(gnu general public licen[cs]e.*\bv(ersion )? ?3|under (the )?(terms of the )?(gnu )?gpl ?(v|version)? ?3)( 0)?\b.*",
    "version-2": r"(either )?version 2( 0)?( of the licen[cs]e.*| or .*| only)?",
    "version-3": r"(either )?version 3( 0)?( of the licen[cs]e.*| or .*| only)?",
    "lgpl-name": r".*\bgnu (lesser|library) general public licen[cs]e.*",
    "agpl-name": r".*\bgnu affero general public licen[cs]e.*",
    "mpl2-name": r".*\b(subject to|under) (the )?(terms of )?(the )?mozilla public licen[cs]e v(ersion )? ?2( 0)?\b.*",
    "isc-grant": r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted.*",
    "cc0-name": r".*\b(cc0|creative commons zero)\b.*",
    "cc-by-name": r".*\b(cc by(?= [1-4] 0| licen[cs]e|$)|creative commons attribution)(?! (sa|nc|nd|share|non|no))\b.*",
    "cc-by-sa-name": r".*\b(cc by sa|creative commons attribution share ?alike)\b.*",
    "cc-by-nc-name": r".*\b(cc by nc|creative commons attribution non ?commercial)\b(?! (sa|nd|share|no)).*",
    "cc-by-nd-name": r".*\b(cc by nd|creative commons attribution no ?derivatives)\b.*",
    "cc-by-nc-sa-name": r".*\b(cc by nc sa|creative commons attribution non ?commercial share ?alike)\b.*",
    "cc-by-nc-nd-name": r".*\b(cc by nc nd|creative commons attribution non ?commercial no ?derivatives)\b.*",
    "unlicense": r"this is free and unencumbered software released into the public domain",
    "all-rights": r".*\ball rights reserved",
    "other": r".*\b(released|licensed|distributed)\b.* under .*\blicen[cs]e\b.*",
}

#: Licences with the sentences that state them, in order; the first rule that fits is taken.
RULES = [
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("MIT", ["mit-grant", "mit-notice", "as-is"]),
    ("Apache-2.0", ["apache2-name", "apache2-compliance", "apache2-copy"]),
    ("GPL-2.0", ["gpl-name", "version-2"]),
    ("GPL-3.0", ["gpl-name", "version-3"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("ISC", ["isc-grant", "as-is"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("ISC", ["isc-grant"]),
    ("MIT", ["mit-grant"]),
    ("MIT", ["mit-name"]),
    ("Apache-2.0", ["apache2-name"]),
    ("BSD", ["bsd-name"]),
    ("AGPL", ["agpl-name"]),
    ("LGPL", ["lgpl-name"]),
    ("GPL-3.0", ["gpl3-name"]),
    ("GPL-2.0", ["gpl2-name"]),
    ("GPL", ["gpl-name"]),
    ("MPL-2.0", ["mpl2-name"]),
    ("CC0-1.0", ["cc0-name"]),
    ("CC-BY-NC-SA", ["cc-by-nc-sa-name"]),
    ("CC-BY-NC-ND", ["cc-by-nc-nd-name"]),
    ("CC-BY-NC", ["cc-by-nc-name"]),
    ("CC-BY-SA", ["cc-by-sa-name"]),
    ("CC-BY-ND", ["cc-by-nd-name"]),
    ("CC-BY", ["cc-by-name"]),
    ("Unlicense", ["unlicense"]),
    ("all rights reserved", ["all-rights"]),
    ("unknown", ["other"]),
]

#: Characters of other text that may part the sentences of one statement.
NEAR = 300

#: A sentence without any of these is not a known one.
_HINT = "licen[cs]|under (?:the )?(?:terms of the )?(?:gnu )?gpl|copyright|permission|redistribution|warrant|rights reserved|public domain|creative commons|cc[ -]by|cc0|neither the name"
_HINTED = re.compile(f"{_HINT}|version [23]|gpl", re.I)
#: A dot within a number or after ``v``, as in a version, ends no sentence; nor does a line break
#: that is followed by a small letter or that parts the name of a licence from what leads to it.
_SENTENCE = re.compile(r"(?<!\bv)[.;:!?](?=\s|$)|\n\s*\n|(?<!,)(?<!\bthe)(?<!\bof)(?<!\bunder)(?<!\bGNU)(?<!\bGeneral)(?<!\bPublic)\n(?=\s*(?:[A-Z0-9]|$))")
_ID = r"\(*[A-Za-z0-9][\w.+-]*\)*"
#: A tag with an expression of licence identifiers.
_TAG = re.compile(rf"SPDX-License-Identifier:[ \t]*({_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_ID})*)", re.I)
#: A field of package data that may name one of the licences in ``RULES``.
_FIELD = re.compile(rf"\blicen[cs]e[\"']?[ \t]*[:=][ \t]*[\"']?({_ID})", re.I)
_DENIED = re.compile(r"\b(not|never|no longer|isn t|aren t|wasn t|cannot|can t)( \w+){0,3} under\b")
#: What identifiers in tags add to the names of ``RULES``.
_VERSION = re.compile(r"(?<=^GPL-\d\.0)(?:-only|-or-later|\+)$|(?<=^LGPL)-.*|(?<=^AGPL)-.*|(?<=^CC-BY)((?:-NC|-SA|-ND)*)-\d.*")
_KNOWN = {name: re.compile(pattern) for name, pattern in SENTENCES.items()}


def normalise(sentence: str) -> str:
    """Lower-case words without punctuation, joined by single spaces."""
    return " ".join(re.findall(r"[^\W_]+", sentence.lower()))


def known_sentences(text: str) -> list[tuple[int, int, list[str]]]:
    """Known sentences of a text: first and last character, and the identifiers that fit."""
    found, start = [], 0
    for end in [*(m.end() for m in _SENTENCE.finditer(text)), len(text)]:
        sentence = text[start:end]
        if _HINTED.search(sentence):
            plain = normalise(sentence)
            if not _DENIED.search(plain) and (names := [name for name, pattern in _KNOWN.items() if pattern.fullmatch(plain)]):
                found.append((start, end, names))
        start = end
    return found


def tagged_licences(text: str) -> list[tuple[str, int, int]]:
    """Licences in tags: (licence, first character, end). What follows ``WITH`` is an exception, not a licence."""
    found = []
    for tag in _TAG.finditer(text):
        names = re.sub(r"\s+WITH\s+\S+", "", tag[1], flags=re.I).replace("(", " ").replace(")", " ").split()
        names = [_VERSION.sub(lambda m: m[1] or "", name.rstrip(".")) for name in names if name.upper() not in ("AND", "OR", "NONE", "NOASSERTION")]
        found += [(name, *tag.span()) for name in dict.fromkeys(names)]
    listed = {licence.lower(): licence for licence, _ in RULES}
    for field in _FIELD.finditer(text):
        if licence := listed.get(_VERSION.sub(lambda m: m[1] or "", field[1].rstrip(".")).lower()):
            found.append((licence, *field.span()))
    return found


def stated_licences(text: str) -> list[tuple[str, int, int]]:
    """Licences that tags and sentences of a text state: (licence, first character, end)."""
    rest = _TAG.sub(lambda tag: "\n" * len(tag[0]), text)
    return sorted(tagged_licences(text) + match_rules(known_sentences(rest)), key=lambda x: x[1:])


def match_rules(sentences: list[tuple[int, int, list[str]]]) -> list[tuple[str, int, int]]:
    """Licences of a sequence of known sentences: (licence, first character, end)."""
    free, found = [True] * len(sentences), []
    close = [b[0] - a[1] <= NEAR for a, b in zip(sentences, sentences[1:])]
    for licence, rule in RULES:
        for i in range(len(sentences) - len(rule) + 1):
            if all(close[i : i + len(rule) - 1]) and all(free[i + k] and name in sentences[i + k][2] for k, name in enumerate(rule)):
                free[i : i + len(rule)] = [False] * len(rule)
                found.append((licence, sentences[i][0], sentences[i + len(rule) - 1][1]))
    return sorted(found, key=lambda x: x[1:])


def find_licences(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Licences stated in documents: (doc_id, licence, start, end), one row per statement."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, *x) for i, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True) for x in stated_licences(t)]
            if rows:
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], ["doc_id", "licence", "start", "end"])

    kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64()]
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    # Most texts hold none of the hints and never leave the JVM.
    return rows.where(F.col("text").rlike(f"(?i){_HINT}")).mapInArrow(find, "doc_id long, licence string, start long, end long")


def licensed_documents(spark, sf_dir: str) -> DataFrame:
    """All statements of licences in documents."""
    return find_licences(spark.read.parquet(f"{sf_dir}/documents.parquet"))
