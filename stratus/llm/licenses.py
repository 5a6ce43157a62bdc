"""Licences in text: known sentences are recognised first, then ordered runs of them are matched with rules.

Texts become lower-case words, so line breaks, comment marks and punctuation
don't matter. Each known sentence has an identifier; a rule names a licence and
the sentences that state it, in their order. Where rules overlap, the one that
explains most sentences wins, so a full licence text isn't also reported as the
shorter licence that begins alike. A statement right after a negation ("not
released under ...") doesn't count. Machine-readable tags are read as the
expressions they are.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

#: Sentences of licences and notices, as word sequences. ``{...}`` stands for any one of the given words.
SENTENCES = {
    "mit-name": "{released licensed distributed available} under the mit license",
    "mit-terms": "under the terms of the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "as-is": "the software is provided as is without warranty of any kind express or implied",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "isc-grant-old": "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "0bsd-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software is provided as is",
    "apache-title": "apache license version 2 0 january 2004",
    "apache-terms": "under the terms of the apache license version 2 0",
    "apache-name": "licensed under the apache license version 2 0",
    "apache-comply": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at {http https} www apache org licenses license 2 0",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-endorse": "may be used to endorse or promote products derived from this software without specific prior written permission",
    "gpl-name-3": "licensed under the gnu general public license version 3",
    "gpl-name-2": "licensed under the gnu general public license version 2",
    "gpl-free": "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation",
    "lgpl-free": "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation",
    "agpl-free": "you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation",
    "gpl-terms-2": "under the terms of the gnu general public license {version v} 2",
    "gpl-terms-3": "under the terms of the gnu general public license {version v} 3",
    "gpl-title-2": "gnu general public license version 2 june 1991",
    "gpl-title-3": "gnu general public license version 3 29 june 2007",
    "lgpl-title-2.1": "gnu lesser general public license version 2 1 february 1999",
    "lgpl-title-3": "gnu lesser general public license version 3 29 june 2007",
    "agpl-title-3": "gnu affero general public license version 3 19 november 2007",
    "version-2": "version 2 of the license",
    "version-2.1": "version 2 1 of the license",
    "version-3": "version 3 of the license",
    "mpl-2": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "mpl-title-2": "mozilla public license version 2 0 1 definitions",
    "boost": "boost software license version 1 0",
    "epl-2": "under the terms of the eclipse public license {v version} 2 0",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely",
    "ofl": "licensed under the sil open font license version 1 1",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "cc0": "{licensed released} under cc0 1 0",
    "cc0-title": "cc0 1 0 universal",
}

#: What follows "Creative Commons Attribution" in the names of its licences, by their short names.
CREATIVE_COMMONS = {
    "by": "", "by sa": "sharealike", "by nc": "noncommercial", "by nd": "noderivatives",
    "by nc sa": "noncommercial sharealike", "by nc nd": "noncommercial noderivatives",
}
for _short, _long in CREATIVE_COMMONS.items():
    for _version in ("3 0", "4 0"):
        _name = f"cc {_short} {_version}"
        SENTENCES[_name] = f"licensed under {_name}"
        SENTENCES[f"{_name} name"] = f"creative commons attribution {_long} {_version}"
        SENTENCES[f"{_name} link"] = f"creativecommons org licenses {_short} {_version}"


@dataclass(frozen=True)
class LicenseRule:
    """Sentences that state ``license`` if they follow in this order, with at most ``gap`` words between two."""

    license: str
    sentences: tuple[str, ...]
    gap: int = 60


RULES = (
    LicenseRule("MIT", ("mit-grant", "mit-notice", "as-is")),
    LicenseRule("MIT", ("mit-grant",)),
    LicenseRule("MIT", ("mit-name",)),
    LicenseRule("MIT", ("mit-terms",)),
    LicenseRule("ISC", ("isc-grant",)),
    LicenseRule("ISC", ("isc-grant-old",)),
    LicenseRule("0BSD", ("0bsd-grant",)),
    LicenseRule("Apache-2.0", ("apache-title",)),
    LicenseRule("Apache-2.0", ("apache-terms",)),
    LicenseRule("Apache-2.0", ("apache-name", "apache-comply", "apache-copy")),
    LicenseRule("Apache-2.0", ("apache-name",)),
    LicenseRule("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    LicenseRule("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    LicenseRule("GPL-3.0", ("gpl-name-3",)),
    LicenseRule("GPL-2.0", ("gpl-name-2",)),
    LicenseRule("GPL-3.0", ("gpl-terms-3",)),
    LicenseRule("GPL-2.0", ("gpl-terms-2",)),
    LicenseRule("GPL-3.0", ("gpl-title-3",)),
    LicenseRule("GPL-2.0", ("gpl-title-2",)),
    LicenseRule("LGPL-3.0", ("lgpl-title-3",)),
    LicenseRule("LGPL-2.1", ("lgpl-title-2.1",)),
    LicenseRule("AGPL-3.0", ("agpl-title-3",)),
    LicenseRule("GPL-3.0", ("gpl-free", "version-3")),
    LicenseRule("GPL-2.0", ("gpl-free", "version-2")),
    LicenseRule("LGPL-3.0", ("lgpl-free", "version-3")),
    LicenseRule("LGPL-2.1", ("lgpl-free", "version-2.1")),
    LicenseRule("AGPL-3.0", ("agpl-free", "version-3")),
    LicenseRule("MPL-2.0", ("mpl-2",)),
    LicenseRule("MPL-2.0", ("mpl-title-2",)),
    LicenseRule("BSL-1.0", ("boost",)),
    LicenseRule("EPL-2.0", ("epl-2",)),
    LicenseRule("Zlib", ("zlib-grant",)),
    LicenseRule("OFL-1.1", ("ofl",)),
    LicenseRule("Unlicense", ("unlicense",)),
    LicenseRule("CC0-1.0", ("cc0",)),
    LicenseRule("CC0-1.0", ("cc0-title",)),
    *(
        LicenseRule(f"CC-{short.upper().replace(' ', '-')}-{version.replace(' ', '.')}", tuple(f"cc {short} {version}{part}" for part in parts))
        for short in CREATIVE_COMMONS for version in ("3 0", "4 0") for parts in ((" name", " link"), (" name",), (" link",), ("",))
    ),
)

#: A tag such as ``SPDX-License-Identifier: (MIT OR GPL-2.0-or-later) AND Apache-2.0``, with its expression.
TAG = re.compile(r"SPDX-License-Identifier:[ \t]*+([( ]*+[\w.+-]+[) ]*(?:(?<=[) ])(?:AND|OR|WITH)[( ]+[\w.+-]+[) ]*)*)", re.IGNORECASE | re.ASCII)
#: The licences of an expression; exceptions, which follow WITH, aren't licences.
TAGGED = re.compile(r"(?<![\w.+-])(?!(?:AND|OR)(?![\w.+-]))(?:WITH +[\w.+-]+|([\w.+-]+))", re.IGNORECASE | re.ASCII)
#: Which later versions may be used isn't part of a licence's name here.
LATER = re.compile(r"(?:-only|-or-later|\+)$", re.IGNORECASE)
DENIED = re.compile(r"(?:\b(?:not(?! only| just)|never|no longer)|n['’]t)\b[^.;:!?]*$", re.IGNORECASE)
WORD = re.compile("[a-z0-9]+", re.IGNORECASE | re.ASCII)
MATCHES = "array<struct<license:string, sentences:array<string>, start:int, end:int>>"


def _choices(sentence: str) -> list[frozenset[str]]:
    """The words allowed at each place of a sentence."""
    return [frozenset(p.strip("{}").split()) for p in re.findall(r"\{[^}]*\}|\S+", sentence)]


class LicenseFinder:
    """Finds sentences by their first two words, then licences by their rules."""

    def __init__(self, sentences: dict[str, str], rules: tuple[LicenseRule, ...]) -> None:
        self.rules = sorted(rules, key=lambda r: -len(r.sentences))
        self.names = {r.license.lower(): r.license for r in rules}
        self.starts: dict[tuple[str, str], list[tuple[str, list[frozenset[str]]]]] = {}
        for name, sentence in sentences.items():
            words = _choices(sentence)
            for first in words[0]:
                for second in words[1]:
                    self.starts.setdefault((first, second), []).append((name, words))

    def sentences_in(self, words: list[str]) -> list[tuple[str, int, int]]:
        """Each known sentence in ``words`` with its range. Of those that begin at one word the longest counts."""
        found, free = [], 0
        for at, pair in enumerate(zip(words, words[1:])):
            if pair not in self.starts or at < free:
                continue
            fits = [(len(s), name) for name, s in self.starts[pair] if len(words) - at >= len(s) and all(words[at + i] in c for i, c in enumerate(s))]
            if fits:
                length, name = max(fits)
                free = at + length
                found.append((name, at, free))
        return found

    def tags_in(self, text: str) -> list[dict]:
        """The licences in machine-readable tags. Those of the rules are spelled as there, others as in the text."""
        found = []
        for tag in TAG.finditer(text):
            for m in TAGGED.finditer(text, *tag.span(1)):
                if m[1]:
                    name = LATER.sub("", m[1])
                    found.append({"license": self.names.get(name.lower(), name), "sentences": ["tag"], "start": m.start(1), "end": m.end(1)})
        return found

    def find(self, text: str | None) -> list[dict]:
        """The licences that a text states, in order, with their sentences and places in characters."""
        if not text:
            return []
        places = [m.span() for m in WORD.finditer(text)]
        known = self.sentences_in([text[a:b].lower() for a, b in places])
        found, at = [], 0
        while at < len(known):
            first = known[at][1]
            denied = DENIED.search(text[places[max(0, first - 3)][0]: places[first][0]])
            used = None if denied else next((u for r in self.rules if (u := self._follow(r, known, at))), None)
            if used:
                rule, last = used
                found.append({"license": rule.license, "sentences": [*rule.sentences], "start": places[known[at][1]][0], "end": places[known[last][2] - 1][1]})
                at = last
            at += 1
        return sorted(found + self.tags_in(text), key=lambda m: m["start"])

    @staticmethod
    def _follow(rule: LicenseRule, known: list[tuple[str, int, int]], at: int) -> tuple[LicenseRule, int] | None:
        """The place of the rule's last sentence if its sentences follow from ``at`` on."""
        if known[at][0] != rule.sentences[0]:
            return None
        for wanted in rule.sentences[1:]:
            end, at = known[at][2], at + 1
            while at < len(known) and known[at][0] != wanted and known[at][1] - end <= rule.gap:
                at += 1
            if at == len(known) or known[at][1] - end > rule.gap:
                return None
        return rule, at


def find_licenses(text: Column, sentences: dict[str, str] = SENTENCES, rules: tuple[LicenseRule, ...] = RULES) -> Column:
    """The licences that a whole text states: ``license``, its ``sentences``, and ``start`` and ``end`` in characters.

    Null and empty texts, and texts without known sentences, give an empty array.
    A licence stated twice is listed twice.
    """
    fields = [("license", pa.string()), ("sentences", pa.list_(pa.string())), ("start", pa.int32()), ("end", pa.int32())]

    def find(texts: pa.Array) -> pa.Array:
        finder = LicenseFinder(sentences, rules)
        return pa.array([finder.find(t.as_py()) for t in texts], pa.list_(pa.struct(fields)))

    return F.arrow_udf(find, MATCHES)(text)


def scan_licenses(docs: DataFrame, text: str = "text", into: str = "licenses") -> DataFrame:
    """``docs`` with the array column ``into`` of the licences that each text states; a column of that name is replaced."""
    return docs.withColumn(into, find_licenses(F.col(text)))
