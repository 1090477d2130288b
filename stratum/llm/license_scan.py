"""Recognising licences by their sentences.

At every start of a sentence or line the words that follow are looked up in a
tree of sentences that licences and their notices use. A licence is reported
where the identifiers found one after another follow one of its rules. Short
notices ("released under the MIT License") are read by their parts instead: a
verb, then the name of a licence with its version.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stratum.llm.texts import map_batches, read_documents, slices

# Sentences of licence notices by identifier. Case, punctuation and line breaks don't matter; * stands for a few words.
SENTENCES = {
    "apache-short": "Licensed under the Apache License, Version 2.0.",
    "apache-grant": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except '
                    "in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "apache-copy-https": "You may obtain a copy of the License at https://www.apache.org/licenses/LICENSE-2.0",
    "apache-foundation": 'The ASF licenses this file to you under the Apache License, Version 2.0 (the "License"); you may '
                         "not use this file except in compliance with the License.",
    "gpl3-short": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the License, "
                "or (at your option) any later version.",
    "gpl-hope": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even "
                "the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "cc-by-nc-short": "Licensed under CC BY-NC 4.0.",
    "cc-by-work": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "mit-short": "Licensed under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 'associated documentation files (the "Software"), to deal in the Software without restriction, '
                 "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
                 "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
                 "subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial "
                  "portions of the Software.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                 "that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
                  "following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
                  "the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-name": "Neither the name of * nor the names of its contributors may be used to endorse or "
                "promote products derived from this software without specific prior written permission.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
                 "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is "
                     "hereby granted, provided that the above copyright notice and this permission notice appear in all "
                     "copies.",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
                  "hereby granted.",
    "mpl2-form": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "unlicense-free": "This is free and unencumbered software released into the public domain.",
}
# Sentences that must follow one another for a licence. Of rules that begin at one sentence the longest holds.
RULES = {
    ("apache-short",): "Apache-2.0",
    ("apache-grant",): "Apache-2.0",
    ("apache-grant", "apache-copy"): "Apache-2.0",
    ("apache-grant", "apache-copy-https"): "Apache-2.0",
    ("apache-foundation",): "Apache-2.0",
    ("apache-foundation", "apache-copy"): "Apache-2.0",
    ("apache-foundation", "apache-copy-https"): "Apache-2.0",
    ("gpl3-short",): "GPL-3.0-only",
    ("gpl-free",): "GPL-3.0-or-later",
    ("gpl-free", "gpl-hope"): "GPL-3.0-or-later",
    ("cc-by-nc-short",): "CC-BY-NC-4.0",
    ("cc-by-work",): "CC-BY-4.0",
    ("mit-short",): "MIT",
    ("mit-grant", "mit-notice"): "MIT",
    ("bsd-grant", "bsd-source", "bsd-binary"): "BSD-2-Clause",
    ("bsd-grant", "bsd-source", "bsd-binary", "bsd-name"): "BSD-3-Clause",
    ("isc-grant",): "ISC",
    ("isc-grant-and",): "ISC",
    ("0bsd-grant",): "0BSD",
    ("mpl2-form",): "MPL-2.0",
    ("unlicense-free",): "Unlicense",
}


def _add_gnu_notices() -> None:
    """The notice that GNU licences recommend, for each version and what it may be set in."""
    titles = {("GPL-2.0", "2"): "General", ("GPL-3.0", "3"): "General", ("LGPL-2.0", "2"): "Library General",
              ("LGPL-2.1", "2.1"): "Lesser General", ("LGPL-3.0", "3"): "Lesser General", ("AGPL-3.0", "3"): "Affero General"}
    for (licence, version), title in titles.items():
        ends = {f"either version {version} of the License, or (at your option) any later version.": "or-later",
                f"version {version} of the License.": "only", f"version {version}.": "only"}
        for thing in ("program", "library", "software", "file", "package"):
            for end, kind in ends.items():
                name = f"{licence} {thing} {end}"
                SENTENCES[name] = (f"This {thing} is free software: you can redistribute it and/or modify it under the terms of "
                                   f"the GNU {title} Public License as published by the Free Software Foundation, {end}")
                RULES[name,] = RULES[name, "gpl-hope"] = f"{licence}-{kind}"


_add_gnu_notices()

# Unknown sentences that may stand between two of a rule.
MAX_GAP = 1
# Words that * may stand for.
FREE_WORDS = 12

# Names of licences in short notices; a blank stands for any marks between words.
NAMES = {
    "MIT": "MIT|Expat", "ISC": "ISC", "Zlib": "zlib", "Unlicense": "Unlicense", "WTFPL": "WTFPL",
    "0BSD": "0BSD|(?:0|Zero) Clause BSD|BSD (?:0|Zero) Clause",
    "BSD-2-Clause": "(?:2|Two) Clause BSD|BSD (?:2|Two) Clause|(?:Simplified|Free) ?BSD",
    "BSD-3-Clause": "(?:3|Three) Clause BSD|BSD (?:3|Three) Clause|(?:New|Modified|Revised) BSD",
    "BSD-4-Clause": "(?:4|Four) Clause BSD|BSD (?:4|Four) Clause|Original BSD", "BSD": "BSD",
}
# The same for licences that have versions. A notice that names none gives the name alone.
VERSIONED = {
    "AGPL": ("(?:GNU )?(?:Affero (?:General Public License|GPL)|AGPL)", "1.0 3.0"),
    "LGPL": ("(?:GNU )?(?:(?:Lesser|Library) (?:General Public License|GPL)|LGPL)", "2.0 2.1 3.0"),
    "GPL": ("(?:GNU )?(?:General Public License|GPL)", "1.0 2.0 3.0"),
    "GFDL": ("(?:GNU )?(?:Free Documentation License|FDL|GFDL)", "1.1 1.2 1.3"),
    "MPL": ("Mozilla Public License|MPL", "1.0 1.1 2.0"), "Apache": ("Apache(?: Software)?", "1.0 1.1 2.0"),
    "EPL": ("Eclipse Public License|EPL", "1.0 2.0"), "EUPL": ("European Union Public License|EUPL", "1.0 1.1 1.2"),
    "CDDL": ("Common Development and Distribution License|CDDL", "1.0 1.1"), "Artistic": ("Artistic", "1.0 2.0"),
    "BSL": ("Boost Software", "1.0"), "OFL": ("(?:SIL )?Open Font|(?:SIL )?OFL", "1.0 1.1"),
    "CC0": ("(?:Creative Commons )?(?:CC0|Zero)", "1.0"),
    "CC": ("(?:Creative Commons|CC)(?P<terms>(?: (?:BY|Attribution|NC|Non ?Commercial|SA|Share ?Alike|ND|No ?Deriv(?:ative)?s))+)",
           "1.0 2.0 2.5 3.0 4.0"),
}
_TERMS = (("BY", "by|attribution"), ("NC", "nc|commercial"), ("ND", "nd|deriv"), ("SA", "sa|share"))


def _pattern(text: str) -> re.Pattern:
    text = text.replace(" ?", r"[\W_]{0,9}").replace(" ", r"[\W_]{1,9}").replace("License", "Licen[sc]e")
    return re.compile(text, re.IGNORECASE)


_UNDER = _pattern(r"\b(?:License|Relicense|Release|Distribute|Redistribute|Publishe|Provide|Share|Offere|Issue|Covere)d under\b"
                  r"|\bavailable under\b")
_VERSION = r"(?:version |ver |v ?)?(?P<{}>[0-9](?:\.[0-9]+)?)(?!\.?[0-9])"
_LICENCE = _pattern(
    r" (?:(?:the|a|an|either|both|terms|conditions|and|of) )*(?:" + _VERSION.format("before") + " of the )?"
    + "(?P<name>" + "|".join([f"(?P<n{i}>{p})" for i, p in enumerate([v[0] for v in VERSIONED.values()] + list(NAMES.values()))])
    + r")(?: (?:Public )?License)?(?: ?" + _VERSION.format("after") + ")?(?: (?:International|Unported|Generic))?"
    r"(?P<later>\+| or (?:at your option )?(?:any )?(?:later|newer)(?: versions?)?)?(?: only)?(?: (?:Public )?License)?s?"
    r"(?! ?(?:version|ver|v) ?[0-9])(?=[^\w\s/+-]|\s*\Z|[^\S\n]*\n|\s+[(\[]|\s+(?:see|as|at|and|or|which|in|with)\b)")
_ALSO = _pattern(" (?:and|or)(?= )")
# A denial at most three words before the verb.
_NOT = re.compile(r"(?:\b(?:not|never|no longer|neither|cannot)|n['’]t)(?:\W+\w+){0,3}\W*\Z", re.IGNORECASE)
_BE = re.compile(r"\b(?:is|are|be|been|was|were)\b", re.IGNORECASE)

_WORDS = re.compile(r"[^\W_]+")
# Where a sentence ends: at a full stop or colon before white space, or at a line without words.
_BREAK = re.compile(r"(?<![^\w\s])[^\w\s.:]*+[.:][^\w\s]*+(?=\s|\Z)|\n[^\w\n]*+(?=\n)")
# The first word of a sentence or line, after a list number if there is one.
_START = re.compile(r"(?:\A|\n|(?<![^\w\s])[^\w\s.:]*+[.:][^\w\s]*+(?=\s))[\W_]*+(?:[0-9a-zA-Z]\)\s+)?([^\W_]*)")
# What may follow the last word: the end of the sentence or line.
_STOP = re.compile(r"[^\w\s.:]*+[.:][^\w\s]*+(?=\s|\Z)|[^\w\s]*+(?=[^\w\n]*+(?:\n|\Z))")
# Characters before the verb of a short notice that may hold its subject.
_SUBJECT = 120


def _licence_name(found: re.Match) -> str | None:
    """The name of the licence that a short notice gives, if there is one with this version."""
    place = next(i for i in range(len(VERSIONED) + len(NAMES)) if found[f"n{i}"])
    if place >= len(VERSIONED):
        return None if found["before"] or found["after"] else list(NAMES)[place - len(VERSIONED)]
    name = list(VERSIONED)[place]
    version = found["before"] or found["after"]
    if version and "." not in version:
        version += ".0"
    if version and version not in VERSIONED[name][1].split():
        return None
    if name == "CC":
        name = "-".join(["CC", *(short for short, words in _TERMS if re.search(words, found["terms"], re.IGNORECASE))])
    kind = ("or-later" if found["later"] else "only") if version and name in ("GPL", "LGPL", "AGPL", "GFDL") else None
    return "-".join(filter(None, (name, version, kind)))


def short_notices(text: str) -> list[tuple[str, int, int]]:
    """Licences named by short notices, as ``(licence, start, end)``; a notice may name several."""
    out = []
    for verb in _UNDER.finditer(text):
        first = max(0, verb.start() - _SUBJECT)
        first = max([first, *(m.end() for m in _BREAK.finditer(text, first, verb.start()))])
        if verb[0][:2].istitle():  # "Released" begins the notice, whatever an unfinished line above says.
            first = verb.start()
        if _NOT.search(text[first:verb.start()]):
            continue
        # The subject begins at the last line that holds more than the verb's own words, or else there is none.
        start, line = verb.start(), verb.start()
        while line > first:
            line = max(text.rfind("\n", first, line), first)
            be, word = _BE.search(text, line, verb.start()), _WORDS.search(text, line, verb.start())
            if be and word.start() < be.start():
                start = word.start()
                break
        at = verb.end()
        while found := _LICENCE.match(text, at):
            if name := _licence_name(found):
                stop = _STOP.match(text, found.end())
                out.append((name, start, stop.end() if stop else found.end()))
            also = _ALSO.match(text, found.end())
            if not also:
                break
            at = also.end()
            following = _LICENCE.match(text, at)
            start = following.start("name") if following else at
    return out


class LicenceRules:
    """Finds licences in texts by known sentences and ordered rules."""

    def __init__(self, sentences: Mapping[str, str] = SENTENCES, rules: Mapping[Sequence[str], str] = RULES,
                 max_gap: int = MAX_GAP):
        self.tree: dict = {}
        for name, text in sentences.items():
            node = self.tree
            for word in re.findall(r"[^\W_]+|\*", text.lower()):
                node = node.setdefault(word, {})
            node.setdefault("", name)
        self.rules = sorted(((tuple(r), licence) for r, licence in rules.items()), key=lambda r: -len(r[0]))
        self.max_gap = max_gap

    def _known(self, text: str, at: int) -> tuple[int, str] | None:
        """End and identifier of the longest known sentence that begins at a word and ends with a sentence or line."""
        node, free, found = self.tree, 0, None
        for word in _WORDS.finditer(text, at):
            if (following := node.get(word[0].lower())) is None:
                if not free:
                    break
                free -= 1
                continue
            node, free = following, 0
            if "" in node and (stop := _STOP.match(text, word.end())):
                found = stop.end(), node[""]
            if "*" in node:
                node, free = node["*"], FREE_WORDS
        return found

    def sentences(self, text: str) -> list[tuple[int, int, str]]:
        """Known sentences in order: start, end, identifier. They may run over several lines, or end with their line."""
        out: list[tuple[int, int, str]] = []
        for first in _START.finditer(text):
            if first[1].lower() in self.tree and (not out or first.start(1) >= out[-1][1]) and (
                    known := self._known(text, first.start(1))):
                out.append((first.start(1), *known))
        return out

    def _close(self, text: str, end: int, start: int) -> bool:
        """Whether few enough unknown sentences lie between two places; list numbers are none."""
        between = _BREAK.split(text[end:start])
        return sum(bool(re.search(r"[^\W\d_]{2}", part)) for part in between) <= self.max_gap

    def find(self, text: str) -> list[tuple[str, int, int]]:
        """Licences of a text as ``(licence, start, end)``, which don't overlap."""
        found, at, out = self.sentences(text), 0, short_notices(text)
        while at < len(found):
            for rule, licence in self.rules:
                part = found[at:at + len(rule)]
                if tuple(f[2] for f in part) == rule and all(
                        self._close(text, a[1], b[0]) for a, b in zip(part, part[1:], strict=False)):
                    out.append((licence, part[0][0], part[-1][1]))
                    at += len(rule) - 1
                    break
            at += 1
        apart: list[tuple[str, int, int]] = []
        for licence in sorted(out, key=lambda x: (x[1], -x[2])):
            if not apart or licence[1] >= apart[-1][2]:
                apart.append(licence)
        return apart


def find_licences(docs: DataFrame, rules: LicenceRules | None = None) -> DataFrame:
    """``doc_id``, ``licences`` (distinct names in order) and ``spans`` (``licence, start, end``) of every document.

    Offsets count code points. A null text holds no licence. Rows stay one for
    one; other columns are left out.
    """
    rules = rules or LicenceRules()
    spans = pa.list_(pa.struct([("licence", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (ids,), texts in slices(batches):
            found = [rules.find(t) for t in texts]
            yield pa.record_batch(
                [pa.array(ids, pa.int64()), pa.array([sorted({f[0] for f in fs}) for fs in found], pa.list_(pa.string())),
                 pa.array([[dict(licence=a, start=b, end=c) for a, b, c in fs] for fs in found], spans)],
                ["doc_id", "licences", "spans"])

    return map_batches(docs, ["doc_id", "text"], scan,
                       "doc_id long, licences array<string>, spans array<struct<licence:string,start:long,end:long>>")


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """``find_licences`` over all documents."""
    return find_licences(read_documents(spark, root))
