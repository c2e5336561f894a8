"""Licences named or quoted in texts.

A licence is named where a phrase such as "released under" leads to its name, or where the name
stands alone as a heading. It is quoted where known sentences of its text or notice stand: a text
is cut into sentences, and each normalised sentence that is known gets an identifier. Names have
identifiers too. A licence is recognised where the identifiers of one of its rules follow each
other in order, with at most ``MAX_GAP`` unknown sentences between two of them.
"""

from __future__ import annotations

import re
from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.common import read

MAX_GAP = 2
#: Names by identifier: the licence, its full names and its short ones, which don't count as headings.
#: A space stands for any marks between words, N for a number; of two names that fit, the first counts.
NAMES = {
    "agpl-name": ("AGPL", "(?:gnu )?affero general public license", "(?:gnu )?agpl"),
    "lgpl-name": ("LGPL", "(?:gnu )?(?:lesser|library)(?: or library)? general public license", "(?:gnu )?lgpl|gnu lesser gpl"),
    "gpl-name": ("GPL", "(?:gnu )?general public license", "(?:gnu )?gpl"),
    "gfdl-name": ("GFDL", "gnu free documentation license", "gfdl"),
    "apache-name": ("Apache", "apache (?:software |public )?license", "apache(?= v?N| license)|asl(?= N)"),
    "mpl-name": ("MPL", "mozilla public license", "mpl"),
    "epl-name": ("EPL", "eclipse public license", "epl"),
    "mit-name": ("MIT", "(?:mit(?: expat| xN)?|expat) license", "mit"),
    "isc-name": ("ISC", "isc license", "isc"),
    "bsd-name": ("BSD", "(?:(?:N|two|three|four) clause |new |modified |revised |simplified |original )?"
                 "bsd (?:(?:N|two|three|four) clause )?(?:(?:new|revised|simplified|original|or|style) ){0,3}license",
                 "(?:(?:N|two|three|four) clause )?bsd(?: (?:N|two|three|four) clause)?"),
    "unlicense-name": ("Unlicense", "unlicense", "unlicense"),
    "cc0": ("CC0", "(?:creative commons )?cc ?0|creative commons zero", "cc ?0"),
    "cc-by-nc-sa": ("CC-BY-NC-SA", "cc by nc sa|creative commons attribution non ?commercial share ?alike", "by nc sa"),
    "cc-by-nc-nd": ("CC-BY-NC-ND", "cc by nc nd|creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: works)?", "by nc nd"),
    "cc-by-nc": ("CC-BY-NC", "cc by nc|creative commons attribution non ?commercial", "by nc"),
    "cc-by-nd": ("CC-BY-ND", "cc by nd|creative commons attribution no ?deriv(?:ative)?s(?: works)?", "by nd"),
    "cc-by-sa": ("CC-BY-SA", "cc by sa|creative commons attribution share ?alike", "by sa"),
    "cc-by": ("CC-BY", "cc by|creative commons attribution", "cc by"),
}
#: Known sentences by identifier, in normal form and as a text is cut; N stands for any number.
SENTENCES = {
    "mit-grant": ("permission is hereby granted free of charge to any person obtaining a copy of this software and "
                  "associated documentation files the software to deal in the software without restriction including "
                  "without limitation the rights to use copy modify merge publish distribute sublicense and or sell "
                  "copies of the software and to permit persons to whom the software is furnished to do so subject to "
                  "the following conditions",),
    "mit-notice": ("the above copyright notice and this permission notice shall be included in all copies or "
                   "substantial portions of the software",),
    "as-is": ("the software is provided as is without warranty of any kind express or implied including but not "
              "limited to the warranties of merchantability fitness for a particular purpose and noninfringement",),
    "apache-use": ("you may not use this file except in compliance with the license",),
    "apache-copy": ("you may obtain a copy of the license at http www apache org licenses license N N",
                    "you may obtain a copy of the license at https www apache org licenses license N N",
                    "you may obtain a copy of the license at"),
    "bsd-grant": ("redistribution and use in source and binary forms with or without modification are permitted "
                  "provided that the following conditions are met",),
    "bsd-source": ("redistributions of source code must retain the above copyright notice this list of conditions and "
                   "the following disclaimer",),
    "isc-grant": tuple(f"permission to use copy modify and {way}distribute this software for any purpose with or without "
                       "fee is hereby granted provided that the above copyright notice and this permission notice appear "
                       "in all copies" for way in ("", "or ")),
    "unlicense-free": ("this is free and unencumbered software released into the public domain",),
    "unlicense-any": ("anyone is free to copy modify publish use compile sell or distribute this software either in "
                      "source code form or as a compiled binary for any purpose commercial or non commercial and by any "
                      "means",),
}
#: Ordered identifiers and the licence they make up; of two that start together, the longer counts.
RULES = (
    (("mit-grant", "mit-notice", "as-is"), "MIT"),
    (("mit-grant", "mit-notice"), "MIT"),
    (("apache-name", "apache-use", "apache-copy"), "Apache"),
    (("apache-name", "apache-copy"), "Apache"),
    (("bsd-grant", "bsd-source"), "BSD"),
    (("bsd-grant",), "BSD"),
    (("isc-grant", "as-is"), "ISC"),
    (("isc-grant",), "ISC"),
    (("unlicense-free", "unlicense-any"), "Unlicense"),
    (("unlicense-free",), "Unlicense"),
    *(((name,), licence) for name, (licence, *_) in NAMES.items()),
)

_KNOWN = {s: name for name, forms in SENTENCES.items() for s in forms}
_BREAK = re.compile(r"[.!?:;]+(?=\s|$)|\n\s*\n")
_WORD = re.compile(r"[^\W\d_]+|\d+")
_HINT = re.compile(r"licen[sc]e|permission|copyright|provided|free software|public domain|anyone is free|under|"
                   r"cc.?(?:0|by)|creative commons", re.IGNORECASE)

# Marks between two words of one sentence.
_GAP = r"(?:(?![.!?:;]\s|\n\s*\n)[\W_]){1,12}"


def _group(name: str) -> str:
    return name.replace("-", "_")


def _pattern(form: str) -> str:
    form = form.replace("license", "licen[sc]e").replace(" ?", "[ -]?").replace("N", r"\d+")
    return re.sub(r" (?!-)", lambda _: _GAP, form)


def _any_name(kinds: slice) -> str:
    return "|".join(f"(?P<{_group(name)}>{_pattern('|'.join(forms[kinds]))})" for name, forms in NAMES.items())


_VERSION = (rf"(?:(?:{_GAP})?(?:v(?:ersion|\.)?\s?)?\d+(?:\.\d+)*\+?)?(?:{_GAP}(?:international|unported|generic|universal))?"
            rf"(?:{_GAP}(?:public{_GAP})?licen[sc]e)?")
_LEAD = re.compile(
    r"(?:\b(?:this|the)\s+(?:[\w-]+\s+){1,3}(?:is|are)\s+)?(?:\b(?:dual|multi)[ -])?"
    r"\b(?:(?:licen[sc]ed|released|distributed|redistributed|published|available|provided|offered|covered|shared|"
    r"modify\s+it|modify|use)\s+(?:[\w-]+\s+){0,3}?under|subject\s+to|bound\s+by|spdx-license-identifier:)(?!\w)", re.IGNORECASE)
_NAMED = re.compile(
    rf"(?:{_GAP}(?:the|this|a|an|either|both|terms|and|conditions|of|or|at|your|option|any|later|only|version|licen[sc]es?)\b){{0,12}}"
    rf"{_GAP}(?:{_any_name(slice(1, None))})(?![^\W\d_]{{2}}){_VERSION}", re.IGNORECASE)
_HEADING = re.compile(rf"(?:^|(?<=[.!?:;]\s))[^\w\n]{{0,80}}+(?P<all>(?:the\s+)?(?:{_any_name(slice(1, 2))})\b{_VERSION})"
                      r"(?=[^\w\n]*(?:\(\w+\)[^\w\n]*)?$|[.!?:;]\s)", re.IGNORECASE | re.MULTILINE)


def normal_form(sentence: str) -> str:
    return " ".join("N" if w[0].isdigit() else w.lower() for w in _WORD.findall(sentence))


def _identifier(match: re.Match) -> str:
    return next(name for name in NAMES if match[_group(name)])


def named_licences(text: str) -> list[tuple[str, int, int]]:
    """(identifier, start, end) of the names in ``text``; the first after a phrase starts with the phrase."""
    found = []
    for lead in _LEAD.finditer(text):
        start, at = lead.start(), lead.end()
        while name := _NAMED.match(text, at):
            known, at = _identifier(name), name.end()
            found.append((known, name.start(_group(known)) if start is None else start, at))
            start = None
    ends, headings = [end for _, _, end in found], []
    for name in _HEADING.finditer(text):
        k = bisect_left(ends, name.start("all") + 1)
        if k == len(ends) or found[k][1] >= name.end("all"):
            headings.append((_identifier(name), *name.span("all")))
    return found + headings


def known_sentences(text: str) -> list[tuple[int, str, int, int]]:
    """(number of the sentence, identifier, start, end) of the names and known sentences."""
    found, start = [], 0
    ends = [*(m.start() for m in _BREAK.finditer(text)), len(text)]
    for number, end in enumerate(ends):
        # A line without a full stop may stand before the sentence, so its later lines are tried too.
        at = start
        while at >= 0 and _HINT.search(text, at, end):
            if name := _KNOWN.get(normal_form(text[at:end])):
                at += len(text[at:end]) - len(text[at:end].lstrip(" \t\r\n.!?:;"))
                found.append((number, name, at, end))
                break
            at = text.find("\n", at + 1, end)
        start = end
    found += [(bisect_left(ends, end), name, start, end) for name, start, end in named_licences(text)]
    return sorted(found, key=lambda f: f[2:])


def find_licences(text: str | None) -> list[dict]:
    """Licences in order of their place: licence, rule (its identifiers), start, end in code points."""
    if not text or not _HINT.search(text):
        return []
    known, found, k = known_sentences(text), [], 0
    while k < len(known):
        fits = [(ids, name) for ids, name in RULES if tuple(s[1] for s in known[k:k + len(ids)]) == ids
                and all(b[0] - a[0] <= MAX_GAP + 1 for a, b in zip(known[k:], known[k + 1:k + len(ids)]))]
        if not fits:
            k += 1
            continue
        ids, name = max(fits, key=lambda f: len(f[0]))
        found.append({"licence": name, "rule": " ".join(ids), "start": known[k][2], "end": known[k + len(ids) - 1][3]})
        k += len(ids)
    return found


def licences(text: Column) -> Column:
    """An array of the licences found in each text; empty for a null text."""
    kind = pa.list_(pa.struct([("licence", pa.string()), ("rule", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    @F.arrow_udf("array<struct<licence: string, rule: string, start: long, end: long>>")
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([find_licences(t) for t in texts.to_pylist()], kind)

    return scan.asNondeterministic()(text)


def licence_report(spark: SparkSession, folder: str) -> DataFrame:
    """The licences of every document and where they stand."""
    return read(spark, folder, "documents").select("doc_id", licences(F.col("text")).alias("found")).select(
        "doc_id", F.array_sort(F.array_distinct("found.licence")).alias("licences"), F.col("found").alias("places"))
