"""Licences that texts state, recognised from sentences in order.

A text is compared without case, punctuation and line breaks.  Known sentences of
licences and licence notices get identifiers, and rules say which sequence of
identifiers makes which licence: the three conditions of one BSD licence are
the other one if a fourth follows.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from regtriage.workers import ship_package

# Sentences of published licences and their usual notices.
SENTENCES = {
    "apache-short": "Licensed under the Apache License, Version 2.0",
    "apache-use": "you may not use this file except in compliance with the License",
    "apache-basis": "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS",
    "mit-short": "Released under the MIT License",
    "mit-named": "Licensed under the MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-names": "may be used to endorse or promote products derived from this software without specific prior written permission",
    "bsd-advertising": "All advertising materials mentioning features or use of this software must display the following acknowledgement",
    "mit-title": "MIT License Copyright",
    "gpl3-short": "licensed under the GNU General Public License, version 3",
    "gpl2-short": "licensed under the GNU General Public License, version 2",
    "gpl-terms": "under the terms of the GNU General Public License as published by the Free Software Foundation",
    "lgpl-terms": "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    "version-3": "either version 3 of the License, or",
    "version-2": "either version 2 of the License, or",
    "version-2.1": "either version 2.1 of the License, or",
    "mpl-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "cc-by": "licensed under CC BY 4.0",
    "cc-by-sa": "licensed under CC BY-SA 4.0",
    "cc-by-nc": "licensed under CC BY-NC 4.0",
    "cc-by-long": "licensed under a Creative Commons Attribution 4.0 International License",
    "agpl-terms": "under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    "version-3-bare": "version 3 of the License, or (at your option) any later version",
    "version-2-bare": "version 2 of the License, or (at your option) any later version",
    "version-2.1-bare": "version 2.1 of the License, or (at your option) any later version",
    "only-3": "version 3 of the License",
    "only-2": "version 2 of the License",
    "only-2.1": "version 2.1 of the License",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "cc0-notice": "dedicated all copyright and related and neighboring rights to this software to the public domain worldwide",
    "cc0-title": "CC0 1.0 Universal",
    "epl1-notice": "made available under the terms of the Eclipse Public License v1.0",
    "epl2-notice": "made available under the terms of the Eclipse Public License v2.0",
    "epl2-number": "made available under the terms of the Eclipse Public License 2.0",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely",
    "boost-notice": "Distributed under the Boost Software License, Version 1.0",
    "boost-grant": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license",
}

# Ordered identifiers and the licence they make; other text may stand in between.
RULES = (
    (("apache-short", "apache-use", "apache-basis"), "Apache-2.0"),
    (("apache-short", "apache-use"), "Apache-2.0"),
    (("apache-short",), "Apache-2.0"),
    (("mit-grant", "mit-notice"), "MIT"),
    (("mit-title", "mit-grant", "mit-notice"), "MIT"),
    (("mit-title",), "MIT"),
    (("mit-short",), "MIT"),
    (("mit-named",), "MIT"),
    (("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names"), "BSD-4-Clause"),
    (("bsd-grant", "bsd-source", "bsd-binary", "bsd-names"), "BSD-3-Clause"),
    (("bsd-grant", "bsd-source", "bsd-binary"), "BSD-2-Clause"),
    (("gpl-terms", "version-3"), "GPL-3.0-or-later"),
    (("gpl-terms", "version-2"), "GPL-2.0-or-later"),
    (("lgpl-terms", "version-3"), "LGPL-3.0-or-later"),
    (("lgpl-terms", "version-2.1"), "LGPL-2.1-or-later"),
    (("gpl3-short",), "GPL-3.0-only"),
    (("gpl2-short",), "GPL-2.0-only"),
    (("mpl-notice",), "MPL-2.0"),
    (("cc-by",), "CC-BY-4.0"),
    (("cc-by-long",), "CC-BY-4.0"),
    (("cc-by-sa",), "CC-BY-SA-4.0"),
    (("cc-by-nc",), "CC-BY-NC-4.0"),
    (("agpl-terms", "version-3"), "AGPL-3.0-or-later"),
    (("agpl-terms", "version-3-bare"), "AGPL-3.0-or-later"),
    (("agpl-terms", "only-3"), "AGPL-3.0-only"),
    (("gpl-terms", "version-3-bare"), "GPL-3.0-or-later"),
    (("gpl-terms", "version-2-bare"), "GPL-2.0-or-later"),
    (("gpl-terms", "only-3"), "GPL-3.0-only"),
    (("gpl-terms", "only-2"), "GPL-2.0-only"),
    (("lgpl-terms", "version-3-bare"), "LGPL-3.0-or-later"),
    (("lgpl-terms", "version-2.1-bare"), "LGPL-2.1-or-later"),
    (("lgpl-terms", "only-3"), "LGPL-3.0-only"),
    (("lgpl-terms", "only-2.1"), "LGPL-2.1-only"),
    (("isc-grant",), "ISC"),
    (("isc-grant-and",), "ISC"),
    (("0bsd-grant",), "0BSD"),
    (("unlicense",), "Unlicense"),
    (("cc0-notice",), "CC0-1.0"),
    (("cc0-title",), "CC0-1.0"),
    (("epl1-notice",), "EPL-1.0"),
    (("epl2-notice",), "EPL-2.0"),
    (("epl2-number",), "EPL-2.0"),
    (("zlib-grant",), "Zlib"),
    (("boost-notice",), "BSL-1.0"),
    (("boost-grant",), "BSL-1.0"),
)

# Creative Commons licences by short and long name, in all versions that are in use.
_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
for _short, _long in _COMMONS.items():
    for _version in ("2.0", "2.5", "3.0", "4.0"):
        _name = f"cc-{_short.lower()}-{_version}"
        _new = {_name: f"licensed under CC {_short} {_version}", f"{_name}-long": f"licensed under a Creative Commons {_long} {_version}"}
        _new = {k: v for k, v in _new.items() if v not in SENTENCES.values()}
        SENTENCES |= _new
        RULES += tuple(((k,), f"CC-{_short}-{_version}") for k in _new)

# What texts call a licence when they only name it.
_NAMES = {
    "Apache-2.0": ("Apache License 2.0", "Apache 2.0 License", "Apache License v2.0"),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License"),
    "MIT": ("MIT License",),
    "ISC": ("ISC License",),
    "MPL-2.0": ("Mozilla Public License 2.0", "Mozilla Public License, Version 2.0"),
    "GPL-2.0-only": ("GNU General Public License v2.0",),
    "GPL-3.0-only": ("GNU General Public License v3.0",),
    "LGPL-3.0-only": ("GNU Lesser General Public License v3.0",),
    "AGPL-3.0-only": ("GNU Affero General Public License v3.0",),
    "BSL-1.0": ("Boost Software License 1.0",),
}
for _licence, _titles in _NAMES.items():
    for _sentence in (f"{verb} under the {title}" for title in _titles for verb in ("licensed", "released", "distributed")):
        if _sentence.lower() not in map(str.lower, SENTENCES.values()):
            SENTENCES[_sentence.lower().replace(" ", "-")] = _sentence
            RULES += (((_sentence.lower().replace(" ", "-"),), _licence),)

# Tags that name a licence by its identifier, in the older form without "only" too.
for _licence in sorted({licence for _, licence in RULES}):
    for _tag in {_licence, _licence.removesuffix("-only")}:
        SENTENCES[f"spdx-{_tag}"] = f"SPDX-License-Identifier: {_tag}"
        RULES += (((f"spdx-{_tag}",), _licence),)

_WORD = re.compile(r"[^\W_]+")
# Each rule begins with a sentence that has one of these, so other texts need no closer look.
_TELLING = re.compile(r"(?i)licen|permission|redistribut|public\s+domain|cc0")


def _words(text: str) -> list[str]:
    return [w.lower() for w in _WORD.findall(text)]


_BY_START: dict[tuple[str, ...], list[tuple[list[str], str]]] = defaultdict(list)
for _name, _sentence in SENTENCES.items():
    _BY_START[tuple(_words(_sentence)[:3])].append((_words(_sentence), _name))


def known_sentences(text: str) -> list[tuple[str, int, int]]:
    """(identifier, start, end) of the known sentences of a text, in order; the longest where several start."""
    spans = [m.span() for m in _WORD.finditer(text)]
    words = [text[a:b].lower() for a, b in spans]
    found = []
    for k, start in enumerate(zip(words, words[1:], words[2:])):
        same = [(len(s), name) for s, name in _BY_START.get(start, ()) if words[k : k + len(s)] == s]
        if same:
            length, name = max(same)
            found.append((name, spans[k][0], spans[k + length - 1][1]))
    return found


def find_licenses(text: str) -> list[tuple[str, list[str], int, int]]:
    """(licence, identifiers, start, end) for each rule met, the longest rule first."""
    if not _TELLING.search(text):
        return []
    sentences, found, k = known_sentences(text), [], 0
    names = tuple(s[0] for s in sentences)
    while k < len(names):
        fits = [(len(rule), licence) for rule, licence in RULES if names[k : k + len(rule)] == rule]
        length, licence = max(fits, default=(1, None))
        if licence:
            found.append((licence, list(names[k : k + length]), sentences[k][1], sentences[k + length - 1][2]))
        k += length
    return found


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [
            {"doc_id": doc_id.as_py(), "license": licence, "sentences": names, "start": start, "end": end}
            for doc_id, text in zip(batch["doc_id"], batch["text"])
            for licence, names, start, end in find_licenses(text.as_py() or "")
        ]
        kinds = [pa.int64(), pa.string(), pa.list_(pa.string()), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_pylist(rows, pa.schema(list(zip(["doc_id", "license", "sentences", "start", "end"], kinds))))


def scan_licenses(documents: DataFrame) -> DataFrame:
    """One row per licence stated: doc_id, license (SPDX identifier), sentences, start, end (code points).

    Takes the columns doc_id and text and ignores others.  Null, empty and other
    texts without a known licence have no row.
    """
    ship_package(documents.sparkSession)
    return documents.select("doc_id", "text").mapInArrow(
        _scanned, "doc_id long, license string, sentences array<string>, start long, end long"
    )
