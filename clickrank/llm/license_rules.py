"""Recognising licences by their sentences.

Texts are cut into normalised sentences, which a map turns into the identifiers of the
sentences that licences are known to use, however a text breaks them into lines. A
licence is then an ordered rule: a sequence of identifiers that has to occur as it stands
among the sentences recognised. Longer rules go first, so that a licence that contains
another isn't reported as both. A new licence needs new rows in the tables only.

Only texts with a word that licences use go to Python, and nothing is shuffled.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.sources.tables import table_path

#: Known sentences by identifier, as licences print them; case, punctuation and spacing don't matter, and ``<name>`` is any one to six words.
SENTENCES = {
    "apache-line": "Licensed under the Apache License, Version 2.0.",
    "apache-grant": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "apache-as-is": 'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    "gpl3-line": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-free": "<name> is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl-hope": "<name> is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "mit-line": "Released under the MIT License.",
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of <name> nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "cc-by-nc-line": "Licensed under CC BY-NC 4.0.",
    "cc-by-line": "Licensed under CC BY 4.0.",
    "cc-by-sa-line": "Licensed under CC BY-SA 4.0.",
    "mpl-subject": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    "unlicense-free": "This is free and unencumbered software released into the public domain.",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    "boost-line": "Distributed under the Boost Software License, Version 1.0.",
    "epl-terms": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
}

#: The sentences that make up each licence or licence notice, in order.
RULES = {
    ("apache-grant", "apache-copy", "apache-as-is"): "Apache-2.0",
    ("apache-line",): "Apache-2.0",
    ("gpl-free", "gpl-hope"): "GPL-3.0-or-later",
    ("gpl3-line",): "GPL-3.0-only",
    ("mit-grant", "mit-notice"): "MIT",
    ("mit-line",): "MIT",
    ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names"): "BSD-3-Clause",
    ("bsd-grant", "bsd-source", "bsd-binary"): "BSD-2-Clause",
    ("cc-by-nc-line",): "CC-BY-NC-4.0",
    ("cc-by-line",): "CC-BY-4.0",
    ("cc-by-sa-line",): "CC-BY-SA-4.0",
    ("mpl-subject",): "MPL-2.0",
    ("isc-grant",): "ISC",
    ("isc-grant-and",): "ISC",
    ("0bsd-grant",): "0BSD",
    ("unlicense-free",): "Unlicense",
    ("zlib-grant",): "Zlib",
    ("boost-line",): "BSL-1.0",
    ("epl-terms",): "EPL-2.0",
}

#: The GNU licences whose notices differ in name and version only.
_GNU = {"GPL-2.0": ("General", "2"), "LGPL-2.1": ("Lesser General", "2.1"), "LGPL-3.0": ("Lesser General", "3"), "AGPL-3.0": ("Affero General", "3"), "GPL-3.0": ("General", "3")}
for _license, (_name, _version) in _GNU.items():
    _start = "<name> is free software; you can redistribute it and/or modify it under the terms of"
    _later, _only, _of = (f"{_license.lower()}-{kind}" for kind in ("later", "only", "version-of"))
    if _license != "GPL-3.0":  # stated above
        SENTENCES[_later] = f"{_start} the GNU {_name} Public License as published by the Free Software Foundation; either version {_version} of the License, or (at your option) any later version."
        RULES |= {(_later, "gpl-hope"): f"{_license}-or-later", (_later,): f"{_license}-or-later"}
    SENTENCES[_only] = f"{_start} the GNU {_name} Public License version {_version} as published by the Free Software Foundation."
    SENTENCES[_of] = f"{_start} version {_version} of the GNU {_name} Public License as published by the Free Software Foundation."
    RULES |= {(_only,): f"{_license}-only", (_of,): f"{_license}-only"}

#: What one-line notices call each licence, beside its identifier.
NAMES = {
    "MIT": ("MIT License", "MIT licence"),
    "Apache-2.0": ("Apache License 2.0", "Apache License, Version 2.0", "Apache 2.0 License"),
    "GPL-2.0-only": ("GNU General Public License v2.0", "GNU General Public License, version 2", "GPLv2"),
    "GPL-2.0-or-later": ("GNU General Public License, version 2 or later", "GPLv2+"),
    "GPL-3.0-only": ("GNU General Public License v3.0", "GNU General Public License, version 3", "GPLv3"),
    "GPL-3.0-or-later": ("GNU General Public License, version 3 or later", "GPLv3+"),
    "LGPL-2.1-only": ("GNU Lesser General Public License v2.1", "LGPLv2.1"),
    "LGPL-2.1-or-later": (),
    "LGPL-3.0-only": ("GNU Lesser General Public License v3.0", "LGPLv3"),
    "LGPL-3.0-or-later": (),
    "AGPL-3.0-only": ("GNU Affero General Public License v3.0", "AGPLv3"),
    "AGPL-3.0-or-later": (),
    "MPL-2.0": ("Mozilla Public License 2.0", "Mozilla Public License, v. 2.0"),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "ISC": ("ISC License",),
    "0BSD": (),
    "Unlicense": (),
    "Zlib": ("zlib License",),
    "BSL-1.0": ("Boost Software License 1.0",),
    "EPL-2.0": ("Eclipse Public License 2.0",),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
}
#: How one-line notices say it.
NOTICES = tuple(f"{who}{how} under {the}" for who in ("", "<name> is ") for how in ("licensed", "released", "distributed") for the in ("", "the ", "the terms of the "))

#: Every known sentence has one of these; texts without any need no further look.
_HINTS = ("licens", "permi", "redistribut", "warrant", "copyright", "public domain", "released under", "distributed under")
#: A sentence ends at a full stop, colon or mark before white space, or at a dash between spaces; comment words and list numbers before the next don't belong to it.
_SENTENCE_END = r"(?:(?<=[.:!?])\s+|\n| [-–—]+ )(?:[^a-z0-9\n]*(?:(?:dnl|rem)\b|[a-z0-9]{1,2}\))){0,2}"
def _plain(text: str) -> str:
    """The text in lower case with only letters, digits, spaces, and a line feed wherever a sentence or line ends."""
    lines = re.sub(_SENTENCE_END, "\n", f"\n{text.lower()}\n")
    return re.sub(r"\bhttps\b", "http", re.sub(r"[^a-z0-9\n]+", " ", lines))


class LicenseRules:
    """Maps from normalised sentences to identifiers, and from sequences of these to licences."""

    def __init__(self, sentences: dict[str, str], rules: dict[tuple[str, ...], str], names: dict[str, tuple[str, ...]]):
        stated = {}
        self.known, self.rules = {}, dict(rules)
        for license_id, called in names.items():
            lines = [f"SPDX-License-Identifier: {license_id}"] + [how + name for how in NOTICES for name in (license_id, *called)]
            stated |= dict.fromkeys(lines, f"notice {license_id}")
            self.rules[(f"notice {license_id}",)] = license_id
        stated |= {sentence: name for name, sentence in sentences.items()}
        self.names = self._around_names(stated)
        for sentence, name in stated.items():
            self.known[" ".join(self._pieces(sentence))] = name
        self.starts = {s.split(" ", 1)[0] for s in self.known}
        self.longest, self.longest_rule = max(map(len, self.known)), max(map(len, self.rules))

    @staticmethod
    def _around_names(stated: dict[str, str]) -> list[re.Pattern]:
        """Find names of one to six words by the words beside them in known sentences; groups 1 and 2 are what stays."""
        opening, within = set(), set()
        for sentence in stated:
            before, name, after = sentence.partition("<name>")
            before, after = (r"[ \n]+".join(words) for words in (_plain(before).split()[-3:], _plain(after).split()[:3]))
            if name and before:
                within.add(rf"\b({before}[ \n]+)(?:[a-z0-9]+[ \n]+){{1,6}}?({after})\b")
            elif name:
                opening.add(after)
        patterns = [rf"(\n ?)[a-z0-9]+(?: [a-z0-9]+){{0,5}}?[ \n]+({'|'.join(sorted(opening))})\b"] if opening else []
        return [re.compile(pattern) for pattern in patterns + sorted(within)]

    def _pieces(self, text: str) -> list[str]:
        """The text's normalised sentences and lines, with names taken out."""
        plain = _plain(text)
        for pattern in self.names:
            plain = pattern.sub(r"\1NAME \2", plain)
        return [piece for line in plain.split("\n") if (piece := " ".join(line.split()))]

    def sentences(self, text: str) -> list[str]:
        """Identifiers of the known sentences, in order; of those that begin at one place, the longest."""
        pieces, found, i = self._pieces(text), [], 0
        while i < len(pieces):
            end = i + 1
            if pieces[i].split(" ", 1)[0] in self.starts:
                joined, match = "", None
                for j in range(i, len(pieces)):
                    joined = f"{joined} {pieces[j]}" if joined else pieces[j]
                    if len(joined) > self.longest:
                        break
                    if joined in self.known:
                        match, end = self.known[joined], j + 1
                found += [match] if match else []
            i = end
        return found

    def licenses(self, found: list[str]) -> list[str]:
        """Licences whose rules the identifiers match, sorted."""
        out, i = set(), 0
        while i < len(found):
            sizes = range(min(self.longest_rule, len(found) - i), 0, -1)
            size = next((n for n in sizes if tuple(found[i : i + n]) in self.rules), 0)
            if size:
                out.add(self.rules[tuple(found[i : i + size])])
            i += size or 1
        return sorted(out)


def find_licenses(docs: DataFrame, sentences: dict[str, str] | None = None, rules: dict[tuple[str, ...], str] | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The licences that each text states.

    One row for each row of ``docs``: the id, ``sentences`` (identifiers of the known
    sentences, in order) and ``licenses`` (sorted names of the licences whose rules
    they match). Both are empty for missing texts and for those that state none.
    """
    known = LicenseRules(sentences or SENTENCES, rules or RULES, {} if sentences else NAMES)
    hinted = F.lit(sentences is not None)
    for hint in _HINTS:
        hinted |= F.contains(F.lower(text_col), F.lit(hint))

    @F.arrow_udf("struct<sentences: array<string>, licenses: array<string>>")
    def recognise(texts: pa.Array) -> pa.Array:
        found = [known.sentences(text.as_py()) if text.is_valid else [] for text in texts]
        strings = pa.list_(pa.string())
        return pa.StructArray.from_arrays([pa.array(found, strings), pa.array([known.licenses(f) for f in found], strings)], names=["sentences", "licenses"])

    found = docs.select(F.col(id_col), recognise(F.when(hinted, F.col(text_col))).alias("found"))
    return found.select(id_col, "found.sentences", "found.licenses")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document states, with the sentences that say so."""
    return find_licenses(spark.read.parquet(table_path(data_dir, "documents")))
