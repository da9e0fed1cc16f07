"""Licence rules on printed notices, odd texts and whole documents."""

from __future__ import annotations

from clickrank.llm.license_rules import _HINTS, RULES, SENTENCES, document_licenses, find_licenses

BSD = [SENTENCES[s] for s in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")]


def test_every_sentence_has_a_hint_and_every_rule_known_sentences():
    assert all(any(h in s.lower() for h in _HINTS) for s in SENTENCES.values())
    assert all(set(rule) <= SENTENCES.keys() for rule in RULES)


def test_every_sentence_and_rule_is_found_in_its_own_text(spark):
    texts = list(SENTENCES.items()) + [(" ".join(rule), "\n\n".join(SENTENCES[s] for s in rule)) for rule in RULES]
    found = {r.doc_id: r for r in find_licenses(spark.createDataFrame(texts, "doc_id string, text string")).collect()}
    assert {i: " ".join(r.sentences) for i, r in found.items()} == {i: i for i, _ in texts}
    assert {rule: found[" ".join(rule)].licenses for rule in RULES} == {rule: [name] for rule, name in RULES.items()}


# Notices as source files print them, under made-up names.
HEADERS = {
    "Apache-2.0": """Copyright 2020 The Example Authors

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    https://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License.""",
    "GPL-3.0-or-later": """This file is part of Example Tool.

Example Tool is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

Example Tool is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details.""",
    "MIT": """Copyright (c) 2020 Example Authors
Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.""",
    "BSD-3-Clause": """Copyright (c) 2020, Example University
All rights reserved

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1) Redistributions of source code must retain the above copyright
   notice, this list of conditions and the following disclaimer.
2) Redistributions in binary form must reproduce the above copyright
   notice, this list of conditions and the following disclaimer in the
   documentation and/or other materials provided with the distribution.
3) Neither the name of the University nor the names of its contributors
   may be used to endorse or promote products derived from this software
   without specific prior written permission.""",
}


def test_headers_in_comments(spark):
    texts = {(name, mark): "\n".join(mark + line for line in text.split("\n")) for name, text in HEADERS.items() for mark in ("", "# ", "// ", " * ", "-- ", "dnl ", "REM ")}
    docs = spark.createDataFrame([(*k, f"{text}\nx = 1\n") for k, text in texts.items()], "name string, mark string, text string")
    found = {tuple(r.id): r.licenses for r in find_licenses(docs.selectExpr("struct(name, mark) AS id", "text"), id_col="id").collect()}
    assert found == {(name, mark): [name] for name, mark in texts}


def test_notices(spark):
    texts = {
        1: ("Intro.\n" + "\n* ".join(BSD) + "\nMore.", ["BSD-3-Clause"]),
        2: (" ".join(BSD[:3]).upper().replace(" ", "\n  "), ["BSD-2-Clause"]),
        3: (" ".join(BSD[:2][::-1]), []),
        4: ("x y. " + SENTENCES["mit-line"] + " and more. " + SENTENCES["cc-by-nc-line"], ["CC-BY-NC-4.0", "MIT"]),
        5: ("No licence here, but copyright and permission.", []),
        6: (None, []),
        7: ("", []),
        8: ((SENTENCES["gpl3-line"] + "\nword ") * 3000, ["GPL-3.0-only"]),
        9: (" ".join(SENTENCES[s] for s in ("mit-grant", "mit-notice", "mit-line")), ["MIT"]),
    }
    docs = spark.createDataFrame([(i, t, "x") for i, (t, _) in texts.items()] + [(None, texts[4][0], "x")], "doc_id long, text string, licenses string")
    found = {r.doc_id: r.licenses for r in find_licenses(docs).collect()}
    assert found == {**{i: want for i, (_, want) in texts.items()}, None: texts[4][1]}
    assert find_licenses(docs.limit(0)).count() == 0


def test_whole_table(spark, mid_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{mid_dir}/documents.parquet").collect()}
    lines = {SENTENCES[rule[0]]: name for rule, name in RULES.items() if len(rule) == 1}
    want = {i: sorted({name for line, name in lines.items() if line in text}) for i, text in texts.items()}
    assert {r.doc_id: r.licenses for r in document_licenses(spark, mid_dir).collect()} == want


def test_common_notices(spark):
    texts = {
        "GPL-2.0-or-later": """# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version.""",
        "MPL-2.0": """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at http://mozilla.org/MPL/2.0/. */""",
        "ISC": """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.""",
        "Unlicense": "This is free and unencumbered software released into the public domain.",
        "MIT": "// SPDX-License-Identifier: MIT",
        "Apache-2.0": "Released under MITRE rules.\nThis project is licensed under the Apache License 2.0 - see the LICENSE file for details.",
        "AGPL-3.0-only": "Distributed under the terms of the AGPLv3.",
        "BSD-3-Clause": "\n".join(BSD).replace("the name of", "the name\nof").replace("<name>", "the Example\nSociety"),
    }
    found = find_licenses(spark.createDataFrame(list(texts.items()), "doc_id string, text string")).collect()
    assert {r.doc_id: r.licenses for r in found} == {name: [name] for name in texts}


def test_new_licences_need_rows_only(spark):
    docs = spark.createDataFrame([(1, "Do as you like. Tell nobody!"), (2, "Tell nobody!\nDo as you like."), (3, None)], "doc_id long, text string")
    found = find_licenses(docs, {"free": "Do as you like.", "quiet": "Tell nobody."}, {("free", "quiet"): "Quiet-1.0"}).collect()
    assert {r.doc_id: (r.sentences, r.licenses) for r in found} == {1: (["free", "quiet"], ["Quiet-1.0"]), 2: (["quiet", "free"], []), 3: ([], [])}
