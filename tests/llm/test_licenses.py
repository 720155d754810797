"""Licences against the usual headers, and similarity against a plain TF-IDF version."""

import math
import re
from collections import Counter

import pytest

from claimscope.llm import licenses

GNU = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by "
       "the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
BSD_2 = """Copyright (c) 2020, Example Holder

Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice.
2. Redistributions in binary form must reproduce the above copyright notice.
"""
ISC = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
       "provided that the above copyright notice and this permission notice appear in all copies.")
HEADERS = {
    "GPL-2.0": GNU.format("General Public License", "2"), "GPL-3.0": GNU.format("General Public License", "3"),
    "LGPL-2.1": GNU.format("Lesser General Public License", "2.1"), "LGPL-3.0": GNU.format("Lesser General Public License", "3"),
    "AGPL-3.0": GNU.format("Affero General Public License", "3"), "BSD-2-Clause": BSD_2,
    "BSD-3-Clause": BSD_2 + "3. The name may not be used to endorse or promote products derived from this software.\n",
    "CC-BY-NC-SA-4.0": "This text is licensed under CC BY-NC-SA 4.0.", "CC-BY-ND-4.0": "Licensed under CC BY-ND 4.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.", "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0", "ISC": ISC,
    "Apache-1.1": "Licensed under the Apache Software License, Version 1.1", "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}


@pytest.fixture(scope="module")
def found(spark):
    rows = [(f"{name}.c", "int a;\n// " + text.replace("\n", "\n// ")) for name, text in HEADERS.items()]
    rows += [("gpl4.c", GNU.format("General Public License", "4")), ("cc3.txt", "Licensed under CC BY-NC 3.0."),
             ("both.txt", "All rights reserved.\nLicensed under CC BY-NC 3.0."), ("prose.txt", "My driving license is version 2."),
             ("x/LICENSE", GNU.format("Affero General Public License", "3")), ("x/a.c", "int b;"), ("x/a.c", "int c;"), ("x/b.c", None)]
    table = spark.createDataFrame([(*r, "clash") for r in rows], "path string, text string, license string")
    return rows, {r.path: r for r in licenses.find_licenses(table).collect()}


def test_related_licences_are_told_apart(found):
    _, got = found
    assert {path[:-2]: r.license for path, r in got.items() if path[:-2] in HEADERS} == {name: name for name in HEADERS}
    assert {got[p].license for p in ("gpl4.c", "cc3.txt", "both.txt")} == {"unknown"}
    assert got["prose.txt"].license is None
    assert got["x/a.c"].license == got["x/b.c"].license == "AGPL-3.0" and got["x/a.c"].found_in == "x"


def test_scores_equal_plain_tf_idf(found):
    rows, got = found
    split = lambda text: re.findall(licenses.WORD, (text or "").lower())
    seen = Counter(w for _, text in rows for w in set(split(text)))
    known = {w for t in licenses.TEMPLATES for w in split(t[1])}
    idf = lambda w: 1 + math.log((len(rows) + 1) / ((seen[w] if w in known else 0) + 1))

    def cosine(a, b):
        a, b = ({w: n * idf(w) for w, n in Counter(split(t)).items()} for t in (a, b))
        return sum(x * b.get(w, 0) for w, x in a.items()) / math.hypot(*a.values()) / math.hypot(*b.values())

    for name in ("ISC", "MPL-2.0", "CC-BY-NC-SA-4.0", "Apache-1.1", "AGPL-3.0"):
        best = max(cosine(HEADERS[name], text) for license_, text, _ in licenses.TEMPLATES if license_ == name)
        assert got[f"{name}.c"].score == pytest.approx(best, abs=1e-6)


def test_no_files(spark):
    assert licenses.find_licenses(spark.createDataFrame([], "path string, text string")).count() == 0
