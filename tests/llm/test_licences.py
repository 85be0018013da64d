import random

import pytest

from vaultforge.llm import licences

# Made-up documents: ordinary sentences, some with a licence line between them.
STATED = {
    "Released under the MIT License.": "mit",
    "Licensed under the Apache License, Version 2.0.": "apache",
    "This work is licensed under CC BY-SA 4.0": "creative commons",
    "under the terms of the GNU General Public License as published by the Free Software Foundation": "gpl",
}
PLAIN = "the cat driver town found a license under river works software free house people walked ordinary for public terms".split()


@pytest.fixture(scope="module")
def documents(spark):
    draw = random.Random(9)
    rows = []
    for i in range(300):
        lines = [" ".join(draw.choices(PLAIN, k=draw.randint(3, 25))) for _ in range(6)]
        if i % 10 == 0:
            lines[3] = list(STATED)[i // 10 % len(STATED)]
        rows.append((i, "\n".join(lines)))
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_finds_the_stated_licences_and_nothing_else(documents, odd_documents):
    model = licences.train(documents)
    found = {(r.doc_id, r.paragraph, r.family) for r in licences.find_licences(documents, model).collect()}
    assert found == {(i, 3, list(STATED.values())[i // 10 % len(STATED)]) for i in range(0, 300, 10)}
    odd = licences.find_licences(odd_documents, model)
    assert odd.isEmpty() and {"grp", "score", "features"} < set(odd.columns)


def test_no_documents(no_documents):
    found = licences.find_licences(no_documents, licences.train(no_documents))
    assert found.isEmpty()


def test_finds_statements_inside_lines_and_short_forms(spark, documents):
    model = licences.train(documents)
    lines = {
        "Foo is a small parser for log files and it is released under the MIT License.": {"mit"},
        "MIT License": {"mit"},
        "SPDX-License-Identifier: MIT": {"mit"},
        "# SPDX-License-Identifier: GPL-2.0-or-later": {"gpl"},
        "The code is under the Apache License 2.0, and all of the pictures are under CC BY 4.0.": {"apache", "creative commons"},
        "Our small tool for towns comes with these words: permission is hereby granted, free of charge, to any person "
        "obtaining a copy of this software, and we hope that many people will like to work with it every day": {"mit"},
        "The museum is open on all days of the week, free of charge, to any person who walks in from the street": set(),
        "Er kam mit Lizenz und Hund": set(),
    }
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    found = {(r.doc_id, r.family) for r in licences.find_licences(docs, model).collect()}
    assert found == {(i, family) for i, families in enumerate(lines.values()) for family in families}
