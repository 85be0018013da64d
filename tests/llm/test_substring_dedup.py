import hashlib
import random
import re

import pytest

from vaultforge.llm import substring_dedup


def by_definition(docs, window):
    """Look every window up among those of all documents."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in docs]
    first = {}
    for (name, _), own in zip(docs, words):
        for i in range(len(own) - window + 1):
            run = tuple(own[i : i + window])
            first[run] = min(name, first.get(run, name))
    found = []
    for (name, _), own in zip(docs, words):
        gone = {i + k for i in range(len(own) - window + 1) if first[tuple(own[i : i + window])] < name for k in range(window)}
        kept = " ".join(w for i, w in enumerate(own) if i not in gone)
        found.append((name, len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(found)


@pytest.mark.parametrize("window", [2, 5, 13])
def test_equals_looking_up_every_window(spark, window):
    draw = random.Random(window)
    word = lambda: draw.choice(["a", "b", "é", " ", "long-word"] + [str(i) for i in range(40)])
    passages = [[word() for _ in range(draw.randint(window - 1, 3 * window))] for _ in range(12)]
    docs = []
    for i in range(150):
        parts = [draw.choice(passages) if draw.random() < 0.4 else [word() for _ in range(draw.randint(0, 9))] for _ in range(8)]
        docs.append((i, draw.choice([" ", "\n", " \t"]).join(w for p in parts for w in p)))
    docs += [(150, None), (151, ""), (152, docs[3][1]), (153, "z " * 50), (154, "z " * 50)]
    found = substring_dedup.remove_repeats(spark.createDataFrame(docs, "doc_id long, text string"), window=window)
    got = sorted((r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in found.collect())
    assert got == by_definition(docs, window)


def test_what_stays_keeps_its_white_space(spark):
    passage = " ".join(f"w{i}" for i in range(13))
    docs = spark.createDataFrame([(1, passage), (2, f"  one\n\ttwo  {passage}\nthree\n")], "doc_id long, text string")
    found = {r.doc_id: r.text for r in substring_dedup.remove_repeats(docs).collect()}
    assert found == {1: passage, 2: "one\n\ttwo  three\n"}


def test_odd_documents(odd_documents, no_documents):
    found = substring_dedup.remove_repeats(odd_documents)
    assert found.columns == [*odd_documents.columns, "n_words", "n_removed", "kept_sha256"]
    rows = found.collect()
    assert len(rows) == 11 and not any(r.n_removed for r in rows)
    before = {(r.doc_id, r.text, r.grp, r.features) for r in odd_documents.collect()}
    assert {(r.doc_id, r.text, r.grp, r.features) for r in rows} == before
    assert substring_dedup.remove_repeats(no_documents).isEmpty()
