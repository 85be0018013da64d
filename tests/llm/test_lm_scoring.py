import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from vaultforge.llm import lm_scoring, subwords


@pytest.fixture(scope="module")
def vocabulary():
    return subwords.load_vocabulary(subwords.default_model())


def test_probability_sums_over_all_segmentations(vocabulary):
    logs = np.random.default_rng(3).normal(-8, 2, len(vocabulary.surface))
    pieces = lm_scoring.Pieces(vocabulary, logs)

    def total(text):
        if not text:
            return 1.0
        ways = 0.0
        for end in range(1, len(text) + 1):
            found = vocabulary.pieces.get(text[:end])
            if found:
                ways += math.exp(logs[found[0]]) * total(text[end:])
            elif end == 1:
                ways += math.exp(sum(logs[vocabulary.bytes[b]] for b in text[0].encode())) * total(text[1:])
        return ways

    for word in ("the", "segmentation", "naïve", "漢🙂a", "x"):
        assert pieces.probability(word) == pytest.approx(math.log(total(" " + word)))


def test_base_score_and_counts_follow_their_definition(spark, vocabulary):
    texts = ["the Cat sat", "the dog ran  the", "a new word", "", None, "THE CAT É é"] * 3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in lm_scoring.score_texts(docs, F.col("doc_id") % 6 < 2, vocabulary).collect()}
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", lower(t)), None] for t in texts]
    counts = {}
    for i, own in enumerate(tokens):
        for t in own if i % 6 < 2 else []:
            counts[t] = counts.get(t, 0) + 1
    n, v = sum(counts.values()), len(counts)
    for i, own in enumerate(tokens):
        base = sum(math.log10((counts.get(t, 0) + 0.5) / (n + 0.5 * (v + 1))) for t in own)
        row = found[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(t in counts for t in own), n)
        assert row.base_score == pytest.approx(base) and row.score <= 0
    assert found[0].score > found[2].score


def test_odd_documents(odd_documents, no_documents, vocabulary):
    for learn in (F.lit(True), F.lit(False), F.lit(None).cast("boolean")):
        found = lm_scoring.score_texts(odd_documents, learn, vocabulary)
        rows = found.collect()
        assert len(rows) == 11 and all(math.isfinite(r.score) and r.score <= 0 for r in rows)
        assert {r.grp for r in rows} == {"g", None}
    assert lm_scoring.score_texts(no_documents, F.lit(True), vocabulary).isEmpty()
