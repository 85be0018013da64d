import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from vaultforge.llm import subwords


@pytest.fixture(scope="module")
def vocabulary():
    return subwords.load_vocabulary(subwords.default_model())


def texts_with_odd_characters():
    draw = random.Random(2)
    words = "the encoding of words is a segmentation naïve Straße 漢字 🙂 \x00 ▁ x▁y   1234 !!!!".split(" ")
    return ["".join(draw.choice(words) + draw.choice([" ", " ", "  ", "\n", "\t", ""]) for _ in range(300)) for _ in range(20)]


def test_chunks_give_the_best_score_of_the_whole_text(spark, vocabulary):
    texts = texts_with_odd_characters() + ["a" * 700, " " * 300, "\n" * 300]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    cut = {r.doc_id: r.ids for r in subwords.encode(docs, vocabulary, chunk=100).collect()}
    scores = {i: s for found in vocabulary.pieces.values() if found for i, s in [found]}

    def score(ids):
        """Bytes count as one unknown character; how many there are is the same in both."""
        return sum(scores.get(i, 0.0) for i in ids), sum(i not in scores for i in ids)

    for i, text in enumerate(texts):
        assert score(cut[i]) == pytest.approx(score(vocabulary.word(" " + text))), text[:40]


def test_agrees_with_the_library(vocabulary):
    library = SentencePieceProcessor(model_proto=vocabulary.library.serialized_model_proto())
    texts = [" " + t.replace("▁", "_") for t in texts_with_odd_characters()]
    for ours, whole in zip(vocabulary.encode(texts), library.encode(texts)):
        assert len(ours) == len(whole) and np.array_equal(np.sort(ours), np.sort(whole))


def test_transfer_matrices_combine_in_any_order():
    a, b, c = np.random.default_rng(0).normal(size=(3, 5, 5))
    left = subwords.combined(subwords.combined(a, b), c)
    assert np.allclose(left, subwords.combined(a, subwords.combined(b, c)))


def test_odd_documents_round_trip(odd_documents, no_documents, vocabulary):
    encoded = subwords.encode(odd_documents, vocabulary)
    found = subwords.decode(encoded, vocabulary).collect()
    want = sorted((r.doc_id or 0, r.text or "", r.text is None) for r in odd_documents.collect())
    assert sorted((r.doc_id or 0, r.decoded or "", r.ids is None) for r in found) == want
    assert subwords.encode(no_documents, vocabulary).isEmpty()
