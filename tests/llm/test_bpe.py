import hashlib
import random

import pytest
from tokenizers import Tokenizer

from vaultforge.llm import bpe, queries


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_vocabulary(bpe.default_file())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.default_file())


def test_ids_are_those_of_the_library(vocabulary, library):
    """Made-up texts: random signs, long words, special tokens, white space."""
    draw = random.Random(1)
    texts = ["", "a", "<|endoftext|>", " <|endoftext|>x<|endoftext", "x" * 5000, "ab" * 700 + " é" * 300, " " * 1000 + "a",
             "\n\n  \t x", "İstanbul ß 漢字 🙂    \x00 1234 !?'s 'd I'll\x85\x1c　"]
    for limits in ((32, 127), (32, 0x3000), (32, 0xD000)):
        texts += ["".join(chr(draw.randrange(*limits)) for _ in range(60)) for _ in range(300)]
    texts += ["".join(draw.choice("aab e") for _ in range(draw.randrange(1, 1500))) for _ in range(50)]
    want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in vocabulary.encode(texts)] == want


def test_the_leftmost_of_equal_pairs_is_merged_first(vocabulary, library):
    words = ["a" * n for n in range(1, 40)] + ["-" * n for n in (511, 512, 513, 1025)]
    assert [ids.tolist() for ids in vocabulary.merge([w.encode() for w in words])] == [
        library.encode(w, add_special_tokens=False).ids for w in words
    ]


def test_odd_documents(odd_documents, no_documents, vocabulary):
    encoded = bpe.encode(odd_documents.withColumnRenamed("grp", "ids"), vocabulary)
    found = bpe.decode(encoded, vocabulary).collect()
    assert len(found) == 11
    assert all(r.decoded == (r.text or "") for r in found)
    assert all(r.score in ("s", "f", None) for r in found)
    assert {len(r.ids) for r in found if not r.text} == {0}
    assert bpe.decode(bpe.encode(no_documents, vocabulary), vocabulary).count() == 0
    nothing = encoded.limit(1).selectExpr("CAST(NULL AS ARRAY<INT>) AS ids")
    assert bpe.decode(nothing, vocabulary).first().decoded is None


def test_digests_of_documents(spark, sf0001, library):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    found = queries.tokens_of_documents(spark, sf0001).collect()
    assert len(found) == len(texts)
    for r in found:
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        packed = b"".join(i.to_bytes(4, "little") for i in ids)
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(packed).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
