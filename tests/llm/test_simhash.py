import numpy as np
import xxhash

from vaultforge.llm import simhash
from vaultforge.llm.components import connected_components


def signed(x):
    return int(np.uint64(x).view(np.int64))


def smallest_reachable(prints, distance):
    """Components by comparing every pair."""
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for i, p in enumerate(prints):
        for q in prints[:i]:
            if ((p ^ q) & (2**64 - 1)).bit_count() <= distance:
                a, b = sorted((find(p), find(q)))
                root[b] = a
    return {p: find(p) for p in prints}


def test_links_connect_all_near_fingerprints(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP", 5)  # so that large groups are split
    draw = np.random.default_rng(1)
    prints = [int(x) for x in draw.integers(0, 2**63, 60, np.uint64)]
    for _ in range(400):
        near = prints[draw.integers(len(prints))]
        for bit in draw.choice(64, draw.integers(1, 6), replace=False):
            near ^= 1 << int(bit)
        prints.append(near)
    prints += [0b111 << i for i in range(0, 60, 3)] + [0]  # many around zero
    prints = sorted({signed(p) for p in prints})
    for distance in (1, 3):
        edges = simhash.links(spark.createDataFrame([(p,) for p in prints], "p long"), distance)
        found = {r.node: r.root for r in connected_components(edges).collect()}
        want = smallest_reachable(prints, distance)
        assert {p: found.get(p, p) for p in prints} == want


def test_fingerprint_follows_its_definition():
    text = "The  quick\tbrown Fox é jumps over The quick brown fox é".encode()
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) == signed(want)
    assert simhash.fingerprint(b"Two words") == signed(xxhash.xxh64_intdigest(b"two words", 42))
    assert simhash.fingerprint(None) == simhash.fingerprint(b" \n") == 0


def test_odd_documents(odd_documents, no_documents):
    found = simhash.near_copies(odd_documents).collect()
    assert len(found) == 11
    assert {r.component_id for r in found if r.fingerprint == 0} == {1}
    kept = simhash.drop_near_copies(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted((r.doc_id or 0, (r.text or "")[:5]) for r in kept.collect()) == [
        (0, "a tex"), (1, ""), (4, "a lon"), (5, "other"), (5, "same "), (6, "xxxxx"), (7, "İstan")
    ]
    assert simhash.drop_near_copies(no_documents).isEmpty()
