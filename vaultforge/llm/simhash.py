"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are compared only at anchors, the words of a covering code. The 64 bits are
cut into parts so that two near fingerprints differ by at most one bit in some part. In
each part the anchors are the words of a perfect Hamming code (covering radius one) with
the bits left over: a fingerprint goes to every anchor within the covering radius plus
that one bit, so near fingerprints always meet at the anchor closest to either.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultforge.llm.components import connected_components
from vaultforge.llm.texts import map_texts, written

BLOCK = 1 << 17  # shingles of one text whose bits are counted at a time
GROUP = 1000  # fingerprints at one anchor that one task compares at once


def fingerprint(text: bytes | None, size: int = 3) -> int:
    """The SimHash of a text's word shingles, repeats included, as a signed integer.

    A bit is one if it is set in over half of the shingles' XXH64 hashes (seed 42).
    Fewer words than ``size`` make one shingle, none (or a null text) give zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    line, size = b" ".join(words), min(size, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()][: len(words) - size + 1]
    ends = (ends[size - 1 :] - 1).tolist()
    counts, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for i in range(0, len(starts), BLOCK):
        hashes = np.array(
            [digest(line[s:e], 42) for s, e in zip(starts[i : i + BLOCK], ends[i : i + BLOCK])], np.uint64
        )
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(counts * 2 > len(starts), bitorder="little").view(np.int64)[0])


def anchors(prints: np.ndarray, max_distance: int) -> np.ndarray:
    """The anchors of each fingerprint (uint64), one row each. Fingerprints that differ in
    at most ``max_distance`` bits share at least one."""
    parts = max_distance // 2 + 1
    width, found = 64 // parts, []
    for part in range(parts):
        bits = width + (64 % parts if part == parts - 1 else 0)
        value = (prints >> np.uint64(part * width)) & np.uint64((1 << bits) - 1)
        checks = (bits + 1).bit_length() - 1
        coded = (1 << checks) - 1  # bits in the Hamming code; bit i has the number i + 1
        syndrome = np.zeros(len(prints), np.int64)
        for c in range(checks):
            mask = sum(1 << (i - 1) for i in range(1, coded + 1) if i >> c & 1)
            syndrome |= (np.bitwise_count(value & np.uint64(mask)).astype(np.int64) & 1) << c
        flips = np.zeros((coded + 1, 1 + coded // 2), np.uint64)  # to code words one or two bits away
        for s in range(1, coded + 1):
            pairs = [1 << (i - 1) | 1 << ((i ^ s) - 1) for i in range(1, coded + 1) if i < i ^ s]
            flips[s, : 1 + len(pairs)] = [1 << (s - 1), *pairs]
        near = value[:, None] ^ flips[syndrome]
        spare = np.array([1 << i for i in range(coded, bits)], np.uint64)
        near = np.hstack([near, near[:, :1] ^ spare])
        found.append(near | np.uint64(part << width if parts > 1 else 0))
    return np.hstack(found)


def near_links(prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Link each fingerprint to the smallest one that it reaches inside this group over
    steps of at most ``max_distance`` bits."""
    near = np.bitwise_count(prints[:, None] ^ prints) <= max_distance
    label = np.arange(len(prints))
    while True:
        lower = np.where(near, label, len(prints)).min(axis=1)
        lower = lower[lower]
        if (lower == label).all():
            break
        label = lower
    linked = np.flatnonzero(label != np.arange(len(prints)))
    return prints[linked], prints[label[linked]]


def _links_at_anchors(groups: DataFrame, max_distance: int, limit: int | None) -> DataFrame:
    """Compare the fingerprints (``print``) at each ``anchor``. The rows of an anchor with
    more than ``limit`` of them come back as they are, without a link in ``a`` and ``b``."""
    names = ["anchor", "print", "a", "b"]

    def rows(*columns):
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    def compare(anchor, prints):
        edges = np.flatnonzero(np.diff(anchor)) + 1
        starts, ends = np.r_[0, edges], np.r_[edges, len(anchor)]
        pairs = starts[ends - starts == 2]
        near = np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= max_distance
        left, right = [prints[pairs[near]]], [prints[pairs[near] + 1]]
        for s, e in zip(starts[ends - starts > 2].tolist(), ends[ends - starts > 2].tolist()):
            if limit and e - s > limit:
                yield rows(anchor[s:e], prints[s:e].view(np.int64), *[[None] * (e - s)] * 2)
                continue
            for side, found in zip((left, right), near_links(prints[s:e], max_distance)):
                side.append(found)
        a, b = (np.concatenate(x).view(np.int64) for x in (left, right))
        yield rows([None] * len(a), [None] * len(a), a, b)

    def run(batches):
        anchor, prints, large = np.array([], np.int64), np.array([], np.uint64), None
        for batch in batches:
            anchor = np.concatenate([anchor, batch.column(0).to_numpy()])
            prints = np.concatenate([prints, batch.column(1).to_numpy().view(np.uint64)])
            if not len(anchor):
                continue
            known = int(np.searchsorted(anchor, large, "right")) if large is not None else 0
            last = int(np.searchsorted(anchor, anchor[-1]))
            if limit and len(anchor) - max(last, known) > limit:
                large, last = anchor[-1], len(anchor)
            if known:
                yield rows(anchor[:known], prints[:known].view(np.int64), *[[None] * known] * 2)
            if last > known:
                yield from compare(anchor[known:last], prints[known:last])
            anchor, prints = anchor[max(last, known) :], prints[max(last, known) :]
        if len(anchor):
            yield from compare(anchor, prints)

    in_order = groups.repartition("anchor").sortWithinPartitions("anchor")
    return in_order.mapInArrow(run, "anchor long, print long, a long, b long")


def links(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links between distinct fingerprints (one column of integers): enough of them that
    all fingerprints within ``max_distance`` bits are connected.

    An anchor with very many fingerprints is cut into blocks, and every two blocks are
    compared in a task of their own.
    """
    schema = "anchor long, print long"

    def spread(batches):
        for batch in batches:
            own = batch.column(0).to_numpy()
            for i in range(0, len(own), 4096):
                at = anchors(own[i : i + 4096].view(np.uint64), max_distance)
                columns = [at.ravel().view(np.int64), np.repeat(own[i : i + 4096], at.shape[1])]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor", "print"])

    found = written(_links_at_anchors(prints.mapInArrow(spread, schema), max_distance, GROUP), "links")
    large = found.filter("a is null").select("anchor", "print")
    blocks = large.groupBy("anchor").agg(F.ceil(F.count("*") * 2 / GROUP).alias("n"))
    own = F.pmod(F.xxhash64("print"), "n")
    pairs = (
        large.join(blocks, "anchor")
        .select("anchor", "print", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("other"))
        .select(F.xxhash64("anchor", F.least("own", "other"), F.greatest("own", "other")).alias("anchor"), "print")
    )
    more = _links_at_anchors(pairs, max_distance, None)
    return found.filter("a is not null").union(more).select("a", "b")


def near_copies(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", size: int = 3, max_distance: int = 3
) -> DataFrame:
    """Each document's ``fingerprint`` and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits;
    the component id is the smallest document id reachable over links, the document's own
    included. Returned are ``doc_id``, ``text_key`` (a hash of the text that tells rows
    with one id apart), ``fingerprint`` (a signed integer), ``component_id`` and ``group``, the
    component's smallest fingerprint. Texts
    without a word have fingerprint zero and are linked like any other. A component whose
    ids are all null has a null id. Repeated rows are returned as often as they come in.
    """
    keyed = docs.select(
        F.col(doc_id).alias("doc_id"), F.xxhash64(F.col(text)).alias("text_key"), F.col(text).alias("text")
    )
    prints = written(
        map_texts(
            keyed,
            [T.StructField("fingerprint", T.LongType())],
            lambda texts: [[fingerprint(t, size) for t in texts]],
            keep=["doc_id", "text_key"],
        ),
        "fingerprints",
    )
    smallest = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = connected_components(links(smallest.select("fingerprint"), max_distance))
    grouped = smallest.join(roots, smallest["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    named = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    components = written(grouped.join(named, "root").select("fingerprint", "component_id", F.col("root").alias("group")), "components")
    return prints.join(components, "fingerprint").select(
        "doc_id", "text_key", "fingerprint", "component_id", "group"
    )


def drop_near_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", **options) -> DataFrame:
    """The documents with all their columns, one of each group of near copies: the one with
    the smallest id, or with a null id if the group has no other. Of rows that repeat this
    id, one stays."""
    found = near_copies(docs, text, doc_id, **options)
    rows = found.groupBy("group", "doc_id", "text_key").count()
    first = F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_key", "count"))
    kept = written(rows.groupBy("group").agg(first.alias("r")).select("r.doc_id", "r.text_key", "r.count"), "kept")
    stays = docs.join(
        kept.toDF("__id", "__key", "__count"),
        docs[doc_id].eqNullSafe(F.col("__id")) & (F.xxhash64(docs[text]) == F.col("__key")),
        "left_semi",
    )
    if kept.filter("count > 1").isEmpty():
        return stays
    return stays.withColumn("__key", F.xxhash64(text)).dropDuplicates([doc_id, "__key"]).drop("__key")
