"""Remove passages that an earlier document already holds, word for word.

Any run of ``window`` words contains a whole block of a grid with half that spacing. So
the documents' non-overlapping blocks are the index, and every rolling run of a block's
length probes it. Around the blocks that turn out to be shared, the match is extended
word by word: all windows there are looked up over the corpus, and overlapping repeated
windows add up to maximal exact repeats.

Documents are dealt into groups of bounded size. A group sends each value once, packed by
the bucket that looks it up, and gets back only what concerns it: a passage that millions
of documents share costs a bucket one entry for each group, never one for each pair.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultforge.llm.texts import dealt_to_groups

Key = tuple[pa.Scalar, ...]


class Words:
    """The words of a group of documents, one after the other, as hashes."""

    def __init__(self, docs: pa.Table):
        texts = docs.column("__text").cast(pa.binary()).to_pylist()
        ids = docs.column("__id").combine_chunks()
        self.words = [(t or b"").split() for t in texts]
        self.sizes = np.array([len(w) for w in self.words], np.int64)
        self.named = np.asarray(ids.is_valid())
        self.ids = np.asarray(ids.fill_null(0)).astype(np.int64)
        hashes = (xxhash.xxh64_intdigest(w) for words in self.words for w in words)
        self.hashes = np.fromiter(hashes, np.uint64, int(self.sizes.sum()))
        self.doc = np.repeat(np.arange(len(texts)), self.sizes)
        self.ends = np.cumsum(self.sizes)
        self.place = np.arange(len(self.doc)) - np.repeat(self.ends - self.sizes, self.sizes)

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Where a run of ``size`` words starts inside a document with an id, and its hash."""
        starts = np.flatnonzero((self.place + size <= self.sizes[self.doc]) & self.named[self.doc])
        total = np.zeros(max(0, len(self.hashes) - size + 1), np.uint64)
        for k in range(size):
            total = total * np.uint64(0x9E3779B97F4A7C15) + self.hashes[k : len(total) + k]
        total ^= total >> np.uint64(29)
        return starts, (total * np.uint64(0xBF58476D1CE4E5B9))[starts]


def _first_of_runs(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts in a sorted array."""
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]][: len(values)])


def _packed(bucket: np.ndarray, group: int, *columns: np.ndarray) -> pa.Table:
    """One row for each bucket of a sorted array, the columns' values as bytes."""
    starts = _first_of_runs(bucket)
    ends = [*starts[1:].tolist(), len(bucket)]
    data = {"bucket": pa.array(bucket[starts].astype(np.int32)), "grp": pa.array([group] * len(starts), pa.int32())}
    for name, column in zip("ab", columns):
        data[name] = pa.array([column[s:e].tobytes() for s, e in zip(starts.tolist(), ends)], pa.binary())
    return pa.table(data)


def _unpacked(rows: pa.Table, name: str, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All values of a packed column, and the number of the row that each came from."""
    parts = [np.frombuffer(x, kind) for x in rows.column(name).to_pylist()]
    source = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    return np.concatenate([np.array([], kind), *parts]), source


def _short(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each hash, and the 30 bits that tell hashes of one bucket apart."""
    return (hashes & np.uint64((1 << 32) - 1)) % np.uint64(buckets), hashes >> np.uint64(34)


def _probes(block: int, buckets: int):
    """What a group knows of each run of a block's length: whether it is also a block of
    the grid (bit 0), and whether two documents of the group hold it (bit 1)."""

    def run(key: Key, docs: pa.Table) -> pa.Table:
        words = Words(docs)
        starts, hashes = words.runs(block)
        bucket, short = _short(hashes, buckets)
        both = bucket << np.uint64(30) | short
        order = np.argsort(both, kind="stable")
        first = _first_of_runs(both[order])
        if not len(first):
            return _packed(np.array([], np.int32), 0, np.array([], np.uint32))
        owner = words.ids[words.doc[starts]][order]
        grid = (words.place[starts] % block == 0)[order]
        several = np.maximum.reduceat(owner, first) != np.minimum.reduceat(owner, first)
        flags = np.logical_or.reduceat(grid, first) | several.astype(np.uint32) << 1
        value = (short[order][first].astype(np.uint32) << 2) | flags.astype(np.uint32)
        return _packed(bucket[order][first], key[0].as_py(), value)

    return run


def _shared_blocks(key: Key, rows: pa.Table) -> pa.Table:
    """The probed runs that are a block of some document and occur in another."""
    value, source = _unpacked(rows, "a", np.uint32)
    order = np.argsort(value >> 2, kind="stable")
    short, source, flags = value[order] >> 2, source[order], value[order] & 3
    first = _first_of_runs(short)
    if len(first):
        sizes = np.diff(np.r_[first, len(short)])
        flags = np.bitwise_or.reduceat(flags, first)
        shared = np.repeat((flags & 1 > 0) & ((flags & 2 > 0) | (sizes > 1)), sizes)
        short, source = short[shared], source[shared]
    return _replies(key, rows, source, short)


def _replies(key, rows: pa.Table, source: np.ndarray, *columns: np.ndarray) -> pa.Table:
    """Send values back to the groups whose rows they came from."""
    order = np.argsort(source, kind="stable")
    group = np.asarray(rows.column("grp").combine_chunks())[source[order]]
    found = _packed(group, key[0].as_py(), *(c[order] for c in columns))
    return found.rename_columns(["grp", "bucket", *found.column_names[2:]])


def _windows(block: int, window: int, buckets: int):
    """The windows around shared blocks, each with the smallest id in the group, and
    whether another document of the group holds it too."""

    def run(key: Key, docs: pa.Table, shared: pa.Table) -> pa.Table:
        empty = _packed(np.array([], np.int32), 0, np.array([], np.uint64), np.array([], np.int64))
        if not shared.num_rows or not docs.num_rows:
            return empty
        words = Words(docs)
        starts, hashes = words.runs(block)
        bucket, short = _short(hashes, buckets)
        known, source = _unpacked(shared, "a", np.uint32)
        known = np.asarray(shared.column("bucket").combine_chunks()).astype(np.uint64)[source] << np.uint64(30) | known
        hit = np.zeros(len(words.doc) + 1, np.int64)
        hit[starts[np.isin(bucket << np.uint64(30) | short, known)] + 1] = 1
        hits = np.cumsum(hit)  # shared blocks that start before each word
        starts, hashes = words.runs(window)
        near = hits[starts + window - block + 1] > hits[starts]
        starts, hashes = starts[near], hashes[near]
        if not len(starts):
            return empty
        bucket, _ = _short(hashes, buckets)
        order = np.lexsort((hashes, bucket))
        first = _first_of_runs(hashes[order])
        owner = words.ids[words.doc[starts]][order]
        low, high = np.minimum.reduceat(owner, first), np.maximum.reduceat(owner, first)
        pairs = np.stack([low, high], axis=1)
        return _packed(bucket[order][first], key[0].as_py(), hashes[order][first], pairs)

    return run


def _first_owners(key: Key, rows: pa.Table) -> pa.Table:
    """The smallest id that holds each window, for the groups with a larger one."""
    hashes, source = _unpacked(rows, "a", np.uint64)
    owners = _unpacked(rows, "b", np.int64)[0].reshape(-1, 2)
    order = np.argsort(hashes, kind="stable")
    hashes, source, owners = hashes[order], source[order], owners[order]
    first = _first_of_runs(hashes)
    lowest = np.array([], np.int64)
    if len(first):
        lowest = np.repeat(np.minimum.reduceat(owners[:, 0], first), np.diff(np.r_[first, len(hashes)]))
        copied = owners[:, 1] > lowest
        hashes, source, lowest = hashes[copied], source[copied], lowest[copied]
    return _replies(key, rows, source, hashes, lowest)


def _kept(window: int, columns: list[str]):
    def run(key: Key, docs: pa.Table, copied: pa.Table) -> pa.Table:
        words = Words(docs)
        gone = np.zeros(len(words.doc) + 1, np.int64)
        if copied.num_rows:
            known, lowest = _unpacked(copied, "a", np.uint64)[0], _unpacked(copied, "b", np.int64)[0]
            order = np.argsort(known)
            known, lowest = known[order], lowest[order]
            starts, hashes = words.runs(window)
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            starts = starts[(known[at] == hashes) & (lowest[at] < words.ids[words.doc[starts]])]
            np.add.at(gone, starts, 1)
            np.add.at(gone, starts + window, -1)
        stays = np.cumsum(gone)[:-1] == 0
        texts = docs.column("__text").cast(pa.binary()).to_pylist()
        removed, digests = [], []
        for i, (own, end) in enumerate(zip(words.words, words.ends.tolist())):
            mask = stays[end - len(own) : end]
            removed.append(len(own) - int(mask.sum()))
            if removed[-1]:
                texts[i] = _cut(texts[i], mask)
                own = [own[k] for k in np.flatnonzero(mask)]
            digests.append(hashlib.sha256(b" ".join(own)).hexdigest())
        made = {
            "__text": pa.array(texts, pa.binary()).cast(pa.string()),
            "n_words": pa.array(words.sizes),
            "n_removed": pa.array(removed, pa.int64()),
            "kept_sha256": pa.array(digests, pa.string()),
        }
        return pa.table({**{c: docs.column(c) for c in columns}, **made})

    return run


def _cut(text: bytes, stays: np.ndarray) -> bytes:
    """The text without some of its words and the white space after them."""
    starts = [m.start() for m in re.finditer(rb"[^\x20\x09-\x0D]+", text)] + [len(text)]
    edges = np.flatnonzero(np.diff(np.r_[False, stays, False]))
    return b"".join(text[starts[a] : starts[b]] for a, b in edges.reshape(-1, 2).tolist())


def remove_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", window: int = 13) -> DataFrame:
    """The documents without the passages that earlier ones hold.

    Words are the runs of characters between spaces and the characters x09 to x0D. A word
    goes, with the white space after it, if a window of ``window`` words of its document
    covers it whose words also follow each other in a document with a smaller id. Windows
    are judged on the input, not on what is left.

    Returned are all columns with the shorter text, and ``n_words``, ``n_removed`` and
    ``kept_sha256``, the digest of the words that stay, joined by one space; columns of
    ``docs`` with these names are replaced. Null and empty texts have no words. A document
    without an id is neither earlier nor later than others and stays whole; rows with the
    same id are not copies of each other.
    """
    block = (window + 1) // 2
    new = ("n_words", "n_removed", "kept_sha256")
    columns = [c for c in docs.columns if c != text and c not in new]
    named = docs.select(*columns, F.col(doc_id).cast("long").alias("__id"), F.col(text).alias("__text"))
    dealt, groups = dealt_to_groups(named, "__text", "__id")
    sent, back = "bucket int, grp int, a binary", "grp int, bucket int, a binary"
    probes = dealt.groupBy("__grp").applyInArrow(_probes(block, groups), sent)
    shared = probes.groupBy("bucket").applyInArrow(_shared_blocks, back)
    windows = dealt.groupBy("__grp").cogroup(shared.groupBy("grp"))
    windows = windows.applyInArrow(_windows(block, window, groups), f"{sent}, b binary")
    copied = windows.groupBy("bucket").applyInArrow(_first_owners, f"{back}, b binary")
    schema = T.StructType([docs.schema[c] for c in columns])
    schema = schema.add("__text", "string").add("n_words", "long").add("n_removed", "long").add("kept_sha256", "string")
    found = dealt.groupBy("__grp").cogroup(copied.groupBy("grp")).applyInArrow(_kept(window, columns), schema)
    return found.select(*(F.col("__text").alias(c) if c == text else c for c in docs.columns if c not in new), *new)
