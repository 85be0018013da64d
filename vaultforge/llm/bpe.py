"""Byte-level BPE: token ids of whole texts, and texts from token ids.

A text is split into words, and each word starts as its single bytes. The adjacent pair whose
merge was learned first is merged, the leftmost one if it occurs several times, until no pair
can be merged. A segment tree over the ranks of adjacent pairs finds that pair: its root holds
the lowest rank and, among equal ones, the leftmost position, and a merge changes three leaves
and the nodes above them. A word of n bytes thus takes n log n steps, however long it is.

The distinct words of some megabytes of text are merged together, one merge per word and step,
with their trees as rows of one array.
"""

from __future__ import annotations

import hashlib
import json
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from vaultforge.llm.texts import map_texts

# Words, as byte-level models split them: contractions, then runs of letters, digits, other
# characters (each with one space before it) and white space.
WORDS = r" ?\p{L}+|'(?:[stmd]|re|ve|ll)| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The rank of a pair that cannot be merged.
NONE = np.int64(1) << 62
# Rows of one array are merged together; a longer word has a tree of its own.
LONG = 512
# Leaves of the trees that are merged together.
AT_ONCE = 1 << 20


def _byte_letters() -> dict[str, int]:
    """The characters that stand for the 256 bytes in a vocabulary file: printable ones for
    themselves, the others as the characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _unknown_letters(library: Tokenizer) -> frozenset[str]:
    """Letters and digits of newer Unicode versions, which the library takes for other signs."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    found = []
    for kind in (r"\p{L}", r"\p{N}"):
        signs = "".join(regex.findall(kind, every))
        runs = [signs[a:b] for _, (a, b) in library.pre_tokenizer.pre_tokenize_str(signs)]
        found += runs[1::2]  # known and unknown ones take turns
    return frozenset("".join(found))


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary.

    ``pairs`` holds the mergeable pairs in ascending order, each as one number, ``ranks`` their
    ranks and ``merged`` the id that the merge of each rank gives.
    """

    file: str
    tokens: list[bytes]
    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    special: dict[str, int]
    unknown: frozenset[str]

    def words(self, text: str) -> list[str]:
        """The words of a text; special tokens that it holds are words of their own."""
        if not self.special:
            return self._plain_words(text)
        cut = regex.split("(" + "|".join(map(regex.escape, self.special)) + ")", text)
        if len(cut) == 1:
            return self._plain_words(text)
        return [w for i, part in enumerate(cut) for w in ([part] if i % 2 else self._plain_words(part))]

    def _plain_words(self, text: str) -> list[str]:
        if not text.isascii() and not self.unknown.isdisjoint(text):
            library = Tokenizer.from_str(self.file).pre_tokenizer
            return [text[a:b] for _, (a, b) in library.pre_tokenize_str(text)]
        return regex.findall(WORDS, text)

    def _rank(self, left: np.ndarray, right: np.ndarray, leaf: np.ndarray, bits: int) -> np.ndarray:
        """What a leaf of the tree holds: the pair's rank, then its position."""
        pair = left.astype(np.int64) * (len(self.tokens) + 1) + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, (self.ranks[at] << bits) + leaf, NONE)

    def merge(self, words: list[bytes]) -> list[np.ndarray]:
        """The token ids of each word."""
        sizes = np.array([len(w) for w in words], dtype=np.int64)
        bits = np.array([int(n).bit_length() for n in sizes], dtype=np.int64)
        found: list = [None] * len(words)
        for b in np.unique(bits).tolist():
            rows = np.flatnonzero(bits == b)
            if 1 << b > LONG:
                for r in rows.tolist():
                    found[r] = self._merge_long(words[r], b)
                continue
            step = AT_ONCE >> b
            for start in range(0, len(rows), step):
                part = rows[start : start + step]
                for r, ids in zip(part.tolist(), self._merge_rows([words[r] for r in part], sizes[part], b)):
                    found[r] = ids
        return found

    def _merge_rows(self, words: list[bytes], sizes: np.ndarray, bits: int) -> list[np.ndarray]:
        """Merge words of under ``2 ** bits`` bytes side by side.

        Each has ``2 ** bits`` leaves. Places after its end hold a symbol that no pair has.
        """
        width, end = 1 << bits, len(self.tokens)
        inside = np.arange(width) < sizes[:, None]
        symbols = np.full(inside.shape, end, dtype=np.int32)
        symbols[inside] = self.byte_ids[np.frombuffer(b"".join(words), dtype=np.uint8)]
        tree = np.full((len(words), 2 * width), NONE)
        tree[:, width:-1] = self._rank(symbols[:, :-1], symbols[:, 1:], np.arange(width - 1), bits)
        for level in reversed(range(bits)):
            below = tree[:, 2 << level : 4 << level]
            tree[:, 1 << level : 2 << level] = np.minimum(below[:, ::2], below[:, 1::2])
        after = np.tile(np.arange(1, width + 1, dtype=np.int32), (len(words), 1))
        before = np.tile(np.arange(-1, width - 1, dtype=np.int32), (len(words), 1))
        before[:, 0] = width - 1  # always past the end
        live = np.flatnonzero(tree[:, 1] < NONE)
        while len(live):
            best = tree[live, 1]
            at = best & (width - 1)
            gone = after[live, at]
            following, preceding = after[live, gone], before[live, at]
            symbols[live, at] = self.merged[best >> bits]
            symbols[live, gone] = end
            after[live, at] = following
            before[live, np.minimum(following, width - 1)] = at
            mine = symbols[live, at]
            tree[live, width + gone] = NONE
            tree[live, width + at] = self._rank(mine, symbols[live, np.minimum(following, width - 1)], at, bits)
            tree[live, width + preceding] = self._rank(symbols[live, preceding], mine, preceding, bits)
            rows = np.tile(live, 3)
            node = width + np.concatenate([gone, at, preceding])
            for _ in range(bits):
                node >>= 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
            live = live[tree[live, 1] < NONE]
        kept = symbols != end
        return np.split(symbols[kept], np.cumsum(kept.sum(axis=1))[:-1])

    def _merge_long(self, word: bytes, bits: int) -> np.ndarray:
        """Merge one long word, whose tree is a list of plain numbers."""
        width, end, none = 1 << bits, len(self.tokens), int(NONE)
        start = self.byte_ids[np.frombuffer(word, dtype=np.uint8)]
        leaves = np.full(width, NONE)
        leaves[: len(word) - 1] = self._rank(start[:-1], start[1:], np.arange(len(word) - 1), bits)
        levels = [leaves]
        while len(levels[-1]) > 1:
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
        tree = [none, *np.concatenate(levels[::-1]).tolist()]
        symbols = start.tolist() + [end] * (width - len(word))
        after, before = list(range(1, width + 1)), list(range(-1, width - 1))
        known = dict(zip(self.pairs.tolist(), self.ranks.tolist()))
        merged = self.merged.tolist()

        def put(left: int, right: int) -> None:
            rank = known.get(symbols[left] * (end + 1) + symbols[right], none)
            node, value = width + left, none if rank == none else (rank << bits) + left
            while node and tree[node] != value:
                tree[node] = value
                node >>= 1
                value = min(tree[2 * node], tree[2 * node + 1])

        while tree[1] < none:
            at, new = tree[1] & (width - 1), merged[tree[1] >> bits]
            gone = after[at]
            following = after[gone]
            symbols[at], symbols[gone], after[at], before[following] = new, end, following, at
            put(gone, following)
            put(at, following)
            if at:
                put(before[at], at)
        ids = np.array(symbols, dtype=np.int32)
        return ids[ids != end]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text; every distinct word is merged once."""
        words = [self.words(t) for t in texts]
        counts = np.array([len(w) for w in words], dtype=np.int64)
        number: dict[str, int] = {}
        codes = np.fromiter((number.setdefault(w, len(number)) for ws in words for w in ws), np.int64, int(counts.sum()))
        distinct = list(number)
        if not distinct:
            return [np.empty(0, np.int32) for _ in texts]
        special = {i: self.special[w] for i, w in enumerate(distinct) if w in self.special} if self.special else {}
        ids = self.merge([w.encode() for w in distinct])
        for i, token in special.items():
            ids[i] = np.array([token], dtype=np.int32)
        sizes = np.array([len(i) for i in ids], dtype=np.int64)
        flat, starts = np.concatenate(ids), np.cumsum(sizes) - sizes
        length = sizes[codes]
        ends = np.cumsum(length)
        places = np.arange(int(length.sum())) + np.repeat(starts[codes] - ends + length, length)
        edges = np.concatenate([[0], ends])[np.cumsum(counts)]
        return np.split(flat[places], edges[:-1])


def default_file() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def load_vocabulary(path: str) -> Vocabulary:
    """Read a vocabulary in the JSON format of the ``tokenizers`` library.

    Truncation and padding are left out. Refuses files that are not plain byte-level BPE.
    """
    with open(path, encoding="utf-8") as f:
        file = f.read()
    data = json.loads(file)
    model, split = data["model"], data["pre_tokenizer"] or {}
    plain = model["type"] == "BPE" and not any(
        model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")
    )
    added = data["added_tokens"]
    if (
        not plain or data["normalizer"] or data["post_processor"] or split.get("type") != "ByteLevel"
        or split["add_prefix_space"] or not split.get("use_regex", True)
        or any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
    letters, vocab = _byte_letters(), model["vocab"]
    tokens = [b""] * (max([*vocab.values(), *(t["id"] for t in added)]) + 1)
    for token, i in vocab.items():
        tokens[i] = bytes(letters[c] for c in token)
    for token in added:
        tokens[token["id"]] = token["content"].encode()
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    pairs = np.array([vocab[a] * (len(tokens) + 1) + vocab[b] for a, b in merges], dtype=np.int64)
    order = np.argsort(pairs)
    return Vocabulary(
        file=file,
        tokens=tokens,
        byte_ids=np.array([vocab[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])], dtype=np.int32),
        pairs=pairs[order],
        ranks=order.astype(np.int64),
        merged=np.array([vocab[a + b] for a, b in merges], dtype=np.int32),
        special={t["content"]: t["id"] for t in added},
        unknown=_unknown_letters(Tokenizer.from_str(file)),
    )


IDS = T.ArrayType(T.IntegerType())


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``ids``, the token ids of each text, and ``ids_sha256``, the lower-case hex digest of
    the ids as little-endian unsigned 32-bit numbers.

    ``keep`` names the other columns to return (default: all; one called ``ids`` or
    ``ids_sha256`` is replaced). A null text has the ids of an empty one: none. Repeated rows are
    encoded alike and all returned; an empty table gives an empty one.
    """

    def run(texts: list[bytes | None]):
        ids = vocabulary.encode([(t or b"").decode("utf-8", "replace") for t in texts])
        return ids, [hashlib.sha256(i.astype("<u4").tobytes()).hexdigest() for i in ids]

    fields = [T.StructField("ids", IDS), T.StructField("ids_sha256", T.StringType())]
    return map_texts(docs, fields, run, text, keep)


def decode(encoded: DataFrame, vocabulary: Vocabulary, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the text that the ids stand for, to all columns (one of that name is replaced).

    Null ids give a null text. Bytes that are no UTF-8 become replacement characters.
    """
    kept = [c for c in encoded.columns if c != "decoded"]
    schema = T.StructType([*(encoded.schema[c] for c in kept), T.StructField("decoded", T.StringType())])

    def run(batches):
        token = vocabulary.tokens.__getitem__
        for batch in batches:
            texts = []
            for row in batch.column(batch.schema.get_field_index(ids)):
                values = row.values
                bytes_of = None if values is None else b"".join(map(token, values.to_numpy(zero_copy_only=False).tolist()))
                texts.append(None if bytes_of is None else bytes_of.decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=schema.names)

    return encoded.select(*kept).mapInArrow(run, schema)
