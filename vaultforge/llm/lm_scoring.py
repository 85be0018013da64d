"""Probability of texts under a language model over subword pieces.

A text is a sequence of words and an end. A word's probability is the sum over all its
segmentations into the pieces of a given vocabulary, so no single segmentation has to be
right; it is computed once for each distinct word of the corpus. The vocabulary's own scores
say how to segment the training words at first, and the pieces' probabilities follow from how
often the corpus then uses them. A word of the training texts is also a piece of its own, of
whose count a fixed part is left to the vocabulary's pieces.
"""

from __future__ import annotations

import math

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultforge.llm.subwords import Vocabulary
from vaultforge.llm.texts import dealt_to_groups, written

Key = tuple[pa.Scalar, ...]
DISCOUNT = 0.5  # of each training word's count, for the segmentations into smaller pieces


class Pieces:
    """The natural logarithms of the pieces' probabilities, and the sum over segmentations."""

    def __init__(self, vocabulary: Vocabulary, logs: np.ndarray):
        self.vocabulary, self.logs = vocabulary, logs
        self.letters = {p for p, found in vocabulary.pieces.items() if found and len(p) == 1}
        self.inside = ahocorasick.Automaton()
        for piece, found in vocabulary.pieces.items():
            if found:
                self.inside.add_word(piece, (len(piece), float(logs[found[0]])))
        self.inside.make_automaton()

    def __reduce__(self):
        return Pieces, (self.vocabulary, self.logs)

    def probability(self, word: str) -> float:
        """The logarithm of the summed probability of all segmentations of a word, by the
        forward recursion. Characters that no piece holds alone count as their bytes."""
        text = " " + word
        edges = list(self.inside.iter(text))
        if not self.letters.issuperset(text):
            for i, c in enumerate(text):
                if c not in self.letters:
                    edges.append((i, (1, float(sum(self.logs[self.vocabulary.bytes[b]] for b in c.encode())))))
            edges.sort(key=lambda e: e[0])
        score = [0.0] + [-math.inf] * len(text)
        for end, (size, own) in edges:
            one, other = score[end + 1 - size] + own, score[end + 1]
            if one < other:
                one, other = other, one
            score[end + 1] = one + math.log1p(math.exp(other - one)) if other > -math.inf else one
        return score[-1]


def _distinct_words(key: Key, docs: pa.Table) -> pa.Table:
    """The words of a group's documents, each with its count in the training texts."""
    counts: dict[bytes, int] = {}
    texts = docs.column("__text").cast(pa.binary()).to_pylist()
    for text, learns in zip(texts, docs.column("__learn").to_pylist()):
        for word in (text or b"").lower().split():
            counts[word] = counts.get(word, 0) + learns
    words = pa.array(counts.keys(), pa.binary()).cast(pa.string())
    return pa.table({"grp": pa.array([key[0].as_py()] * len(words), pa.int32()), "word": words, "n": pa.array(counts.values(), pa.int64())})


def piece_logs(words: DataFrame, vocabulary: Vocabulary, passes: int = 2) -> np.ndarray:
    """Learn the pieces' probabilities from ``word`` and its count ``n``, given as logarithms.
    Each pass segments all training words with the scores of
    the one before and counts the pieces; pieces that are never used keep a small share."""
    logs = np.array([])
    for _ in range(passes):

        def used(batches, vocabulary=vocabulary):
            total = np.zeros(len(vocabulary.surface))
            for batch in batches:
                ids = vocabulary.encode([" " + w for w in batch.column(0).to_pylist()])
                counts = np.repeat(np.asarray(batch.column(1)), [len(i) for i in ids])
                total += np.bincount(np.concatenate([np.array([], np.int32), *ids]), counts, len(total))
            some = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["piece", "n"])

        found = words.filter("n > 0").select("word", "n").mapInArrow(used, "piece long, n double")
        counts = np.full(len(vocabulary.surface), 0.1)
        for row in found.groupBy("piece").agg(F.sum("n").alias("n")).collect():  # one row for each piece at most
            counts[row["piece"]] += row["n"]
        logs = np.log(counts / counts.sum())
        vocabulary = Vocabulary(vocabulary.model, logs)
    return logs


def _document_scores(unseen: float, end: tuple[float, float, bool], columns: list[str]):
    def run(key: Key, docs: pa.Table, words: pa.Table) -> pa.Table:
        texts = docs.column("__text").cast(pa.binary()).to_pylist()
        at = {w: i for i, w in enumerate(words.column("word").cast(pa.binary()).to_pylist())}
        base, log = (np.asarray(words.column(c)) for c in ("base", "log"))
        known = base > unseen
        rows = []
        for text in texts:
            own = (text or b"").lower().split()
            i = np.fromiter(map(at.__getitem__, own), np.int64, len(own))
            rows.append((len(own) + 1, int(known[i].sum()) + end[2], base[i].sum() + end[0], log[i].sum() + end[1]))
        made = zip(("n_tokens", "n_known", "base_score", "score"), zip(*rows) if rows else [[]] * 4)
        return pa.table({**{c: docs.column(c) for c in columns}, **{c: pa.array(v) for c, v in made}})

    return run


def score_texts(
    docs: DataFrame, learn: Column, vocabulary: Vocabulary, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """Each document's log10 probability (``score``), learned from the rows where ``learn`` holds.

    Words are the runs of characters between spaces and the characters x09 to x0D, with A to
    Z in lower case; the end of a text counts as a token. Returned are the columns of ``docs``
    but the text, ``n_tokens``, ``n_known`` (tokens that the training texts hold),
    ``train_tokens`` (how many those hold), ``base_score`` (the log10 probability under a
    smoothed unigram model of whole words) and ``score``; columns with these names are
    replaced. Null texts are empty ones. Without training rows all pieces are as
    likely, and an end is certain.
    """
    new = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    columns = [c for c in docs.columns if c != text and c not in new]
    learns = F.coalesce(learn, F.lit(False)).cast("int")
    dealt, _ = dealt_to_groups(
        docs.select(*columns, F.col(doc_id).alias("__id"), F.col(text).alias("__text"), learns.alias("__learn")),
        "__text",
        "__id",
    )
    own = written(dealt.groupBy("__grp").applyInArrow(_distinct_words, "grp int, word string, n long"), "words")
    words = written(own.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    ends = docs.filter(learns == 1).count()
    seen = words.filter("n > 0").agg(F.count("*"), F.sum("n")).first()
    distinct, total = seen[0] + (ends > 0), (seen[1] or 0) + ends
    space = total + 0.5 * (distinct + 1)  # of the smoothed unigram model
    pieces = Pieces(vocabulary, piece_logs(words, vocabulary))
    spare = DISCOUNT * seen[0] / total if seen[0] else 1.0

    def probabilities(batches):
        for batch in batches:
            logs = np.array([pieces.probability(w) for w in batch.column(0).to_pylist()]) + math.log(spare)
            counts = np.asarray(batch.column(1))
            with np.errstate(divide="ignore"):
                whole = np.log(np.maximum(counts - DISCOUNT, 0) / max(total, 1))
            columns = np.log10((counts + 0.5) / space), np.logaddexp(whole, logs) / math.log(10)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], names=["word", "base", "log"])

    scored = words.mapInArrow(probabilities, "word string, base double, log double")
    back = own.select("grp", "word").join(scored, "word")
    of_end = math.log10((ends + 0.5) / space), math.log10(ends / total) if ends else 0.0, ends > 0
    schema = dealt.select(*columns).schema.add("n_tokens", "long").add("n_known", "long")
    schema = schema.add("base_score", "double").add("score", "double")
    run = _document_scores(float(np.log10(0.5 / space)), of_end, columns)
    found = dealt.groupBy("__grp").cogroup(back.groupBy("grp")).applyInArrow(run, schema)
    return found.withColumn("train_tokens", F.lit(total).cast("long")).select(*columns, *new)
