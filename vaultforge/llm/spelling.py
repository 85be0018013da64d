"""Spelling variants: words that differ from a much more frequent word by one character.

Near words are found by an index of variable-length grams. A gram starts at each character of
a word and grows while it is frequent, so lists of common letter sequences are replaced by
those of longer, rarer ones. The dictionary holds only the frequent grams.

An edit affects the grams that cover its place. For each place where a word can be edited, the
rarest gram that such an edit leaves intact is known; those few grams are all that a word is
entered and looked up by. An intact gram before the edit has kept its distance from the start of
the word, so the whole beginning up to it is the key; after the edit it is the rest of the word.
Two near words choose the same gram for the edit between them, hence no pair is missed, and
comparing the words themselves removes the others.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from itertools import accumulate, chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultforge.llm.texts import byte_texts, slices, written

# Letters of a gram.
SHORTEST, LONGEST = 2, 4
# A gram is frequent, and extended, if it holds over this share of all places in words. The
# dictionary thus has under 1 / SHARE grams of each length.
SHARE = 1e-5
# A variant's form is at least this many times as frequent.
RATIO = 5
# Up to so many letters, a longer key is preferred.
DISTINCT = 16


def count_words(docs: DataFrame, text: str = "text", shortest: int = 6, least: int = 5) -> DataFrame:
    """The distinct words of all texts (``word``) and how often each occurs (``n``).

    Words are the longest runs of the letters A to Z and U+00C0 to U+00FF; only A to Z are
    lower-cased. Words under ``shortest`` letters and with under ``least`` occurrences are left out.
    Null and empty texts have no words; repeated rows count each time. ``shortest`` is at least
    LONGEST, the length from which on every edit leaves a gram intact.
    """
    if shortest < LONGEST:
        raise ValueError(f"words of under {LONGEST} letters have no gram that every edit leaves intact")
    word = re.compile("[a-zÀ-ÿ]{%d,}" % shortest)

    def run(batches):
        for batch in batches:
            for part in slices(batch, text):
                texts = b"\n".join(t or b"" for t in byte_texts(part, text)).lower()
                found = Counter(word.findall(texts.decode("utf-8", "replace")))
                yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    counts = docs.select(text).mapInArrow(run, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def _marked(word: str) -> str:
    return f"<{word}>"


def frequent_grams(words: DataFrame) -> dict[str, int]:
    """The gram dictionary: frequent grams and the number of places that have them."""

    def run(batches):
        for batch in batches:
            marked = [_marked(w) for w in batch.column(0).to_pylist()]
            found = Counter(
                chain.from_iterable((w[i : i + q] for i in range(len(w) - q + 1)) for w in marked for q in range(SHORTEST, LONGEST))
            )
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["gram", "n"])

    places = words.agg(F.sum(F.char_length("word") + 1)).first()[0] or 0
    grams = words.select("word").mapInArrow(run, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    return dict(map(tuple, grams.filter(F.col("n") > places * SHARE).collect()))


def _hashes(characters: list[bytes]) -> list[int]:
    """The CRC-32 of each beginning, from the empty one on."""
    return list(accumulate(characters, lambda before, c: zlib.crc32(c, before), initial=0))


def keys(word: str, frequent: dict[str, int]) -> set[int]:
    """The beginnings and ends of a word by which its near words are found, as numbers made of
    their hash and length.

    Of equally rare grams the one with the longest key is taken, up to DISTINCT letters, then the
    one with the lowest hash; so a very long word has some dozens of keys, not one per letter.
    """
    s = _marked(word)
    size = len(s)
    characters = [c.encode() for c in s]
    first, last = _hashes(characters), _hashes(characters[::-1])
    # The rarest gram that ends at or before a place, and that starts at or after it.
    before: list = [None] * (size + 1)
    after: list = [None] * (size + 1)
    for start in range(size - SHORTEST + 1):
        end = start + SHORTEST
        while end < size and end - start < LONGEST and s[start:end] in frequent:
            end += 1
        n, rest = frequent.get(s[start:end], 0), size - start
        left = (n, -min(end, DISTINCT), first[end], 2 * end)
        if before[end] is None or left < before[end]:
            before[end] = left
        after[start] = (n, -min(rest, DISTINCT), last[rest], 2 * rest + 1)
    for i in range(1, size + 1):
        if before[i - 1] and (before[i] is None or before[i - 1] < before[i]):
            before[i] = before[i - 1]
    for i in range(size - 1, -1, -1):
        if after[i + 1] and (after[i] is None or after[i + 1] < after[i]):
            after[i] = after[i + 1]
    found = set()
    for i in range(1, size):
        # A character comes in before the one at i, or that one is replaced or goes.
        for rest in (i, i + 1) if i < size - 1 else (i,):
            found.add(min(gram for gram in (before[i], after[rest]) if gram))
    return {(kind << 32) + hashed for _, _, hashed, kind in found}


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced character, in both
    orders: ``word``, ``n``, ``near`` and ``near_n``. ``words`` has distinct words of four
    characters and more, and their counts."""
    frequent = frequent_grams(words)

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                part = batch.slice(start, 4096)
                found = [list(keys(w, frequent)) for w in part.column(0).to_pylist()]
                rows = pa.array([i for i, ks in enumerate(found) for _ in ks], pa.int32())
                columns = [pa.array(list(chain.from_iterable(found)), pa.int64()), *(c.take(rows) for c in part.columns)]
                yield pa.RecordBatch.from_arrays(columns, ["key", "word", "n"])

    index = words.select("word", "n").mapInArrow(run, "key long, word string, n long")
    index = written(index.withColumn("size", F.char_length("word")), "gram-index")
    other = index.toDF("key", "near", "near_n", "near_size")
    pairs = index.join(other, "key").filter("word < near AND abs(size - near_size) <= 1 AND levenshtein(word, near, 1) = 1")
    pairs = pairs.select("word", "n", "near", "near_n").distinct()
    return pairs.selectExpr("inline(array(struct(word, n, near, near_n), struct(near AS word, near_n AS n, word AS near, n AS near_n)))")


def _roots(forms: DataFrame) -> DataFrame:
    """Follow forms to the last. Each pass doubles the steps taken; as every step leads to a more
    frequent word, there is a last one."""
    roots = written(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "roots")
    while not roots.filter("moved").isEmpty():
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = written(
            roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.expr("next IS NOT NULL").alias("moved")),
            "roots",
        )
    return roots.drop("moved")


def variants(words: DataFrame) -> DataFrame:
    """Group words with their spelling variants.

    ``words`` has distinct words (``word``) of four characters and more, and their counts (``n``), as
    ``count_words`` returns them. Added are ``n_near``, the number of near words; ``form``, the most
    frequent of them (of equal ones the first in code-point order) if it is RATIO times as frequent
    as the word, otherwise null, with its count ``form_n``; and ``root``, the last word on the way
    from form to form, which all variants of a group share. An empty table gives an empty one.
    """
    words = written(words.select("word", "n"), "words")
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    )
    found = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        *(F.when(-F.col("best.rank") >= RATIO * F.col("n"), c).alias(name) for c, name in ((F.col("best.near"), "form"), (-F.col("best.rank"), "form_n"))),
    )
    found = written(found, "forms")
    roots = _roots(found.filter("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
