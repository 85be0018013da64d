"""Find benchmark items inside documents, also where some characters were changed.

An item may differ from its copy by a budget of edits. Cut into one piece more than that,
it has at least one piece that the copy holds unchanged. An Aho-Corasick automaton finds
these pieces in a document; around each hit, Myers' bit-parallel algorithm counts the edits
that the whole item needs.
"""

from __future__ import annotations

from itertools import islice

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultforge.llm.texts import map_texts

BLOCK_BYTES = 1 << 20  # benchmark text that each task holds at once
MIN_CHARS = 25  # shorter items must occur unchanged


def normal(text: bytes) -> str:
    """Lower case, with one space between words."""
    return b" ".join(text.split()).decode("utf-8", "replace").lower()


def edits(pattern: str, text: str, enough: int = 0) -> int:
    """The fewest insertions, deletions and replacements of characters that turn
    ``pattern`` into some part of ``text``; stops early at ``enough`` or fewer."""
    full, top = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    where: dict[str, int] = {}
    for i, c in enumerate(pattern):
        where[c] = where.get(c, 0) | 1 << i
    up, down, score = full, 0, len(pattern)
    best = score
    for c in text:
        eq = where.get(c, 0)
        diagonal = (((eq & up) + up) ^ up) | eq | down
        right, left = down | (full & ~(diagonal | up)), up & diagonal
        score += bool(right & top) - bool(left & top)
        right, left = right << 1 & full, left << 1 & full
        up, down = left | (full & ~(diagonal | right)), right & diagonal
        if score < best:
            best = score
            if best <= enough:
                break
    return best


def whole_words(line: str, start: int, end: int) -> bool:
    """Whether no word goes on across either end of a part of a text."""
    return not any(0 < i < len(line) and line[i - 1].isalnum() and line[i].isalnum() for i in (start, end))


class Items:
    """Benchmark items ready for search, each with its budget of edits."""

    def __init__(self, items: list[tuple], error_rate: float, min_chars: int):
        self.given, self.error_rate, self.min_chars = items, error_rate, min_chars
        pieces: dict[str, list] = {}
        for number, (_, text) in enumerate(items):
            count = 1 if len(text) < min_chars else int(len(text) * error_rate) + 1
            cuts = [len(text) * i // count for i in range(count + 1)]
            for start, end in zip(cuts, islice(cuts, 1, None)):
                pieces.setdefault(text[start:end], []).append((number, end))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        self.automaton.make_automaton()

    def __reduce__(self):  # tasks build the automaton themselves
        return Items, (self.given, self.error_rate, self.min_chars)

    def found(self, text: bytes | None) -> list[tuple]:
        """The items that a text holds, each with its fewest edits and whether it is short."""
        if not text or not self.given:
            return []
        line = normal(text)
        starts: dict[int, set[int]] = {}
        short: set[int] = set()
        for end, places in self.automaton.iter(line):
            for number, part in places:
                if len(self.given[number][1]) >= self.min_chars:
                    starts.setdefault(number, set()).add(end + 1 - part)
                elif number not in short and whole_words(line, end + 1 - part, end + 1):
                    short.add(number)
        result = [(self.given[number][0], 0, True) for number in sorted(short)]
        for number, begins in sorted(starts.items()):
            name, item = self.given[number]
            budget = int(len(item) * self.error_rate)
            best, regions = budget + 1, []
            for start in sorted(begins):
                low, high = max(0, start - budget), start + len(item) + budget
                if regions and low <= regions[-1][1]:
                    regions[-1][1] = high
                else:
                    regions.append([low, high])
            for low, high in regions:
                part = line[low:high]
                best = 0 if item in part else min(best, edits(item, part))
                if not best:
                    break
            if best <= budget:
                result.append((name, best, False))
        return result


def find_items(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    error_rate: float = 0.05,
    min_chars: int = MIN_CHARS,
    keep: list[str] | None = None,
) -> DataFrame:
    """Add ``leaks``: the benchmark items that each document holds, with their edits.

    Case and white space do not count. An item is found if it takes at most ``error_rate``
    edits for each of its characters. Items with fewer than ``min_chars`` characters must occur
    unchanged and as whole words; they are marked as ``short``, since many texts hold such
    items by chance. Null and empty items are not looked for, and null and empty texts hold
    nothing. Items with the same id are reported apart.

    The benchmark is read in blocks of bounded size, each of which searches all documents,
    so that tasks never hold more than one block.
    """
    line = F.trim(F.regexp_replace(item_text, r"[\x20\x09-\x0D]+", " "))
    items = benchmark.filter(line != "").select(
        F.col(item_id).alias("id"), F.encode(item_text, "utf-8").alias("text")
    )
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    kind = T.StructType(
        [
            T.StructField("item_id", benchmark.schema[item_id].dataType),
            T.StructField("edits", T.IntegerType()),
            T.StructField("short", T.BooleanType()),
        ]
    )
    names = docs.columns if keep is None else [*keep, text]
    found = docs.select(*dict.fromkeys(n for n in names if n != "leaks"))
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).distinct().collect()
        known = Items(sorted(((r["id"], normal(bytes(r["text"]))) for r in rows), key=repr), error_rate, min_chars)
        field = T.StructField(f"__{block}", T.ArrayType(kind))

        def search(texts, known=known):
            return [[[{"item_id": i, "edits": n, "short": s} for i, n, s in known.found(t)] for t in texts]]

        found = map_texts(found, [field], search, text)
    parts = [f"__{block}" for block in range(blocks)]
    found = found.withColumn("leaks", F.concat(*parts)).drop(*parts)
    return found if keep is None else found.select(*keep, "leaks")
