"""Clean a document table for training, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps. Its result
is written as Parquet, and the next stage reads that.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultforge.llm import decontamination, language_id, simhash, substring_dedup, subwords
from vaultforge.llm.texts import written
from vaultforge.sources.tables import read_table


# Short benchmark items, such as "What is 17 times 23?", count from so many words on.
LEAST_WORDS = 4


def _beside(docs: DataFrame, stage: Callable[[DataFrame], DataFrame], *used: str) -> DataFrame:
    """Apply a stage to the columns it uses. The others go by under other names, so that those
    the stage adds don't replace them; the stage may change, but not drop, what it uses."""
    hidden = {c: f"__column{i}" for i, c in enumerate(docs.columns) if c not in used}
    done = stage(docs.withColumnsRenamed(hidden))
    return done.select(*(F.col(hidden.get(c, c)).alias(c) for c in docs.columns))


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose text is in no language: null, or without any letter.

    All others stay, whichever language they are in. Where ``lang`` is null, it becomes the
    language found, unless no document has a language code to learn from. Repeated rows are
    judged alike, and an empty table stays empty.
    """
    model = language_id.train(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))

    def stage(docs: DataFrame) -> DataFrame:
        found = language_id.identify(docs, model).filter(F.col("lang_pred") != language_id.UNDETERMINED)
        return found.withColumn("lang", F.coalesce("lang", "lang_pred"))

    return _beside(docs, stage, "text", "lang")


def one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints are near.

    Repeated rows are near copies too, so one of them stays; an empty table stays empty."""
    return simhash.drop_near_copies(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove passages of 13 words and more that a document with a smaller id also holds.

    Other text stays as it is, line ends included. A document of which nothing is left goes;
    null and empty texts stay, and so does an empty table.
    """

    def stage(docs: DataFrame) -> DataFrame:
        kept = substring_dedup.remove_repeats(docs).filter("n_removed = 0 OR n_removed < n_words")
        if "n_chars" in docs.columns:
            kept = kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
        return kept

    return _beside(docs, stage, "doc_id", "text", "n_chars")


def without_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, a short one only if it has LEAST_WORDS words.

    Null and empty texts hold none. Repeated rows are judged alike, and an empty table stays empty."""
    items = read_table(spark, tables_dir, "benchmark")
    line = F.trim(F.regexp_replace("text", r"\s+", " "))
    items = items.filter((F.size(F.split(line, " ")) >= LEAST_WORDS) | (F.char_length(line) >= decontamination.MIN_CHARS))
    return _beside(docs, lambda docs: decontamination.find_items(docs, items).filter(F.size("leaks") == 0), "text")


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The subword ids of each document that is left."""
    vocabulary = subwords.load_vocabulary(subwords.default_model())
    return subwords.encode(docs, vocabulary).select("doc_id", "ids")


STAGES = [
    ("language identification", known_language),
    ("near copies", one_of_near_copies),
    ("repeated passages", without_repeats),
    ("benchmark items", without_benchmark_items),
    ("subword encoding", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = written(stage(spark, docs, tables_dir), f"stage-{i}")
    return docs
