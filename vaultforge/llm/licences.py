"""Find licence statements in documents, paragraph by paragraph, and name their family.

A logistic regression over word n-grams, trained on fragments of licence notices and on
ordinary paragraphs, proposes a family or "unknown" for the stretch of a line that is most like
a family's notices. How sure it must be is set on ordinary paragraphs that it has not seen. A
comparison with the family's notices confirms it. A licence's own name needs no such proof.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultforge.llm.texts import written

UNKNOWN = "unknown"

# Usual notices of each licence family, in full and in short.
NOTICES = {
    "apache": (
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
        "Released under the Apache License 2.0",
        "Apache License",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
        "Licensed under the BSD 3-Clause License",
        "Use of this source code is governed by a BSD-style license",
        "BSD License",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "creative commons": (
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
        "This work is licensed under the Creative Commons Attribution-ShareAlike 3.0 Unported License",
        "Licensed under CC BY 4.0",
        "Licensed under CC BY-SA 4.0",
        "Licensed under CC BY-NC 4.0",
        "Released under CC0 1.0 Universal",
        "Creative Commons Attribution",
        "SPDX-License-Identifier: CC-BY-4.0",
    ),
    "gpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
        "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
        "This work is licensed under the GNU General Public License, version 2",
        "This work is licensed under the GNU General Public License, version 3",
        "Licensed under the GNU Lesser General Public License",
        "GNU General Public License",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
        "of the Software.",
        "Released under the MIT License",
        "Licensed under the MIT License",
        "MIT License",
        "SPDX-License-Identifier: MIT",
    ),
    "mozilla": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Licensed under the Mozilla Public License Version 2.0",
        "Mozilla Public License",
        "SPDX-License-Identifier: MPL-2.0",
    ),
}
# Names of licences, as patterns over lower-case words with one space between them.
NAMES = {
    "apache": r"apache (?:software |public )?licen[cs]e|apache(?: licen[cs]e)?[ -]v?[12]\.[01]",
    "bsd": r"bsd(?:-style| style)? (?:[0-4][ -]clause )?licen[cs]e|0bsd|bsd[ -][1-4][ -]clause\S*",
    "creative commons": r"creative commons (?:attribution|zero|licen[cs]e|by|cc0)\S*|cc0(?:[ -]1\.0)?|cc[ -]by(?:-(?:sa|nc|nd))*(?:[ -][1-4]\.[05]\S*)?",
    "gpl": r"gnu (?:lesser |library |affero )?(?:general )?public licen[cs]e|(?:gnu )?[al]?gpl(?:[ -]?v?[1-3]\S*| licen[cs]e)|gnu [al]?gpl",
    "mit": r"mit(?:[ -]style)? licen[cs]e|(?:spdx-license-identifier|licen[cs]e|licen[cs]ed under|released under) mit(?:-0)?",
    "mozilla": r"mozilla public licen[cs]e|mpl[ -]?v?[12]\.[01]\S*",
}
NAME_PARTS = ("licen", "gpl", "apache", "bsd", "creative", "cc0", "cc by", "cc-by", "mpl-", "mpl 1", "mpl 2", "mpl v", "mpl1", "mpl2", "mplv")  # each name holds one
PASSAGE = 6  # runs of a notice, less those in between that are not, that count in any line

# Sentences about licences that grant none, made up as examples of "unknown".
OTHER = (
    "The driver lost his license and had to apply for a new one",
    "A fishing license is available from the public office under the town hall",
    "The software is distributed by post, free of charge, to any person who asks",
    "The general terms and conditions are subject to the law of the country",
    "Public works are permitted with or without notice under the following conditions",
    "She works for a foundation and writes free software in the hope of a better world",
)


def words(text: Column) -> Column:
    """Lower-case words without punctuation around them."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{N}]+(?:[.+-][\p{L}\p{N}]+)*)"), 1)


def grams(of: Column, size: int) -> Column:
    """Runs of ``size`` words; fewer words make one run."""
    last = F.greatest(F.size(of) - size, F.lit(0))
    return F.when(F.size(of) > 0, F.transform(F.sequence(F.lit(0), last), lambda i: F.array_join(F.slice(of, i + 1, size), " ")))


def _rows(spark: SparkSession, rows: list[tuple[str, str]]) -> DataFrame:
    values = F.array(*(F.struct(F.lit(f).alias("family"), F.lit(t).alias("text")) for f, t in rows))
    return spark.range(1).select(F.inline(values))


@dataclass(frozen=True)
class LicenceModel:
    pipeline: PipelineModel
    families: list[str]
    least: float  # probability from which a family is believed


def _features(rows: DataFrame) -> DataFrame:
    return rows.withColumn("terms", F.concat(*(F.coalesce(grams(F.col("words"), n), F.array().cast("array<string>")) for n in (1, 2, 3))))


def _probabilities(rows: DataFrame, pipeline: PipelineModel, families: list[str], stated: str | None = None) -> DataFrame:
    """Add ``family`` and ``probability`` of the likeliest family other than "unknown", or of
    the family in the column ``stated`` and whether it is the ``likeliest``."""
    found = pipeline.transform(_features(rows)).withColumn("p", vector_to_array("probability"))
    known = [F.struct(F.col("p")[i].alias("probability"), F.lit(f).alias("family")) for i, f in enumerate(families) if f != UNKNOWN]
    found = found.drop("family", "probability").withColumn("best", F.greatest(*known))
    if stated is None:
        return found.select(*rows.drop("family").columns, "best.*")
    own = F.col("p")[F.array_position(F.array(*map(F.lit, families)), F.col(stated)).cast("int") - 1]
    likeliest = (F.col("best.family") == F.col(stated)).alias("likeliest")
    return found.select(*rows.columns, F.col(stated).alias("family"), own.alias("probability"), likeliest)


def paragraphs(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row for each line of text, with its number (``paragraph``), and in ``__of`` the
    ``line`` and its ``words``.

    The words are made inside the generator: as a plain column, the optimizer would put their
    expression wherever they are used, and find them anew for each run of words."""
    lines = F.transform(F.split(text, "\n"), lambda line: F.struct(line.alias("line"), words(line).alias("words")))
    return docs.select("*", F.posexplode(lines).alias("paragraph", "__of")).select(*[c for c in docs.columns if c != text], "paragraph", "__of")


def train(docs: DataFrame, text: str = "text", sample: int = 4000, false_alarms: float = 0.001) -> LicenceModel:
    """Train on fragments of the notices and about ``sample`` ordinary paragraphs.

    Ordinary are paragraphs of ``docs`` that name no licence and share no run of three words with a notice. A
    second sample sets the probability that only the share ``false_alarms`` of them reaches,
    at least one half.
    """
    spark = docs.sparkSession
    notices = _rows(spark, [(f, t) for f, texts in NOTICES.items() for t in texts]).withColumn("words", words(F.col("text")))
    many = F.size("words")
    spans = F.flatten(F.transform(F.array(*map(F.lit, (3, 5, 8, 13, 400))), lambda n: grams(F.col("words"), n)))
    fragments = notices.filter(many > 1).select("family", F.explode(F.array_distinct(spans)).alias("text"))
    other = _rows(spark, [(UNKNOWN, t) for t in OTHER])
    count = docs.count()
    some = docs.select(text).sample(min(1.0, sample / max(count, 1)), seed=11)
    plain = paragraphs(some, text).filter((F.size("__of.words") > 2) & ~_resembles(F.col("__of")))
    plain = plain.sample(0.2, seed=12).select(F.lit(UNKNOWN).alias("family"), F.col("__of.line").alias("text")).limit(2 * sample)
    plain = plain.withColumn("test", F.pmod(F.xxhash64("text"), F.lit(2)) == 0).persist()
    families = sorted([*NOTICES, UNKNOWN])
    label = F.array_position(F.array(*map(F.lit, families)), F.col("family")) - 1.0
    rows = fragments.union(other).union(plain.filter("NOT test").drop("test"))
    rows = _features(rows.withColumns({"words": words(F.col("text")), "label": label})).persist()
    counter = CountVectorizer(inputCol="terms", outputCol="features", vocabSize=20_000, minDF=2, binary=True).fit(rows)
    regression = LogisticRegression(maxIter=25, regParam=1e-3, family="multinomial").fit(counter.transform(rows))
    pipeline = PipelineModel([counter, regression])
    unseen = _probabilities(plain.filter("test").withColumn("words", words(F.col("text"))), pipeline, families)
    reached = unseen.agg(F.percentile("probability", F.lit(1 - false_alarms))).first()[0]
    rows.unpersist()
    plain.unpersist()
    return LicenceModel(pipeline, families, max(0.5, reached or 0.0))


def _notice_runs() -> dict[str, list[str]]:
    """The runs of three words in each family's notices."""
    found = {}
    for family, texts in NOTICES.items():
        own = set()
        for t in texts:
            w = re.findall(r"[^\W_]+(?:[.+-][^\W_]+)*", t.lower())
            own |= {" ".join(w[i : i + 3]) for i in range(max(1, len(w) - 2))}
        found[family] = sorted(own)
    return found


def _named(of: Column, pattern: str) -> Column:
    """The first licence name in some words, or an empty text."""
    return F.regexp_extract(F.array_join(of, " "), rf"(?<!\S)(?:{pattern})(?!\S)", 0)


def _resembles(of: Column) -> Column:
    """Whether a line names a licence, or some run of three words is also in a notice."""
    runs = sorted({r for own in _notice_runs().values() for r in own})
    line = F.lower(of["line"])
    may_name = reduce(or_, (line.contains(part) for part in NAME_PARTS))
    names = may_name & (_named(of["words"], "|".join(NAMES.values())) != "")
    return F.coalesce(F.exists(grams(of["words"], 3), lambda g: g.isin(runs)) | names, F.lit(False))


def _best_stretch(runs: Column, held: list[str]) -> Column:
    """The stretch of runs with the most that are ``held``, less those that are not: this
    number (``best``), the ``first`` run and the ``last``."""

    def longer(so_far: Column, run: Column) -> Column:
        at, goes_on = so_far["at"], so_far["value"] > 0
        value = F.greatest(so_far["value"], F.lit(0)) + F.when(run.isin(held), 1).otherwise(-1)
        start = F.when(goes_on, so_far["start"]).otherwise(at)
        better = value > so_far["best"]
        new = {"at": at + 1, "value": value, "start": start}
        new |= {n: F.when(better, v).otherwise(so_far[n]) for n, v in (("best", value), ("first", start), ("last", at))}
        return F.struct(*(v.cast("int").alias(n) for n, v in new.items()))

    names = ("at", "value", "start", "best", "first", "last")
    return F.aggregate(runs, F.struct(*(F.lit(0).alias(n) for n in names)), longer)


def _stretches(of: Column, least_overlap: float) -> Column:
    """For each family that a line may state: its name (``stated``), whether the line ``names``
    it, and the ``words`` and ``overlap`` of the stretch that is most like its notices."""
    runs = grams(of, 3)

    def stretch(family: str, held: list[str]) -> Column:
        def judged(found: Column) -> Column:
            best, name = found["of"]["best"], found["name"]
            size = found["of"]["last"] - found["of"]["first"] + 1
            passage = F.slice(of, found["of"]["first"] + 1, size + 2)
            named = name != ""
            # A name outside of the passage is a stretch of its own.
            apart = named & ((best < 1) | ~F.array_join(passage, " ").contains(name))
            enough = (best >= PASSAGE) | ((best + size) / 2 > least_overlap * F.size(runs))
            return F.when(
                named | (best > 0) & enough,
                F.struct(
                    F.lit(family).alias("stated"),
                    named.alias("names"),
                    F.when(apart, F.split(name, " ")).otherwise(passage).alias("words"),
                    F.when(apart, 1.0).otherwise((best + size) / 2 / size).alias("overlap"),
                ),
            )

        found = F.struct(_best_stretch(runs, held).alias("of"), _named(of, NAMES[family]).alias("name"))
        return F.transform(F.array(found), judged)[0]

    return F.array_compact(F.array(*(stretch(f, held) for f, held in _notice_runs().items())))


def find_licences(docs: DataFrame, model: LicenceModel, text: str = "text", least_overlap: float = 0.5) -> DataFrame:
    """The licence statements of all documents: the columns of ``docs`` but the text, the
    ``paragraph`` (from 0), its ``line``, the licence ``family``, the model's ``probability``
    and ``overlap``, the share of three-word runs that the family's notices hold. The last two
    are those of the line's stretch that is most like the notices, or of the licence's name.

    A line counts if it names a licence, or if the model is sure enough of a stretch, more than
    ``least_overlap`` of which is in the notices, and which is as much of the line or a longer
    passage. A line that states licences of several families gives a row for each. Lines with
    neither a name nor any such run could not pass, so the model skips them. Null and empty
    texts state nothing; repeated rows are each reported. Columns of these names are replaced.
    """
    new = ("paragraph", "line", "family", "probability", "overlap")
    own = F.struct(*(c for c in docs.columns if c != text and c not in new)).alias("__row")
    likely = paragraphs(docs.select(own, F.col(text).alias("text"))).filter(_resembles(F.col("__of")))
    likely = written(likely.select("__row", "paragraph", "__of.*"), "licence-lines")
    parts = likely.select("__row", "paragraph", "line", F.inline(_stretches(F.col("words"), least_overlap)))
    judged = _probabilities(parts.filter(F.col("names") | (F.col("overlap") > least_overlap)), model.pipeline, model.families, "stated")
    return judged.filter(F.col("names") | (F.col("likeliest") & (F.col("probability") >= model.least))).select("__row.*", *new)
