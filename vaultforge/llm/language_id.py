"""Language identification in two steps: the language family first, then the language.

Every decision is a linear support vector machine between two classes, trained on the
frequencies of short byte sequences. Languages of one family are told apart by machines
that have seen only that family.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultforge.llm.texts import map_texts, written

UNDETERMINED = "und"

# Language codes by family. Codes that are not listed are dealt to further families.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "semitic": ("ar", "he", "mt"),
}

BITS = 12  # sequences are hashed to 2**BITS features
BLOCK = 1 << 20  # bytes of one text turned into features at a time
COPIES = 400_000  # sampled texts sent to all machines together
LEAST_SAMPLE = 50  # texts of each language, however many languages there are


def families(languages: list[str]) -> dict[str, list[str]]:
    """The given languages by family. Those in no listed family are dealt to about as many
    families as each of these has members, so that few pairs need a machine."""
    found: dict[str, list[str]] = {}
    listed = {code: name for name, codes in FAMILIES.items() for code in codes}
    others = [code for code in sorted(languages) if code not in listed]
    dealt = {code: f"other {i % math.ceil(math.sqrt(len(others)))}" for i, code in enumerate(others)}
    for code in sorted(languages):
        found.setdefault((listed | dealt)[code], []).append(code)
    return found


def features(text: bytes) -> np.ndarray:
    """Square roots of the relative frequencies of a text's hashed 1- to 3-byte sequences,
    a vector of length one. Letters count in lower case; the whole text counts."""
    data = b" " + text.decode("utf-8", "replace").lower().encode() + b" "
    counts = np.zeros(1 << BITS)
    for start in range(0, len(data), BLOCK):
        a = np.frombuffer(data[max(0, start - 2) : start + BLOCK], np.uint8).astype(np.uint32)
        first = min(start, 2)  # bytes repeated from the block before
        for n in (1, 2, 3):
            gram = np.full(max(0, len(a) - n + 1), n, np.uint32)
            for i in range(n):
                gram = gram * np.uint32(257) + a[i : len(a) - n + 1 + i]
            gram = gram[max(0, first - n + 1) :]
            hashed = (gram * np.uint32(2654435761)) >> np.uint32(32 - BITS)
            counts += np.bincount(hashed, minlength=1 << BITS)
    return np.sqrt(counts / counts.sum())


@dataclass(frozen=True)
class Contests:
    """One-versus-one machines among ``classes``; row i decides ``pairs[i]``, and a
    positive margin speaks for the second class."""

    classes: tuple[str, ...]
    pairs: tuple[tuple[int, int], ...]
    weights: np.ndarray
    biases: np.ndarray

    def decide(self, x: np.ndarray) -> tuple[str, float]:
        """The class that wins most contests, and how surely it won its closest one."""
        if len(self.classes) == 1:
            return self.classes[0], 1.0
        margins = self.weights @ x + self.biases
        wins, totals = np.zeros(len(self.classes)), np.zeros(len(self.classes))
        for (a, b), m in zip(self.pairs, margins):
            wins[b if m > 0 else a] += 1
            totals[b] += m
            totals[a] -= m
        best = max(range(len(self.classes)), key=lambda i: (wins[i], totals[i]))
        closest = min(m if b == best else -m for (a, b), m in zip(self.pairs, margins) if best in (a, b))
        return self.classes[best], float(1 / (1 + np.exp(-4 * np.clip(closest, -50, 50))))


@dataclass(frozen=True)
class LanguageModel:
    families: Contests | None
    languages: dict[str, Contests]

    def predict(self, text: bytes) -> tuple[str, float]:
        x = features(text)
        family, sure = self.families.decide(x)
        language, surer = self.languages[family].decide(x)
        return language, sure * surer


def support_vector_machine(
    x: np.ndarray, second: np.ndarray, penalty: float = 1e-4, steps: int = 500
) -> tuple[np.ndarray, float]:
    """Weights and bias of the linear machine with the least squared hinge loss, found by
    accelerated gradient descent. The rows of ``x`` have length one."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    y = np.where(second, 1.0, -1.0).astype(x.dtype)
    share = np.where(second, 0.5 / max(1, second.sum()), 0.5 / max(1, (~second).sum()))
    w = ahead = np.zeros(x.shape[1], x.dtype)
    for step in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        gradient = penalty * ahead - 2 * ((share * y * slack).astype(x.dtype) @ x)
        before, w = w, ahead - gradient / (4 + penalty)
        ahead = w + step / (step + 3) * (w - before)
    return w[:-1].astype(float), float(w[-1])


def _machines(sample: DataFrame, contests: list[tuple[str, str, str]], groups: dict[str, list[str]]) -> dict:
    """Train one machine for each (group, first, second), each in a task of its own.

    ``sample`` has the columns ``lang``, ``family`` and ``values``. In group ``""`` the
    classes are families, in a family's group its languages."""
    taken: dict[str, list[int]] = {}  # the contests of each language
    for i, (group, *names) in enumerate(contests):
        for name in names:
            for code in [name] if group else groups[name]:
                taken.setdefault(code, []).append(i)
    roles = F.from_json(F.lit(json.dumps(taken)), "map<string,array<int>>")[F.col("lang")]

    def fit(key, rows: pd.DataFrame) -> pd.DataFrame:
        group, _, second = contests[key[0]]
        labels = (rows["lang"] if group else rows["family"]).to_numpy() == second
        weights, bias = support_vector_machine(np.stack(rows["values"]), labels)
        return pd.DataFrame({"contest": [key[0]], "weights": [weights], "bias": [bias]})

    found = (
        sample.withColumn("contest", F.explode(roles))
        .groupBy("contest")
        .applyInPandas(fit, "contest int, weights array<double>, bias double")
        .collect()
    )
    return {contests[r["contest"]]: (np.array(r["weights"]), r["bias"]) for r in found}


def train(
    labelled: DataFrame,
    text: str = "text",
    lang: str = "lang",
    sample_per_language: int = 400,
    seed: int = 7,
) -> LanguageModel:
    """Learn from documents with a language code.

    Every code that occurs is learned. The machines see a random sample of about
    ``sample_per_language`` whole texts of each language, and fewer where there are more
    than some sixty languages; texts without a letter and rows without a code teach
    nothing. Without any usable row the model knows no language and calls every text
    undetermined.
    """
    usable = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    counts = usable.groupBy("lang").count().collect()
    # Among n languages, a text goes to about 2 * sqrt(n) machines.
    most = max(LEAST_SAMPLE, int(COPIES / (2 * max(1, len(counts)) ** 1.5)))
    fractions = {r["lang"]: min(1.0, min(sample_per_language, most) / r["count"]) for r in counts}
    vectors = map_texts(
        usable.sampleBy("lang", fractions, seed),
        [T.StructField("values", T.ArrayType(T.FloatType()))],
        lambda texts: [[features(t).astype(np.float32) for t in texts]],
        keep=["lang"],
    )
    vectors = written(vectors, "language-sample")
    languages = sorted(r[0] for r in vectors.select("lang").distinct().collect())
    if not languages:
        return LanguageModel(None, {})
    groups = families(languages)
    levels = {"": sorted(groups), **groups}
    contests = [(g, *pair) for g, names in levels.items() for pair in combinations(names, 2)]
    family = F.create_map(*(F.lit(v) for name, codes in groups.items() for c in codes for v in (c, name)))
    machines = _machines(vectors.withColumn("family", family[F.col("lang")]), contests, groups) if contests else {}

    def level(group: str) -> Contests:
        names = levels[group]
        own = [machines[group, a, b] for a, b in combinations(names, 2)]
        return Contests(
            tuple(names),
            tuple(combinations(range(len(names)), 2)),
            np.array([w for w, _ in own]),
            np.array([b for _, b in own]),
        )

    return LanguageModel(level(""), {g: level(g) for g in groups})


def identify(
    docs: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every document.

    Null texts and texts without a letter get ``und`` and score 0. Columns of ``docs``
    with the names of the new ones are replaced. Repeated rows are judged alike.
    """

    def compute(texts):
        found = []
        for t in texts:
            letters = t is not None and any(map(str.isalpha, t.decode("utf-8", "replace")))
            found.append(model.predict(t) if letters and model.families else (UNDETERMINED, 0.0))
        return [f[0] for f in found], [f[1] for f in found]

    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return map_texts(docs, fields, compute, text, keep)
