import random

from vaultforge.llm import spelling


def one_edit(a, b):
    """Whether two different words differ by one edit, by trying to align them."""
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + 1 :] == b[i + 1 :] if len(a) == len(b) else a[i:] == b[i + 1 :]


def brute_force(words):
    """Compare all pairs of words."""
    found = {}
    for w, n in words.items():
        near = sorted((-m, v) for v, m in words.items() if v != w and one_edit(v, w))
        best = near[0] if near and -near[0][0] >= 5 * n else None
        found[w] = (best and best[1], n, len(near), best and -best[0])
    def root(w):
        return root(found[w][0]) if found[w][0] else w
    return {(w, form, root(w), *rest) for w, (form, *rest) in found.items()}


def check(spark, words):
    df = spark.createDataFrame(list(words.items()), "word string, n long")
    assert {tuple(r) for r in spelling.variants(df).collect()} == brute_force(words)


def test_variants_equal_comparing_all_pairs(spark, monkeypatch):
    """Words of few letters and syllables, so that many are near each other."""
    draw = random.Random(1)
    words = {}
    for _ in range(350):
        word = "".join(draw.choice(["an", "en", "tion", "é", "ba", "b", "a"]) for _ in range(draw.randrange(2, 6)))
        for _ in range(4):
            words[word] = int(5 ** draw.uniform(1, 7))
            i = draw.randrange(len(word) + 1)
            word = word[:i] + draw.choice(["", "a", "é", "n"]) + word[i + draw.randrange(2) :]
    words = {w: n for w, n in words.items() if len(w) >= 4}
    for share in (1e-5, 1e-3, 0.02):  # all, some or few grams are frequent
        monkeypatch.setattr(spelling, "SHARE", share)
        check(spark, words)


def test_chains_of_forms_and_ties(spark):
    chain = {"colour" + "abcdefghi"[:i]: 5 ** (i + 1) for i in range(10)}
    ties = {"letter": 5, "lettar": 25, "lettir": 25, "better": 24, "alone1": 7}
    check(spark, chain | ties)


def test_words_of_texts(spark, odd_documents, no_documents):
    texts = [("Straße STRASSE straße Éclair éclair short",)] * 3 + [("naïve×naïve\nStraße’s",), (None,), ("",)]
    found = spelling.count_words(spark.createDataFrame(texts, "text string"), least=1)
    assert {r.word: r.n for r in found.collect()} == {"straße": 7, "strasse": 3, "Éclair": 3, "éclair": 3, "naïve×naïve": 1}
    assert spelling.variants(spelling.count_words(odd_documents, shortest=4, least=1)).count() > 5
    assert spelling.variants(spelling.count_words(no_documents)).count() == 0
