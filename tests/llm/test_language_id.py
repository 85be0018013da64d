import random

from vaultforge.llm import language_id

# A few common words of each language; texts are drawn from them.
WORDS = {
    "en": "the of and to in that was his with for she had from they which their would been",
    "de": "der die und das nicht mit sich auf für ist dem eine werden auch nach über haben",
    "nl": "de het een van en dat niet met zijn voor aan maar ook naar door worden heeft",
    "fr": "le la les des et une dans pour que qui sur avec est pas plus sont cette",
    "es": "el la los las que una por con para del como más pero sus está entre",
}


def drawn(seed, each):
    draw = random.Random(seed)
    return [(" ".join(draw.choices(w.split(), k=draw.randint(5, 40))), lang) for lang, w in WORDS.items() for _ in range(each)]


def test_held_out_texts_get_their_language(spark):
    model = language_id.train(spark.createDataFrame(drawn(1, 60), "text string, lang string"))
    assert set(model.languages) == {"germanic", "romance"}
    test = spark.createDataFrame(drawn(2, 60), "text string, lang string")
    rows = language_id.identify(test, model).collect()
    assert sum(r.lang == r.lang_pred for r in rows) > 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_documents(spark, odd_documents, no_documents):
    model = language_id.train(odd_documents)
    found = language_id.identify(odd_documents, model)
    assert found.columns == [c for c in odd_documents.columns if c != "score"] + ["lang_pred", "score"]
    rows = found.collect()
    assert len(rows) == 11 and {r.grp for r in rows} == {"g", None}
    assert {r.lang_pred for r in rows if not (r.text or "").strip()} == {"und"}
    assert {r.lang_pred for r in rows if (r.text or "").strip()} <= {"en", "de", "tr"}
    assert language_id.identify(no_documents, model).isEmpty()
    nothing = language_id.train(no_documents)
    assert {r.lang_pred for r in language_id.identify(odd_documents, nothing).collect()} == {"und"}
    only_one = language_id.train(odd_documents.filter("lang = 'de'"))
    assert {r.lang_pred for r in language_id.identify(odd_documents, only_one).collect()} == {"und", "de"}


def test_every_language_is_learned(spark):
    draw = random.Random(3)
    # Made-up languages, each with ten words of its own.
    own = {f"x{i:02}": ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(10)] for i in range(60)}
    rows = [(" ".join(draw.choices(words, k=30)), code) for code, words in own.items() for _ in range(8)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    model = language_id.train(docs)
    assert sorted(c for contests in model.languages.values() for c in contests.classes) == sorted(own)
    found = language_id.identify(docs, model).collect()
    assert sum(r.lang == r.lang_pred for r in found) > 0.97 * len(found)
