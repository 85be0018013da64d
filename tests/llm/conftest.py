import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, grp string, score string, features string"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents: nulls, empty and long texts, repeated rows and ids, and extra columns
    whose names operators also use."""
    long_text = "a long text that goes on and on\n" * 6000
    rows = [
        (None, None, None, None, None, None, None, None),
        (1, None, "en", "web", 0, "g", "s", "f"),
        (2, "", "en", "web", 0, "g", "s", "f"),
        (3, " \t\r\n\v\f ", None, None, 7, "g", "s", "f"),
        (4, long_text, "en", "web", len(long_text), "g", "s", "f"),
        (5, "same words in two rows", "en", "web", 22, "g", "s", "f"),
        (5, "same words in two rows", "en", "web", 22, "g", "s", "f"),
        (5, "other words under the same id", "de", None, 29, "g", "s", "f"),
        (None, "a text without an id", None, "web", 20, None, None, None),
        (6, "x" * 200_000, "en", "web", 200_000, "g", "s", "f"),
        (7, "İstanbul ß 漢字 🙂    \x00 1234 !?", "tr", "web", 30, "g", "s", "f"),
    ]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCS)
