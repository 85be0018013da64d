import random

from vaultforge.llm import decontamination


def fewest_edits(item, text):
    """Sellers' table, cell by cell."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        above, row = row, [i]
        for j, d in enumerate(text, 1):
            row.append(min(above[j] + 1, row[j - 1] + 1, above[j - 1] + (c != d)))
    return min(row)


def test_equals_comparing_everything(spark):
    draw = random.Random(5)
    letters = "abcdé  "
    some = lambda n: "".join(draw.choice(letters) for _ in range(n)).strip() + "."
    items = [(i, some(draw.choice([10, 40, 90, 200]))) for i in range(25)] + [(25, None), (None, some(60)), (3, some(50))]
    docs = []
    for i in range(60):
        copy = list(draw.choice(items)[1] or "")
        for _ in range(draw.randint(0, len(copy) // 14)):
            at = draw.randrange(len(copy))
            copy[at : at + draw.randint(0, 1)] = draw.choice(letters)
        docs.append((i, some(50) + "".join(copy).upper().replace(" ", "\n ") + some(30)))
    docs += [(60, None), (61, "")]
    found = decontamination.find_items(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    got = {(r.doc_id, x.item_id, x.edits) for r in found.collect() for x in r.leaks if not x.short}
    line = lambda t: " ".join((t or "").lower().split())
    want = set()
    for name, text in docs:
        for item, own in items:
            if len(own := line(own)) >= 25 and (n := fewest_edits(own, line(text))) <= int(len(own) * 0.05):
                want.add((name, item, n))
    assert got == want and len({n for _, _, n in want}) > 3


def test_odd_documents(spark, odd_documents, no_documents, monkeypatch):
    items = spark.createDataFrame([(1, "a long text that goes on and on"), (2, "")], "item_id long, text string")
    found = decontamination.find_items(odd_documents, items)
    assert found.columns == [*odd_documents.columns, "leaks"]
    assert [(r.doc_id, r.leaks[0].item_id) for r in found.collect() if r.leaks] == [(4, 1)] and found.count() == 11
    assert decontamination.find_items(no_documents, items).isEmpty()
    assert not any(r.leaks for r in decontamination.find_items(odd_documents, items.limit(0)).collect())
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 10)  # several blocks of items
    assert [r.doc_id for r in decontamination.find_items(odd_documents, items).collect() if r.leaks] == [4]


def test_short_items_are_found_as_whole_words(spark):
    items = [(1, "What is 17 times 23?"), (2, "cat"), (3, "(a) b")]
    docs = [(1, "Q:  what is\n17 TIMES 23? A"), (2, "what is 17 times 24?"), (3, "concatenate"), (4, "the cat"), (5, "cat"), (6, "(a) bc (a) b"), (7, "x(a) b.")]
    found = decontamination.find_items(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    got = {(r.doc_id, x.item_id) for r in found.collect() for x in r.leaks if x.short and x.edits == 0}
    assert got == {(1, 1), (4, 2), (5, 2), (6, 3), (7, 3)}
