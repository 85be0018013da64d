import corpus_pipeline


def test_texts_stay_without_any_language_code(spark):
    rows = [(1, "Some words", None), (2, "12 34", None), (3, None, None), (4, "слова", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 4}


def test_stages_keep_the_columns_of_their_input(spark, odd_documents, no_documents, tmp_path):
    """Made-up columns with the names that stages add."""
    items = spark.createDataFrame([(1, "What is 17 times 23?"), (2, "cat")], "item_id long, text string")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    more = [(20, "What is 17 times 23? It is 391.", None, "web", 31, "a", "b", "c"), (21, "The cat sat.", None, "web", 12, "a", "b", "c")]
    docs = odd_documents.union(spark.createDataFrame(more, odd_documents.schema))
    docs = docs.withColumnsRenamed({"grp": "leaks", "features": "n_words"})
    same = lambda rows: {(r.doc_id, r.score, r.leaks, r.n_words) for r in rows}
    given, stages = same(docs.collect()), dict(corpus_pipeline.STAGES[:-1])
    for name, stage in stages.items():
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        found = kept.collect()
        assert found and same(found) <= given, name
        assert (20 in {r.doc_id for r in found}) == (name != "benchmark items") and 21 in {r.doc_id for r in found}
        if name == "language identification":
            assert all(r.lang for r in found)
        assert stage(spark, no_documents, str(tmp_path)).isEmpty()
