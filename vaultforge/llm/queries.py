"""Jobs over the standard tables, one per operator, each taking (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultforge.llm import bpe, decontamination, language_id, licences, lm_scoring, page_text, simhash, substring_dedup, subwords, vector_search
from vaultforge.sources.tables import read_table


def _fold(doc_id: str = "doc_id") -> Column:
    """The document's fold, 0 to 4, from its id; a null id is in none."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5


def language_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the documents outside fold 0."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(_fold() == 0, F.lit(False))
    model = language_id.train(docs.filter(~held_out))
    found = language_id.identify(docs, model, keep=["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_copies_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near copies."""
    found = simhash.near_copies(read_table(spark, tables_dir, "documents"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def repeats_removed_from_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, and a digest of what is left."""
    found = substring_dedup.remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", "kept_sha256")


def benchmark_items_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much was changed."""
    docs, items = (read_table(spark, tables_dir, t) for t in ("documents", "benchmark"))
    found = decontamination.find_items(docs, items, keep=["doc_id"])
    return found.select("doc_id", F.inline("leaks"))


def pieces_of_documents(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """Every document's subword ids, and whether decoding them gives back its text.

    ``model`` is a SentencePiece model file."""
    vocabulary = subwords.load_vocabulary(model or subwords.default_model())
    encoded = subwords.encode(read_table(spark, tables_dir, "documents"), vocabulary)
    same = (F.xxhash64("decoded") == F.col("text_key")).alias("round_trip")
    return subwords.decode(encoded, vocabulary).select("doc_id", "ids", F.size("ids").alias("n_ids"), same)


def tokens_of_documents(spark: SparkSession, tables_dir: str, file: str | None = None) -> DataFrame:
    """Digests of every document's byte-level BPE token ids and of the text decoded from them.

    ``file`` is a vocabulary in the JSON format of the ``tokenizers`` library."""
    vocabulary = bpe.load_vocabulary(file or bpe.default_file())
    encoded = bpe.encode(read_table(spark, tables_dir, "documents"), vocabulary, keep=["doc_id"])
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 rows with the highest integer inner product for every 20th embedding."""
    rows = read_table(spark, tables_dir, "embeddings")
    vectors = rows.select("vec_id", vector_search.integers("embedding").alias("vector"))
    return vector_search.top_k(vectors, F.col("vec_id") % 20 == 0)


def probability_of_documents(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """Every document's probability under a subword model of the documents outside fold 1.

    ``model`` is the SentencePiece model file with the pieces."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(_fold() == 1, F.lit(False))
    vocabulary = subwords.load_vocabulary(model or subwords.default_model())
    found = lm_scoring.score_texts(docs, ~held_out, vocabulary)
    return found.select("doc_id", held_out.alias("held_out"), *found.columns[1:])


def text_of_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = page_text.extract_text(read_table(spark, tables_dir, "pages"), keep=["page_id", "url"])
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def licences_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every paragraph of the documents that states a licence, with the licence's family."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return licences.find_licences(docs, licences.train(docs))
