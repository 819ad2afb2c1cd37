"""The text operators applied to the tables of a folder, with production settings.

Every function takes a session and the folder of the Parquet tables
(``documents``, ``labels``, ``pages``, ``benchmark``, ``embeddings``) and returns
one DataFrame over all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listwarden.llm.embedding_whitening import usable, whiten
from listwarden.llm.hash_tree_sharding import assign_shards, even_tree
from listwarden.llm.html_extraction import extract_main_text
from listwarden.llm.jaccard_join import group_similar
from listwarden.llm.language_id import identify_languages, train_text_model
from listwarden.llm.maxscore_search import search
from listwarden.llm.packing import pack_documents
from listwarden.llm.pairwise_quality import held_out, score_quality, train_quality
from listwarden.llm.personal_data import scan_personal_data, train_tagger
from listwarden.llm.secret_scan import scan_secrets
from listwarden.llm.tables import read
from listwarden.llm.template_decontamination import find_leaks


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every page, from a model of the labelled documents, the markup and the address."""
    return identify_languages(read(spark, folder, "pages"), train_text_model(read(spark, folder, "documents")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page and its length."""
    texts = extract_main_text(read(spark, folder, "pages"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document."""
    return scan_secrets(read(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches among all vectors for every fiftieth one."""
    vectors = read(spark, folder, "embeddings")
    return search(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 1,024 ids."""
    return pack_documents(read(spark, folder, "documents"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every document."""
    docs = read(spark, folder, "documents")
    return scan_personal_data(docs, train_tagger(docs))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents placed on eight shards, and where they would go with a ninth."""
    return assign_shards(read(spark, folder, "documents"), even_tree(8))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain, also with other numbers, names or units."""
    return find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from labels outside the held-out fifth."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    scored = score_quality(docs, train_quality(docs, labels.where(~held_out("doc_id"))))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word shingles."""
    return group_similar(read(spark, folder, "documents"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All vectors in 64ths, projected on their 32 leading components at unit variance."""
    vectors = read(spark, folder, "embeddings").where(usable("embedding"))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    return whiten(vectors.select("vec_id", steps.alias("vector")))
