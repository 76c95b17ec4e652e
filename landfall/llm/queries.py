"""Corpus jobs over a folder that holds the tables documents, labels, pages, embeddings,
benchmark and mail_messages. Each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import (centroids, decontamination, divergence, language_model, main_text, mixing, nearest, quality, quotations,
                          secrets, simhash, toxicity, warc)
from landfall.llm.frames import table
from landfall.session import new_run_folder


def _fold(parts: int, column: str = "doc_id") -> Column:
    """A document's fold: crc32 of its id as text, modulo parts."""
    return F.pmod(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(parts))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is to a byte model trained on six sevenths of them, next to
    its likelihood under plain word frequencies. Held-out documents show how well it predicts."""
    documents = table(spark, folder, "documents")
    held_out = F.coalesce(_fold(7) == 2, F.lit(False))
    scored = language_model.score_texts(documents, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash of three-word shingles and its group of near copies, whose
    fingerprints are linked by at most two differing bits."""
    return simhash.near_duplicates(table(spark, folder, "documents"), shingle=3, max_bits=2)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document go into a mix in which sources weigh 3, 1 and 2 in turn
    and that holds 150% of all words, no source repeated more than twice."""
    documents = table(spark, folder, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(documents, weights=(3, 1, 2), share=1.5).select(
        "doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"), F.col("mix_taken").alias("taken"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials found in every document."""
    return secrets.scan_secrets(table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a model of the labelled ones outside the held-out fold."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    model = toxicity.train(documents.where(~held_out), table(spark, folder, "labels").where(~held_out))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "toxic_spans")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold benchmark items, with up to a fifth of an item's words edited."""
    return decontamination.find_benchmark_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page as plain text."""
    pages = table(spark, folder, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all web pages as WARC records, repeated payloads once, and lists what a reader of
    the archives finds."""
    path = new_run_folder(spark, "archives")
    warc.write_archives(table(spark, folder, "pages"), path)
    found = warc.read_archives(spark, path)
    page = lambda c: F.substring_index(c, ":", -1).cast("long")
    sizes = found.where("type = 'response'").select(F.col("record_id").alias("origin"), F.col("payload_bytes").alias("origin_bytes"),
                                                    F.col("found_digest").alias("origin_digest"))
    found = found.drop("payload").join(sizes, F.coalesce("refers_to", "record_id") == F.col("origin"), "left")
    return found.select(page("record_id").alias("page_id"), F.col("origin_bytes").alias("payload_bytes"),
                        F.col("origin_digest").alias("payload_digest"), F.col("type").alias("record_type"),
                        page("refers_to").alias("refers_to"))


def reply_threads(spark: SparkSession, folder: str) -> DataFrame:
    """Every mail with its own words alone and the mail of its thread that it answers, by what it quotes."""
    messages = table(spark, folder, "mail_messages")
    return quotations.link_quotations(messages, conversation="thread_id").drop("text")


def top_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the largest inner products for every 20th vector, exactly."""
    return nearest.largest_products(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20, scale=64)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector of 64 components with its cluster among 40 after five rounds."""
    return centroids.cluster_vectors(table(spark, folder, "embeddings"), k=40, rounds=5, scale=256, dims=64)


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's word use lies from the other sources of its language, and which words set it apart."""
    return divergence.audit_sources(table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by a model of the labelled ones outside the held-out fold."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    model = quality.train(documents.where(~held_out), table(spark, folder, "labels").where(~held_out))
    return quality.score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), F.col("quality").alias("score"), (F.col("quality") >= 0.3).cast("int").alias("predicted"))
