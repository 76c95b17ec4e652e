"""Prepares a corpus for training: leaves out toxic documents, near copies and documents that hold
benchmark items, blanks out credentials and mixes the sources.

run(spark, folder) reads the tables documents, labels and benchmark in folder. Each stage takes
what the one before kept, written as Parquet in between.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import decontamination, mixing, secrets, simhash, toxicity
from landfall.llm.frames import settled, table


def _judged(docs: DataFrame, added: tuple[str, ...], judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that judge returns, with the columns of docs. Those named like one that judge adds are
    set aside meanwhile."""
    own = {c: f"_own_{c}" for c in docs.columns if c.lower() in added}
    return judge(docs.withColumnsRenamed(own)).select(*[F.col(own.get(c, c)).alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents below 0.5 by a toxicity model of the labelled ones; null texts stay."""
    model = toxicity.train(docs, table(spark, folder, "labels"))
    return _judged(docs, ("toxicity", "toxic_spans"), lambda d: toxicity.score_toxicity(d, model).where("toxicity < 0.5"))


def _row_key() -> Column:
    """Tells texts apart whose doc_id is null or shared; null ids come last."""
    return F.struct(F.col("doc_id").isNull().alias("nameless"), F.col("doc_id").alias("id"), F.unhex(F.md5("text")).alias("digest"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies one row, that with the smallest id."""
    docs = docs.withColumn("_row", _row_key())
    groups = simhash.near_duplicates(docs, key="_row", shingle=3, max_bits=2)
    first = groups.where(F.col("_row") == F.col("component_id")).select(F.col("_row").alias("_kept")).distinct()
    return docs.join(first, F.col("_row") == F.col("_kept"), "left_semi").dropDuplicates(["_row"]).drop("_row")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in which no benchmark item is found."""
    docs = docs.withColumn("_row", _row_key())
    found = decontamination.find_benchmark_items(docs, table(spark, folder, "benchmark"), key="_row")
    found = found.select(F.col("_row").alias("_leaks")).distinct()
    return docs.join(found, F.col("_row") == F.col("_leaks"), "left_anti").drop("_row")


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, credentials in their texts replaced by a mark; n_chars follows the text."""
    clean = _judged(docs, ("n_assign", "n_access", "n_hex", "base_sha256", "spans"), lambda d: secrets.scan_secrets(d, redact=True))
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the mix takes, with how many of their words it takes and where it first does."""
    return mixing.mix_sources(docs, weights=(3, 1, 2), share=1.5).where("mix_taken > 0")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", redact_secrets),
    ("source mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = settled(stage(spark, docs, folder))
    return docs
