"""What notes are about: keywords of each file, words on the rise, set phrases and a word index.

Words are tokens in their folded form (see landfall.functions.wordforms): case, accent composition and
punctuation at the edges don't matter. Tokens are counted before they are folded wherever their places
don't matter, and counts that several steps need are written once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions.tokens import strip_cr
from landfall.functions.wordforms import line_words, word_form
from landfall.jobs.note_words import word_count_per_day
from landfall.jobs.ordered_runs import note_line_replay
from landfall.operators.words import explode_tokens
from landfall.plans.records import note_lines
from landfall.sources.landing import landing
from landfall.storage import written


def _folded(counts: DataFrame, per: str) -> DataFrame:
    """Counts of raw tokens per group as counts of folded words."""
    forms = counts.withColumn("word", word_form(F.col("word"))).where("word <> ''")
    return forms.groupBy(per, "word").agg(F.sum("count").cast("long").alias("count"))


def keywords(words: DataFrame, k: int = 10) -> DataFrame:
    """The k most telling words of each file, from the counts (file_id, word, count) of all files.

    A word weighs its count times ln(files / files that hold it), so that words found everywhere weigh
    nothing. Ties, up to nine decimals, go to the smaller word.
    """
    held = words.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    total = words.select(F.count_distinct("file_id")).scalar()
    scored = words.join(held, "word").withColumn("score", F.col("count") * F.log(total / F.col("files")))
    best = Window.partitionBy("file_id").orderBy(F.round("score", 9).desc(), "word")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("file_id", "rank", "word", "count", "files", "score"))


def note_keywords(spark: SparkSession, root: str) -> DataFrame:
    """The ten most telling words of every note file: frequent in it, but found in few others."""
    tokens = explode_tokens(note_lines(landing(spark, root)), keep=("file_id",))
    counts = tokens.groupBy("file_id", "word").agg(F.count(F.lit(1)).alias("count"))
    return keywords(written(_folded(counts, "file_id"), "file-words"))


def risen_words(words: DataFrame, k: int = 20, least: int = 5) -> DataFrame:
    """The k words of each day that rose most over all days before it, from counts (day, word, count).

    Only days with words on an earlier day and words that occur at least ``least`` times take part.
    A word's days are put in order, not its occurrences, so a common word is no burden.
    """
    days = words.groupBy("day").agg(F.sum("count").alias("day_words"))
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("earlier_words", F.sum("day_words").over(before)).where("earlier_words is not null")
    so_far = Window.partitionBy("word").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    seen = words.withColumn("earlier_count", F.coalesce(F.sum("count").over(so_far), F.lit(0).cast("long")))
    growth = F.col("count") / (F.col("earlier_count") + 1)
    best = Window.partitionBy("day").orderBy(growth.desc(), F.col("count").desc(), "word")
    rise = (F.col("count") / F.col("day_words")) / ((F.col("earlier_count") + 1) / F.col("earlier_words"))
    return (seen.where(F.col("count") >= least).join(days, "day").withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k).select("day", "rank", "word", "count", "earlier_count", rise.alias("rise")))


def trending_words(spark: SparkSession, root: str) -> DataFrame:
    """The twenty words of each day that rose most compared with all earlier days."""
    return risen_words(written(_folded(word_count_per_day(spark, root), "day"), "day-words"))


def phrases(lines: DataFrame, least: int = 5, lift: int = 10) -> DataFrame:
    """Pairs of neighbouring words on a line that occur ``least`` times or more, and ``lift`` times as
    often as their words' own frequencies would bring them together."""
    words = lines.select(line_words(F.col("value")).alias("w")).where(F.size("w") > 1)
    near = F.arrays_zip(F.slice("w", F.lit(1), F.size("w") - 1).alias("first_word"), F.slice("w", F.lit(2), F.size("w") - 1).alias("second_word"))
    pairs = words.select(F.inline(near).alias("first_word", "second_word"))
    pairs = written(pairs.groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("count")), "pairs")
    totals = lambda side: pairs.groupBy(f"{side}_word").agg(F.sum("count").alias(f"{side}_count"))
    every = pairs.select(F.sum("count")).scalar()
    found = pairs.where(F.col("count") >= least).join(totals("first"), "first_word").join(totals("second"), "second_word")
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    found = found.withColumn("pairs", every)
    by_chance = F.col("first_count").cast("double") * F.col("second_count")
    return (found.where(exact("count") * exact("pairs") >= exact("first_count") * exact("second_count") * lift)
            .select("first_word", "second_word", "count", "first_count", "second_count",
                    (F.col("count").cast("double") * F.col("pairs") / by_chance).alias("lift")))


def note_phrases(spark: SparkSession, root: str) -> DataFrame:
    """Set phrases of the notes: neighbouring words that occur together far more often than by chance."""
    return phrases(note_lines(landing(spark, root)))


class WordIndex:
    """A stored index of the lines that hold each word.

    Words are spread over shelves by their hash, so that looking one up reads its shelf alone. A micro-batch
    adds its own folder and leaves the others as they are; run again, it replaces just that folder.
    """

    SHELVES = 32

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _shelf(self, word):
        return F.pmod(F.xxhash64(word), F.lit(self.SHELVES)).cast("int")

    def apply(self, lines: DataFrame, batch: int) -> None:
        """Adds the lines (file_id, line_no, value) of one micro-batch, which may name their own batch_id."""
        if "batch_id" not in lines.columns:
            lines = lines.withColumn("batch_id", F.lit(batch).cast("long"))
        per_line = (explode_tokens(lines.withColumn("value", strip_cr(F.col("value"))), keep=("file_id", "batch_id", "line_no"))
                    .groupBy("file_id", "batch_id", "line_no", "word").agg(F.count(F.lit(1)).alias("n")))
        words = per_line.withColumn("word", word_form(F.col("word"))).where("word <> ''")
        held = (words.groupBy("word", "file_id", "batch_id").agg(F.sum("n").cast("long").alias("occurrences"),
                                                     F.sort_array(F.collect_set("line_no")).alias("line_nos")))
        (held.withColumn("shelf", self._shelf(F.col("word"))).hint("rebalance", "shelf").sortWithinPartitions("shelf", "word")
         .write.mode("overwrite").partitionBy("shelf").parquet(f"{self.folder}/added={batch}"))

    def rows(self) -> DataFrame:
        stored = self.spark.read.schema("word string, file_id bigint, occurrences bigint, line_nos array<int>, batch_id bigint, shelf int")
        return stored.parquet(self.folder).drop("added")

    def find(self, word: str) -> DataFrame:
        """Where a folded word occurs."""
        shelf = self.spark.range(1).select(self._shelf(F.lit(word))).first()[0]
        return self.rows().where((F.col("shelf") == shelf) & (F.col("word") == word)).drop("shelf")


def note_word_index(spark: SparkSession, root: str) -> DataFrame:
    """Every word with the note files and lines that hold it, from an index to which each batch adds its files."""
    lines = note_line_replay(spark, root, "word-index", daily=True)
    index, checkpoint = WordIndex(spark, f"{lines.folder}/index"), f"{lines.folder}/checkpoint"
    lines.run(lambda: lines.stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(index.apply).start(), checkpoint)
    return index.rows().select("word", "file_id", "batch_id", "occurrences", "line_nos")
