"""Note-folder jobs: text lines, tokens, word counts, their per-batch logs and line profiles.

Tokens are the pieces between single spaces, compared exactly by code points: case,
punctuation, tabs and Unicode form matter and the empty token is a word. Word counts group
by token with map-side partial counts, so hot tokens (the empty token, common words) are
collapsed before the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions.timeparts import utc_date
from landfall.jobs.landing_sql import LANDING_SQL
from landfall.functions.tokens import empty_token_count, line_class, split_tokens, token_count
from landfall.functions.wordforms import word_form
from landfall.operators.sketches import count_min_sketch, estimate_counts, hll_distinct, sketch_shape
from landfall.operators.words import explode_tokens, word_count
from landfall.plans.records import arrival_key, note_files, note_lines
from landfall.sources.landing import landing

# Long lines: more than this many code points.
LONG_LINE_CHARS = 10_000


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return note_lines(landing(spark, root))


def _token_total(spark: SparkSession, root: str):
    """All tokens of all lines, as a scalar: per-line token counts summed, no word shuffle."""
    return _lines(spark, root).select(F.sum(token_count(F.col("value")))).scalar()


def line_token_arrays(spark: SparkSession, root: str) -> DataFrame:
    """Each note line with its list of tokens."""
    return _lines(spark, root).select("file_id", "line_no",
                                      split_tokens(F.col("value")).alias("tokens"))


def line_tokens(spark: SparkSession, root: str) -> DataFrame:
    """One row per token of each note line, with its 0-based position."""
    return explode_tokens(_lines(spark, root), position="position",
                          keep=("file_id", "line_no")).select(
        "file_id", "line_no", F.col("position").cast("int").alias("position"), "word")


def word_totals(spark: SparkSession, root: str) -> DataFrame:
    """Count of every token over all note lines (batch form)."""
    return word_count(_lines(spark, root))


def word_counts_per_batch(spark: SparkSession, root: str) -> DataFrame:
    """Count of every token within each batch on its own."""
    toks = explode_tokens(_lines(spark, root), keep=("batch_id",))
    return toks.groupBy("batch_id", "word").agg(F.count(F.lit(1)).alias("count"))


def word_count_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Word counts per UTC day of the note files' processing time."""
    lines = _lines(spark, root).withColumn("day", utc_date(F.col("processing_at")))
    toks = explode_tokens(lines, keep=("day",))
    return toks.groupBy("day", "word").agg(F.count(F.lit(1)).alias("count"))


def word_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """Per word: the first batch it occurs in, that batch's hour, and its count there."""
    per = word_counts_per_batch(spark, root)
    first = per.groupBy("word").agg(F.min("batch_id").alias("first_batch_id"),
                                    F.min_by("count", "batch_id").alias("first_count"))
    hours = note_files(landing(spark, root)).groupBy("batch_id").agg(
        F.min("batch_hour").alias("first_batch_hour"))
    return (first.join(hours.withColumnRenamed("batch_id", "first_batch_id"), "first_batch_id")
            .select("word", "first_batch_id", "first_batch_hour", "first_count"))


def distinct_words_running(spark: SparkSession, root: str) -> DataFrame:
    """After each batch, distinct tokens so far and those seen for the first time."""
    per = word_counts_per_batch(spark, root)
    firsts = per.groupBy("word").agg(F.min("batch_id").alias("batch_id"))
    new = firsts.groupBy("batch_id").agg(F.count(F.lit(1)).alias("new_words"))
    batches = note_files(landing(spark, root)).select("batch_id").distinct()
    upto = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = batches.join(new, "batch_id", "left").fillna(0, ["new_words"])
    return out.select("batch_id", F.sum("new_words").over(upto).cast("long").alias("distinct_words"),
                      F.col("new_words").cast("long").alias("new_words"))


def top_words(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The k most frequent tokens, ties broken by the word in code-point order."""
    counts = word_totals(spark, root)
    total = _token_total(spark, root)
    top = counts.orderBy(F.col("count").desc(), F.col("word")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("word")))
    return top.select(rank.alias("rank"), "word", "count", (F.col("count") / total).alias("share"))


def word_count_casefolded(spark: SparkSession, root: str) -> DataFrame:
    """Word count where case, Unicode composition and edge punctuation do not matter.

    Raw tokens are counted first; the Python normalisation then runs once per distinct raw
    token (the vocabulary), not once per token occurrence.
    """
    raw = word_totals(spark, root)
    forms = raw.withColumn("w", word_form(F.col("word"))).where(F.col("w") != "")
    return forms.groupBy(F.col("w").alias("word")).agg(
        F.sum("count").cast("long").alias("count"), F.count(F.lit(1)).alias("forms"))


def distinct_note_lines(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct line value with its first occurrence and number of occurrences."""
    lines = _lines(spark, root)
    first = F.min_by(F.struct(F.col("file_id").alias("first_file_id"),
                              F.col("line_no").alias("first_line_no")), arrival_key())
    return (lines.groupBy("value").agg(first.alias("_f"), F.count(F.lit(1)).alias("occurrences"))
            .select("value", "_f.first_file_id", "_f.first_line_no", "occurrences"))


def empty_token_sources(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: lines by spacing defect and the number of empty tokens they produce."""
    lines = _lines(spark, root)
    cls = line_class(F.col("value"))
    per = lines.groupBy("batch_id").agg(
        *[F.count(F.when(cls == c, 1)).alias(f"{c}_lines")
          for c in ("empty", "blank", "edge_spaced", "doubled_space")],
        F.sum(empty_token_count(F.col("value"))).cast("long").alias("empty_tokens"))
    batches = note_files(landing(spark, root)).select("batch_id").distinct()
    return batches.join(per, "batch_id", "left").fillna(0).select(
        "batch_id", "empty_lines", "blank_lines", "edge_spaced_lines", "doubled_space_lines",
        "empty_tokens")


def line_length_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: lines, total and greatest length in code points, and very long lines."""
    n = F.length(F.col("value"))
    return _lines(spark, root).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(n).cast("long").alias("total_chars"),
        F.max(n).cast("int").alias("max_chars"),
        F.count(F.when(n > LONG_LINE_CHARS, 1)).alias("long_lines"))


def words_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Per read note file: lines, empty lines, tokens, non-empty tokens and distinct tokens."""
    land = landing(spark, root)
    lines = note_lines(land)
    per_line = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("value") == "", 1)).alias("empty_lines"),
        F.sum(token_count(F.col("value"))).cast("long").alias("tokens"),
        F.sum(empty_token_count(F.col("value"))).cast("long").alias("_empty"))
    per_word = (explode_tokens(lines, keep=("file_id",)).groupBy("file_id", "word").count()
                .groupBy("file_id").agg(F.count(F.lit(1)).alias("distinct_words")))
    files = note_files(land).select("file_id", "file_name", "batch_id")
    zero = F.lit(0).cast("long")
    out = files.join(per_line, "file_id", "left").join(per_word, "file_id", "left")
    return out.select(
        "file_id", "file_name", "batch_id",
        F.coalesce("lines", zero).alias("lines"), F.coalesce("empty_lines", zero).alias("empty_lines"),
        F.coalesce("tokens", zero).alias("tokens"),
        (F.coalesce("tokens", zero) - F.coalesce("_empty", zero)).alias("nonempty_tokens"),
        F.coalesce("distinct_words", zero).alias("distinct_words"))


def approx_distinct_words(spark: SparkSession, root: str, lg_config_k: int = 16) -> DataFrame:
    """Estimated number of distinct tokens from an HLL sketch of fixed size."""
    toks = explode_tokens(_lines(spark, root))
    return toks.agg(hll_distinct(F.col("word"), lg_config_k).cast("double").alias("distinct_words"))


def approx_word_counts(spark: SparkSession, root: str, eps: float = 0.0001,
                       delta: float = 0.001) -> DataFrame:
    """Count of every token estimated from a count-min sketch: never under the true count."""
    toks = explode_tokens(_lines(spark, root))
    width, depth = sketch_shape(eps, delta)
    sketch = count_min_sketch(toks, "word", width, depth)
    est = estimate_counts(toks.select("word").distinct(), "word", sketch, width, depth)
    return est.select("word", F.col("est_count").cast("long").alias("est_count"))


def approx_top_words(spark: SparkSession, root: str, share: float = 0.001, tracked: int = 100_000) -> DataFrame:
    """Heavy hitters: tokens whose estimated count reaches ``share`` of all tokens.

    One frequent-items summary of at most ``tracked`` tokens finds them, whatever the vocabulary.
    """
    summary = explode_tokens(_lines(spark, root)).agg(
        F.count(F.lit(1)).alias("total"),
        F.expr(f"approx_top_k(word, {math.ceil(2 / share)}, {tracked})").alias("top"))
    return (summary.select("total", F.inline("top")).where(F.col("count") >= F.col("total") * share)
            .select(F.col("item").alias("word"), F.col("count").cast("double").alias("est_count")))


# DuckDB statements of what the jobs above return, over views named after the landing tables.
TEXT_LINE_INGEST_SQL = LANDING_SQL + """
SELECT file_id, line_no, batch_id, value FROM lines"""

LINE_TOKEN_ARRAYS_SQL = LANDING_SQL + """
SELECT file_id, line_no, string_split(value, ' ') AS tokens FROM lines"""

LINE_TOKENS_SQL = LANDING_SQL + """
SELECT file_id, line_no, (generate_subscripts(string_split(value, ' '), 1) - 1)::INTEGER AS position,
       unnest(string_split(value, ' ')) AS word
FROM lines"""

WORD_COUNT_SQL = LANDING_SQL + """
SELECT word, count(*)::BIGINT AS count FROM toks GROUP BY word"""

WORD_COUNTS_PER_BATCH_SQL = LANDING_SQL + """
SELECT batch_id, word, count(*)::BIGINT AS count FROM toks GROUP BY ALL"""

_WORD_LOG_SQL = """
, per AS (SELECT batch_id, word, count(*) AS n FROM toks GROUP BY ALL)
, upd AS (SELECT batch_id, word, sum(n) OVER (PARTITION BY word ORDER BY batch_id)::BIGINT AS count FROM per)"""

WORD_COUNT_UPDATE_LOG_SQL = LANDING_SQL + _WORD_LOG_SQL + """
SELECT batch_id, word, count FROM upd"""

WORD_TOTALS_MERGE_SQL = LANDING_SQL + _WORD_LOG_SQL + """
SELECT word, arg_max(count, batch_id) AS count, max(batch_id) AS last_batch_id FROM upd GROUP BY word"""

WORD_COUNT_PER_DAY_SQL = LANDING_SQL + """
SELECT make_timestamp(pus)::DATE AS day, word, count(*)::BIGINT AS count FROM toks GROUP BY ALL"""

WORD_FIRST_SEEN_SQL = LANDING_SQL + """
, per AS (SELECT batch_id, word, count(*) AS n FROM toks GROUP BY ALL)
, hours AS (SELECT batch_id, min(batch_hour) AS batch_hour FROM files
            WHERE is_read AND folder = '/landing/notes/incoming' GROUP BY 1)
SELECT p.word, min(p.batch_id) AS first_batch_id, min(h.batch_hour) FILTER (WHERE p.batch_id = f.b) AS first_batch_hour,
       arg_min(p.n, p.batch_id)::BIGINT AS first_count
FROM per p JOIN (SELECT word, min(batch_id) AS b FROM per GROUP BY 1) f USING (word)
JOIN hours h ON h.batch_id = p.batch_id
GROUP BY p.word"""

DISTINCT_WORDS_RUNNING_SQL = LANDING_SQL + """
, firsts AS (SELECT word, min(batch_id) AS batch_id FROM toks GROUP BY 1)
, b AS (SELECT DISTINCT batch_id FROM files WHERE is_read AND folder = '/landing/notes/incoming')
, n AS (SELECT b.batch_id, count(f.word) AS new_words FROM b LEFT JOIN firsts f USING (batch_id) GROUP BY 1)
SELECT batch_id, sum(new_words) OVER (ORDER BY batch_id)::BIGINT AS distinct_words, new_words::BIGINT AS new_words
FROM n"""

TOP_WORDS_SQL = LANDING_SQL + """
, c AS (SELECT word, count(*) AS count FROM toks GROUP BY 1)
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY count DESC, word))::INTEGER AS rank, word, count::BIGINT AS count,
         count / sum(count) OVER () AS share
  FROM c) WHERE rank <= 100"""

DISTINCT_NOTE_LINES_SQL = LANDING_SQL + """
SELECT value, arg_min(file_id, (batch_id, pus, file_id, line_no)) AS first_file_id,
       arg_min(line_no, (batch_id, pus, file_id, line_no)) AS first_line_no, count(*)::BIGINT AS occurrences
FROM lines GROUP BY value"""

EMPTY_TOKEN_SOURCES_SQL = LANDING_SQL + """
, c AS (SELECT batch_id, value,
          CASE WHEN value = '' THEN 'empty' WHEN regexp_full_match(value, ' +') THEN 'blank'
               WHEN starts_with(value, ' ') OR ends_with(value, ' ') THEN 'edge'
               WHEN contains(value, '  ') THEN 'doubled' END AS cls,
          len(list_filter(string_split(value, ' '), lambda t: t = '')) AS empties
        FROM lines)
, b AS (SELECT DISTINCT batch_id FROM files WHERE is_read AND folder = '/landing/notes/incoming')
SELECT b.batch_id, count(*) FILTER (WHERE cls = 'empty')::BIGINT AS empty_lines,
       count(*) FILTER (WHERE cls = 'blank')::BIGINT AS blank_lines,
       count(*) FILTER (WHERE cls = 'edge')::BIGINT AS edge_spaced_lines,
       count(*) FILTER (WHERE cls = 'doubled')::BIGINT AS doubled_space_lines,
       coalesce(sum(empties), 0)::BIGINT AS empty_tokens
FROM b LEFT JOIN c USING (batch_id) GROUP BY b.batch_id"""

LINE_LENGTH_PROFILE_SQL = LANDING_SQL + """
SELECT batch_id, count(*)::BIGINT AS lines, sum(length(value))::BIGINT AS total_chars,
       max(length(value))::INTEGER AS max_chars, count(*) FILTER (WHERE length(value) > 10000)::BIGINT AS long_lines
FROM lines GROUP BY batch_id"""

WORDS_PER_FILE_SQL = LANDING_SQL + """
, l AS (SELECT file_id, count(*) AS lines, count(*) FILTER (WHERE value = '') AS empty_lines FROM lines GROUP BY 1)
, t AS (SELECT file_id, count(*) AS tokens, count(*) FILTER (WHERE word <> '') AS nonempty_tokens,
               count(DISTINCT word) AS distinct_words FROM toks GROUP BY 1)
SELECT f.file_id, f.file_name, f.batch_id, coalesce(l.lines, 0)::BIGINT AS lines,
       coalesce(l.empty_lines, 0)::BIGINT AS empty_lines, coalesce(t.tokens, 0)::BIGINT AS tokens,
       coalesce(t.nonempty_tokens, 0)::BIGINT AS nonempty_tokens, coalesce(t.distinct_words, 0)::BIGINT AS distinct_words
FROM files f LEFT JOIN l USING (file_id) LEFT JOIN t USING (file_id)
WHERE f.is_read AND f.folder = '/landing/notes/incoming'"""
