"""Streaming sources.

* A **watched folder** is read with Spark's file source: every new file is read once, files
  are tracked by path (a rewrite under a used name is not read again; a copy under a new name
  is), and the set of files of each micro-batch is recorded in the checkpoint, so a restarted
  query replays exactly the same input. The source is parallel and replayable, unlike a
  socket, which is why lines come from a folder of text files.
* A **table stream** reads one landing table as a stream, which lets the streaming jobs run
  over a recorded landing zone with the same sinks and checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.orders import ORDER_SCHEMA
from landfall.functions.tokens import strip_cr
from landfall.plans.records import decode_records

LINE_SCHEMA = "file_id bigint, line_no int, value string"

# Spark's file source leaves out files that are this much older than the newest one it has seen,
# unread ones too, so the default lies beyond any file's age. It also remembers the paths it has
# read for as long, at some hundred bytes of driver memory each: a job that reads very many files
# and gets none late may pass a shorter age.
MAX_FILE_AGE = "36500d"


def _reader(spark: SparkSession, max_files_per_trigger: int | None,
            max_file_age: str = MAX_FILE_AGE):
    r = spark.readStream.option("maxFileAge", max_file_age)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r


def json_stream_source(spark: SparkSession, path: str, schema: str = ORDER_SCHEMA,
                       max_files_per_trigger: int | None = None,
                       max_file_age: str = MAX_FILE_AGE) -> DataFrame:
    """Spark's JSON reader over a watched folder, under a declared (never inferred) schema."""
    return _reader(spark, max_files_per_trigger, max_file_age).schema(schema).json(path)


def line_stream_source(spark: SparkSession, path: str,
                       max_files_per_trigger: int | None = None,
                       max_file_age: str = MAX_FILE_AGE) -> DataFrame:
    """One row per line of each new text file: ``value`` (trailing CR removed) and the file path."""
    raw = _reader(spark, max_files_per_trigger, max_file_age).text(path)
    return raw.select(strip_cr(F.col("value")).alias("value"),
                      F.col("_metadata.file_path").alias("file_path"))


def order_record_stream(spark: SparkSession, path: str,
                        max_files_per_trigger: int | None = None,
                        max_file_age: str = MAX_FILE_AGE) -> DataFrame:
    """Typed order records of each new JSON-lines file in a watched folder.

    Lines are read as text and decoded under the declared schema by
    :func:`landfall.functions.orders.decode_order_lines`, so a field of the wrong JSON type is
    null on its own and a broken line becomes an all-null record; blank lines are skipped.
    """
    raw = _reader(spark, max_files_per_trigger, max_file_age).text(path)
    lines = raw.select("value", F.col("_metadata.file_path").alias("file_path"))
    return decode_records(lines)


def table_stream(spark: SparkSession, root: str, table: str, schema: str = LINE_SCHEMA,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A landing table under ``root`` read as a stream, be it one file or a folder of files.

    The path is a pattern because the file source takes a plain path for a folder only.
    """
    return (_reader(spark, max_files_per_trigger).schema(schema)
            .parquet(f"{root.rstrip('/')}/{table}.parque[t]"))


def stream_sql(spark: SparkSession, query: str, **views: DataFrame) -> DataFrame:
    """Register each frame under its view name and run SQL text over them.

    Over streaming frames the result is itself a stream, planned by Spark like any other.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
