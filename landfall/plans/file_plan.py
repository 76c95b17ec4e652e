"""Which landed files the folder watcher reads, when, and in which micro-batch.

Rules, per watched folder:

* A file is **read** unless an earlier file of the same folder (by ``landed_at``, then
  ``file_id``) has the same name: the watcher tracks files by path, so a rewrite under a used
  name is never read again. A copy under a new name is read.
* Its **processing time** is its landing time, or the restart time of the outage during which
  it landed: files landing while the job is down are picked up when it resumes.
* A **batch** is the set of read files whose processing time falls in one UTC clock hour;
  batches are numbered 0, 1, 2, ... in time order, separately per folder.

The outage lookup is a range join. It is written as an equi-join on the UTC hour (each outage
is expanded to the hours it spans), so it never needs a nested-loop join or a broadcast of
unchecked size. The batch numbering ranks the distinct batch hours, a table bounded by the
time span rather than by the data, and joins the rank back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_HOUR = 3_600_000_000


def _hour_index(ts):
    return F.floor(F.unix_micros(ts) / _HOUR)


def processing_times(files: DataFrame, outages: DataFrame) -> DataFrame:
    """Add ``processing_at``: ``resumed_at`` of the outage whose [stopped_at, resumed_at)
    holds ``landed_at``, else ``landed_at``."""
    outage_hours = (outages
                    .where(F.col("resumed_at") > F.col("stopped_at"))
                    .select("stopped_at", "resumed_at",
                            F.explode(F.sequence(
                                _hour_index(F.col("stopped_at")),
                                F.floor((F.unix_micros(F.col("resumed_at")) - 1) / _HOUR)))
                            .alias("_hour")))
    f = files.withColumn("_hour", _hour_index(F.col("landed_at")))
    joined = f.join(
        outage_hours,
        (f["_hour"] == outage_hours["_hour"])
        & (f["landed_at"] >= outage_hours["stopped_at"])
        & (f["landed_at"] < outage_hours["resumed_at"]),
        "left")
    return (joined
            .withColumn("processing_at", F.coalesce(F.col("resumed_at"), F.col("landed_at")))
            .drop(outage_hours["_hour"]).drop(f["_hour"])
            .drop("stopped_at", "resumed_at"))


def mark_read(files: DataFrame) -> DataFrame:
    """Add ``is_read``: false for a file whose name an earlier file of its folder already used."""
    first = Window.partitionBy("folder", "file_name").orderBy("landed_at", "file_id")
    return files.withColumn("is_read", F.row_number().over(first) == 1)


def number_batches(read_files: DataFrame, first_start: dt.datetime | None = None) -> DataFrame:
    """Add ``batch_key`` (UTC hour index of processing time), ``batch_hour`` and ``batch_id``.

    With ``first_start``, the job is taken to start for the first time at that instant: every
    file processed before it forms one backlog batch 0, and later hours follow as usual.
    """
    key = _hour_index(F.col("processing_at"))
    if first_start is not None:
        start = F.lit(first_start).cast("timestamp")
        key = F.when(F.col("processing_at") < start, _hour_index(start) - 1).otherwise(key)
    keyed = read_files.withColumn("batch_key", key)
    hours = keyed.select("folder", "batch_key").distinct()
    ranked = hours.withColumn(
        "batch_id",
        (F.row_number().over(Window.partitionBy("folder").orderBy("batch_key")) - 1).cast("long"))
    return (keyed.join(ranked, ["folder", "batch_key"])
            .withColumn("batch_hour", F.timestamp_micros(F.col("batch_key") * _HOUR)))


def file_plan(landed_files: DataFrame, outages: DataFrame,
              first_start: dt.datetime | None = None) -> DataFrame:
    """One row per landed file: file_id, folder, file_name, landed_at, size_bytes, is_read,
    processing_at, and for read files batch_key, batch_hour and batch_id (null otherwise)."""
    files = mark_read(processing_times(landed_files, outages))
    numbered = number_batches(files.where("is_read"), first_start).select(
        "file_id", "batch_key", "batch_hour", "batch_id")
    return files.join(numbered, "file_id", "left")


def read_files(landed_files: DataFrame, outages: DataFrame, folder: str,
               first_start: dt.datetime | None = None) -> DataFrame:
    """The read files of one folder with their batch."""
    files = mark_read(processing_times(landed_files.where(F.col("folder") == folder), outages))
    return number_batches(files.where("is_read"), first_start)
