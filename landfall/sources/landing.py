"""The landing zone as tables.

A landing zone has two watched folders, one of JSON-lines order files and one of plain-text
note files. Its history is kept in four tables under one directory:

* ``landed_files``: one row per file that became visible in a folder;
* ``order_lines`` / ``text_lines``: one row per raw line of an order / note file;
* ``job_outages``: the intervals in which the stream jobs were stopped.

The readers select only the columns a job needs so that Parquet scans stay pruned.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Folder names of the two watched folders, as recorded in landed_files.folder.
ORDERS_FOLDER = "/landing/orders/incoming"
NOTES_FOLDER = "/landing/notes/incoming"


@dataclass(frozen=True)
class Landing:
    """Lazy handles on the landing tables under one directory."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet")

    def landed_files(self) -> DataFrame:
        return self.table("landed_files").select(
            "file_id", "folder", "file_name", "landed_at", "size_bytes")

    def order_lines(self) -> DataFrame:
        return self.table("order_lines").select("file_id", "line_no", "value")

    def text_lines(self) -> DataFrame:
        return self.table("text_lines").select("file_id", "line_no", "value")

    def outages(self) -> DataFrame:
        return self.table("job_outages").select(
            "outage_id", "stopped_at", "resumed_at", "kind")


def landing(spark: SparkSession, root: str) -> Landing:
    return Landing(spark, root)
