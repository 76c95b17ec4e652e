"""Typed order records and note text lines, each tagged with the file and batch it came in.

A **record** is a line of a read order file that is not empty or all white space; its four
fields are decoded by :func:`landfall.functions.orders.decode_order_lines`. A **text line** is a
line of a read note file with its trailing carriage return removed; empty lines count.

Arrival order, used by deduplication and merges, is (batch_id, processing_at, file_id, line_no).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.orders import blank_line, decode_order_lines
from landfall.functions.tokens import strip_cr
from landfall.plans.file_plan import read_files
from landfall.sources.landing import NOTES_FOLDER, ORDERS_FOLDER, Landing

FILE_COLUMNS = ("file_id", "file_name", "batch_id", "batch_hour", "processing_at", "landed_at",
                "size_bytes")


def arrival_key() -> Column:
    """Sort key giving the order in which the stream sees records or lines."""
    return F.struct("batch_id", "processing_at", "file_id", "line_no")


def order_files(land: Landing, first_start: dt.datetime | None = None) -> DataFrame:
    """Read order files with their batch."""
    return read_files(land.landed_files(), land.outages(), ORDERS_FOLDER, first_start).select(
        *FILE_COLUMNS)


def note_files(land: Landing) -> DataFrame:
    """Read note files with their batch."""
    return read_files(land.landed_files(), land.outages(), NOTES_FOLDER).select(*FILE_COLUMNS)


def order_lines_of_read_files(land: Landing, first_start: dt.datetime | None = None) -> DataFrame:
    """All raw lines of read order files (blank ones included) with file and batch columns."""
    files = order_files(land, first_start).drop("size_bytes")
    return land.order_lines().join(files, "file_id")


def decode_records(lines: DataFrame, keep_value: bool = False) -> DataFrame:
    """Decode raw lines into typed records; blank lines are dropped.

    Output keeps every input column except ``value`` (kept when asked), plus is_object, the
    four parsed fields and their validation states.
    """
    body = lines.where(~blank_line(F.col("value")))
    decoded = decode_order_lines(body)
    return decoded if keep_value else decoded.drop("value")


def order_records(land: Landing, first_start: dt.datetime | None = None,
                  keep_value: bool = False) -> DataFrame:
    """Typed records of read order files (see module docstring)."""
    return decode_records(order_lines_of_read_files(land, first_start), keep_value)


def note_lines(land: Landing) -> DataFrame:
    """Text lines of read note files: file columns, line_no and value (CR removed)."""
    files = note_files(land).drop("size_bytes")
    return (land.text_lines().join(files, "file_id")
            .withColumn("value", strip_cr(F.col("value"))))
