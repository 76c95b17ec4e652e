"""Streaming sinks.

File sinks (CSV, Parquet) only append. They record every committed micro-batch in a manifest
under the output folder, and readers that read the folder as a whole see committed files
only, so a micro-batch replayed after a crash never shows twice. A checkpoint and its output
folder form a pair: a new checkpoint over an old output folder would skip batch ids already
in the manifest, so both are always passed together and neither is ever deleted here.

The batch log is for aggregates in update or complete mode, which file sinks refuse: each
micro-batch is written by ``foreachBatch`` under ``batch_id=N``, replacing an earlier attempt
of the same batch, which makes an at-least-once replay idempotent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def _writer(stream: DataFrame, checkpoint: str, mode: str, trigger: dict | None,
            name: str | None):
    w = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if trigger:
        w = w.trigger(**trigger)
    if name:
        w = w.queryName(name)
    return w


def csv_stream_sink(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                    name: str | None = None) -> StreamingQuery:
    """Append each micro-batch as CSV files (no header, dates as yyyy-MM-dd, null as empty)."""
    return _writer(stream, checkpoint, "append", trigger, name).format("csv").start(path)


def parquet_stream_sink(stream: DataFrame, path: str, checkpoint: str,
                        partition_by: tuple[str, ...] = (), trigger: dict | None = None,
                        name: str | None = None) -> StreamingQuery:
    """Append each micro-batch as Parquet files, optionally partitioned by columns."""
    w = _writer(stream, checkpoint, "append", trigger, name).format("parquet")
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w.start(path)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``path/batch_id=N``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def batch_log_sink(stream: DataFrame, path: str, checkpoint: str, mode: str,
                   trigger: dict | None = None, name: str | None = None,
                   after_write: Callable[[int], None] | None = None) -> StreamingQuery:
    """Log what every micro-batch emits in ``mode`` (append, update or complete).

    ``after_write`` runs after a batch is written and before Spark records it as done; an
    exception there leaves the batch to be run again on restart.
    """
    def handle(df: DataFrame, batch_id: int) -> None:
        write_batch(df, path, batch_id)
        if after_write is not None:
            after_write(batch_id)

    return _writer(stream, checkpoint, mode, trigger, name).foreachBatch(handle).start()


def read_batch_log(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a batch log back, with ``batch_id`` as a long column."""
    r = spark.read
    if schema:
        r = r.schema(schema)
    df = r.parquet(path)
    return df.withColumn("batch_id", F.col("batch_id").cast("long"))
