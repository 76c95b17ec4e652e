"""Jobs that run Structured Streaming queries over a recorded landing zone.

The line tables are read as streams and joined with the static plan of read files (so
rewritten files give nothing and every record carries its landing batch), then decoded,
transformed and written by the same sinks the live jobs use, with a checkpoint. Each run uses
a fresh output/checkpoint pair under the session's checkpoint folder; the query runs with an
``availableNow`` trigger and the result is read back from what the sink committed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.orders import ORDER_FIELDS, ORDER_SCHEMA, defect_of
from landfall.jobs.landing_sql import LANDING_SQL
from landfall.operators.words import word_count
from landfall.plans.records import arrival_key, decode_records, note_files, order_files
from landfall.session import new_run_folder
from landfall.sources.landing import landing
from landfall.functions.tokens import strip_cr
from landfall.jobs.order_records import ORDER_VIEW_PROJECTION_SQL
from landfall.jobs.order_totals import STATUS_TOTALS_SQL
from landfall.streaming.current_table import CurrentTable
from landfall.streaming.jobs import completed_orders, status_totals
from landfall.streaming.sinks import batch_log_sink, csv_stream_sink, parquet_stream_sink, read_batch_log
from landfall.streaming.sources import stream_sql, table_stream

ONCE = {"availableNow": True}


def order_record_stream_of(spark: SparkSession, root: str, max_files_per_trigger: int | None = None,
                           first_start: dt.datetime | None = None) -> DataFrame:
    """The records of the landing zone's order folder as a stream, tagged with their batch."""
    files = order_files(landing(spark, root), first_start).select(
        "file_id", "batch_id", "processing_at", "landed_at")
    lines = table_stream(spark, root, "order_lines", max_files_per_trigger=max_files_per_trigger)
    return decode_records(lines.join(files, "file_id"))


def note_line_stream_of(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The text lines of the landing zone's note folder as a stream, tagged with their batch."""
    files = note_files(landing(spark, root)).select("file_id", "batch_id", "processing_at")
    lines = table_stream(spark, root, "text_lines", max_files_per_trigger=max_files_per_trigger)
    return lines.join(files, "file_id").withColumn("value", strip_cr(F.col("value")))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def completed_orders_csv_feed(spark: SparkSession, root: str) -> DataFrame:
    """Append records with status exactly COMPLETE to a CSV folder; read back what it holds."""
    run = new_run_folder(spark, "completed-orders-csv")
    _run(csv_stream_sink(completed_orders(order_record_stream_of(spark, root)), f"{run}/out",
                         f"{run}/checkpoint", ONCE))
    return spark.read.schema(ORDER_SCHEMA).csv(f"{run}/out")


def _appended(spark: SparkSession, stream: DataFrame, label: str) -> DataFrame:
    """The rows that a stream appends to a Parquet folder."""
    run = new_run_folder(spark, label)
    _run(parquet_stream_sink(stream, f"{run}/out", f"{run}/checkpoint", trigger=ONCE))
    return spark.read.schema(stream.schema).parquet(f"{run}/out")


def completed_orders_parquet_feed(spark: SparkSession, root: str) -> DataFrame:
    """The completed-order feed as appended Parquet files, types kept exactly."""
    return _appended(spark, completed_orders(order_record_stream_of(spark, root)), "completed-orders-parquet")


def order_json_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Every record of the order folder as a typed row tagged with file, line and batch."""
    records = order_record_stream_of(spark, root)
    return _appended(spark, records.select("file_id", "line_no", "batch_id", *ORDER_FIELDS), "order-ingest")


def text_line_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Each line of a read note file, exactly as written (trailing CR removed)."""
    lines = note_line_stream_of(spark, root)
    return _appended(spark, lines.select("file_id", "line_no", "batch_id", "value"), "line-ingest")


def order_view_sql_projection(spark: SparkSession, root: str, view: str = "orders") -> DataFrame:
    """SQL text over the order stream under a view name; its result is a stream that is appended."""
    records = order_record_stream_of(spark, root).select(*ORDER_FIELDS)
    projected = stream_sql(spark, ORDER_VIEW_PROJECTION_SQL.replace(" orders", f" {view}"), **{view: records})
    return _appended(spark, projected, "order-projection")


def order_archive_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Archive every typed record into Parquet partitioned by order date (null dates in one
    partition for unknown dates)."""
    run = new_run_folder(spark, "order-archive")
    recs = order_record_stream_of(spark, root).select(*ORDER_FIELDS, "batch_id")
    _run(parquet_stream_sink(recs, f"{run}/out", f"{run}/checkpoint",
                             partition_by=("order_date",), trigger=ONCE))
    schema = "order_id bigint, order_customer_id bigint, order_status string, batch_id bigint, order_date date"
    return (spark.read.schema(schema).parquet(f"{run}/out")
            .select("order_date", "order_id", "order_customer_id", "order_status", "batch_id"))


def order_append_batch_log(spark: SparkSession, root: str) -> DataFrame:
    """Every record once, in append mode, into a log partitioned by its landing batch.

    Each micro-batch writes under its own id, so running it again after a crash replaces its
    earlier attempt and nothing else, even if a landing batch spans several micro-batches.
    """
    run = new_run_folder(spark, "order-batch-log")
    recs = order_record_stream_of(spark, root).select("batch_id", *ORDER_FIELDS)

    def write(df: DataFrame, epoch: int) -> None:
        df.write.mode("overwrite").partitionBy("batch_id").parquet(f"{run}/out/epoch={epoch}")

    _run(recs.writeStream.outputMode("append").option("checkpointLocation", f"{run}/checkpoint")
         .trigger(**ONCE).foreachBatch(write).start())
    schema = "order_id bigint, order_date date, order_customer_id bigint, order_status string, epoch bigint, batch_id bigint"
    return spark.read.schema(schema).parquet(f"{run}/out").select("batch_id", *ORDER_FIELDS)


def _last_emitted(log: DataFrame) -> DataFrame:
    last = log.select(F.max("batch_id")).scalar()
    return log.where(F.col("batch_id") == last).drop("batch_id")


def status_totals_in_sql(spark: SparkSession, root: str, view: str = "orders") -> DataFrame:
    """The running status count as SQL text over a streaming view, in complete mode."""
    run = new_run_folder(spark, "status-totals-sql")
    counts = stream_sql(spark, STATUS_TOTALS_SQL.replace(" orders", f" {view}"),
                        **{view: order_record_stream_of(spark, root).select(*ORDER_FIELDS)})
    _run(batch_log_sink(counts, f"{run}/log", f"{run}/checkpoint", "complete", ONCE))
    return _last_emitted(read_batch_log(spark, f"{run}/log")).select("order_status", "total")


def word_count_complete(spark: SparkSession, root: str) -> DataFrame:
    """Running word count of the note stream in complete mode; the table after the last batch."""
    run = new_run_folder(spark, "word-count")
    counts = word_count(note_line_stream_of(spark, root))
    _run(batch_log_sink(counts, f"{run}/log", f"{run}/checkpoint", "complete", ONCE))
    return _last_emitted(read_batch_log(spark, f"{run}/log")).select("word", "count")


def _current(spark: SparkSession, stream: DataFrame, keys: list[str], values: list[Column], label: str) -> DataFrame:
    """Aggregates of a stream per key, as they stand after its last micro-batch: kept in checkpointed
    state, and merged into a stored table by each micro-batch that touches them."""
    run = new_run_folder(spark, label)
    current = stream.groupBy(*keys).agg(*values)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in current.schema)
    table = CurrentTable(spark, f"{run}/table", schema, keys)
    _run(current.writeStream.outputMode("update").option("checkpointLocation", f"{run}/checkpoint")
         .trigger(**ONCE).foreachBatch(table.merge).start())
    return table.rows().drop("changed_by")


def customer_running_count(spark: SparkSession, root: str) -> DataFrame:
    """Records per customer as update-mode state, merged into a current table."""
    return _current(spark, order_record_stream_of(spark, root), ["order_customer_id"],
                    [F.count(F.lit(1)).alias("total")], "customer-counts")


def customer_status_totals(spark: SparkSession, root: str) -> DataFrame:
    """Records per customer and status as update-mode state, merged into a current table."""
    return _current(spark, order_record_stream_of(spark, root), ["order_customer_id", "order_status"],
                    [F.count(F.lit(1)).alias("total")], "customer-status-counts")


def _attempt(spark: SparkSession, start) -> tuple[str | None, str | None, bool]:
    """Start a query; return (error condition, SQLSTATE, whether anything was committed)."""
    try:
        q = start()
    except AnalysisException as e:
        return e.getCondition(), e.getSqlState(), False
    q.stop()
    return None, None, True


def status_totals_append_rejected(spark: SparkSession, root: str) -> DataFrame:
    """Start the running status count in append mode without a watermark: Spark refuses it
    before any batch runs. One row describes the refusal."""
    run = new_run_folder(spark, "status-append")
    totals = status_totals(order_record_stream_of(spark, root))
    cond, state, _ = _attempt(spark, lambda: batch_log_sink(
        totals, f"{run}/log", f"{run}/checkpoint", "append", ONCE))
    return spark.createDataFrame([("append", cond, state)],
                                 "output_mode string, error_class string, sqlstate string")


def status_totals_file_sink_rejected(spark: SparkSession, root: str) -> DataFrame:
    """Start the running status count in complete and update mode against CSV and Parquet
    folders: file sinks only append, so every start is refused."""
    totals = status_totals(order_record_stream_of(spark, root))
    rows = []
    for sink in ("csv", "parquet"):
        for mode in ("complete", "update"):
            run = new_run_folder(spark, f"status-{sink}-{mode}")
            cond, _, _ = _attempt(spark, lambda s=sink, m=mode, r=run: (
                totals.writeStream.format(s).outputMode(m)
                .option("checkpointLocation", f"{r}/checkpoint").trigger(**ONCE)
                .start(f"{r}/out")))
            rows.append((sink, mode, cond))
    return spark.createDataFrame(rows, "sink string, output_mode string, error_class string")


# DuckDB statements of what the jobs above return, over views named after the landing tables.
COMPLETED_ORDERS_FEED_SQL = LANDING_SQL + """
SELECT order_id, order_date, order_customer_id, order_status FROM recs WHERE order_status = 'COMPLETE'"""

ORDER_ARCHIVE_BY_DATE_SQL = LANDING_SQL + """
SELECT order_date, order_id, order_customer_id, order_status, batch_id FROM recs"""

ORDER_APPEND_BATCH_LOG_SQL = LANDING_SQL + """
SELECT batch_id, order_id, order_date, order_customer_id, order_status FROM recs"""

STATUS_TOTALS_SQL_RESULT_SQL = LANDING_SQL + """
SELECT order_status, count(*)::BIGINT AS total FROM recs GROUP BY 1"""

CUSTOMER_RUNNING_COUNT_SQL = LANDING_SQL + """
SELECT order_customer_id, count(*)::BIGINT AS total FROM recs GROUP BY 1"""

CUSTOMER_STATUS_TOTALS_SQL = LANDING_SQL + """
SELECT order_customer_id, order_status, count(*)::BIGINT AS total FROM recs GROUP BY ALL"""


def approx_distinct_orders_per_status(spark: SparkSession, root: str, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct order ids per status from one HLL sketch per status in the stream's state.

    A sketch has a fixed size (2^k buckets) whatever the number of orders; repeats never change
    it. Relative error is about 0.4%.
    """
    sketches = _current(spark, order_record_stream_of(spark, root), ["order_status"],
                        [F.hll_sketch_agg("order_id", lg_config_k).alias("sketch")], "distinct-orders")
    return sketches.select("order_status", F.hll_sketch_estimate("sketch").cast("double").alias("orders"))


def typed_ingest_with_quarantine(spark: SparkSession, root: str) -> str:
    """Split the order stream into a clean typed table and a quarantine of defective raw lines.

    Each micro-batch writes under its own id in both folders, so a replayed one replaces its
    earlier attempt and no line lands in both or neither.
    Returns the run folder holding ``clean`` and ``quarantine``.
    """
    run = new_run_folder(spark, "typed-ingest")
    files = order_files(landing(spark, root)).select("file_id", "batch_id")
    recs = decode_records(table_stream(spark, root, "order_lines").join(files, "file_id"),
                          keep_value=True)
    checked = recs.withColumn("defect", defect_of(F.struct(*[F.col(c) for c in recs.columns])))
    # Rows are kept in memory for both writes. Raw lines, most of their bytes, are for the quarantine only.
    checked = checked.select("file_id", "line_no", "batch_id", *ORDER_FIELDS, "defect",
                             F.when(F.col("defect").isNotNull(), F.col("value")).alias("value"))

    def write(df: DataFrame, epoch: int) -> None:
        df.persist()
        try:
            for name, part in (("clean", df.where(F.col("defect").isNull())
                                .select("file_id", "line_no", "batch_id", *ORDER_FIELDS)),
                               ("quarantine", df.where(F.col("defect").isNotNull())
                                .select("file_id", "line_no", "batch_id", "value", "defect"))):
                part.write.mode("overwrite").partitionBy("batch_id").parquet(f"{run}/{name}/epoch={epoch}")
        finally:
            df.unpersist()

    _run(checked.writeStream.outputMode("append").option("checkpointLocation", f"{run}/checkpoint")
         .trigger(**ONCE).foreachBatch(write).start())
    return run


def order_typed_ingest_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine folder of the streaming typed ingest: defective raw lines and defect."""
    run = typed_ingest_with_quarantine(spark, root)
    schema = "file_id bigint, line_no int, value string, defect string, epoch bigint, batch_id bigint"
    return (spark.read.schema(schema).parquet(f"{run}/quarantine")
            .select("file_id", "line_no", "batch_id", "value", "defect"))


def distinct_note_lines(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct note line with its first occurrence and number of occurrences."""
    first = F.min_by(F.struct(F.col("file_id").alias("first_file_id"), F.col("line_no").alias("first_line_no")),
                     arrival_key())
    lines = _current(spark, note_line_stream_of(spark, root), ["value"],
                     [first.alias("first"), F.count(F.lit(1)).alias("occurrences")], "distinct-lines")
    return lines.select("value", "first.*", "occurrences")
