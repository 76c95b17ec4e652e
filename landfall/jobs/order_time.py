"""Event-time jobs over the order stream: day windows, watermarks, late data and lateness.

Event time of a record is its order date at 00:00 UTC; records without a date are left out.
The watermark replay follows :mod:`landfall.operators.windows` with a delay of two days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions.timeparts import utc_date, utc_midnight
from landfall.jobs.landing_sql import LANDING_SQL
from landfall.operators.windows import watermark_by_batch, window_count
from landfall.plans.records import order_files, order_records
from landfall.session import new_run_folder
from landfall.sources.landing import landing

DAY_MICROS = 86_400_000_000
# Delay of the event-time watermark of the daily status windows.
WATERMARK_DELAY_MICROS = 2 * DAY_MICROS
# Records whose order date lags their processing day by more than this many days are late.
LATE_AFTER_DAYS = 2


def _dated(spark: SparkSession, root: str) -> DataFrame:
    recs = order_records(landing(spark, root)).where(F.col("order_date").isNotNull())
    return recs.withColumn("event_time", utc_midnight(F.col("order_date")))


def daily_status_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records per status in one-day windows of order date; no late-data cut-off."""
    return window_count(_dated(spark, root), "event_time", "1 day", "order_status")


def weekly_sliding_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records per status in seven-day windows sliding by one day."""
    return window_count(_dated(spark, root), "event_time", "7 days", "order_status",
                        slide="1 day")


def _marks(land, dated_or_counts: DataFrame) -> DataFrame:
    return watermark_by_batch(order_files(land), dated_or_counts, "event_time",
                              WATERMARK_DELAY_MICROS)


def _flag_late(rows: DataFrame, marks: DataFrame) -> DataFrame:
    """Join rows (records or per-batch groups) with their batch's drop threshold."""
    return (rows.join(marks.select("batch_id", "drop_before"), "batch_id")
            .withColumn("window_end_us", F.unix_micros("event_time") + DAY_MICROS)
            .withColumn("dropped", F.coalesce(F.col("window_end_us") <= F.col("drop_before"),
                                              F.lit(False))))


def late_dropped_records(spark: SparkSession, root: str) -> DataFrame:
    """Records the two-day watermark drops as too late, written to a late-data folder
    (partitioned by batch) and read back: the side output of the daily windows."""
    land = landing(spark, root)
    dated = _dated(spark, root)
    rows = _flag_late(dated, _marks(land, dated)).where("dropped").select(
        "file_id", "line_no", "batch_id", "order_date", "order_status",
        F.timestamp_micros("drop_before").alias("watermark_at"))
    folder = new_run_folder(spark, "late-records")
    rows.write.partitionBy("batch_id").parquet(folder)
    schema = ("file_id bigint, line_no int, order_date date, order_status string, "
              "watermark_at timestamp, batch_id bigint")
    return spark.read.schema(schema).parquet(folder).select(
        "file_id", "line_no", "batch_id", "order_date", "order_status", "watermark_at")


def _days_late(spark: SparkSession, root: str) -> DataFrame:
    recs = order_records(landing(spark, root)).where(F.col("order_date").isNotNull())
    pday = utc_date(F.col("processing_at"))
    return (recs.withColumn("processing_date", pday)
            .withColumn("days_late", F.datediff(pday, F.col("order_date"))))


def late_order_records(spark: SparkSession, root: str) -> DataFrame:
    """Records dated more than two days before the day their file was processed."""
    return (_days_late(spark, root).where(F.col("days_late") > LATE_AFTER_DAYS)
            .select("file_id", "line_no", "order_id", "order_status", "order_date",
                    "processing_date", "days_late"))


def order_lateness_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Dated records per days_late with the cumulative share, to size watermark delays."""
    hist = _days_late(spark, root).groupBy("days_late").agg(F.count(F.lit(1)).alias("records"))
    upto = Window.orderBy("days_late").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    return hist.select("days_late", "records",
                       (F.sum("records").over(upto) / F.sum("records").over(everything))
                       .alias("cumulative_share"))


def approx_order_lateness_quantiles(spark: SparkSession, root: str,
                                    accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of days_late per status.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so the memory per
    status is bounded by ``accuracy`` whatever the number of records; the rank error is at
    most records / accuracy.
    """
    q = F.percentile_approx("days_late", [0.5, 0.9, 0.99], accuracy)
    return (_days_late(spark, root).groupBy("order_status")
            .agg(F.count(F.lit(1)).alias("records"), q.alias("_q"))
            .select("order_status", "records", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


# DuckDB statements of what the jobs above return, over views named after the landing tables.
_DATED_SQL = """
, dated AS (SELECT *, epoch_us(order_date::TIMESTAMP) AS eus FROM recs WHERE order_date IS NOT NULL)"""

DAILY_STATUS_WINDOW_COUNTS_SQL = LANDING_SQL + _DATED_SQL + """
SELECT make_timestamp(eus) AS window_start, make_timestamp(eus + 86400000000) AS window_end,
       order_status, count(*)::BIGINT AS total
FROM dated GROUP BY ALL"""

WEEKLY_SLIDING_STATUS_COUNTS_SQL = LANDING_SQL + _DATED_SQL + """
, k AS (SELECT unnest(range(0, 7)) AS k)
SELECT make_timestamp(eus - k * 86400000000) AS window_start,
       make_timestamp(eus - k * 86400000000 + 7 * 86400000000) AS window_end,
       order_status, count(*)::BIGINT AS total
FROM dated, k GROUP BY ALL"""

_WATERMARK_SQL = _DATED_SQL + """
, b AS (SELECT DISTINCT batch_id FROM files WHERE is_read AND folder = '/landing/orders/incoming')
, mx AS (SELECT b.batch_id, max(d.eus) AS m FROM b LEFT JOIN dated d USING (batch_id) GROUP BY 1)
, ms AS (SELECT batch_id, max(m) OVER (ORDER BY batch_id) AS max_seen FROM mx)
, wm AS (SELECT batch_id, max_seen, lag(max_seen) OVER (ORDER BY batch_id) - 172800000000 AS watermark FROM ms)
, wb AS (SELECT batch_id, max_seen, watermark, lag(watermark) OVER (ORDER BY batch_id) AS drop_before FROM wm)
, flagged AS (SELECT d.*, w.drop_before, coalesce(d.eus + 86400000000 <= w.drop_before, false) AS dropped
             FROM dated d JOIN wb w USING (batch_id))"""

DAILY_STATUS_APPEND_WINDOWS_SQL = LANDING_SQL + _WATERMARK_SQL + """
SELECT make_timestamp(eus) AS window_start, make_timestamp(eus + 86400000000) AS window_end,
       order_status, count(*)::BIGINT AS total
FROM flagged
WHERE NOT dropped AND eus + 86400000000 <= (SELECT max(max_seen) FROM wb) - 172800000000
GROUP BY ALL"""

DAILY_STATUS_UPDATE_WINDOWS_SQL = LANDING_SQL + _WATERMARK_SQL + """
, per AS (SELECT batch_id, eus, order_status, count(*) AS n FROM flagged WHERE NOT dropped GROUP BY ALL)
SELECT batch_id, make_timestamp(eus) AS window_start, make_timestamp(eus + 86400000000) AS window_end,
       order_status, sum(n) OVER (PARTITION BY eus, order_status ORDER BY batch_id)::BIGINT AS total
FROM per"""

LATE_DROPPED_RECORDS_SQL = LANDING_SQL + _WATERMARK_SQL + """
SELECT file_id, line_no, batch_id, order_date, order_status, make_timestamp(drop_before) AS watermark_at
FROM flagged WHERE dropped"""

_DAYS_LATE_SQL = """
, late AS (SELECT *, make_timestamp(pus)::DATE AS processing_date,
                  (make_timestamp(pus)::DATE - order_date)::INTEGER AS days_late
           FROM recs WHERE order_date IS NOT NULL)"""

LATE_ORDER_RECORDS_SQL = LANDING_SQL + _DAYS_LATE_SQL + """
SELECT file_id, line_no, order_id, order_status, order_date, processing_date, days_late
FROM late WHERE days_late > 2"""

ORDER_LATENESS_HISTOGRAM_SQL = LANDING_SQL + _DAYS_LATE_SQL + """
, h AS (SELECT days_late, count(*) AS records FROM late GROUP BY 1)
SELECT days_late, records::BIGINT AS records,
       sum(records) OVER (ORDER BY days_late) / sum(records) OVER () AS cumulative_share
FROM h"""
