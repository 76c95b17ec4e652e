"""How orders and customers behave over time, and what rewritten files would have told of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions.orders import ORDER_FIELDS
from landfall.functions.timeparts import utc_date
from landfall.jobs.landing_sql import LANDING_SQL
from landfall.operators.dedup import first_by
from landfall.plans.file_plan import mark_read
from landfall.plans.records import decode_records, order_records
from landfall.sources.landing import ORDERS_FOLDER, landing

_HOUR_MICROS = 3_600_000_000


def order_completion_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day on which orders first arrived, how many there were and how many reached COMPLETE
    within an hour, a day, a week and at all, by the processing time of their files."""
    records = order_records(landing(spark, root)).where(F.col("order_id").isNotNull())
    orders = records.groupBy("order_id").agg(
        F.min("processing_at").alias("started"),
        F.min(F.when(F.col("order_status") == "COMPLETE", F.col("processing_at"))).alias("completed"))
    took = F.unix_micros("completed") - F.unix_micros("started")

    def within(hours: int, name: str):
        return F.count(F.when(took <= hours * _HOUR_MICROS, 1)).alias(name)

    return orders.groupBy(utc_date(F.col("started")).alias("start_date")).agg(
        F.count(F.lit(1)).alias("orders"), within(1, "within_1h"), within(24, "within_1d"),
        within(168, "within_7d"), F.count("completed").alias("ever"))


def customer_order_sessions(spark: SparkSession, root: str, gap_days: int = 3) -> DataFrame:
    """Each customer's order dates in sessions, a new one after gap_days or more without an order.

    Only a customer's distinct dates are put in order, so one with very many orders costs no more
    than one with an order a day.
    """
    fields = ["order_customer_id", "order_date", "order_id"]
    orders = order_records(landing(spark, root)).select(*fields).dropna().distinct()
    by_date = Window.partitionBy("order_customer_id").orderBy("order_date")
    gap = F.datediff("order_date", F.lag("order_date").over(by_date))
    starts = orders.select(*fields[:2]).distinct().withColumn(
        "_start", F.when(gap.isNull() | (gap >= gap_days), F.col("order_date")))
    dates = starts.withColumn("session_start", F.max("_start").over(by_date)).drop("_start")
    session = ["order_customer_id", "session_start"]
    spans = dates.groupBy(*session).agg(F.max("order_date").alias("session_end"),
                                        F.count(F.lit(1)).alias("active_days"))
    per_session = (orders.join(dates, fields[:2]).select(*session, "order_id").distinct()
                   .groupBy(*session).agg(F.count(F.lit(1)).alias("orders")))
    return spans.join(per_session, session).select(*session, "session_end", "active_days", "orders")


def rewritten_file_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Order records that only rewritten, hence unread, files hold, ready to append to the archive.

    A record is lost if no record that was read has the same four fields, null equal to null. Of
    equal lost ones the first to land stays.
    """
    land = landing(spark, root)
    files = mark_read(land.landed_files().where(F.col("folder") == ORDERS_FOLDER))
    unread = files.where(~F.col("is_read")).select("file_id", "file_name", "landed_at")
    missed = decode_records(land.order_lines().join(unread, "file_id")).where(F.col("order_id").isNotNull())
    first = first_by(missed, ORDER_FIELDS, F.struct("landed_at", "file_id", "line_no"),
                     ["file_id", "line_no", "file_name"])
    known = order_records(land).select(*[F.col(c).alias(f"known_{c}") for c in ORDER_FIELDS]).distinct()
    same = [F.col(c).eqNullSafe(F.col(f"known_{c}")) for c in ORDER_FIELDS]
    return first.join(known, same, "left_anti").select("file_id", "line_no", "file_name", *ORDER_FIELDS)


# DuckDB statements of what the jobs above return, over views named after the landing tables.
ORDER_COMPLETION_COHORTS_SQL = LANDING_SQL + """
, o AS (SELECT order_id, min(pus) AS s, min(pus) FILTER (WHERE order_status = 'COMPLETE') AS c
        FROM recs WHERE order_id IS NOT NULL GROUP BY 1)
SELECT make_timestamp(s)::DATE AS start_date, count(*)::BIGINT AS orders,
       count(*) FILTER (WHERE c - s <= 3600000000)::BIGINT AS within_1h,
       count(*) FILTER (WHERE c - s <= 86400000000)::BIGINT AS within_1d,
       count(*) FILTER (WHERE c - s <= 604800000000)::BIGINT AS within_7d, count(c)::BIGINT AS ever
FROM o GROUP BY 1"""

CUSTOMER_ORDER_SESSIONS_SQL = LANDING_SQL + """
, r AS (SELECT DISTINCT order_customer_id, order_date, order_id FROM recs
        WHERE order_customer_id IS NOT NULL AND order_date IS NOT NULL AND order_id IS NOT NULL)
, g AS (SELECT *, order_date - lag(order_date) OVER (PARTITION BY order_customer_id ORDER BY order_date) AS gap FROM r)
, n AS (SELECT *, sum(CASE WHEN gap >= 3 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY order_customer_id ORDER BY order_date) AS session FROM g)
SELECT order_customer_id, min(order_date) AS session_start, max(order_date) AS session_end,
       count(DISTINCT order_date)::BIGINT AS active_days, count(DISTINCT order_id)::BIGINT AS orders
FROM n GROUP BY order_customer_id, session"""
