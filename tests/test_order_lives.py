"""Jobs on the lives of orders, on a small landing zone made up for the tests."""

import datetime as dt

import pytest

from landfall.jobs import order_lives

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def zone(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("lives"))
    start = dt.datetime(2024, 5, 1, tzinfo=UTC)
    # File name, hours after the start, and its orders: id, date, customer, status.
    files = [("a", 0, [(1, "2024-05-01", 7, "NEW"), (2, "2024-05-01", 7, "COMPLETE")]),
             ("b", 1, [(1, "2024-05-03", 7, "COMPLETE"), (3, "2024-05-06", 7, "NEW")]),
             ("a", 2, [(2, "2024-05-01", 7, "COMPLETE"), (4, None, 7, "NEW"), (4, None, 7, "NEW")]),
             ("c", 30, [(3, "2024-05-06", 7, "COMPLETE"), (5, "2024-05-09", None, "NEW")])]
    spark.createDataFrame([(i, "/landing/orders/incoming", n, start + dt.timedelta(hours=h), 9) for i, (n, h, _) in enumerate(files)],
                          "file_id long, folder string, file_name string, landed_at timestamp, size_bytes long"
                          ).write.parquet(f"{root}/landed_files.parquet")
    spark.createDataFrame([], "outage_id long, stopped_at timestamp, resumed_at timestamp, kind string"
                          ).write.parquet(f"{root}/job_outages.parquet")
    lines = spark.createDataFrame([(i, n + 1, *o) for i, (_, _, orders) in enumerate(files) for n, o in enumerate(orders)],
                                  "file_id long, line_no int, order_id long, order_date string, order_customer_id long, order_status string")
    (lines.selectExpr("file_id", "line_no", "to_json(struct(order_id, order_date, order_customer_id, order_status)) as value")
     .write.parquet(f"{root}/order_lines.parquet"))
    return root


def found(df):
    return sorted(tuple(str(v) if isinstance(v, dt.date) else v for v in r) for r in df.collect())


def test_completions_by_first_day(spark, zone):
    # 1 completes after an hour, 2 at once, 3 after 29 hours; 5 starts a day later and never does.
    assert found(order_lives.order_completion_cohorts(spark, zone)) == [("2024-05-01", 3, 2, 2, 3, 3), ("2024-05-02", 1, 0, 0, 0, 0)]


def test_three_days_without_an_order_start_a_session(spark, zone):
    assert found(order_lives.customer_order_sessions(spark, zone)) == [
        (7, "2024-05-01", "2024-05-03", 2, 2), (7, "2024-05-06", "2024-05-06", 1, 1)]


def test_only_records_unknown_otherwise_are_recovered(spark, zone):
    assert found(order_lives.rewritten_file_recovery(spark, zone)) == [(2, 2, "a", 4, None, 7, "NEW")]
