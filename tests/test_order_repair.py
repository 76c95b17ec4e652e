"""Badly written order fields and unknown ones. All order lines here are made up for the tests."""

import datetime as dt

from landfall.functions.orders import decode_order_lines
from landfall.jobs import order_repair


def _reread(spark, lines):
    rows = spark.createDataFrame([(1, i, 0, v) for i, v in enumerate(lines)], "file_id long, line_no int, batch_id long, value string")
    out = order_repair.reread(decode_order_lines(rows)).orderBy("line_no")
    return [tuple(r) for r in out.drop("file_id", "line_no", "batch_id", "value").collect()]


def test_reread_fields(spark):
    day = dt.date(2024, 5, 7)
    cases = {
        '{"order_id": " 12 ", "order_date": "07/05/2024", "order_customer_id": "C-9", "order_status": "A "}': (12, day, 9, "A ", "repaired"),
        '{"order_id": 12.00, "order_date": " 2024-05-07 01:02:03.0", "order_customer_id": "-9.0"}': (12, day, -9, None, "repaired"),
        '{"order_id": 12.5, "order_date": "2024-05-07", "order_customer_id": null}': (None, day, None, None, "open"),
        '{"order_id": 1.2e1, "order_date": "30/02/2024"}': (None, None, None, None, "open"),
        '{"order_id": "C-12", "order_customer_id": "C-9"}': (None, None, 9, None, "open"),
        '{"order_id": "9223372036854775808", "order_date": ""}': (None, None, None, None, "open"),
        '{"order_id": "7", "order_status": 3}': (7, None, None, None, "open"),
        '{"order_id": "7"': (None, None, None, None, "open"),
    }
    assert _reread(spark, cases) == list(cases.values())


def test_repair_twice_adds_nothing(spark, tmp_path):
    lines = ['{"order_id": 1}', '{"order_id": "2"}', '{"order_id": true}', "x"]
    rows = spark.createDataFrame([(1, i, 0, v) for i, v in enumerate(lines)], "file_id long, line_no int, batch_id long, value string")
    tables = order_repair.OrderIngest(spark, str(tmp_path))
    tables.ingest(decode_order_lines(rows))
    for _ in range(2):
        tables.repair()
        assert sorted((r.order_id, r.part) for r in tables.clean().collect()) == [(1, "ingested"), (2, "repaired")]
        assert sorted(r.value for r in tables.open().collect()) == sorted(lines[2:])


def test_catalog_counts_repeated_and_escaped_keys_once(spark, tmp_path):
    files = [(1, "/landing/orders/incoming", "a.json", dt.datetime(2024, 5, 7, 1), 1), (2, "/landing/orders/incoming", "b.json", dt.datetime(2024, 5, 7, 2), 1)]
    lines = [(1, 1, '{"order_id": 1, "x": 5, "x": null, "y": {"z": 1}}'), (1, 2, '{"\\u0078": null, "Order_ID": ""}'), (2, 1, '{"x": null}'), (2, 2, '{"x": 1')]
    spark.createDataFrame(files, "file_id long, folder string, file_name string, landed_at timestamp, size_bytes long").write.parquet(f"{tmp_path}/landed_files.parquet")
    spark.createDataFrame(lines, "file_id long, line_no int, value string").write.parquet(f"{tmp_path}/order_lines.parquet")
    spark.createDataFrame([], "outage_id long, stopped_at timestamp, resumed_at timestamp, kind string, note string").write.parquet(f"{tmp_path}/job_outages.parquet")
    got = order_repair.unknown_field_catalog(spark, str(tmp_path))
    assert sorted(map(tuple, got.collect())) == [("Order_ID", 1, 1, 1, 0, 0), ("x", 3, 1, 2, 0, 1), ("y", 1, 1, 1, 0, 0)]
