"""Decoding of raw order lines under the declared schema, on hand-made lines."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from landfall.functions.orders import defect_of
from landfall.plans.records import decode_records

# Lines made up for the test, shaped like the order files' JSON lines and their defects.
CASES = [
    ('{"order_id": 71, "order_date": "2024-03-09 00:00:00.0", "order_customer_id": 40, "order_status": "ON_HOLD"}',
     (71, dt.date(2024, 3, 9), 40, "ON_HOLD"), None),
    ('{"order_id": 6, "order_date": "2031-01-17 23:59:59.9", "order_status": "COMPLETE"}',
     (6, dt.date(2031, 1, 17), None, "COMPLETE"), None),
    ('{"order_id": 7, "order_date": "2031-01-17", "order_customer_id": 1, "order_status": "Complete "}',
     (7, dt.date(2031, 1, 17), 1, "Complete "), None),
    ('{"order_id": "8", "order_date": "2024-02-30 00:00:00.0", "order_customer_id": "C-9", "order_status": "X"}',
     (None, None, None, "X"), "bad_field"),
    ('{"order_id": 9.0, "order_date": "17/01/2031", "order_customer_id": 2}',
     (None, None, 2, None), "bad_field"),
    ('{"order_id": 1e3, "order_date": "", "order_status": 5}', (None, None, None, None), "bad_field"),
    ('{"order_id": 99999999999999999999, "order_status": ""}', (None, None, None, ""), "bad_field"),
    ('{"order_id": null, "order_date": null, "order_status": null, "promo_code": "X1"}',
     (None, None, None, None), None),
    ('{"order_status":"CLOSED","order_customer_id":161604,"order_date":"2024-03-02 00:00:00.',
     (None, None, None, None), "malformed"),
    ('notice: the feed was restarted', (None, None, None, None), "malformed"),
    ('{"order_id": 3, "order_date": "2031-01-17T00:00:00"}', (3, None, None, None), "bad_field"),
    ('[1, 2]', (None, None, None, None), "malformed"),
    ('{"order_id": 4} trailing', (None, None, None, None), "malformed"),
    ('{"order_id":-9223372036854775808,"order_date":"2031-01-17 10:11:12","order_status":"\\u0043LOSED"}',
     (-9223372036854775808, dt.date(2031, 1, 17), None, "CLOSED"), None),
    ('{"order_id": 4, "order_status": "A"} {"order_id": 5}', (None, None, None, None), "malformed"),
    ('{"order_id": 4}, {"order_id": 5}', (None, None, None, None), "malformed"),
    ('{"order_id": 4} junk }', (None, None, None, None), "malformed"),
    ('{"order_id": 1, "x": 1, "x": 2, "order_status": "A"}', (1, None, None, "A"), None),
    ('{"order_id": 1, "order_id": "1", "order_status": "A", "order_status": "B"}', (None, None, None, "B"), "bad_field"),
    ('{"order_id": 4}] }', (None, None, None, None), "malformed"),
]


@pytest.fixture(scope="module")
def decoded(spark):
    rows = [(i, line) for i, (line, _, _) in enumerate(CASES)]
    rows += [(100, ""), (101, "   \t ")]
    df = spark.createDataFrame(rows, "line_no int, value string")
    out = decode_records(df, keep_value=True)
    with_defect = out.withColumn("defect", defect_of(F.struct(*out.columns)))
    return {r.line_no: r for r in with_defect.collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_fields_follow_the_parse_rules(decoded, i):
    _, expected, _ = CASES[i]
    r = decoded[i]
    assert (r.order_id, r.order_date, r.order_customer_id, r.order_status) == expected


@pytest.mark.parametrize("i", range(len(CASES)))
def test_defect_classes(decoded, i):
    assert decoded[i].defect == CASES[i][2]


def test_blank_lines_are_not_records(decoded):
    assert 100 not in decoded and 101 not in decoded


def test_missing_and_null_are_not_invalid(decoded):
    r = decoded[7]
    assert r.order_id_state == "missing" and r.order_status_state == "missing"
    assert r.order_customer_id_state == "missing"
    assert decoded[3].order_id_state == "invalid" and decoded[3].order_status_state == "valid"
