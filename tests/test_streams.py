"""Live streaming jobs over watched folders, checked batch by batch.

Input files are written one per batch and each batch is one availableNow run from the same
checkpoint, so batch boundaries are exact and every run is also a restart.
"""

import json
import os
import uuid

import pytest
from pyspark.errors import AnalysisException
from landfall.operators.windows import window_count
from landfall.streaming.sinks import batch_log_sink, read_batch_log
from landfall.streaming.sources import json_stream_source, order_record_stream, stream_sql

ONCE = {"availableNow": True}

# Three small order files, made up for these tests; order 2 changes its status, order 9 comes twice.
A = [(1, "ON_HOLD"), (2, "COMPLETE"), (3, "COMPLETE"), (4, "CANCELED"), (5, "ON_HOLD")]
B = [(6, "BACKORDERED"), (2, "CANCELED"), (7, "COMPLETE")]
C = [(8, "ON_HOLD"), (6, "COMPLETE"), (9, "BACKORDERED"), (9, "BACKORDERED")]


def order_file(rows):
    return "\n".join(json.dumps({"order_id": i, "order_date": "2031-01-17 00:00:00.0",
                                 "order_customer_id": 30 * i, "order_status": s})
                     for i, s in rows)


@pytest.fixture
def run(tmp_path):
    d = tmp_path / uuid.uuid4().hex[:8]
    (d / "in").mkdir(parents=True)
    return str(d)


def land(run, name, text):
    os.makedirs(os.path.join(run, "in"), exist_ok=True)
    with open(os.path.join(run, "in", name), "w") as f:
        f.write(text)


def log_by_batch(spark, path, key, value):
    rows = read_batch_log(spark, path).collect()
    out = {}
    for r in rows:
        out.setdefault(r.batch_id, {})[r[key]] = r[value]
    return out


def latest(log):
    """The last value that a log holds of each key."""
    return {k: v for batch in sorted(log) for k, v in log[batch].items()}


ABC_COMPLETE = {0: {"ON_HOLD": 2, "COMPLETE": 2, "CANCELED": 1},
                1: {"ON_HOLD": 2, "COMPLETE": 3, "CANCELED": 2, "BACKORDERED": 1},
                2: {"ON_HOLD": 3, "COMPLETE": 4, "CANCELED": 2, "BACKORDERED": 3}}
ABC_UPDATE = {0: {"ON_HOLD": 2, "COMPLETE": 2, "CANCELED": 1},
              1: {"COMPLETE": 3, "CANCELED": 2, "BACKORDERED": 1},
              2: {"ON_HOLD": 3, "COMPLETE": 4, "BACKORDERED": 3}}


def condition_of(start):
    with pytest.raises(AnalysisException) as e:
        start()
    return e.value.getCondition(), e.value.getSqlState()


def test_watermark_drops_late_rows_and_emits_closed_windows_once(spark, run):
    """One micro-batch per input file (no extra empty batches): the late-row filter uses the
    previous batch's watermark, so drops lag the watermark by one batch."""
    schema = "ts timestamp, k string"
    batches = [["2024-01-01 00:10:00", "2024-01-01 05:00:00"], ["2024-01-01 00:20:00"],
               ["2024-01-01 00:30:00"]]
    os.makedirs(f"{run}/in", exist_ok=True)
    key = "spark.sql.streaming.noDataMicroBatches.enabled"
    old = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        events = json_stream_source(spark, f"{run}/in", schema).withWatermark("ts", "1 hour")
        q = batch_log_sink(window_count(events, "ts", "1 hour", "k"), f"{run}/log", f"{run}/ckpt",
                           "append")
        for i, times in enumerate(batches):
            land(run, f"e{i}.json", "\n".join(json.dumps({"ts": t, "k": "x"}) for t in times))
            q.processAllAvailable()
        q.stop()
    finally:
        spark.conf.set(key, old)
    rows = read_batch_log(spark, f"{run}/log").collect()
    assert [(r.batch_id, r.window_start.hour, r.total) for r in rows] == [(1, 0, 2)]


def test_sql_over_a_streaming_view_is_a_stream(spark, run):
    land(run, "file1.json", order_file(A))
    recs = order_record_stream(spark, f"{run}/in")
    out = stream_sql(spark, "select order_id as id, order_status as status from orders "
                            "where order_status = 'COMPLETE'", orders=recs)
    assert out.isStreaming and out.columns == ["id", "status"]
    counts = stream_sql(spark, "select order_status, count(*) as total from orders group by 1",
                        orders=recs)
    batch_log_sink(counts, f"{run}/log", f"{run}/ckpt", "complete", ONCE).awaitTermination()
    assert log_by_batch(spark, f"{run}/log", "order_status", "total") == {0: ABC_COMPLETE[0]}
