"""The per-batch watermark on hand-made times."""

import datetime as dt

from landfall.operators.windows import watermark_by_batch


def test_watermark_by_batch_keeps_empty_batches_in_the_count(spark):
    day = 86_400_000_000
    t = [dt.datetime(2024, 3, d, tzinfo=dt.timezone.utc) for d in (1, 5, 2)]
    rows = spark.createDataFrame([(0, t[0]), (0, t[1]), (2, t[2])], "batch_id long, ts timestamp")
    batches = spark.createDataFrame([(b,) for b in range(4)], "batch_id long")
    marks = {r.batch_id: r for r in watermark_by_batch(batches, rows, "ts", 2 * day).collect()}
    m5 = int(t[1].timestamp() * 1_000_000)
    assert [marks[b].max_seen for b in range(4)] == [m5] * 4
    assert marks[0].watermark is None and marks[1].watermark == m5 - 2 * day
    assert marks[1].drop_before is None and marks[2].drop_before == m5 - 2 * day
