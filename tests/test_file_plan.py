"""The folder watcher's file plan on hand-made landings."""

import datetime as dt


from landfall.plans.file_plan import file_plan

UTC = dt.timezone.utc
O = "/orders"
N = "/notes"


def ts(day, h, m=0, s=0):
    return dt.datetime(2024, 3, day, h, m, s, tzinfo=UTC)


def plan(spark, first_start=None):
    files = spark.createDataFrame([
        (1, O, "a.json", ts(1, 10, 5), 10),
        (2, O, "b.json", ts(1, 10, 50), 0),       # empty file, same hour as 1
        (3, O, "a.json", ts(1, 12), 20),          # rewrite of a.json: never read
        (4, O, "c.json", ts(2, 3, 0), 30),        # lands at the outage start
        (5, O, "d.json", ts(2, 5, 59, 59), 30),   # lands during the outage
        (6, O, "e.json", ts(2, 6, 0), 30),        # lands at the restart instant
        (7, N, "a.json", ts(1, 11), 5),           # same name, other folder: read
        (8, O, "A.json", ts(3, 1), 5),            # names compare with case
    ], "file_id long, folder string, file_name string, landed_at timestamp, size_bytes long")
    outages = spark.createDataFrame([(1, ts(2, 3), ts(2, 6), "crash")],
                                    "outage_id long, stopped_at timestamp, resumed_at timestamp, kind string")
    rows = file_plan(files, outages, first_start).orderBy("file_id").collect()
    return {r.file_id: r for r in rows}


def test_rewrites_are_skipped_and_copies_read(spark):
    p = plan(spark)
    assert [p[i].is_read for i in range(1, 9)] == [True, True, False, True, True, True, True, True]
    assert p[3].batch_id is None


def test_outage_moves_processing_to_the_restart(spark):
    p = plan(spark)
    assert p[4].batch_key == int(ts(2, 6).timestamp()) // 3600
    assert p[5].processing_at == p[4].processing_at
    assert p[6].processing_at == p[4].processing_at
    assert p[1].processing_at == p[1].landed_at


def test_batches_number_hours_per_folder(spark):
    p = plan(spark)
    assert (p[1].batch_id, p[2].batch_id) == (0, 0)
    assert p[4].batch_id == p[5].batch_id == p[6].batch_id == 1
    assert p[8].batch_id == 2
    assert p[7].batch_id == 0


def test_backlog_start_is_one_first_batch(spark):
    p = plan(spark, first_start=ts(2, 4))
    assert p[1].batch_id == p[2].batch_id == 0
    assert p[4].batch_id == 1 and p[8].batch_id == 2


def test_hours_are_utc_whatever_the_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        p = plan(spark)
        assert (p[1].batch_id, p[2].batch_id) == (0, 0)
        assert p[1].batch_key == int(ts(1, 10).timestamp()) // 3600
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
