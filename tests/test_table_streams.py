"""Streams over landing tables give the same rows however the tables are stored and read."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from landfall.functions.orders import decode_order_lines
from landfall.jobs import stream_runs
from landfall.streaming.sinks import batch_log_sink, read_batch_log
from landfall.streaming.sources import line_stream_source
from tests.compare import rows


@pytest.fixture(scope="module")
def zones(spark, data_dir, tmp_path_factory):
    """The smallest landing zone as single files, and with its line tables as folders of files."""
    single = os.path.join(data_dir, "sf0.001")
    folder = str(tmp_path_factory.mktemp("zone"))
    for t in ("landed_files", "job_outages"):
        shutil.copy(f"{single}/{t}.parquet", f"{folder}/{t}.parquet")
    for t in ("order_lines", "text_lines"):
        spark.read.parquet(f"{single}/{t}.parquet").repartition(3).write.parquet(f"{folder}/{t}.parquet")
    return single, folder


@pytest.mark.parametrize("job", ["completed_orders_parquet_feed", "order_append_batch_log", "customer_running_count"])
def test_folder_of_files_gives_the_rows_of_one_file(spark, zones, job):
    one, many = (getattr(stream_runs, job)(spark, z).toPandas() for z in zones)
    assert len(one) > 0
    assert rows(one) == rows(many)


def test_append_log_keeps_a_landing_batch_that_spans_micro_batches(spark, zones, monkeypatch):
    whole = stream_runs.order_append_batch_log(spark, zones[1]).toPandas()
    of = stream_runs.order_record_stream_of
    monkeypatch.setattr(stream_runs, "order_record_stream_of", lambda s, r: of(s, r, max_files_per_trigger=1))
    assert rows(stream_runs.order_append_batch_log(spark, zones[1]).toPandas()) == rows(whole)


def test_an_old_file_that_lands_late_is_read(spark, tmp_path):
    (tmp_path / "in").mkdir()
    query = lambda: (line_stream_source(spark, str(tmp_path / "in")).select("value").writeStream.format("parquet")
                     .option("checkpointLocation", str(tmp_path / "c")).trigger(availableNow=True).start(str(tmp_path / "out")))
    (tmp_path / "in" / "new.txt").write_text("new\n")
    query().awaitTermination()
    (tmp_path / "in" / "old.txt").write_text("old\n")
    os.utime(tmp_path / "in" / "old.txt", (1_000_000_000, 1_000_000_000))
    query().awaitTermination()
    assert {r.value for r in spark.read.parquet(str(tmp_path / "out")).collect()} == {"new", "old"}


@pytest.mark.parametrize("job", ["customer_running_count", "approx_distinct_orders_per_status"])
def test_results_do_not_depend_on_the_number_of_micro_batches(spark, zones, monkeypatch, job):
    whole = getattr(stream_runs, job)(spark, zones[1]).toPandas()
    of = stream_runs.order_record_stream_of
    monkeypatch.setattr(stream_runs, "order_record_stream_of", lambda s, r: of(s, r, max_files_per_trigger=1))
    assert rows(getattr(stream_runs, job)(spark, zones[1]).toPandas()) == rows(whole)


def test_a_small_micro_batch_logs_only_the_keys_it_touches(spark, tmp_path):
    for i, keys in enumerate((["a", "b", "c"], ["b"])):
        spark.createDataFrame([(k,) for k in keys], "k string").coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        counts = spark.readStream.schema("k string").parquet(str(tmp_path / "in")).groupBy("k").count()
        batch_log_sink(counts, str(tmp_path / "log"), str(tmp_path / "c"), "update", {"availableNow": True}).awaitTermination()
    assert read_batch_log(spark, str(tmp_path / "log")).where("batch_id = 1").select("k", "count").collect() == [("b", 2)]


def test_a_filter_on_decoded_fields_parses_once(spark):
    lines = spark.range(3).select(F.format_string('{"order_id": %d, "order_status": "A"}', "id").alias("value"))
    kept = decode_order_lines(lines).where("order_id > 0 and order_status = 'A'")
    assert kept._jdf.queryExecution().optimizedPlan().toString().lower().replace("_", "").count("parsejson") == 1
    assert kept.count() == 2


def test_clean_records_are_kept_without_their_raw_lines(spark, zones, monkeypatch):
    raw = []
    owner = next(c for c in type(spark.range(1)).__mro__ if "persist" in vars(c))
    persist = owner.persist

    def look(df, *level):
        kept = persist(df, *level)
        raw.append(kept.where("defect is null and value is not null").count())
        return kept

    monkeypatch.setattr(owner, "persist", look)
    assert stream_runs.order_typed_ingest_quarantine(spark, zones[0]).where("value is null").count() == 0
    assert raw and not any(raw)
