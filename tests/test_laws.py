"""Laws that tie the jobs together, on the odd tables."""

import pytest
from pyspark.sql import functions as F

from landfall.jobs import note_words, stream_runs
from landfall.plans.records import order_records as records_of
from landfall.sources.landing import landing


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def n_records(spark, odd):
    return records_of(landing(spark, odd)).count()


def test_streamed_ingest_splits_every_record_once(spark, odd, n_records):
    run = stream_runs.typed_ingest_with_quarantine(spark, odd)
    clean = spark.read.parquet(f"{run}/clean").select("file_id", "line_no")
    bad = spark.read.parquet(f"{run}/quarantine").select("file_id", "line_no")
    assert clean.count() + bad.count() == n_records
    assert clean.join(bad, ["file_id", "line_no"]).count() == 0


def test_vocabulary_laws(spark, odd):
    words = note_words.word_totals(spark, odd)
    running = note_words.distinct_words_running(spark, odd).orderBy("batch_id").collect()
    assert running[-1].distinct_words == words.count()
    assert sum(r.new_words for r in running) == words.count()
    tokens = note_words.words_per_file(spark, odd).agg(F.sum("tokens")).first()[0]
    assert tokens == words.agg(F.sum("count")).first()[0]
