"""Recorded landing batches, given to a streaming query one after the other.

The lines of a recorded landing zone are laid out once, one folder for each landing batch. The query
watches another folder, into which the batches are moved in landing order, each in one step. So every
landing batch is one micro-batch with the same number, and watermarks, state, emitted rows and
restarts are those of the live job. Batches that are done move on to a third folder, so that the query
always looks through a short list, however many batches there have been.

A job whose result doesn't depend on where micro-batches end may take the batches of a whole day at
once, like a live job that catches up.

A query can be stopped on its way, as at the recorded outages of the zone's jobs. After a crash the
last batch has been written but not recorded as done, so that it runs again on restart.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landfall.functions.timeparts import utc_date
from landfall.sources.landing import Landing
from landfall.storage import bytes_in, exists, make_folder, move, names_in
from landfall.streaming.sources import MAX_FILE_AGE

#: Bytes of laid out lines for each partition of a query's state, which its first start fixes.
STATE_BYTES = 2**26

STOP, CRASH = "stop", "crash"


@contextmanager
def _settings(spark: SparkSession, **values: str) -> Iterator[None]:
    """Session settings that a query takes over when it starts."""
    names = {name.replace("__", "."): value for name, value in values.items()}
    old = {name: spark.conf.get(name, None) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in old.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def outages_by_batch(land: Landing, files: DataFrame) -> dict[int, str]:
    """The kind of stop after a batch, for the last batch that began before each recorded outage.

    Batches are as many as hours and outages as stops, whatever the size of the files.
    """
    begins = [r[0] for r in files.groupBy("batch_id").agg(F.min("processing_at").alias("at")).orderBy("batch_id").select("at").collect()]
    stops = [(bisect_left(begins, r.stopped_at) - 1, r.kind) for r in land.outages().orderBy("stopped_at").collect()]
    return {batch: kind for batch, kind in stops if batch >= 0}


def ends_of_days(files: DataFrame) -> list[int]:
    """The last batch of each UTC day on which files were processed."""
    return sorted(r[0] for r in files.groupBy(utc_date(F.col("processing_at"))).agg(F.max("batch_id")).select("max(batch_id)").collect())


class LandingReplay:
    """Rows with a batch_id, waiting to be handed to a query in the order of their batches.

    ``batches`` is how many there are; those without a row are handed over empty. ``stream`` is what
    the query reads. With ``ends``, the batches up to each of these make up one micro-batch. ``spread`` deals
    the rows of a micro-batch out evenly, as few bytes in a file may take long to decode.
    """

    def __init__(self, rows: DataFrame, batches: int, folder: str, ends: list[int] | None = None, spread: bool = False):
        self.spark, self.batches, self.folder, self.delivered = rows.sparkSession, batches, folder, 0
        self.ends, self.spread = range(batches) if ends is None else ends, spread
        #: The landing batches of each micro-batch handed over so far.
        self.taken: dict[int, range] = {}
        self.schema = rows.schema
        # Batches keep to few files, and large ones are split.
        (rows.withColumn("landing", F.col("batch_id")).hint("rebalance", "landing")
         .write.partitionBy("landing").parquet(f"{folder}/waiting"))
        for name in ("inbox", "done"):
            make_folder(self.spark, f"{folder}/{name}")
        self._waiting = set(names_in(self.spark, f"{folder}/waiting"))

    @property
    def stream(self) -> DataFrame:
        # The pattern names each batch's folder, which may then move on while the query looks.
        rows = (self.spark.readStream.schema(self.schema).option("recursiveFileLookup", "true")
                .option("maxFileAge", MAX_FILE_AGE).parquet(f"{self.folder}/inbox/*"))
        return rows.repartition(self.spark.sparkContext.defaultParallelism) if self.spread else rows

    def _deliver(self, batch: int, end: int) -> None:
        """Puts the landing batches up to ``end`` down as one micro-batch."""
        self.taken[batch] = range(self.delivered, end + 1)
        names = [name for n in self.taken[batch] if (name := f"landing={n}") in self._waiting]
        source = f"{self.folder}/waiting/{names[0]}" if len(names) == 1 else f"{self.folder}/ready-{batch}"
        if not names:
            self.spark.createDataFrame([], self.schema).write.parquet(source)
        elif len(names) > 1:
            make_folder(self.spark, source)
            for name in names:
                move(self.spark, f"{self.folder}/waiting/{name}", f"{source}/{name.replace('=', '-')}")
        move(self.spark, source, f"{self.folder}/inbox/{batch}")
        self.delivered = end + 1

    def _await_taken(self, query: StreamingQuery, checkpoint: str, batch: int) -> None:
        """Waits until the query has planned a batch. Until that batch is done, it doesn't look for others,
        so the next one can be put down meanwhile and old ones can go."""
        while not exists(self.spark, f"{checkpoint}/offsets/{batch}"):
            if query.awaitTermination(0.005):  # raises what ended the query
                raise RuntimeError(f"the query was stopped before micro-batch {batch}")
        # A restart may read the last batch that was done again.
        if batch > 1:
            move(self.spark, f"{self.folder}/inbox/{batch - 2}", f"{self.folder}/done/{batch - 2}")

    def _start(self, start: Callable[[], StreamingQuery], states: int | None) -> StreamingQuery:
        states = states or min(int(self.spark.conf.get("spark.sql.shuffle.partitions")), 2 + bytes_in(self.spark, f"{self.folder}/waiting") // STATE_BYTES)
        # Extra micro-batches without data would close windows before the next landing batch.
        with _settings(self.spark, spark__sql__streaming__noDataMicroBatches__enabled="false",
                       spark__sql__shuffle__partitions=str(states),
                       spark__sql__sources__parallelPartitionDiscovery__threshold="100000"):
            return start()

    def run(self, start: Callable[[], StreamingQuery], checkpoint: str, stops: dict[int, str] | None = None,
            closing: int = 0, states: int | None = None) -> list[int]:
        """Runs the query that ``start`` starts over all batches; returns the micro-batches as they ran.

        ``stops`` names batches after which the query stops, or crashes before the batch is recorded
        as done, and is started again. ``closing`` empty batches follow, by which watermarks that the
        last rows moved take effect. ``states`` is how many partitions the query's state has, by default
        as the amount of data asks for.
        """
        stops, ran = stops or {}, []
        ends = sorted({*self.ends, *stops, *range(self.batches, self.batches + closing)})
        query = self._start(start, states)
        try:
            for batch, end in enumerate(ends):
                self._deliver(batch, end)
                self._await_taken(query, checkpoint, batch)
                ran.append(batch)
                if kind := stops.get(end):
                    query.processAllAvailable()
                    query.stop()
                    if kind == CRASH:
                        self._lose_commit(checkpoint, batch)
                    query = self._start(start, states)
                    if kind == CRASH:
                        query.processAllAvailable()
                        ran.append(query.lastProgress["batchId"])
            query.processAllAvailable()
        finally:
            query.stop()
        return ran

    def _lose_commit(self, checkpoint: str, batch: int) -> None:
        """Sets the record that a batch is done aside, as if the query had died before writing it."""
        make_folder(self.spark, f"{self.folder}/lost")
        for name in (f"{batch}", f".{batch}.crc"):
            if exists(self.spark, f"{checkpoint}/commits/{name}"):
                move(self.spark, f"{checkpoint}/commits/{name}", f"{self.folder}/lost/{name.strip('.')}-{batch}")
