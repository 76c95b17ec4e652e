"""Repeated keys dropped within a bounded time, by a query that takes several landing batches at once.

A key is remembered for a delay after it was let through, and until the watermark, another delay behind the
latest row, has passed that. As in a query that takes each landing batch by itself, the watermark that
has forgotten a key before a landing batch comes from the batches up to the last but one.

What was let through is the memory: each micro-batch reads the parts that are still remembered and no older
ones. A micro-batch that runs again replaces its own part.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.operators.dedup import first_by
from landfall.streaming.in_order import LandingReplay


class RecentKeys:
    """Lets rows of landing batches through whose ``key`` isn't remembered, at most one for each micro-batch.

    A landing batch has one row for a key at most, and a micro-batch spans no more than twice the ``delay``,
    which is in microseconds.
    """

    def __init__(self, history: LandingReplay, key: str, time: str, delay: int, path: str):
        self.history, self.key, self.time, self.delay, self.path = history, key, time, delay, path
        rows = history.spark.read.schema(history.schema).parquet(f"{history.folder}/waiting")
        # One value for each landing batch, of which there are no more than hours.
        latest = dict(rows.groupBy("batch_id").agg(F.max(F.unix_micros(time))).collect())
        self._latest = list(accumulate((latest.get(n) or 0 for n in range(history.batches)), max))

    def _forgotten(self, landing: int) -> int:
        """Keys let through up to this time are forgotten when a landing batch comes."""
        if landing < 2:
            return -self.delay
        return self._latest[landing - 2] // 1000 * 1000 - 2 * self.delay  # watermarks have whole milliseconds

    def apply(self, rows: DataFrame, batch: int) -> None:
        landings = self.history.taken[batch]
        forgotten = [self._forgotten(n) for n in landings]
        parts = [f"{self.path}/{n}" for n in range(batch) if self._latest[self.history.taken[n][-1]] > forgotten[0]]
        if parts:
            passed = F.max(F.coalesce(F.unix_micros(self.time), F.lit(0))).alias("_passed")
            known = (rows.sparkSession.read.schema(rows.schema).parquet(*parts).groupBy(F.col(self.key).alias("_key")).agg(passed))
            limit = F.array(*[F.lit(at) for at in forgotten])[(F.col("batch_id") - landings[0]).cast("int")]
            rows = (rows.join(known, F.col(self.key).eqNullSafe(F.col("_key")), "left")
                    .where(F.col("_passed").isNull() | (F.col("_passed") <= limit)).drop("_key", "_passed"))
        others = [c for c in rows.columns if c != self.key]
        first_by(rows, [self.key], F.col("batch_id"), others).select(*rows.columns).write.mode("overwrite").parquet(f"{self.path}/{batch}")

    def rows(self) -> DataFrame:
        """All rows let through so far."""
        return self.history.spark.read.schema(self.history.schema).parquet(*[f"{self.path}/{n}" for n in self.history.taken])
