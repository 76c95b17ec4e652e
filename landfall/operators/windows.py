"""Event-time windows and the watermark rules of an append- or update-mode windowed count.

Windows use Spark's ``window()`` bucketing, which is aligned to the epoch, i.e. to UTC
midnights for day windows. The watermark of a stream is replayed per batch from a table with
one row per batch (bounded by the number of batches, not by the data):

* ``M(b)``: greatest event time in batches 0..b;
* ``E(b) = M(b-1) - delay``: the watermark in force during batch b (none for batch 0);
* a row of batch b is dropped as late when its window ends at or before ``E(b-1)``, so drops
  lag the watermark by one batch, as in Spark's stateful operators;
* a window is final, and emitted by append mode, once its end is at or before the watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def window_count(df: DataFrame, event_time: str, duration: str, *keys: str,
                 slide: str | None = None, name: str = "total") -> DataFrame:
    """Count rows per time window (tumbling, or sliding when ``slide`` is given) and key."""
    w = F.window(event_time, duration, slide) if slide else F.window(event_time, duration)
    return (df.groupBy(w.alias("w"), *keys).agg(F.count(F.lit(1)).alias(name))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    *keys, name))


def watermark_by_batch(batches: DataFrame, rows: DataFrame, event_time: str, delay_micros: int,
                       batch_col: str = "batch_id") -> DataFrame:
    """Per batch: ``max_seen`` = M(b), ``watermark`` = E(b) and ``drop_before`` = E(b-1).

    ``batches`` lists every batch id (also those without rows); ``rows`` carries the event
    times. Timestamps are returned as microseconds since the epoch.
    """
    per_batch = rows.groupBy(batch_col).agg(F.max(F.unix_micros(F.col(event_time))).alias("_mx"))
    order = Window.orderBy(batch_col)
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    b = (batches.select(batch_col).distinct().join(per_batch, batch_col, "left")
         .withColumn("max_seen", F.max("_mx").over(upto)))
    b = b.withColumn("watermark", F.lag("max_seen").over(order) - F.lit(delay_micros))
    return b.withColumn("drop_before", F.lag("watermark").over(order)).drop("_mx")
