"""Tokens of text lines and counts per word."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.tokens import split_tokens


def explode_tokens(df: DataFrame, column: str = "value", name: str = "word",
                   position: str | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token of ``column``; with ``position``, also the token's 0-based index."""
    tokens = split_tokens(F.col(column))
    if position:
        return df.select(*keep, F.posexplode(tokens).alias(position, name))
    return df.select(*keep, F.explode(tokens).alias(name))


def word_count(df: DataFrame, column: str = "value", keep: tuple[str, ...] = (), also: Sequence[Column] = (),
               by: tuple[str, ...] = ()) -> DataFrame:
    """Running count per space-separated token, and ``by``: word, count, and other aggregates of the ``keep`` columns."""
    return (explode_tokens(df, column, keep=(*keep, *by)).groupBy("word", *by)
            .agg(F.count(F.lit(1)).alias("count"), *also))
