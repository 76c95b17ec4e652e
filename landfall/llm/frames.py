"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.session import new_run_folder

#: A word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def settled(df: DataFrame) -> DataFrame:
    """The rows written once to a table in the cluster's shared checkpoint folder and read from
    there, so that a lost executor costs no recomputation of what came before."""
    path = new_run_folder(df.sparkSession, "settled")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(column: str = "text") -> Column:
    """The text in UTF-8, a null text as an empty one."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def parts_for(df: DataFrame, column: str, bytes_each: int) -> int:
    """How many groups of about bytes_each bytes the column's texts fill, one at least."""
    total = df.agg(F.sum(F.octet_length(F.col(column).cast("string")))).first()[0] or 0
    return int(total // bytes_each) + 1


def widened(df: DataFrame, fields: str) -> StructType:
    """The schema of df with further fields."""
    return StructType([*df.schema.fields, *StructType.fromDDL(fields).fields])
