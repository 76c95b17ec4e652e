"""Folders on the cluster's shared storage, through the file system that Spark itself uses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.session import new_run_folder


def _at(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def make_folder(spark: SparkSession, path: str) -> None:
    files, place = _at(spark, path)
    files.mkdirs(place)


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of what a folder holds, sorted; none if there is no such folder."""
    files, place = _at(spark, path)
    return sorted(f.getPath().getName() for f in files.listStatus(place)) if files.exists(place) else []


def exists(spark: SparkSession, path: str) -> bool:
    files, place = _at(spark, path)
    return files.exists(place)


def bytes_in(spark: SparkSession, path: str) -> int:
    files, place = _at(spark, path)
    return files.getContentSummary(place).getLength()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Gives a folder or file another name, in one step that copies nothing on a real file system."""
    files, place = _at(spark, source)
    if not files.rename(place, spark._jvm.org.apache.hadoop.fs.Path(target)):
        raise OSError(f"can't move {source} to {target}")


def written(df: DataFrame, label: str) -> DataFrame:
    """The rows written once to a new folder of the cluster's shared storage and read from there, for
    results that several steps need."""
    path = new_run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
