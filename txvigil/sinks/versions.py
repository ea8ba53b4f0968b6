"""Small tables that are merged again and again, kept as numbered versions.

A merge reads the newest complete version and writes the next one beside it, so
readers never see a half-written table and a failed merge changes nothing.  Older
versions stay for their readers; the owner of the table decides when to delete them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txvigil.sinks.files import matching_names


def _numbers(spark: SparkSession, pattern: str) -> list[int]:
    """Version numbers of the folders that match ``pattern``."""
    return sorted(int(part[2:]) for name in matching_names(spark, pattern) for part in name.split("/") if part.startswith("v="))


def newest_version(spark: SparkSession, root: str) -> str | None:
    """The folder of the newest complete version, or None if there is none."""
    done = _numbers(spark, f"{root}/v=*/_SUCCESS")
    return f"{root}/v={done[-1]}" if done else None


def next_version(spark: SparkSession, root: str) -> str:
    """A folder for the version after all that were begun."""
    return f"{root}/v={max(_numbers(spark, f'{root}/v=*'), default=-1) + 1}"


def read_version(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest complete version, or None if there is none."""
    path = newest_version(spark, root)
    return path and spark.read.parquet(path)


def write_version(table: DataFrame, root: str) -> DataFrame:
    """Write ``table`` as the next version and read it back."""
    spark = table.sparkSession
    path = next_version(spark, root)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)
