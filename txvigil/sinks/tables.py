"""Table sinks: idempotent appends to Parquet tables and database tables.

``append_new`` is the merge used by the archive and load jobs: rows whose key
is already stored are left out, so a rerun or a replayed micro-batch adds
nothing twice.  ``write_jdbc`` appends to a database table through Spark's
JDBC writer in batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txvigil.sinks.files import path_exists


def read_parquet_table(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    if not path_exists(spark, path):
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def append_new(df: DataFrame, path: str, key: list[str], partition_by: list[str] | None = None) -> DataFrame:
    """Append the rows of ``df`` whose ``key`` is not yet in the Parquet table
    at ``path``; returns the rows appended (lazily re-readable).

    The anti join against the stored keys is a shuffle join on the key, so it
    scales with the table; a partitioned table can be pruned by the caller
    through ``df``'s filters.
    """
    spark = df.sparkSession
    existing = read_parquet_table(spark, path, df.schema)
    fresh = df.dropDuplicates(key)
    if existing is not None:
        fresh = fresh.join(existing.select(*key).dropDuplicates(key), key, "left_anti")
    writer = fresh.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return fresh


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, batch_size: int = 10_000) -> None:
    """Append rows to a database table in JDBC batches."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url=url, table=table, mode="append", properties=props)
