"""Landed tables: one Parquet dataset per table name inside a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, spread_by: tuple[str, ...] | None = None) -> DataFrame:
    """Read the named table of a landing folder (column pruning and filters
    reach the Parquet scan).

    With ``spread_by``, a scan that yields fewer partitions than the cluster
    has cores (a few large row groups) is hash-partitioned by those columns,
    so the parsing stage uses every core and a later grouping by the same
    columns needs no further exchange.  Scans of many files are left as they
    are.
    """
    df = spark.read.parquet(table_path(folder, name))
    if spread_by:
        df = spread(df, spread_by)
    return df


def spread(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` when it comes from fewer files than
    the default parallelism.

    Byte-range splits of a file with one large row group look parallel but
    leave all rows in one task, so the file count is the signal.  A lake of
    many files is left as it is, and the later grouping does its own
    (narrower) shuffle.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if len(df.inputFiles()) >= target:
        return df
    return df.repartition(target, *keys)


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the named table as a file stream, with the schema taken from the
    files already landed; new files added to the dataset are picked up."""
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    # A single-file table: watch its folder and admit only the table's file.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()
