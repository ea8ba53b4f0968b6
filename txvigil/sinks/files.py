"""Files and folders through Spark's own file systems, local or remote."""

from __future__ import annotations

from pyspark.sql import SparkSession


def hadoop_path(path: str):
    """The path as Spark's file systems take it."""
    return SparkSession.active().sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def file_system(spark: SparkSession, path: str):
    return hadoop_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    return file_system(spark, path).exists(hadoop_path(path))


def matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that match a pattern."""
    return [f.getPath().toString() for f in file_system(spark, pattern).globStatus(hadoop_path(pattern)) or []]


class LastFolders:
    """Deletes all but the last folders that one run wrote."""

    def __init__(self, spark: SparkSession, keep: int = 2):
        self.spark, self.keep, self.written = spark, keep, []

    def wrote(self, path: str) -> None:
        self.written.append(path)
        if len(self.written) > self.keep:
            old = self.written.pop(0)
            file_system(self.spark, old).delete(hadoop_path(old), True)
