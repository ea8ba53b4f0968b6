"""Landing folders of JSON-lines files: scanning, newest-file snapshots,
compaction and freshness.

Each line keeps its 0-based number in its file, also when Spark reads a large file
in several splits; names starting with ``_`` or ``.`` (markers, checksums) are
skipped by Spark's file listing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txvigil.session import broadcast_if_small
from txvigil.sinks.files import file_system, hadoop_path, path_exists


def _relative(path_col: Column, base: str) -> Column:
    """Strip the ``file:``/scheme prefix and the base folder from a path."""
    plain = F.regexp_replace(path_col, r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//)?", "")
    plain = F.regexp_replace(plain, r"^/+", "/")
    base_plain = "/" + base.split(":", 1)[-1].lstrip("/") if ":" in base else base
    base_plain = base_plain.rstrip("/")
    return F.when(plain.startswith(base_plain), F.substring(plain, len(base_plain) + 1, 1 << 30)).otherwise(plain)


def directory_of(path_col: Column) -> Column:
    """A path up to (not including) its last ``/``."""
    return F.regexp_extract(path_col, r"^(.*)/[^/]*$", 1)


def text_options(recursive: bool = True, name_glob: str | None = None) -> dict[str, str]:
    """Options of Spark's text source for landed files."""
    options = {"lineSep": "\n", "recursiveFileLookup": str(recursive).lower()}
    return options | ({"pathGlobFilter": name_glob} if name_glob else {})


def placed_lines(raw: DataFrame, base: str) -> DataFrame:
    """``line`` with its ``file_path`` (relative to ``base``) and the place where the
    split starts that it was read in."""
    path, start = _relative(F.col("_metadata.file_path"), base), F.col("_metadata.file_block_start")
    return raw.select(path.alias("file_path"), start.alias("split_start"), F.col("value").alias("line"))


def number_lines(placed: DataFrame) -> DataFrame:
    """``file_path``, ``line_no`` and ``line``.

    Lines are counted in each split first; a split then starts where the ones before
    it in its file ended.  ``placed`` is read three times, without its text at first.
    """
    rows = placed.withColumn("_id", F.monotonically_increasing_id())
    splits = rows.groupBy("file_path", "split_start").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("file_path").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("file_path", "split_start", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    found = rows.join(broadcast_if_small(starts), ["file_path", "split_start"])
    return found.select("file_path", (F.col("_id") + F.col("_shift")).cast("int").alias("line_no"), "line")


def read_lines(
    spark: SparkSession, base: str, subdir: str | list[str] = "", name_glob: str | None = None, recursive: bool = True
) -> DataFrame:
    """Text records of every matching file under a folder, or under several:
    ``file_path``, ``line_no`` and ``line`` without the break.  A final line break
    does not start another line; empty files give no rows."""
    paths = [f"{base.rstrip('/')}/{part.lstrip('/')}" for part in ([subdir] if isinstance(subdir, str) else subdir)]
    raw = spark.read.format("text").options(**text_options(recursive, name_glob)).load(paths)
    return number_lines(placed_lines(raw, base))


def latest_snapshot(spark: SparkSession, base: str, subdir: str = "") -> DataFrame:
    """Lines of the newest file of each directory (greatest modification time, ties
    to the greatest path), among files that are not empty.

    Files are compared by their listing, and only the newest ones are read.
    """
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{base.rstrip('/')}/{subdir.lstrip('/')}")
    files = listing.where("length > 0").select(_relative(F.col("path"), base).alias("file_path"), "modificationTime")
    newest = files.groupBy(directory_of(F.col("file_path"))).agg(F.max_by("file_path", F.struct("modificationTime", "file_path")).alias("file_path"))
    paths = [r.file_path for r in newest.select("file_path").collect()]
    if not paths:
        return spark.createDataFrame([], "directory string, file_path string, line_no int, line string")
    return read_lines(spark, base, paths).select(directory_of(F.col("file_path")).alias("directory"), "file_path", "line_no", "line")


def compact_directories(lines: DataFrame, out: str, files_per_dir: int = 4) -> None:
    """Rewrite each directory's lines as at most ``files_per_dir`` files in the same
    directory under ``out``; an existing ``out`` is refused and the input is never
    touched.

    Lines are spread over ``files_per_dir`` buckets per directory by a hash of
    their position, so a large directory is written by several tasks.  They are
    written under a working name, and directories get their own when all are done.
    """
    spark = lines.sparkSession
    if path_exists(spark, out):
        raise FileExistsError(f"{out} exists already")
    working = f"{out}/_writing-{uuid.uuid4().hex[:12]}"
    placed = lines.withColumn("directory", directory_of(F.col("file_path")))
    names = [r.directory for r in placed.select("directory").distinct().collect()]
    numbers = broadcast_if_small(spark.createDataFrame(list(enumerate(names)), "number int, directory string"))
    bucket = F.pmod(F.xxhash64("file_path", "line_no"), F.lit(files_per_dir))
    spread = placed.join(numbers, "directory").select("line", "number", bucket.alias("bucket")).repartition("number", "bucket")
    spread.select("line", "number").write.option("maxRecordsPerFile", 0).partitionBy("number").text(working)
    files = file_system(spark, working)
    for number, name in enumerate(names):
        target = hadoop_path(f"{out}/{name.lstrip('/')}")
        files.mkdirs(target)
        for part in files.listStatus(hadoop_path(f"{working}/number={number}")):
            files.rename(part.getPath(), target)
    files.delete(hadoop_path(working), True)


def read_compacted(spark: SparkSession, out: str) -> DataFrame:
    """Lines of a compacted folder with their directory."""
    lines = placed_lines(spark.read.format("text").options(**text_options()).load(out), out)
    return lines.select(directory_of(F.col("file_path")).alias("directory"), "line")


def landing_freshness(landed: DataFrame) -> DataFrame:
    """Per landing directory: data files and lines that arrived, the newest
    data-file time, and whether a ``_SUCCESS`` marker is present.  Works on the
    landed-file listing (one row per line, or one row per empty file)."""
    name = F.regexp_extract("file_path", r"([^/]*)$", 1)
    is_data = ~(name.startswith("_") | name.startswith("."))
    d = landed.select(
        directory_of(F.col("file_path")).alias("directory"),
        "file_path",
        "file_mtime",
        "line_no",
        is_data.alias("is_data"),
        (name == "_SUCCESS").alias("is_marker"),
    )
    return d.groupBy("directory").agg(
        F.count_distinct(F.when(F.col("is_data"), F.col("file_path"))).alias("n_files"),
        F.count(F.when(F.col("is_data") & F.col("line_no").isNotNull(), F.lit(1))).alias("n_lines"),
        F.max(F.when(F.col("is_data"), F.col("file_mtime"))).alias("newest_mtime"),
        F.max(F.col("is_marker")).alias("complete"),
    )
