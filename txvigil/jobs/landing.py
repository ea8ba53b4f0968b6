"""Landing-folder jobs.

``landing_freshness`` works on the landed-file listing table.  The other jobs
work on a real folder tree of JSON-lines files: :func:`read_lines`,
:func:`latest_snapshot`, :func:`compact_files` and :func:`monitor_landed_files`
take the base folder and the landing sub-folder to scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txvigil.functions.rules import SHIPPED_RULE
from txvigil.operators import registry as reg
from txvigil.plans.files import LINE_ID, RefusedFiles, accepted_reports, assess_lines, file_verdicts
from txvigil.session import fresh_dir, use_utc
from txvigil.sources import landing as ld
from txvigil.sources.tables import read_table
from txvigil.streaming.landing import LANDED_REPORT_COLUMNS, monitor_landed_lines, stream_landed_lines
from txvigil.streaming.monitor import read_output


def landing_freshness_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing directory: files, lines, newest file time, completeness."""
    use_utc(spark)
    return ld.landing_freshness(read_table(spark, folder, "landed_files"))


def load_files_strict_job(spark: SparkSession, folder: str, out: str | None = None, must_be_complete: bool = False) -> DataFrame:
    """The monitor over landed files, each taken whole or not at all.

    Writes the reports of accepted files to ``out``/reports and the refused files,
    with their first bad line, to ``out``/refused; returns a verdict on every file.
    With ``must_be_complete``, a refused file ends the job with an error before any
    report is written.
    """
    use_utc(spark)
    out = out or fresh_dir(spark, "strict_files")
    live = reg.live_registry(read_table(spark, folder, "system_registry"))
    assessed = assess_lines(read_table(spark, folder, "landed_files", spread_by=LINE_ID), live)
    assessed.write.parquet(f"{out}/lines")
    assessed = spark.read.schema(assessed.schema).parquet(f"{out}/lines")
    file_verdicts(assessed).write.parquet(f"{out}/files")
    verdicts = spark.read.parquet(f"{out}/files")
    refused = verdicts.where("not accepted")
    refused.write.parquet(f"{out}/refused")
    if must_be_complete and (first := refused.orderBy("file_path").first()):
        raise RefusedFiles(f"{refused.count()} files refused; {first.file_path}, line {first.first_bad_line}: {first.reason}")
    accepted_reports(assessed, verdicts).write.parquet(f"{out}/reports")
    return verdicts


def read_lines(spark: SparkSession, base: str, subdir: str = "/landing/txm/", name_glob: str = "part-*.json") -> DataFrame:
    """Lines of the matching files under ``base/subdir``, recursively."""
    return ld.read_lines(spark, base, subdir, name_glob)


def latest_snapshot(spark: SparkSession, base: str, subdir: str = "") -> DataFrame:
    """Lines of the newest non-empty file of each landing directory."""
    use_utc(spark)
    return ld.latest_snapshot(spark, base, subdir)


def compact_files(
    spark: SparkSession, base: str, subdir: str = "", out: str | None = None, files_per_dir: int = 4
) -> DataFrame:
    """Each landing directory rewritten as at most ``files_per_dir`` files in a
    new folder; returns the written lines with their directory."""
    target = out or fresh_dir(spark, "compacted")
    ld.compact_directories(ld.read_lines(spark, base, subdir), target, files_per_dir)
    return ld.read_compacted(spark, target)


def monitor_landed_files(spark: SparkSession, base: str, registry: DataFrame, subdir: str = "/landing/txm/") -> DataFrame:
    """The monitor over files landing under ``base/subdir`` as a file stream;
    returns the reports written (rejects go next to them)."""
    use_utc(spark)
    live = reg.live_registry(registry)
    root = fresh_dir(spark, "landed_monitor")
    lines = stream_landed_lines(spark, base, subdir)
    monitor_landed_lines(lines, live, f"{root}/out", f"{root}/checkpoint", SHIPPED_RULE)
    return read_output(spark, f"{root}/out", "reports").select(*LINE_ID, *LANDED_REPORT_COLUMNS)
