"""The monitor over JSON-lines files landing in folders, as a file stream.

Files are picked up once each (the checkpoint records processed files), read
with an explicit text schema and judged line by line like topic messages.  Each line is identified by its file and 0-based line number, so
identical lines in different files give separate reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txvigil.functions.rules import SHIPPED_RULE, check_rule
from txvigil.plans import monitor as mon
from txvigil.plans.files import LINE_ID
from txvigil.sources.landing import number_lines, placed_lines, text_options
from txvigil.streaming.batches import batch_dir, run_available

LANDED_REPORT_COLUMNS = ("route", "time", "system_code", "healthy_biz", "RV", "RS", "RD", "RR")


def stream_landed_lines(spark: SparkSession, base: str, subdir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of lines of files landing under ``base/subdir`` (recursively;
    names starting with ``_`` or ``.`` are skipped), not yet numbered."""
    reader = spark.readStream.format("text").schema("value string").options(**text_options())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return placed_lines(reader.load(f"{base.rstrip('/')}/{subdir.lstrip('/')}"), base)


def monitor_landed_lines(
    lines: DataFrame, live: DataFrame, out_root: str, checkpoint: str, rule: str = SHIPPED_RULE,
    institution: str = mon.DEFAULT_INSTITUTION,
) -> None:
    """Judge streamed lines; write ``reports`` and ``rejects`` (blank and
    broken lines with file, line number and reason) per micro-batch."""
    check_rule(lines.sparkSession, rule)

    def process(batch: DataFrame, batch_id: int) -> None:
        c = mon.classify(number_lines(batch).withColumnRenamed("line", "value"), live, keep=LINE_ID + ("value",)).persist()
        reported = c.where(F.col("outcome") == mon.REPORTED)
        values = mon.report_values(rule, institution)
        reported.select(*LINE_ID, *[values[k].alias(k) for k in LANDED_REPORT_COLUMNS]).write.mode("overwrite").parquet(
            batch_dir(f"{out_root}/reports", batch_id)
        )
        reason = F.when(F.trim(F.col("value")) == "", F.lit("blank")).otherwise(F.col("reason"))
        c.where(F.col("outcome") == mon.REJECTED).select(*LINE_ID, F.col("value").alias("raw"), reason.alias("reason")).write.mode(
            "overwrite"
        ).parquet(batch_dir(f"{out_root}/rejects", batch_id))
        c.unpersist()

    run_available(lines, process, checkpoint)
