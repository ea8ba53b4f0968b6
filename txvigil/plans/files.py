"""Landed files as all-or-nothing deliveries: one unusable line refuses its file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txvigil.functions.rules import SHIPPED_RULE
from txvigil.plans import monitor as mon

LINE_ID = ("file_path", "line_no")


class RefusedFiles(RuntimeError):
    """A delivery that must be complete holds unusable lines."""


def is_data_file(path: Column) -> Column:
    """Whether a file holds data: names of markers and hidden files start with
    ``_`` or ``.``."""
    return ~F.regexp_extract(path, r"([^/]*)$", 1).rlike(r"^[_.]")


def assess_lines(
    landed: DataFrame, live: DataFrame, rule: str | Column = SHIPPED_RULE, institution: str = mon.DEFAULT_INSTITUTION, digest: bool = False
) -> DataFrame:
    """Every landed row of a data file once, with ``outcome``, ``reason`` and the
    report columns of reported lines.  A row without a line number stands for an
    empty file and has no outcome; a line without text is malformed.  With ``digest``,
    equal lines can be told by it."""
    keep = (*LINE_ID, "digest") if digest else LINE_ID
    lines = landed.where(is_data_file(F.col("file_path"))).select(*LINE_ID, F.col("line").alias("value"), F.sha2("line", 256).alias("digest"))
    judged = mon.classify(lines, live, keep)
    is_line, reported = F.col("line_no").isNotNull(), F.col("outcome") == mon.REPORTED
    values = [F.when(is_line & reported, v).alias(k) for k, v in mon.report_values(rule, institution).items()]
    out = judged.select(*keep, *(F.when(is_line, F.col(c)).alias(c) for c in ("outcome", "reason")), *values)
    return out.dropDuplicates(list(LINE_ID))


def file_verdicts(assessed: DataFrame) -> DataFrame:
    """One row for each file: accepted unless a line is bad, with its number of
    lines and reports, and its first bad line with the reason."""
    bad = F.min(F.when(F.col("reason").isNotNull(), F.struct("line_no", "reason")))
    files = assessed.groupBy("file_path").agg(
        F.count("line_no").alias("n_lines"), F.count_if(F.col("outcome") == mon.REPORTED).alias("n_good"), bad.alias("bad")
    )
    accepted = F.col("bad").isNull()
    return files.select(
        "file_path", accepted.alias("accepted"), "n_lines", F.when(accepted, F.col("n_good")).otherwise(0).alias("n_reports"),
        F.col("bad.line_no").alias("first_bad_line"), F.col("bad.reason").alias("reason"),
    )


def accepted_reports(assessed: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The reports of accepted files.  A file with a large share of all lines is
    split by adaptive execution."""
    reported = assessed.where(F.col("outcome") == mon.REPORTED).drop("outcome", "reason")
    return reported.join(verdicts.where("accepted").select("file_path"), "file_path", "left_semi")
