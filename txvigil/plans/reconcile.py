"""Comparing published reports with those that the input calls for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txvigil.operators.reports import flat_report_fields, parse_report_values

COMPARED = ("topic", "time", "system_code", "healthy_biz", "healthy_sys", "RV", "RS", "RD", "RR")


def published_fields(kept: DataFrame) -> DataFrame:
    """``source_ref`` and the compared fields of published records.  The topic is
    the one a record was found in; the other fields of a value that is not a JSON
    object are null."""
    parsed = parse_report_values(kept, ("source_ref", "out_topic"))
    fields = flat_report_fields()
    return parsed.select("source_ref", F.col("out_topic").alias("topic"), *(fields[c].alias(c) for c in COMPARED[1:]))


def reconcile(expected: DataFrame, published: DataFrame) -> DataFrame:
    """One row for each ``source_ref`` on either side, with ``outcome`` and
    ``diff_fields``, and the expected fields in ``report`` (null if unexpected).

    ``missing`` was never published, ``unexpected`` has no input record, and
    ``differs`` names the fields that disagree.  A null equals a null.
    """
    ours = expected.select("source_ref", F.struct(*(c for c in expected.columns if c != "source_ref")).alias("report"))
    theirs = published.select("source_ref", F.struct(*COMPARED).alias("found"))
    both = ours.join(theirs, "source_ref", "full_outer")
    differing = F.array_compact(F.array(*(F.when(~F.col(f"report.{c}").eqNullSafe(F.col(f"found.{c}")), F.lit(c)) for c in COMPARED)))
    diff = F.when(F.col("report").isNotNull() & F.col("found").isNotNull(), differing)
    outcome = F.when(F.col("found").isNull(), "missing").when(F.col("report").isNull(), "unexpected").when(F.size(diff) == 0, "same").otherwise("differs")
    return both.select("source_ref", outcome.alias("outcome"), diff.alias("diff_fields"), "report")
