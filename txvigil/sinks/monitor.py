"""The monitor's output tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txvigil.operators.parse import SOURCE_ID
from txvigil.plans import monitor as mon


def write_tables(assessed: DataFrame, place: Callable[[str], str], mode: str = "errorifexists", also: tuple[str, ...] = ()) -> None:
    """Write assessed records (with ``broker_ts``) as ``reports`` (flat, with route
    and zero flag), ``rejects`` (raw text and reason) and ``warnings`` (reports with
    a zero indicator and their raw text), each to the folder that ``place`` gives.
    Reports keep the ``also`` columns."""
    reported = assessed.where(F.col("outcome") == mon.REPORTED)
    tables = {
        "reports": reported.select(*SOURCE_ID, *also, *mon.FLAT_REPORT_COLUMNS, "event_time"),
        "rejects": assessed.where(F.col("outcome") == mon.REJECTED).select(*SOURCE_ID, "broker_ts", "raw", "reason"),
        "warnings": reported.where("zero_flag").select(*SOURCE_ID, "system_code", "raw", "RV", "RS", "RD", "RR"),
    }
    for name, table in tables.items():
        table.write.mode(mode).parquet(place(name))
