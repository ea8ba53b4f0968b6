"""Health labels and indicators of reported messages.

The rule sees the parsed, unrounded measures with missing ones null.  The
indicators then treat a missing measure as 0:

* ``RV`` volume: transactions truncated toward zero (null beyond 32 bits);
* ``RS`` success rate: ``succ_p * 100`` rounded to two places, halves away
  from zero, with no cap at 100;
* ``RD`` latency: ``duration_avg`` seconds in milliseconds, halves rounded
  toward positive infinity (null beyond 32 bits);
* ``RR`` response rate: as ``RS`` from ``resp_p``.

A message is flagged for warnings when any rounded indicator is zero or could
not be represented; it is still reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txvigil.functions.numbers import half_up_2, half_up_to_int, truncate_to_int
from txvigil.functions.rules import SHIPPED_RULE, healthy_text

INDICATORS = ("RV", "RS", "RD", "RR")


def label_health(messages: DataFrame, rule: str | Column = SHIPPED_RULE, name: str = "healthy_biz") -> DataFrame:
    """Add ``healthy_biz``: 'true' when the rule holds, else 'false'."""
    return messages.withColumn(name, healthy_text(rule))


def indicator_columns() -> list[Column]:
    zero = F.lit(0.0)
    return [
        truncate_to_int(F.coalesce(F.col("trans_count_total"), zero)).alias("RV"),
        half_up_2(F.coalesce(F.col("succ_p"), zero) * F.lit(100.0)).alias("RS"),
        half_up_to_int(F.coalesce(F.col("duration_avg"), zero) * F.lit(1000.0)).alias("RD"),
        half_up_2(F.coalesce(F.col("resp_p"), zero) * F.lit(100.0)).alias("RR"),
    ]


def derive_indicators(messages: DataFrame) -> DataFrame:
    """Add the four rounded indicators ``RV``, ``RS``, ``RD``, ``RR``."""
    return messages.select("*", *indicator_columns())


def zero_flag() -> Column:
    """True when any indicator is zero or overflowed (``RV``/``RD`` null)."""
    rv, rs, rd, rr = (F.col(c) for c in INDICATORS)
    return F.coalesce(
        rv.isNull() | rd.isNull() | (rv == 0) | (rs == 0.0) | (rd == 0) | (rr == 0.0),
        F.lit(True),
    )


def flag_zero_indicators(indicators: DataFrame) -> DataFrame:
    """Add ``zero_flag`` to rows that carry the four indicators."""
    return indicators.withColumn("zero_flag", zero_flag())
