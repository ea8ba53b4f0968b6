"""Jobs over the business time strings table (``time_texts``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txvigil.operators import dates as dt
from txvigil.session import use_utc
from txvigil.sources.tables import read_table

KEY = ("text_id",)


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "time_texts")


def _normalized(spark: SparkSession, folder: str) -> DataFrame:
    return dt.normalize_dates(_texts(spark, folder), "raw_time", KEY)


def normalize_dates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Date flag, detected style and timestamp of each raw time."""
    return _normalized(spark, folder)


def date_style_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of the raw time column by detected style."""
    return dt.date_style_counts(_normalized(spark, folder))


def reformat_times_job(
    spark: SparkSession, folder: str, from_style: str = "yyyy-MM-dd HH:mm:ss", to_style: str = "yyyyMMddHHmmss"
) -> DataFrame:
    """Raw times converted from one named layout to another."""
    return dt.reformat_times(_texts(spark, folder), "raw_time", from_style, to_style, KEY)


def parse_named_styles_job(spark: SparkSession, folder: str, style: str = "MM-dd HH:mm", year: int = 2026) -> DataFrame:
    """Partial raw times read in a named style with an assumed year."""
    return dt.parse_named_styles(_texts(spark, folder), "raw_time", style, year, KEY)


def shift_times_job(spark: SparkSession, folder: str, unit: str = "month", amount: int = 1) -> DataFrame:
    """Raw times moved by a calendar amount, each kept in its own style."""
    return dt.shift_times(_normalized(spark, folder), unit, amount, KEY)


def add_calendar_job(spark: SparkSession, folder: str) -> DataFrame:
    """Date parts, renderings and weekday labels of each raw time."""
    return dt.add_calendar(_normalized(spark, folder), KEY)


def add_elapsed_job(spark: SparkSession, folder: str, as_of: str = "2026-03-09") -> DataFrame:
    """Day gap between raw time and reference date, and age as of a date."""
    return dt.add_elapsed(_texts(spark, folder), "raw_time", "raw_ref", as_of, KEY)
