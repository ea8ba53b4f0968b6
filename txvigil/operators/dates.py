"""Cleaning and enriching columns of mixed-format business time strings.

All operators are column expressions evaluated in one narrow projection; the
only aggregate (style profiling) combines map-side and returns one row per
style.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txvigil.functions.timefmt import detect, format_in_style, layout, read_partial

# Weekday labels, Monday first: English, short and Chinese.
WEEKDAY_EN = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
WEEKDAY_SHORT = ("Mon.", "Tues.", "Wed.", "Thur.", "Fri.", "Sat.", "Sun.")
WEEKDAY_CN = ("星期一", "星期二", "星期三", "星期四", "星期五", "星期六", "星期日")

TIME_UNITS = ("year", "month", "day", "hour", "minute", "second")


def normalize_dates(df: DataFrame, text_col: str, keep: tuple[str, ...]) -> DataFrame:
    """``is_date``, the detected ``style`` and ``ts`` of a mixed-format column."""
    style, ts = detect(F.col(text_col))
    return df.select(*[F.col(c) for c in keep], ts.isNotNull().alias("is_date"), style.alias("style"), ts.alias("ts"))


def date_style_counts(normalized: DataFrame) -> DataFrame:
    """Rows per detected style (null style for non-dates) and their share.

    The share's total is a window over the aggregated rows, at most one per
    style, not over the input.
    """
    counts = normalized.groupBy("style").agg(F.count(F.lit(1)).alias("n_rows"))
    total = F.sum("n_rows").over(Window.partitionBy())
    return counts.select("style", "n_rows", (F.col("n_rows") / total).alias("share"))


def reformat_times(df: DataFrame, text_col: str, from_style: str, to_style: str, keep: tuple[str, ...]) -> DataFrame:
    """Rewrite values of one named layout in another; null when the whole text
    does not have the ``from`` layout or is not a valid time."""
    lay = layout(from_style)
    ts = F.when(F.col(text_col).rlike(lay.regex), F.try_to_timestamp(F.col(text_col), F.lit(lay.read_pattern)))
    return df.select(*[F.col(c) for c in keep], F.date_format(ts, to_style).alias("out"))


def parse_named_styles(df: DataFrame, text_col: str, style: str, year: int, keep: tuple[str, ...]) -> DataFrame:
    """Read partial times (month-day or time only) in a caller-named style."""
    return df.select(*[F.col(c) for c in keep], read_partial(F.col(text_col), style, year).alias("ts"))


def shift_times(normalized: DataFrame, unit: str, amount: int, keep: tuple[str, ...]) -> DataFrame:
    """Move each date by a signed calendar amount and write it in its own
    style; month and year steps clamp to the month's last day."""
    if unit.lower() not in TIME_UNITS:
        raise ValueError(f"unit must be one of {TIME_UNITS}")
    shifted = F.timestamp_add(unit.upper(), F.lit(amount), F.col("ts"))
    return normalized.select(*[F.col(c) for c in keep], format_in_style(shifted, F.col("style")).alias("shifted"))


def _label(labels: tuple[str, ...], weekday: Column) -> Column:
    return F.when(weekday.isNotNull(), F.element_at(F.array(*[F.lit(x) for x in labels]), weekday))


def add_calendar(normalized: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Date parts, standard renderings and weekday labels (Monday is 1)."""
    ts = F.col("ts")
    weekday = (F.weekday(ts) + 1).cast("int")
    return normalized.select(
        *[F.col(c) for c in keep],
        F.year(ts).alias("year"),
        F.month(ts).alias("month"),
        F.dayofmonth(ts).alias("day"),
        F.hour(ts).alias("hour"),
        F.minute(ts).alias("minute"),
        F.second(ts).alias("second"),
        F.date_format(ts, "yyyy-MM-dd").alias("date_text"),
        F.date_format(ts, "HH:mm:ss").alias("time_text"),
        F.date_format(ts, "yyyy-MM-dd HH:mm:ss").alias("datetime_text"),
        weekday.alias("weekday"),
        _label(WEEKDAY_EN, weekday).alias("weekday_en"),
        _label(WEEKDAY_SHORT, weekday).alias("weekday_short"),
        _label(WEEKDAY_CN, weekday).alias("weekday_cn"),
    )


def age_columns(ref_ts: Column, as_of: str) -> list[Column]:
    """Age of a date as of another: whole years of 365 days, months of 30
    days, remaining days, and a Chinese label omitting zero years/months."""
    d = F.abs(F.datediff(F.to_date(F.lit(as_of)), F.to_date(ref_ts)))
    years = (d / 365).cast("int")
    months = ((d % 365) / 30).cast("int")
    days = ((d % 365) % 30).cast("int")
    label = F.concat(
        F.when(years > 0, F.concat(years.cast("string"), F.lit("岁"))).otherwise(F.lit("")),
        F.when(months > 0, F.concat(months.cast("string"), F.lit("个月"))).otherwise(F.lit("")),
        days.cast("string"),
        F.lit("天"),
    )
    return [
        years.alias("age_years"),
        months.alias("age_months"),
        days.alias("age_days"),
        F.when(ref_ts.isNotNull(), label).alias("age_label"),
    ]


def add_elapsed(df: DataFrame, a_col: str, b_col: str, as_of: str, keep: tuple[str, ...]) -> DataFrame:
    """Absolute calendar-day gap between two mixed-format columns and the age
    breakdown of the second as of a date."""
    _, ts_a = detect(F.col(a_col))
    _, ts_b = detect(F.col(b_col))
    gap = F.abs(F.datediff(F.to_date(ts_a), F.to_date(ts_b))).cast("int")
    return df.select(*[F.col(c) for c in keep], gap.alias("gap_days"), *age_columns(ts_b, as_of))
