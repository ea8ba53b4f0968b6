"""Date layouts: padded pattern names, their whole-text regexes and the
lenient Spark patterns used to read them.

Separated fields (``2024-3-5 7:05``) may have one or two digits, so they are
read with one-letter fields; fields written next to each other (compact
styles such as ``yyyyMMddHHmmss``) keep fixed widths.  Every read is guarded
by the regex so that only whole-text matches are parsed.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# The sixteen detectable date styles (padded names), in detection order.
DETECTABLE_STYLES = (
    "yyyy-MM",
    "yyyy-MM-dd",
    "yyyy-MM-dd HH:mm",
    "yyyy-MM-dd HH:mm:ss",
    "yyyyMM",
    "yyyyMMdd",
    "yyyyMMddHHmm",
    "yyyyMMddHHmmss",
    "yyyy/MM",
    "yyyy/MM/dd",
    "yyyy/MM/dd HH:mm",
    "yyyy/MM/dd HH:mm:ss",
    "yyyy年MM月",
    "yyyy年MM月dd日",
    "yyyy年MM月dd日 HH:mm",
    "yyyy年MM月dd日 HH:mm:ss",
)

# Partial styles: readable only when named, with an assumed year.
PARTIAL_STYLES = (
    "HH:mm",
    "HH:mm:ss",
    "MM-dd",
    "MM-dd HH:mm",
    "MM-dd HH:mm:ss",
    "MM/dd",
    "MM/dd HH:mm",
    "MM/dd HH:mm:ss",
    "MM月dd日",
    "MM月dd日 HH:mm",
    "MM月dd日 HH:mm:ss",
)

FIELD_LETTERS = "yMdHms"


@dataclass(frozen=True)
class Layout:
    style: str
    regex: str
    read_pattern: str
    has_year: bool
    has_date: bool


def _tokens(style: str) -> list[str]:
    return [m.group(0) for m in re.finditer(r"(.)\1*", style)]


def layout(style: str) -> Layout:
    """Whole-text regex and lenient read pattern of a padded style."""
    toks = _tokens(style)
    regex, read = [], []
    for i, tok in enumerate(toks):
        letter = tok[0]
        if letter not in FIELD_LETTERS:
            regex.append(re.escape(tok))
            read.append(tok)
            continue
        prev_field = i > 0 and toks[i - 1][0] in FIELD_LETTERS
        next_field = i + 1 < len(toks) and toks[i + 1][0] in FIELD_LETTERS
        if prev_field or next_field or letter == "y":
            regex.append(f"[0-9]{{{len(tok)}}}")
            read.append(tok)
        else:
            regex.append("[0-9]{1,2}")
            read.append(letter)
    return Layout(
        style=style,
        regex="^" + "".join(regex) + "$",
        read_pattern="".join(read),
        has_year="y" in style,
        has_date="M" in style or "d" in style,
    )


def read_style(text: Column, style: str) -> Column:
    """The time a text names in the given full style (UTC session), or null
    when the whole text does not have that layout or is not a valid time."""
    lay = layout(style)
    return F.when(text.rlike(lay.regex), F.try_to_timestamp(text, F.lit(lay.read_pattern)))


def read_partial(text: Column, style: str, year: int) -> Column:
    """Read a partial style: month-day styles in ``year``; time-only styles
    on 1970-01-01."""
    lay = layout(style)
    if lay.has_year:
        return read_style(text, style)
    if lay.has_date:
        prefix, prefix_pattern = f"{year:04d} ", "yyyy "
    else:
        prefix, prefix_pattern = "1970-01-01 ", "yyyy-MM-dd "
    full = F.concat(F.lit(prefix), text)
    return F.when(text.rlike(lay.regex), F.try_to_timestamp(full, F.lit(prefix_pattern + lay.read_pattern)))


def detect(text: Column, styles: tuple[str, ...] = DETECTABLE_STYLES) -> tuple[Column, Column]:
    """``(style, ts)`` of the first style a text fully matches as a valid
    time; both null otherwise.  The detectable layouts are mutually exclusive
    (separators and compact widths differ), so at most one can match."""
    reads = [(s, read_style(text, s)) for s in styles]
    ts = F.coalesce(*[r for _, r in reads])
    style = F.coalesce(*[F.when(r.isNotNull(), F.lit(s)) for s, r in reads])
    return style, ts


def format_in_style(ts: Column, style: Column, styles: tuple[str, ...] = DETECTABLE_STYLES) -> Column:
    """Write ``ts`` in each row's own style (literal patterns, one per style)."""
    out = None
    for s in styles:
        branch = style == F.lit(s)
        out = F.when(branch, F.date_format(ts, s)) if out is None else out.when(branch, F.date_format(ts, s))
    return out
