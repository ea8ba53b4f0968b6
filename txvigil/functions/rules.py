"""Health rules: boolean Spark SQL expressions over the six raw measures.

A rule is checked against the measure schema before any job starts, so a typo
or a non-boolean rule fails fast instead of in the middle of a stream.
Settings written for the older expression language join conditions with
``&&`` and ``||``; :func:`normalize_rule` rewrites those to ``AND``/``OR``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MEASURE_NAMES = (
    "trans_count_total",
    "succ_count_total",
    "resp_count_total",
    "duration_avg",
    "succ_p",
    "resp_p",
)

SHIPPED_RULE = "resp_p > 0.9"

MEASURE_SCHEMA = T.StructType([T.StructField(m, T.DoubleType()) for m in MEASURE_NAMES])


class InvalidRule(ValueError):
    """A health rule that is not a boolean expression over the measures."""


# What a rule may consist of, besides the measures and numbers.  Rules come from
# settings, so everything else is refused: other functions could run code on the
# cluster, read files or change their result from run to run.
FUNCTIONS = frozenset({"abs", "ceil", "coalesce", "floor", "greatest", "if", "ifnull", "isnan", "isnotnull", "isnull", "least", "nullif", "nvl", "round"})
KEYWORDS = frozenset({"and", "between", "case", "else", "end", "false", "in", "is", "not", "null", "or", "then", "true", "when"})
_PART = re.compile(r"\s*(?:([0-9]+\.?[0-9]*(?:[eE][+-]?[0-9]+)?|\.[0-9]+)(?![\w.])|([A-Za-z_]\w*)(\s*\()?|<=>|<=|>=|<>|!=|[-+*/%<>=!(),])")


def foreign_part(rule: str) -> str | None:
    """The first part of a rule that is no measure, number, or listed function,
    keyword or operator."""
    at = 0
    rule = rule.rstrip()
    while at < len(rule):
        part = _PART.match(rule, at)
        if not part:
            return rule[at:].strip()[:20]
        name, called = (part[2] or "").lower(), bool(part[3])
        if name and name not in KEYWORDS and name not in (FUNCTIONS if called else MEASURE_NAMES):
            return part[0].strip()
        at = part.end()
    return None


def normalize_rule(rule: str) -> str:
    """Rewrite ``&&`` and ``||`` as ``AND`` and ``OR``."""
    out = re.sub(r"&&", " AND ", rule)
    out = re.sub(r"\|\|", " OR ", out)
    return re.sub(r"\s+", " ", out).strip()


def rule_problem(spark: SparkSession, rule: str | None) -> str | None:
    """Why a rule cannot be used, or None when it is a boolean expression that
    references only the six measures."""
    if rule is None or not rule.strip():
        return "empty rule"
    hint = ""
    if "&&" in rule or "||" in rule:
        hint = " (write AND / OR instead of && / ||)"
    if foreign := foreign_part(rule):
        return f"not allowed in a rule: {foreign}{hint}"
    probe = spark.createDataFrame([], MEASURE_SCHEMA)
    try:
        dtype = probe.select(F.expr(rule).alias("r")).schema["r"].dataType
    except Exception as exc:
        first = str(exc).strip().splitlines()[0] if str(exc).strip() else type(exc).__name__
        return f"not a valid expression over the measures: {first}{hint}"
    if not isinstance(dtype, T.BooleanType):
        return f"rule yields {dtype.simpleString()}, not boolean{hint}"
    return None


def check_rule(spark: SparkSession, rule: str) -> str:
    """Return the rule if usable, else raise :class:`InvalidRule`."""
    problem = rule_problem(spark, rule)
    if problem:
        raise InvalidRule(f"health rule {rule!r}: {problem}")
    return rule


def rule_column(rule: str | Column) -> Column:
    if isinstance(rule, Column):
        return rule
    return F.expr(rule)


def healthy_text(rule: str | Column) -> Column:
    """'true' when the rule holds, 'false' when it fails or is null."""
    return F.when(rule_column(rule), F.lit("true")).otherwise(F.lit("false"))
