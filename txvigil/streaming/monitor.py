"""The monitor as restartable Structured Streaming queries.

Input records stream in (Kafka, or a landed dump read as a file stream); the
live registry is loaded once and joined stream-static by broadcast.  Each
micro-batch writes its outputs into folders named by batch id with
overwrite, so a batch replayed after a failure replaces its own output and
the outputs are exactly once together with the checkpointed offsets.

Late and repeated messages of one system and minute are reported like any
other: no watermark applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txvigil.functions.rules import SHIPPED_RULE, check_rule
from txvigil.operators.parse import SOURCE_ID
from txvigil.operators.registry import KEY
from txvigil.operators.reports import build_reports, encode_report
from txvigil.plans import monitor as mon
from txvigil.sinks import topics
from txvigil.sinks.monitor import write_tables
from txvigil.sources.topic import RECORD_COLUMNS
from txvigil.streaming.batches import batch_dir
from txvigil.streaming.seen import run_once_each

def flat_report_stream(records: DataFrame, live: DataFrame, rule: str, institution: str) -> DataFrame:
    """Flat reports of a record stream, copies included."""
    reported = mon.classify(records, live, SOURCE_ID + ("broker_ts",)).where(F.col("outcome") == mon.REPORTED)
    return mon.flat_reports(reported, rule, institution, SOURCE_ID + ("broker_ts", "event_time"))


def batch_log(marked: DataFrame) -> DataFrame:
    """One row that accounts for a batch of assessed records, none if it is empty."""
    new = ~F.col("repeated")
    counts = {f"n_{outcome}": F.count_if(new & (F.col("outcome") == outcome)) for outcome in (mon.REPORTED, mon.UNREGISTERED, mon.REJECTED)}
    counts = {"n_rows": F.count(F.lit(1)), "n_repeated": F.count_if("repeated"), **counts, "n_warnings": F.count_if(new & F.col("zero_flag"))}
    return marked.agg(*(c.alias(k) for k, c in counts.items())).where("n_rows > 0")


def monitor_stream(
    spark: SparkSession,
    records: DataFrame,
    live: DataFrame,
    out_root: str,
    checkpoint: str,
    rule: str | Column = SHIPPED_RULE,
    institution: str | Column = mon.DEFAULT_INSTITUTION,
    bootstrap_servers: str | None = None,
    name: str | None = None,
    every: str | None = None,
    by: tuple[str, ...] = (),
) -> None:
    """Run the monitor over a record stream, until the available input is done or,
    with ``every``, as a standing query (see :func:`txvigil.streaming.batches.run_available`).

    Outputs under ``out_root``: ``reports`` (flat, with route and zero flag),
    ``rejects`` (raw text and reason), ``warnings`` (zero-indicator reports
    with raw text), ``log`` (one row of counts for each batch) and ``topics``
    (encoded records per route topic, when no Kafka broker is given).  The rule is
    checked before the stream starts.

    ``by`` names columns of the records that ``live`` has too, for registries that
    differ between records; they stay in ``reports``.
    """
    if isinstance(rule, str):
        check_rule(spark, rule)

    def process(marked: DataFrame, batch_id: int) -> None:
        assessed = marked.where("not repeated")
        write_tables(assessed, lambda table: batch_dir(f"{out_root}/{table}", batch_id), "overwrite", by)
        nested = build_reports(assessed.where(F.col("outcome") == mon.REPORTED), institution, SOURCE_ID + ("route",))
        records_out = topics.topic_records(nested.select(*SOURCE_ID, "route", encode_report().alias("value")))
        if bootstrap_servers:
            topics.publish_kafka(records_out, bootstrap_servers)
        else:
            topics.publish_folder(records_out, batch_dir(f"{out_root}/topics", batch_id))
        batch_log(marked).write.mode("overwrite").parquet(batch_dir(f"{out_root}/log", batch_id))

    run_once_each(mon.assess(records, live, rule, institution, ("broker_ts", *by), (*KEY, *by)), process, checkpoint, name=name, every=every)


def read_output(spark: SparkSession, out_root: str, name: str, numbered: bool = False) -> DataFrame:
    """An output of :func:`monitor_stream` across all batches, with ``batch_id`` if
    ``numbered``."""
    found = spark.read.option("basePath", f"{out_root}/{name}").parquet(f"{out_root}/{name}/batch_id=*")
    return found if numbered else found.drop("batch_id")


def land_new(stream: DataFrame, out: str, checkpoint: str, columns: tuple[str, ...], order: tuple[str, ...] = ()) -> None:
    """Land the ``columns`` of every record that was not seen before, in a folder for
    each batch under ``out``."""

    def land(marked: DataFrame, batch_id: int) -> None:
        marked.where("not repeated").select(*columns).write.mode("overwrite").parquet(batch_dir(out, batch_id))

    run_once_each(stream, land, checkpoint, order)


def read_topic_stream(records: DataFrame, out: str, checkpoint: str) -> None:
    """Land the input topic's records once each, with their identity."""
    land_new(records, out, checkpoint, RECORD_COLUMNS)
