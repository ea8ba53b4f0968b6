"""Publishing reports to topics.

Each report becomes one record without a key, sent to the topic named in its
``topic`` column, with the source record identity in a ``source`` header so
readers can drop replays (delivery to Kafka is at least once).  The same
record frame can be written to Kafka or, where no broker is configured, to a
folder per topic.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txvigil.operators.parse import SOURCE_ID
from txvigil.sinks.tables import read_parquet_table

SOURCE_HEADER = "source"
FILES_PER_TOPIC = 8  # of one folder write, at most


def source_ref(cols: tuple[str, ...] = SOURCE_ID) -> Column:
    """``topic:partition:offset`` of the source record."""
    return F.concat_ws(":", *[F.col(c).cast("string") for c in cols])


def topic_records(
    encoded: DataFrame, route_col: str = "route", value_col: str = "value", keep: tuple[str, ...] = SOURCE_ID, source: Column | None = None
) -> DataFrame:
    """Kafka-shaped records: ``topic``, ``value`` (UTF-8 JSON text) and
    ``headers``; no ``key`` column, so the producer sends no record key.  The
    ``keep`` columns stay beside them.  ``source`` is by default the identity of
    the source record."""
    ref = source_ref() if source is None else source
    header = F.struct(F.lit(SOURCE_HEADER).alias("key"), ref.cast("binary").alias("value"))
    return encoded.select(*keep, F.col(route_col).alias("topic"), F.col(value_col).alias("value"), F.array(header).alias("headers"))


def kafka_options(bootstrap_servers: str, extra: dict[str, str] | None = None) -> dict[str, str]:
    """Producer options; the ``topic`` option is never set because it would
    override the per-row topic column."""
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "includeHeaders": "true"}
    opts.update(extra or {})
    opts.pop("topic", None)
    return opts


def publish_kafka(records: DataFrame, bootstrap_servers: str, extra: dict[str, str] | None = None) -> None:
    """Batch write of topic records to Kafka."""
    (
        records.select("topic", F.col("value").cast("binary").alias("value"), "headers")
        .write.format("kafka")
        .options(**kafka_options(bootstrap_servers, extra))
        .save()
    )


def publish_folder(records: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write topic records as JSON lines in one folder per topic; each line
    keeps the columns beside the record and the header text."""
    kept = [c for c in records.columns if c not in ("topic", "headers")]
    out = records.select(*kept, F.col("headers")[0]["value"].cast("string").alias(SOURCE_HEADER), "topic")
    part = F.pmod(F.xxhash64(SOURCE_HEADER), F.lit(FILES_PER_TOPIC))
    out.repartition("topic", part).write.mode(mode).partitionBy("topic").json(path)


def read_folder(spark: SparkSession, path: str, keep: str = "src_topic string, src_partition int, src_offset bigint") -> DataFrame:
    return spark.read.schema(f"{keep}, value string, source string, topic string").json(path)


def publish_once(records: DataFrame, root: str, bootstrap_servers: str | None = None) -> DataFrame:
    """Publish the topic records whose source was not published by an earlier call
    with the same ``root``, and return them.

    They are written to an outbox first, then published, and then noted in the
    ledger ``root``/sent.  If a run ends between the last two, the next one
    publishes them again with the same header, which readers drop as a replay.
    Without a broker they go to a folder for each topic under ``root``/topics.
    """
    spark = records.sparkSession
    ref = F.col("headers")[0]["value"].cast("string").alias(SOURCE_HEADER)
    sent = read_parquet_table(spark, f"{root}/sent", f"{SOURCE_HEADER} string")
    fresh = records.withColumn("_source", ref)
    if sent is not None:
        fresh = fresh.join(sent.select(F.col(SOURCE_HEADER).alias("_source")), "_source", "left_anti")
    outbox = f"{root}/outbox/{uuid.uuid4().hex[:12]}"
    fresh.select(records.columns).write.parquet(outbox)
    todo = spark.read.schema(records.schema).parquet(outbox)
    if bootstrap_servers:
        publish_kafka(todo, bootstrap_servers)
    else:
        publish_folder(todo, f"{root}/topics", "append")
    todo.select(ref).write.mode("append").parquet(f"{root}/sent")
    return todo
