"""The input topic: metric records with their source identity.

In production the records come from Kafka (``read committed`` isolation,
offsets kept in the query checkpoint).  A landed dump of the topic, with the
same columns, can be read as a batch or as a file stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txvigil.operators.parse import SOURCE_ID

RECORD_COLUMNS = (*SOURCE_ID, "broker_ts", "value")


def kafka_source_options(
    bootstrap_servers: str, topic: str, starting_offsets: str = "earliest", group: str | None = None, extra: dict[str, str] | None = None
) -> dict[str, str]:
    """Consumer options: committed records only; the query checkpoint, not
    the consumer group, holds the offsets.  ``group`` names the consumers to a
    broker that grants access by group."""
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "kafka.isolation.level": "read_committed",
        "failOnDataLoss": "true",
    }
    if group:
        opts["kafka.group.id"] = group
    opts.update(extra or {})
    return opts


def kafka_records(frame: DataFrame) -> DataFrame:
    """Project Kafka source rows onto the record columns."""
    return frame.select(
        F.col("topic").alias("src_topic"),
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        F.col("timestamp").alias("broker_ts"),
        F.col("value").cast("string").alias("value"),
    )


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str, **kw) -> DataFrame:
    reader = spark.readStream.format("kafka").options(**kafka_source_options(bootstrap_servers, topic, **kw))
    return kafka_records(reader.load())
