"""Which fields and value types raw messages carry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txvigil.operators.parse import SOURCE_ID, parse_single_value

ANY_OBJECT = T.MapType(T.StringType(), T.VariantType())


def json_type(value: Column) -> Column:
    """The JSON type of a value as it was written."""
    kind = F.schema_of_variant(value)
    return (
        F.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null")
        .when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").otherwise("number")
    )


def field_drift(records: DataFrame) -> DataFrame:
    """For every top-level field and JSON type: the number of records that carry it
    and the first and last broker time.

    Messages of one sender look alike, so each record is reduced to the list of its
    fields and types before anything is moved, and equal lists are counted together.
    Values that are not one JSON object are left out.  A name written twice in a
    message counts once for each of its types.
    """
    parsed = parse_single_value(records, "value", ANY_OBJECT, (*SOURCE_ID, "broker_ts")).where(F.col("j").isNotNull())
    entries = F.transform(F.map_entries("j"), lambda e: F.struct(e["key"].alias("field"), json_type(e["value"]).alias("json_type")))
    shaped = parsed.select(*SOURCE_ID, "broker_ts", F.array_sort(F.array_distinct(entries)).alias("shape")).dropDuplicates(list(SOURCE_ID))
    first, last = F.min("broker_ts").alias("first_seen"), F.max("broker_ts").alias("last_seen")
    shapes = shaped.groupBy("shape").agg(F.count(F.lit(1)).alias("n_records"), first, last)
    fields = shapes.select(F.inline("shape"), "n_records", "first_seen", "last_seen")
    return fields.groupBy("field", "json_type").agg(F.sum("n_records").alias("n_records"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
