"""Turning landed text into typed rows: metric messages, delimited lines and
device telemetry batches.

Every parser reads all fields as text first and casts afterwards, so a quoted
number (``"0.93"``) is accepted and a bad value marks one field instead of
failing the whole record.  Malformed input never fails a task: it is flagged
and routed to a rejects output by the caller.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txvigil.functions.numbers import DECIMAL_TEXT, lenient_double, strict_int

MEASURES = (
    "trans_count_total",
    "succ_count_total",
    "resp_count_total",
    "duration_avg",
    "succ_p",
    "resp_p",
)
KEY_FIELDS = ("host", "spv", "intf")
SOURCE_ID = ("src_topic", "src_partition", "src_offset")

METRIC_TEXT_SCHEMA = T.StructType(
    [T.StructField("tsDate", T.StringType())]
    + [T.StructField(k, T.StringType()) for k in KEY_FIELDS]
    + [T.StructField(m, T.StringType()) for m in MEASURES]
)

JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "true",
    "allowUnquotedFieldNames": "true",
}


def message_time(ts_date: Column) -> Column:
    """``yyyyMMddHHmmss`` text (no zone) read in the session zone (UTC); null
    unless the whole text is a valid calendar time."""
    return F.when(ts_date.rlike(r"^[0-9]{14}$"), F.try_to_timestamp(ts_date, F.lit("yyyyMMddHHmmss")))


def parse_single_value(df: DataFrame, text_col: str, schema: T.DataType, keep: tuple[str, ...]) -> DataFrame:
    """The ``keep`` columns and ``j``: the text read as ``schema``, null unless the
    whole text is one JSON value of that kind.

    A JSON parser stops after the first value it can read.  The text is therefore
    read as the first element of an array, before an element that names the text's
    hash; anything but a single value breaks or shifts the two.  The parse runs
    inside a generator, which the optimizer does not copy into later projections,
    so reading many fields does not repeat it.
    """
    mark = F.hex(F.xxhash64(text_col))
    is_list, is_map = isinstance(schema, T.ArrayType), isinstance(schema, T.MapType)
    name = "mark" if is_map else (schema.elementType if is_list else schema).fields[0].name
    before, after = (f',[{{"{name}":"', '"}]]') if is_list else (f',{{"{name}":"', '"}]')
    whole = F.concat(F.lit("["), F.col(text_col), F.lit(before), mark, F.lit(after))
    read = F.from_json(whole, T.ArrayType(schema), JSON_OPTIONS)
    parsed = df.select(*keep, mark.alias("_mark"), F.inline_outer(F.array(F.struct(read.alias("both")))))
    last = F.get("both", F.lit(1))
    found = (F.get(last, F.lit(0)) if is_list else last)[name].cast("string")
    single = (F.size("both") == 2) & (found == F.col("_mark"))
    return parsed.select(*keep, F.when(single, F.get("both", F.lit(0))).alias("j"))


def _any(flags: list[Column]) -> Column:
    out = flags[0]
    for f in flags[1:]:
        out = out | f
    return out


def parse_metrics(records: DataFrame, value_col: str = "value", keep: tuple[str, ...] = SOURCE_ID) -> DataFrame:
    """Parse JSON metric messages into typed columns.

    Output: the ``keep`` columns, then ``ts_date``, ``event_time``, ``host``,
    ``spv``, ``intf``, the six measures as doubles, ``bad_measure`` and
    ``malformed``.  A record that is not one JSON object (empty text, ``null``,
    an array, cut-off text) has ``malformed`` true and null fields.  Field
    names are case-sensitive and unknown fields are ignored.
    """
    parsed = parse_single_value(records, value_col, METRIC_TEXT_SCHEMA, keep)
    malformed = F.col("j").isNull()
    measure_cols, bad_flags = [], []
    for m in MEASURES:
        value, bad = lenient_double(F.col(f"j.{m}"))
        measure_cols.append(F.when(~malformed, value).alias(m))
        bad_flags.append(bad)
    bad_measure = F.when(malformed, F.lit(False)).otherwise(F.coalesce(_any(bad_flags), F.lit(False)))
    # A number with a fraction or an exponent reads as 2.0260302010203E13 or 12.0.
    digits = F.when(F.col("j.tsDate").rlike(r"^[0-9]+\.(0|[0-9]+E[0-9]+)$"), F.col("j.tsDate").try_cast("decimal(38,0)").cast("string"))
    ts_date = F.when(~malformed, F.coalesce(digits, F.col("j.tsDate")))
    return parsed.select(
        *[F.col(c) for c in keep],
        ts_date.alias("ts_date"),
        message_time(ts_date).alias("event_time"),
        *[F.when(~malformed, F.col(f"j.{k}")).alias(k) for k in KEY_FIELDS],
        *measure_cols,
        bad_measure.alias("bad_measure"),
        malformed.alias("malformed"),
    )


def parse_delimited(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Split ``id,name,age`` lines at every comma (no quoting).

    Fields beyond the third are ignored.  A line is valid when it has at least
    three fields and the first and third are base-10 32-bit integers after
    trimming spaces; otherwise ``valid`` is false and id, name, age are null.
    The name is kept as written, spaces included.
    """
    parts = F.split(F.col(line_col), ",", -1)
    id_ = strict_int(F.get(parts, 0))
    age = strict_int(F.get(parts, 2))
    valid = F.coalesce((F.size(parts) >= 3) & id_.isNotNull() & age.isNotNull(), F.lit(False))
    return lines.select(
        *[F.col(c) for c in keep],
        F.when(valid, id_).alias("id"),
        F.when(valid, F.get(parts, 1)).alias("name"),
        F.when(valid, age).alias("age"),
        valid.alias("valid"),
    )


def _field(text: Column, kind: T.DataType) -> Column:
    """A field's text as its column type; null if it cannot be read."""
    if isinstance(kind, T.StringType):
        return text
    number = F.trim(text)
    if isinstance(kind, T.IntegralType):
        return F.when(number.rlike(r"^[+-]?[0-9]+$"), number.try_cast(kind))
    if isinstance(kind, T.FractionalType):
        return lenient_double(number)[0].try_cast(kind) if not isinstance(kind, T.DecimalType) else F.when(number.rlike(DECIMAL_TEXT), number.try_cast(kind))
    return number.try_cast(kind)


def parse_by_layout(lines: DataFrame, layout: T.StructType, line_col: str = "line") -> DataFrame:
    """All columns of ``lines``, ``row`` (the layout's columns) and ``readable``.

    A line is split at every comma, without quoting; fields beyond the layout are
    ignored.  An empty field is null where the layout allows it.  Texts are kept as
    written, and other fields are trimmed.  A line is not readable, and its ``row``
    is null, if it has too few fields or one that does not fit its column.
    """
    parts = F.split(F.col(line_col), ",", -1)
    fields, fits = [], F.coalesce(F.size(parts) >= len(layout), F.lit(False))
    for k, column in enumerate(layout):
        text = F.get(parts, F.lit(k))
        empty = (text == "") if column.nullable else F.lit(False)
        value = _field(text, column.dataType)
        fields.append(F.when(~empty, value).alias(column.name))
        fits = fits & F.coalesce(empty | value.isNotNull(), F.lit(False))
    return lines.select("*", F.when(fits, F.struct(*fields)).alias("row"), fits.alias("readable"))


TELEMETRY_TEXT_SCHEMA = T.ArrayType(
    T.StructType(
        [
            T.StructField("deviceCode", T.StringType()),
            T.StructField("subDeviceId", T.StringType()),
            T.StructField("properties", T.MapType(T.StringType(), T.VariantType())),
        ]
    )
)

TELEMETRY_COLUMNS = ("device_pos", "metric", "deviceid", "timestamp", "value", "type", "error")


def telemetry_devices(batches: DataFrame, payload_col: str = "payload", keep: tuple[str, ...] = ("batch_id",)) -> DataFrame:
    """Parse telemetry payloads once into ``j`` (an array of device structs, null
    when the payload is not a JSON array of objects).  Each reading is kept as it
    was written, so that a bad one does not spoil the others of its device."""
    parsed = parse_single_value(batches, payload_col, TELEMETRY_TEXT_SCHEMA, keep)
    return parsed.withColumn("j", F.when(~F.exists("j", lambda device: device.isNull()), F.col("j")))


def explode_devices(parsed: DataFrame, keep: tuple[str, ...] = ("batch_id",)) -> DataFrame:
    """One row per (device entry, metric) of already parsed payloads.

    ``deviceid`` is ``deviceCode`` plus ``@subDeviceId`` when that is present
    and non-empty (null without a device code); ``timestamp`` is epoch
    milliseconds (number or numeric text) divided by 1000 and truncated; a
    missing value reads as 0.0 and non-numeric text as null; type and error
    are copied.  A reading that is no object counts as one without fields.
    """
    per_device = parsed.select(*[F.col(c) for c in keep], F.posexplode("j").alias("device_pos", "d"))
    per_metric = per_device.select(
        *[F.col(c) for c in keep],
        F.col("device_pos"),
        F.col("d.deviceCode").alias("device_code"),
        F.col("d.subDeviceId").alias("sub_device"),
        F.explode(F.col("d.properties")).alias("metric", "reading"),
    )
    time_text, value_text, type_text, error_text = (F.try_variant_get("reading", f"$.{name}", "string") for name in ("time", "value", "type", "error"))
    sub = F.col("sub_device")
    deviceid = F.when(
        F.col("device_code").isNotNull(),
        F.when(sub.isNotNull() & (sub != ""), F.concat(F.col("device_code"), F.lit("@"), sub)).otherwise(
            F.col("device_code")
        ),
    )
    value = F.when(value_text.isNull(), F.lit(0.0)).otherwise(lenient_double(value_text)[0])
    millis = F.coalesce(
        F.when(F.trim(time_text).rlike(r"^[+-]?[0-9]+$"), F.trim(time_text).try_cast("bigint")),
        lenient_double(time_text)[0].try_cast("bigint"),
    )
    return per_metric.select(
        *[F.col(c) for c in keep],
        F.col("device_pos").cast("int").alias("device_pos"),
        F.col("metric"),
        deviceid.alias("deviceid"),
        _div_toward_zero(millis, 1000).alias("timestamp"),
        value.alias("value"),
        type_text.alias("type"),
        error_text.alias("error"),
    )


def _div_toward_zero(x: Column, d: int) -> Column:
    """Integer division truncating toward zero (exact for 64-bit values)."""
    x = x.cast("bigint")
    return ((x - x % F.lit(d)) / F.lit(d)).cast("bigint")
