"""Decoding and encoding of JSON messages (observations and landmark results).

Values are parsed with a declared schema and converted column by column, so a wrong type in
one field nulls that field only.  A value counts as a message only if it is one JSON object:
truncated text, text after the object, ``null``, ``NaN``, empty values and arrays give no row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow.functions.numbers import decimal_or_null
from zoneflow.functions.timefns import parse_bound
from zoneflow.schemas import (
    METRICS, OBSERVATION_FIELDS, OBSERVATION_TEXT_FIELDS,
)

_OBSERVATION_SCHEMA = ", ".join(
    f"{f} {'variant' if f in OBSERVATION_TEXT_FIELDS else 'string'}" for f in OBSERVATION_FIELDS)
_RESULT_SCHEMA = ", ".join(
    ["processor variant", "window_start string", "window_end string", "location variant", "vehicle_count bigint"]
    + [f"avg_{m} double" for m in METRICS])

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END = "_end_of_message"

_LARGEST_DOUBLE = 1.7976931348623157e308


def _parse(messages: DataFrame, keep, value: str, schema: str) -> DataFrame:
    """``keep``, ``_value`` and ``_m``, the parsed message; ``_m`` is null if it is not one object.

    The text is parsed as the first of two elements of an array.  The other holds the text's length
    and is only reached, in second place, if the text is one whole JSON value.  Exploding fixes the
    result as a column, so each message is parsed once.
    """
    length = F.length(value)
    text = F.concat(F.lit("["), F.col(value), F.lit(f', {{"{_END}": '), length.cast("string"), F.lit("}]"))
    listed = F.from_json(text, f"array<struct<{schema}, {_END} bigint>>", _STRICT_JSON)
    whole = (F.size("_listed") == 2) & (F.col("_listed")[1][_END] == F.length("_value"))
    return (messages.select(*keep, F.col(value).alias("_value"), F.explode(F.array(listed)).alias("_listed"))
            .select(*keep, "_value", F.when(whole, F.col("_listed")[0]).alias("_m")))


def _json_string(value: Column) -> Column:
    """The text of a JSON string; null for any other JSON value."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def observation_columns(parsed: Column) -> list[Column]:
    """The twelve typed observation fields of a parsed message, in message order."""
    return [(_json_string(parsed[f]) if f in OBSERVATION_TEXT_FIELDS else decimal_or_null(parsed[f])).alias(f)
            for f in OBSERVATION_FIELDS]


def decode_observations(messages: DataFrame, keep=("msg_id",), value: str = "value") -> DataFrame:
    """One row per JSON-object message with ``keep`` columns and the twelve typed fields.

    A JSON number, or a string holding a decimal number, gives a double; a JSON string gives a
    text field; a missing key, JSON null or any other value gives null.  Extra keys are ignored.
    """
    return (_parse(messages, keep, value, _OBSERVATION_SCHEMA).where(F.col("_m").isNotNull())
            .select(*keep, *observation_columns(F.col("_m"))))


def decode_observations_strict(messages: DataFrame, keep=("msg_id",), value: str = "value",
                               id_col: str = "msg_id") -> DataFrame:
    """As :func:`decode_observations`, but any malformed message fails the job.

    Malformed: not a JSON object, or one of the twelve fields missing or null.
    """
    staged = _parse(messages.withColumn("_id", F.col(id_col)), (*keep, "_id"), value, _OBSERVATION_SCHEMA)
    bad = F.col("_m").isNull()
    for f in OBSERVATION_FIELDS:
        absent = F.col("_m")[f].isNull()
        bad = bad | (absent | F.is_variant_null(F.col("_m")[f]) if f in OBSERVATION_TEXT_FIELDS else absent)
    checked = staged.where(
        F.when(bad, F.raise_error(F.concat(F.lit("malformed observation message "),
                                           F.col("_id").cast("string"))))
        .otherwise(F.lit(True)))
    return checked.select(*keep, *observation_columns(F.col("_m")))


def decode_with_reason(messages: DataFrame, keep=("msg_id",), value: str = "value") -> DataFrame:
    """Every message with ``keep``, the twelve typed fields, its text and a ``reason`` the
    landmark jobs cannot use it (null when usable).

    'not_object', else 'no_time' (null timestamp), else 'no_position' (null latitude or
    longitude).  One parse serves both the usable rows and the quarantine.
    """
    staged = _parse(messages, keep, value, _OBSERVATION_SCHEMA)
    typed = staged.select(*keep, "_value", F.col("_m").isNotNull().alias("_is_object"), *observation_columns(F.col("_m")))
    reason = (F.when(~F.col("_is_object"), F.lit("not_object"))
              .when(F.col("timestamp").isNull(), F.lit("no_time"))
              .when(F.col("latitude").isNull() | F.col("longitude").isNull(), F.lit("no_position")))
    return typed.select(*keep, reason.alias("reason"), F.col("_value").alias(value), *OBSERVATION_FIELDS)


def classify_observations(messages: DataFrame, keep=("msg_id",), value: str = "value") -> DataFrame:
    """``keep``, ``reason`` (see :func:`decode_with_reason`) and the message text."""
    return decode_with_reason(messages, keep, value).select(*keep, "reason", value)


def decode_results(messages: DataFrame, keep=("msg_id",), value: str = "value") -> DataFrame:
    """Result messages of either style: bounds as epoch ms or UTC text, any metric subset.

    processor and location are kept exactly; vehicle_count is the JSON integer and avg_<m> the
    JSON number under that key, or null for anything else.
    """
    m = F.col("_m")

    def number(name: str) -> Column:
        return F.when(m[name].between(-_LARGEST_DOUBLE, _LARGEST_DOUBLE), m[name]).alias(name)

    return (_parse(messages, keep, value, _RESULT_SCHEMA).where(m.isNotNull())
            .select(*keep,
                    _json_string(m["processor"]).alias("processor"),
                    parse_bound(m["window_start"]).alias("window_start"),
                    parse_bound(m["window_end"]).alias("window_end"),
                    _json_string(m["location"]).alias("location"),
                    m["vehicle_count"].alias("vehicle_count"),
                    *[number(f"avg_{x}") for x in METRICS]))


def encode_json(df: DataFrame, fields, keep=()) -> DataFrame:
    """``keep`` columns plus ``value``: one JSON object of ``fields`` per row, null keys omitted."""
    return df.select(*keep, F.to_json(F.struct(*[F.col(f) for f in fields])).alias("value"))
