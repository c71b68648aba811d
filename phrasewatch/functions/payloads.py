"""The message on the log topic: `{"timestamp": epoch seconds, "log": "one line"}`.

Nine payloads in ten are *plain*: they have just these two fields, in this order, and no escape but `\\"`. One regular
expression reads those and only the others go to the JSON parser, which saves about a third of the time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from phrasewatch.functions.times import MICROS_PER_SECOND

YEAR_10000_SECONDS = 253_402_300_800

# Matches text with no control characters, quotes or backslashes.
_UNESCAPED_CHARS_REGEX = r"[\]-퟿#-\[ !]*"
_SIMPLE_PAYLOAD_REGEX = rf'\A\{{"timestamp": ?[1-9]\d*\.\d+, ?"log": ?"({_UNESCAPED_CHARS_REGEX}(?:\\"{_UNESCAPED_CHARS_REGEX})*+)"\}}\z'

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_DECIMAL_NUMBER_REGEX = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"
# Spark's JSON reader returns these strings for numbers that overflow a double.
_OVERFLOWED_NUMBERS = ('"Infinity"', '"-Infinity"')


def encode_payload(log: Column, sent_at: Column) -> Column:
    """Serialize a log line and its send time as a JSON payload."""
    seconds = (F.unix_micros(sent_at).cast("decimal(19,0)") / MICROS_PER_SECOND).cast(
        "decimal(19,6)"
    )
    return F.to_json(F.struct(seconds.alias("timestamp"), log.alias("log")))


def extract_simple_log(payload: Column) -> Column:
    """Extract the log line from a simple payload. Return an empty string for any other payload."""
    return F.replace(
        F.regexp_extract(payload, _SIMPLE_PAYLOAD_REGEX, 1), F.lit('\\"'), F.lit('"')
    )


def parse_payload_fields(
    payload: Column, simple_log: Column, *, with_time: bool
) -> Column:
    """Generate one row of parsed fields per payload, given the result of `extract_simple_log`.

    `is_object` indicates whether the payload is a single well-formed JSON object, and `log` is its line, if present.
    `with_time` adds `has_timestamp` and `stated_seconds`, which is null unless the timestamp is numeric.

    Spark doesn't push these filters through a generator, so each payload is parsed only once regardless of how many
    predicates reference its fields.
    """

    def build_struct(
        is_object: Column, log: Column, has_timestamp: Column, seconds: Column
    ) -> Column:
        time_fields = (
            [has_timestamp.alias("has_timestamp"), seconds.alias("stated_seconds")]
            if with_time
            else []
        )
        return F.struct(is_object.alias("is_object"), log.alias("log"), *time_fields)

    def extract_fields(parsed: Column) -> Column:
        timestamp = parsed["timestamp"]
        return build_struct(
            parsed.isNotNull(),
            _extract_scalar_log(parsed["log"], payload),
            timestamp.isNotNull(),
            _parse_double(timestamp),
        )

    simple_seconds = F.substring_index(
        F.substring_index(payload, ",", 1), ":", -1
    ).cast("double")
    simple_fields = F.array(
        build_struct(F.lit(True), simple_log, F.lit(True), simple_seconds)
    )
    return F.inline(
        F.when(simple_log != "", simple_fields).otherwise(
            F.transform(_parse_object(payload), extract_fields)
        )
    )


def is_valid_epoch_seconds(seconds: Column) -> Column:
    """Check whether epoch seconds fall within the years 1970 to 9999."""
    return (seconds >= 0) & (seconds < YEAR_10000_SECONDS)


def to_millisecond_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp truncated to milliseconds."""
    return F.timestamp_millis((seconds * 1000).cast("long"))


def _parse_object(payload: Column) -> Column:
    """Return a one-element array with the payload's two fields as strings, or with null if it isn't one JSON object.

    Spark's reader stops after the first JSON value and would accept `{...} junk`. To detect trailing content, the
    payload is wrapped in an array and followed by a sentinel element containing its byte length. The payload is a
    single well-formed value only if the parser reaches that sentinel.
    """
    byte_length = F.octet_length(payload).cast("string")
    wrapped = F.concat(
        F.lit("["), payload, F.lit(',{"bytes":"'), byte_length, F.lit('"}]')
    )
    parsed = F.from_json(
        wrapped,
        "array<struct<log: string, timestamp: string, bytes: string>>",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_if_valid(items: Column) -> Column:
        return F.when(
            (F.size(items) == 2) & (F.get(items, 1)["bytes"] == byte_length),
            F.get(items, 0),
        )

    return F.transform(F.array(parsed), unwrap_if_valid)


def _extract_scalar_log(text: Column, payload: Column) -> Column:
    """Return the `log` field as a string, or null if it is an object or an array.

    `[1]` and `"[1]"` are indistinguishable once read as strings, so the few bracketed values are reparsed to check
    their type.
    """
    is_bracketed = (text.startswith("[") & text.endswith("]")) | (
        text.startswith("{") & text.endswith("}")
    )
    is_string = (
        F.schema_of_variant(F.from_json(payload, "log variant")["log"]) == "STRING"
    )
    return F.when(~is_bracketed, text).when(is_string, text)


def _parse_double(text: Column) -> Column:
    """Parse a field as a double. Return null unless it is a number or a numeric string."""
    return F.when(text.rlike(_DECIMAL_NUMBER_REGEX), text.try_cast("double")).when(
        text.isin(*_OVERFLOWED_NUMBERS), F.btrim(text, F.lit('"')).try_cast("double")
    )
