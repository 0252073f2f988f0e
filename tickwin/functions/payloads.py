"""The JSON wire format of a tick, and expressions to parse and serialize its fields.

{"symbol": "ABC", "timestamp": "2025-03-05T00:01:00Z",
 "priceData": {"close": 2.5, "high": 2.6, "open": 2.4, "low": 2.3, "volume": -71.2}}
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    concat,
    from_json,
    json_object_keys,
    lit,
    map_keys,
    size,
    struct,
    to_json,
    try_validate_utf8,
    when,
)

# Field names of the payload and its nested price bar.
BAR_FIELD = "priceData"
ROOT_FIELDS = ("symbol", "timestamp", BAR_FIELD)
BAR_FIELDS = ("close", "high", "open", "low", "volume")

# Spark's parser accepts single quotes and unquoted NaN by default; neither is valid JSON.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

JSON_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"

_AMOUNT_PATTERN = rf"\A(?:{JSON_NUMBER_PATTERN}|NaN|-?Infinity)\z"
_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"

_WRITE_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
    # Escape non-ASCII characters, since some readers treat certain ones as line breaks.
    "writeNonAsciiCharacterAsCodePoint": "true",
}


def decode_utf8(value: Column) -> Column:
    """Decode a record's bytes as a string, or return null if they are not valid UTF-8."""
    return try_validate_utf8(value.cast("string"))


def parse_amount(text: Column) -> Column:
    """Parse a JSON number, ``NaN`` or ``[-]Infinity`` as a double. Other input yields null.

    A plain cast would also accept ``1d``, ``0x1p3`` or ``inf``.
    """
    return (
        when(text.rlike(_AMOUNT_PATTERN), text.try_cast("double"))
        # The JSON parser returns this quoted form for numbers that overflow a double.
        .when(text == '"Infinity"', float("inf")).when(
            text == '"-Infinity"', float("-inf")
        )
    )


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp, assuming UTC if it has no offset. Other input yields null."""
    text_with_zone = when(
        text.rlike(rf"{_TIMESTAMP_PATTERN}{_TIMEZONE_PATTERN}\z"), text
    ).when(text.rlike(rf"{_TIMESTAMP_PATTERN}\z"), concat(text, lit("Z")))
    return text_with_zone.try_cast("timestamp")


def has_unknown_field(payload: Column) -> Column:
    """True if a well-formed payload or its price bar has a field that is not in the schema."""
    bar = from_json(payload, f"{BAR_FIELD} map<string,string>", STRICT_JSON_OPTIONS)[
        BAR_FIELD
    ]
    unknown_root_fields = array_except(
        json_object_keys(payload), lit(list(ROOT_FIELDS))
    )
    unknown_bar_fields = array_except(map_keys(bar), lit(list(BAR_FIELDS)))
    return (size(unknown_root_fields) > 0) | (size(unknown_bar_fields) > 0)


def encode_payload(symbol: Column, timestamp: Column, bar: Column) -> Column:
    """Serialize a tick losslessly as single-line JSON, omitting null fields."""
    fields = [
        value.alias(name) for name, value in zip(ROOT_FIELDS, (symbol, timestamp, bar))
    ]
    return to_json(struct(*fields), _WRITE_OPTIONS)
