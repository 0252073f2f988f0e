"""Decode JSON payloads into typed ticks, in both batch and streaming jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    format_string,
    from_json,
    lit,
    octet_length,
    raise_error,
    regexp_replace,
    replace,
    when,
)

from tickwin.functions.payloads import (
    BAR_FIELD,
    STRICT_JSON_OPTIONS,
    has_unknown_field,
    decode_utf8,
    parse_amount,
    parse_timestamp,
)
from tickwin.functions.times import shift_time
from tickwin.operators.fence import add_optimizer_barrier
from tickwin.operators.ticks import AMOUNTS, all_not_null

DECODED_COLUMNS = ("symbol", "time_text", "ts", *AMOUNTS)

# Maximum difference between event time and arrival time, in either direction, in event-time jobs.
TOLERANCE_MINUTES = 10

# A payload goes through up to three parsers, each a more lenient fallback for the previous one:
# `_plain` requires numeric amounts, `_quoted` reads them as strings, and `_loose` reads the whole
# bar as a string, which distinguishes malformed JSON from a bar that is not an object.
# `_amounts` is the bar from `_quoted`, reparsed without escaped quotes where those are ambiguous.
_NUMERIC_BAR_SCHEMA = f"struct<{', '.join(f'{name}:double' for name in AMOUNTS)}>"
_QUOTED_BAR_SCHEMA = f"struct<{', '.join(f'{name}:string' for name in AMOUNTS)}>"
_JSON_OPTIONS = {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "_failed"}

_UNPARSED_AMOUNT_EXPR = " OR ".join(
    f"{n} IS NULL AND _quoted.{BAR_FIELD}.{n} != ''" for n in AMOUNTS
)
_PARSE_ERROR_EXPR = f"""CASE
    WHEN _plain IS NOT NULL THEN NULL
    WHEN _quoted IS NULL OR _loose._failed IS NOT NULL THEN 'not_json_object'
    WHEN NOT startswith(_loose.{BAR_FIELD}, '{{') THEN 'no_price_data'
    WHEN {_UNPARSED_AMOUNT_EXPR} THEN 'bad_number'
END"""
_REJECT_REASON_EXPR = f"""CASE
    WHEN _flaw IS NOT NULL THEN _flaw
    WHEN _plain.{BAR_FIELD} IS NULL AND _quoted.{BAR_FIELD} IS NULL THEN 'no_price_data'
    WHEN open IS NULL OR close IS NULL OR volume IS NULL THEN 'missing_amount'
END"""


def decode_payloads(records_df: DataFrame, payload: str = "record_value") -> DataFrame:
    """Add the payload fields, ``well_formed`` and ``reason``, without failing on bad records.

    A payload is well-formed if it starts with a JSON object whose bar is an object, null or missing
    and whose amounts are all parseable or empty. Unknown fields and trailing text are ignored, and
    duplicate keys take the last value. All decoded fields are null for malformed payloads.

    ``reason`` is null for a valid tick. Otherwise it is the first applicable of ``no_value``,
    ``not_json_object``, ``no_price_data``, ``bad_number`` and ``missing_amount`` (no open, close or
    volume). A missing symbol, high or low, or an unparseable timestamp, does not cause rejection.
    """
    fields = {
        "symbol": coalesce("_plain.symbol", "_quoted.symbol"),
        "time_text": coalesce("_plain.timestamp", "_quoted.timestamp"),
    }
    for name in AMOUNTS:
        quoted_amount = parse_amount(col(f"_amounts.{name}"))
        fields[name] = coalesce(f"_plain.{BAR_FIELD}.{name}", quoted_amount)
    decoded = (
        _parse(records_df.withColumn("_text", decode_utf8(col(payload))))
        .withColumns(fields)
        .withColumns(
            {"ts": parse_timestamp(col("time_text")), "_flaw": expr(_PARSE_ERROR_EXPR)}
        )
        .selectExpr(
            *[f"`{name}`" for name in records_df.columns],
            *[f"IF(_flaw IS NULL, {name}, NULL) AS {name}" for name in DECODED_COLUMNS],
            "_flaw IS NULL AS well_formed",
            f"IF(`{payload}` IS NULL, 'no_value', {_REJECT_REASON_EXPR}) AS reason",
        )
    )
    return add_optimizer_barrier(decoded, *DECODED_COLUMNS, "well_formed", "reason")


def _parse(df: DataFrame) -> DataFrame:
    """Add each parser's result for ``_text``, or null where that parser was skipped."""

    def parse_if(condition: str, bar_type: str, text: str | Column = "_text") -> Column:
        schema = (
            f"symbol string, timestamp string, {BAR_FIELD} {bar_type}, _failed string"
        )
        return when(expr(condition), from_json(text, schema, _JSON_OPTIONS))

    # Pad strings that start with a brace so they are not mistaken for objects when read as text.
    padded_text = regexp_replace("_text", r'"(?=\{|\\u007[bB])', '" ')
    # A number that overflows a double is read as a quoted "Infinity", which a string could mimic.
    masked_text = regexp_replace("_text", r'\\(?:\\|"|u0022)', "?")
    amounts = ", ".join(f"_quoted.{BAR_FIELD}.{name}" for name in AMOUNTS)
    reparsed = parse_if(
        f"""contains(concat_ws('', {amounts}), '"')""", _QUOTED_BAR_SCHEMA, masked_text
    )
    return (
        # Parse failures are slow, so skip the first parser if the bar appears to end in a quote.
        df.withColumn(
            "_plain", parse_if("""NOT contains(_text, '"}')""", _NUMERIC_BAR_SCHEMA)
        )
        .withColumn("_plain", expr("IF(_plain._failed IS NULL, _plain, NULL)"))
        .withColumn("_quoted", parse_if("_plain IS NULL", _QUOTED_BAR_SCHEMA))
        .withColumn(
            "_loose", parse_if("_quoted._failed IS NOT NULL", "string", padded_text)
        )
        .withColumn("_amounts", coalesce(reparsed, "_quoted")[BAR_FIELD])
    )


def filter_accepted(decoded: DataFrame) -> DataFrame:
    """Return the decoded records that have no rejection reason."""
    return decoded.filter(col("reason").isNull())


def _reject(decoded: DataFrame, reason: Column) -> DataFrame:
    return decoded.withColumn("reason", coalesce("reason", reason))


def reject_undated(decoded: DataFrame) -> DataFrame:
    """Mark ticks without a valid timestamp as ``no_time``, unless already rejected."""
    return _reject(decoded, when(col("ts").isNull(), "no_time"))


def reject_untimely(
    decoded: DataFrame, tolerance_minutes: int = TOLERANCE_MINUTES
) -> DataFrame:
    """Mark ticks as ``no_time``, ``too_late`` or ``too_early``, unless already rejected.

    Comparing each tick's event time with its own arrival time, rather than a watermark, makes the
    result independent of batching and stops one faulty clock from closing windows for all ticks.
    """
    is_late = col("ts") < shift_time("arrived_at", -tolerance_minutes)
    is_early = col("ts") > shift_time("arrived_at", tolerance_minutes)
    return _reject(
        reject_undated(decoded), when(is_late, "too_late").when(is_early, "too_early")
    )


def reject_unknown_fields(
    decoded: DataFrame, payload: str = "record_value"
) -> DataFrame:
    """Mark payloads with non-schema fields as ``unknown_field``, unless already rejected."""
    text = col(payload).cast("string")
    known_fields = ("symbol", "time_text", *AMOUNTS)
    # Skip reparsing if all known fields are set and there are no extra commas: no other can exist.
    comma_count = octet_length(text) - octet_length(replace(text, lit(",")))
    needs_check = ~all_not_null(*known_fields) | (comma_count >= len(known_fields))
    has_unknown = when(needs_check, has_unknown_field(text))
    return add_optimizer_barrier(
        _reject(decoded, when(has_unknown, "unknown_field")), "reason"
    )


def fail_on_rejects(decoded: DataFrame) -> DataFrame:
    """Return accepted topic records; fail the job on a reject, giving its partition and offset."""
    error_msg = format_string(
        "fatal record at partition %s, offset %s: %s",
        "partition_id",
        "record_offset",
        "reason",
    )
    # A filter runs regardless of the columns read downstream; a validation column could be pruned.
    return decoded.filter(
        when(col("reason").isNull(), True).otherwise(raise_error(error_msg))
    )


def decode_strictly(records_df: DataFrame) -> DataFrame:
    """Decode topic records, failing the job on any rejected record or unknown field."""
    return fail_on_rejects(reject_unknown_fields(decode_payloads(records_df)))
