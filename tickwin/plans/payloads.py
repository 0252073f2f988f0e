"""Validation and schema drift checks of producer payloads against the tick wire format."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    from_json,
    get,
    lit,
    map_keys,
    map_values,
    posexplode,
    regexp_replace,
    reverse,
    size,
    substr,
    substring,
    try_element_at,
    when,
)

from tickwin.functions.payloads import (
    BAR_FIELD,
    BAR_FIELDS,
    JSON_NUMBER_PATTERN,
    ROOT_FIELDS,
    STRICT_JSON_OPTIONS,
    decode_utf8,
)
from tickwin.operators.decode import decode_payloads, reject_unknown_fields
from tickwin.operators.fence import add_optimizer_barrier
from tickwin.operators.skew import join_lookup
from tickwin.sources.tables import LIVE_TOPIC, read_topic_records
from tickwin.workspace import materialize

_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
# A string of printable ASCII without escapes.
_PLAIN_STRING_PATTERN = r'"[ !#-\[\]-~]*+"'

# The parser returns the same text for "1" and 1, so strings get this prefix before parsing.
_STRING_MARKER = "s"
_JSON_TYPE_BY_FIRST_CHAR = {
    _STRING_MARKER: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def find_strict_decode_failures(records: DataFrame) -> DataFrame:
    """Find the first offset at which ``decode_strictly`` would fail in each partition of one topic.

    Payloads are decoded once. Counting the records before the failure scans only offsets.
    """
    validated = reject_unknown_fields(decode_payloads(records))
    fatal_offset = when(col("reason").isNotNull(), col("record_offset"))
    failure_stats = validated.groupBy("partition_id").agg(
        count("*").alias("record_count"),
        count(fatal_offset).alias("fatal_count"),
        F.min(fatal_offset).alias("first_fatal_offset"),
    )
    first_fatal = col("first_fatal_offset")
    offsets = records.select("partition_id", "record_offset")
    return (
        join_lookup(
            offsets, materialize(failure_stats, "strict-stops"), ("partition_id",)
        )
        .groupBy(*failure_stats.columns)
        .agg(
            count_if(first_fatal.isNull() | (col("record_offset") < first_fatal)).alias(
                "records_before"
            )
        )
    )


def profile_fields(records: DataFrame) -> DataFrame:
    """Count root and bar fields by topic, name and JSON type, with first and last seen times.

    Nearly all payloads use one of two common layouts. These are matched by regex and aggregated
    under one canonical payload each, so only the rest need to be parsed individually.
    """
    occurrences = records.select(
        "topic",
        _to_canonical_payload(decode_utf8(col("record_value"))).alias("text"),
        lit(1).alias("record_count"),
        col("arrived_at").alias("first_seen"),
        col("arrived_at").alias("last_seen"),
    )
    name = col("field_name")
    is_root = col("parent") == "root"
    in_schema = when(is_root, name.isin(*ROOT_FIELDS)).otherwise(name.isin(*BAR_FIELDS))
    fields = _explode_fields(_aggregate_occurrences(occurrences, "text")).withColumn(
        "in_schema", in_schema
    )
    return _aggregate_occurrences(
        fields, "parent", "field_name", "json_type", "in_schema"
    )


def _aggregate_occurrences(occurrences: DataFrame, *keys: str) -> DataFrame:
    return occurrences.groupBy("topic", *keys).agg(
        F.sum("record_count").alias("record_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def _to_canonical_payload(payload: Column) -> Column:
    """Canonicalise payloads in wire-format order whose amounts are all unquoted or all quoted."""
    cases = []
    for amount_pattern, placeholder in [
        (JSON_NUMBER_PATTERN, 0),
        (_PLAIN_STRING_PATTERN, ""),
    ]:
        bar_pattern = ", ?+".join(
            f'"{name}": ?+{amount_pattern}' for name in BAR_FIELDS
        )
        value_patterns = (
            _PLAIN_STRING_PATTERN,
            _PLAIN_STRING_PATTERN,
            rf"\{{{bar_pattern}\}}",
        )
        root_pattern = ", ?+".join(
            f'"{name}": ?+{pattern}'
            for name, pattern in zip(ROOT_FIELDS, value_patterns)
        )
        canonical = dict(
            zip(ROOT_FIELDS, ("", "", dict.fromkeys(BAR_FIELDS, placeholder)))
        )
        cases.append(
            when(payload.rlike(rf"\A\{{{root_pattern}\}}"), json.dumps(canonical))
        )
    return coalesce(*cases, payload)


def _explode_fields(payloads: DataFrame) -> DataFrame:
    """Return one row per root or bar field, with ``parent``, ``field_name`` and ``json_type``."""
    marked_json = regexp_replace("text", _JSON_STRING_PATTERN, f'"{_STRING_MARKER}$1"')
    bar_json = get(
        map_values("root"), _find_last_position("root", lit(_STRING_MARKER + BAR_FIELD))
    )
    type_map = create_map(
        *[lit(item) for pair in _JSON_TYPE_BY_FIRST_CHAR.items() for item in pair]
    )
    first_char = substring(coalesce("value", lit("null")), 1, 1)
    return (
        add_optimizer_barrier(
            payloads.withColumn("root", _parse_json_members(marked_json)), "root"
        )
        .withColumn(BAR_FIELD, _parse_json_members(bar_json))
        .unpivot(
            payloads.drop("text").columns, ["root", BAR_FIELD], "parent", "members"
        )
        .select("*", posexplode("members").alias("position", "name", "value"))
        .filter(col("position") == _find_last_position("members", col("name")))
        .withColumn("field_name", substr("name", lit(len(_STRING_MARKER) + 1)))
        .withColumn(
            "json_type", coalesce(try_element_at(type_map, first_char), lit("number"))
        )
    )


def _parse_json_members(json_text: Column) -> Column:
    """Parse a JSON object into a map of string values, preserving duplicate keys."""
    return from_json(json_text, "map<string,string>", STRICT_JSON_OPTIONS)


def _find_last_position(map_col: str, key: Column) -> Column:
    """Return the last index of a key (the last duplicate wins), or the map size if it is absent."""
    reverse_position = array_position(reverse(map_keys(map_col)), key)
    return (size(map_col) - reverse_position).cast("int")


def strict_decode_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far a fail-fast job would read in each partition before an invalid record."""
    return find_strict_decode_failures(read_topic_records(spark, data_dir, LIVE_TOPIC))


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types producers send, and whether each field is in the schema."""
    return profile_fields(read_topic_records(spark, data_dir))
