"""Tests for payload decoding. All payloads are synthetic, and many are deliberately malformed."""

import json
import math
from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException

from tests.build import make_record, make_records_df
from tests.compare import assert_same_rows, sorted_rows
from tickwin.operators.decode import (
    decode_payloads,
    decode_strictly,
    reject_unknown_fields,
    reject_untimely,
)

BAR = '{"close": 2, "open": 1, "volume": 3}'
FULL_BAR = '{"close": 2, "high": 2, "open": 1, "low": 1, "volume": 3}'


def with_close(close: str) -> str:
    return f'{{"priceData": {{"close": {close}, "open": 1, "volume": 3}}}}'


def with_time(time) -> str:
    return f'{{"timestamp": {json.dumps(time)}, "priceData": {BAR}}}'


def decode(spark, payloads, *columns, then=lambda df: df) -> list[tuple]:
    records = make_records_df(spark, *[make_record(payload, 0) for payload in payloads])
    decoded = then(decode_payloads(records)).select("record_offset", *columns)
    return [row[1:] for row in sorted_rows(decoded)]


def test_assigns_first_matching_rejection_reason(spark):
    cases = {
        None: ("no_value", False),
        "": ("not_json_object", False),
        "  ": ("not_json_object", False),
        "null": ("not_json_object", False),
        "12": ("not_json_object", False),
        '"text"': ("not_json_object", False),
        "[]": ("not_json_object", False),
        f'[{{"priceData": {BAR}}}]': ("not_json_object", False),
        f'{{"priceData": {BAR}': ("not_json_object", False),
        f'{{"priceData": {BAR},}}': ("not_json_object", False),
        f'{{"priceData": {BAR}, "note": tru}}': ("not_json_object", False),
        f"{{'priceData': {BAR}}}": ("not_json_object", False),
        b'{"symbol": "\xff", "priceData": {}}': ("not_json_object", False),
        with_close("NaN"): ("not_json_object", False),
        with_close("01"): ("not_json_object", False),
        "{}": ("no_price_data", True),
        '{"priceData": null}': ("no_price_data", True),
        f'{{"PriceData": {BAR}}}': ("no_price_data", True),
        f'{{"priceData": {BAR}, "priceData": null}}': ("no_price_data", True),
        '{"priceData": ""}': ("no_price_data", False),
        '{"priceData": 5}': ("no_price_data", False),
        f'{{"priceData": [{BAR}]}}': ("no_price_data", False),
        f'{{"priceData": {json.dumps(BAR)}}}': ("no_price_data", False),
        f'{{"priceData": {BAR}, "priceData": 5}}': ("no_price_data", False),
        with_close("true"): ("bad_number", False),
        with_close("[2]"): ("bad_number", False),
        with_close('{"close": 2}'): ("bad_number", False),
        **{
            with_close(f'"{text}"'): ("bad_number", False)
            for text in (
                "n/a",
                "1,5",
                "1d",
                " 1",
                "+1",
                ".5",
                "0x10",
                "nan",
                "inf",
                "null",
            )
        },
        '{"priceData": {"low": "n/a"}}': ("bad_number", False),
        '{"priceData": {}}': ("missing_amount", True),
        with_close("null"): ("missing_amount", True),
        with_close('""'): ("missing_amount", True),
        '{"priceData": {"Close": 2, "open": 1, "volume": 3}}': ("missing_amount", True),
        f' \t\n{{"priceData": {BAR}}}': (None, True),
        f'{{"priceData": {BAR}}} trailing {{text': (None, True),
        f'{{"priceData": 5, "priceData": {BAR}}}': (None, True),
        f'{{"priceData": {BAR}, "_failed": "x"}}': (None, True),
        f'{{"meta": {{"priceData": 1}}, "tags": [[]], "priceData": {BAR}}}': (
            None,
            True,
        ),
        f'{{"note": "{"x" * 30_000}", "priceData": {BAR}}}': (None, True),
    }
    assert dict(zip(cases, decode(spark, cases, "reason", "well_formed"))) == cases


def test_parses_amounts_in_all_supported_formats(spark):
    cases = {
        "2": 2.0,
        "-2.5e-3": -0.0025,
        "12345678901234567890": 1.2345678901234567e19,
        '"1.5"': 1.5,
        '"1E+2"': 100.0,
        '"\\u0031.5"': 1.5,
        '"NaN"': math.nan,
        '"Infinity"': math.inf,
        '"-Infinity"': -math.inf,
        "1e999": math.inf,
        '-1e999, "high": "1"': -math.inf,
        '"n/a", "close": 4': 4.0,
    }
    decoded = decode(spark, map(with_close, cases), "close")
    assert_same_rows(decoded, [(close,) for close in cases.values()])


def test_preserves_symbols_verbatim(spark):
    cases = {
        '" aB "': " aB ",
        '""': "",
        "null": None,
        "42": "42",
        '"\\u00e9\\ud83d\\ude80\\""': 'é🚀"',
        '"first", "symbol": "last"': "last",
    }
    payloads = [f'{{"symbol": {text}, "priceData": {BAR}}}' for text in cases]
    assert decode(spark, payloads, "symbol") == [(symbol,) for symbol in cases.values()]


def test_invalid_timestamp_becomes_null_without_rejecting_record(spark):
    noon = datetime(2025, 3, 5, 12)
    cases = {
        "2025-03-05T12:00:00Z": noon,
        "2025-03-05 12:00:00": noon,
        "2025-03-05T17:30:00+05:30": noon,
        "2025-03-05 04:00:00-08:00": noon,
        "2025-03-05T12:00:00.000123": noon.replace(microsecond=123),
        "2025-03-05T12:00:00.1234567Z": None,
        "2025-02-30T12:00:00Z": None,
        "2025-03-05T24:00:00Z": None,
        "2025-03-05T12:00Z": None,
        "2025-03-05": None,
        "2025-03-05T12:00:00Z ": None,
        "2025-03-05T12:00:00 UTC": None,
        1741176000: None,
    }
    decoded = decode(spark, map(with_time, cases), "ts", "reason")
    assert decoded == [(ts, None) for ts in cases.values()]


def test_timestamp_tolerance_bounds_are_inclusive(spark):
    cases = {
        "2025-03-08T23:49:59.999999": "too_late",
        "2025-03-08T23:50:00": None,
        "2025-03-09T00:10:00": None,
        "2025-03-09T00:10:00.000001": "too_early",
        "soon": "no_time",
    }
    decoded = decode(spark, map(with_time, cases), "reason", then=reject_untimely)
    assert decoded == [(reason,) for reason in cases.values()]


def test_rejects_unknown_top_level_and_nested_fields(spark):
    known_fields = f'"symbol": "A", "timestamp": "t", "priceData": {FULL_BAR}'
    cases = {
        f"{{{known_fields}}}": None,
        f'{{{known_fields}}} , {{"trailing": 1}}': None,
        f'{{"symbol": "B,C", {known_fields}}}': None,
        f'{{"priceData": {BAR}}}': None,
        f'{{{known_fields}, "venue": null}}': "unknown_field",
        f'{{"Symbol": "A", "timestamp": "t", "priceData": {FULL_BAR}}}': "unknown_field",
        with_close('2, "trades": null'): "unknown_field",
    }
    decoded = decode(spark, cases, "reason", then=reject_unknown_fields)
    assert decoded == [(reason,) for reason in cases.values()]


def test_strict_decoding_raises_with_partition_and_offset_of_invalid_record(spark):
    valid_record = make_record(with_close("2"), 0)
    assert decode_strictly(make_records_df(spark, valid_record)).count() == 1
    invalid_record = make_record(with_close('2, "extra": 1'), 0, partition=3, offset=77)
    with pytest.raises(
        SparkRuntimeException, match="partition 3, offset 77: unknown_field"
    ):
        decode_strictly(make_records_df(spark, valid_record, invalid_record)).count()


def test_string_with_embedded_quotes_is_not_parsed_as_numeric_overflow(spark):
    closes = [
        r'"\"Infinity\""',
        r'"\u0022-Infinity\u0022"',
        r'1e999, "high": "1", "x": "\\\"\\"',
    ]
    assert decode(spark, list(map(with_close, closes)), "close", "reason") == [
        (None, "bad_number"),
        (None, "bad_number"),
        (math.inf, None),
    ]
