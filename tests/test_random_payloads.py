"""Fuzz tests comparing Spark payload decoding with Python's JSON parser.

The payloads are randomly generated, and most are deliberately corrupted.
"""

import json
import random
import re
from collections import Counter

import pytest

from tests.build import make_record, make_records_df
from tests.compare import assert_same_rows, sorted_rows
from tickwin.functions.payloads import BAR_FIELDS, ROOT_FIELDS
from tickwin.operators.decode import decode_payloads, reject_unknown_fields
from tickwin.plans.payloads import profile_fields

NUMBERS = ["1", "2.5", "-71.25", "0", "3e-4", "1E+3", "123456789012345678901234"]
EDGE_CASE_VALUES = [
    *[
        '"1.5"',
        '"-2e2"',
        '"NaN"',
        '"-Infinity"',
        '""',
        '" "',
        '"n/a"',
        '"1,5"',
        '"1f"',
        '"{}"',
    ],
    *[
        "null",
        "true",
        "false",
        "[]",
        "[1, 2]",
        "{}",
        '{"close": 1}',
        '"a\\"}"',
        '"\\u00e9\\\\"',
    ],
]
EXTRA_FIELD_NAMES = [
    "note",
    "Close",
    "PriceData",
    "",
    "a.b",
    "clos\\u0065",
    "_failed",
    "symbol",
]
JSON_TYPES = {
    str: "string",
    bool: "boolean",
    dict: "object",
    list: "array",
    type(None): "null",
}
AMOUNT_PATTERN = re.compile(r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?|NaN|-?Infinity|")


def random_object(rng: random.Random, fields: list[tuple[str, str]]) -> str:
    fields = [
        (name, rng.choice([value] * 12 + [rng.choice(EDGE_CASE_VALUES)]))
        for name, value in fields
    ]
    while rng.random() < 0.2:
        name, value = rng.choice(fields)
        name = rng.choice([name, rng.choice(EXTRA_FIELD_NAMES)])
        fields.append((name, rng.choice([value, *EDGE_CASE_VALUES])))
    if rng.random() < 0.3:
        fields = rng.sample(fields, len(fields) - rng.randrange(2))
    whitespace = rng.choice(["", "", " ", "\t "])
    return (
        "{"
        + f",{whitespace}".join(
            f'"{name}":{whitespace}{value}' for name, value in fields
        )
        + "}"
    )


def random_payload(rng: random.Random) -> str:
    bar = random_object(rng, [(name, rng.choice(NUMBERS)) for name in BAR_FIELDS])
    text = random_object(
        rng, list(zip(ROOT_FIELDS, ['"ABC"', '"2025-03-05T00:01:00Z"', bar]))
    )
    if rng.random() < 0.3:
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", *"{}[]\",:\\ 0'e-"])
            + text[pos + rng.randrange(2) :]
        )
    return rng.choice(["", "", " "]) + text + rng.choice(["", "", "", ' "x', "{}"])


def leading_object(text: str) -> dict | None:
    try:
        # Unquoted NaN and Infinity are invalid JSON; parse_constant=int rejects them.
        value, _ = json.JSONDecoder(parse_constant=int).raw_decode(text.lstrip())
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def reference_decode(text: str) -> tuple:
    """Return the payload's expected well-formed flag, strict-mode rejection reason and amounts."""
    root = leading_object(text)
    null_amounts = [None] * len(BAR_FIELDS)
    if root is None:
        return False, "not_json_object", *null_amounts
    bar = root.get("priceData")
    if not isinstance(bar, dict):
        return bar is None, "no_price_data", *null_amounts
    amounts = {}
    for name in BAR_FIELDS:
        value = "" if bar.get(name) is None else bar[name]
        if not (
            AMOUNT_PATTERN.fullmatch(value)
            if isinstance(value, str)
            else type(value) in (int, float)
        ):
            return False, "bad_number", *null_amounts
        amounts[name] = None if value == "" else float(value)
    if None in (amounts["open"], amounts["close"], amounts["volume"]):
        return True, "missing_amount", *amounts.values()
    unknown_fields = root.keys() - ROOT_FIELDS or bar.keys() - BAR_FIELDS
    return True, "unknown_field" if unknown_fields else None, *amounts.values()


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(11)
    return sorted({random_payload(rng) for _ in range(20_000)})


def test_decoding_matches_reference_parser(spark, texts):
    records = make_records_df(spark, *[make_record(text, 0) for text in texts])
    decoded = reject_unknown_fields(decode_payloads(records))
    columns = ["CAST(record_value AS STRING)", "well_formed", "reason", *BAR_FIELDS]
    expected = [(text, *reference_decode(text)) for text in texts]
    assert_same_rows(sorted_rows(decoded.selectExpr(*columns)), expected)


def test_field_profile_matches_reference_parser(spark, texts):
    expected = Counter()
    for root in filter(None, map(leading_object, texts)):
        for parent, fields in {
            "root": root,
            "priceData": root.get("priceData"),
        }.items():
            for name, value in fields.items() if isinstance(fields, dict) else ():
                expected[parent, name, JSON_TYPES.get(type(value), "number")] += 1
    profile = profile_fields(
        make_records_df(spark, *[make_record(text, 0) for text in texts])
    )
    rows = sorted_rows(
        profile.select("parent", "field_name", "json_type", "record_count")
    )
    assert {row[:3]: row[3] for row in rows} == expected
