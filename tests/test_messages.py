import math
import random
from decimal import Decimal

from pyspark.sql.functions import col

from tests.build import at, make_record, make_records_df, make_tick_record
from tests.compare import sorted_rows
from tickwin.functions.messages import format_double
from tickwin.operators.analyses import preview_payloads
from tickwin.operators.decode import decode_payloads
from tickwin.plans.runs import build_uninterrupted_report


def format_numbers(spark, numbers) -> list[str]:
    df = spark.createDataFrame([(number,) for number in numbers], "number double")
    return [row[0] for row in df.select(format_double(col("number"))).collect()]


def test_format_double_uses_scientific_notation_for_small_and_large_values(spark):
    cases = {
        0.0: "0.0",
        -5.5: "-5.5",
        0.001: "0.001",
        0.0005: "5.0E-4",
        9_999_999.0: "9999999.0",
        1e7: "1.0E7",
        12_500_000.0: "1.25E7",
        2e23: "2.0E23",
        math.nan: "NaN",
        -math.inf: "-Infinity",
    }
    assert format_numbers(spark, cases) == list(cases.values())


def test_format_double_uses_shortest_round_trip_representation(spark):
    rng = random.Random(1)
    numbers = [
        round(rng.uniform(-1, 1) * 10 ** rng.randrange(-5, 15), 6) for _ in range(5000)
    ]
    assert list(map(Decimal, format_numbers(spark, numbers))) == [
        Decimal(repr(n)) for n in numbers
    ]


def test_report_message_format(spark):
    records = make_records_df(
        spark, make_tick_record(None, 1, close=55.0, open=53.0, volume=-5.0)
    )
    report = sorted_rows(
        build_uninterrupted_report(records).select("window_start", "message")
    )
    assert [message for start, message in report if start == at(0)] == [
        "Moving Average Closing price of null is 5.5",
        "Stock with highest profit in last interval is null with a profit of 2.0",
        "Stock with highest volume trade in last interval is null , with volume -5.0",
    ]


def test_preview_shows_well_formed_payloads_by_partition_and_offset(spark):
    records = make_records_df(
        spark,
        make_record('{"symbol": "LAST"}', 0.1, partition=2),
        make_record(
            '{"symbol": "A", "timestamp": "now", "priceData": {"low": 1e-4}}',
            0.2,
            partition=1,
        ),
        make_record("made-up noise", 0.3),
        make_record("{}", 0.4),
    )
    preview = preview_payloads(decode_payloads(records), ticks_per_minute=2).select(
        "place", "message"
    )
    bar = "PriceData{close=null, high=null, open=null, low=1.0E-4, volume=null}"
    assert sorted_rows(preview) == [
        (1, "StockInfo{symbol='null', timestamp='null', priceData=null}"),
        (2, f"StockInfo{{symbol='A', timestamp='now', priceData={bar}}}"),
    ]
