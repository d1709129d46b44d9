"""Test exact arithmetic, UTC handling and strict parsing. The malformed inputs are synthetic."""

import csv
import io
import random
from decimal import Decimal
from fractions import Fraction

from helpers import at, day, collect_rows
from pyspark.sql import functions as F

from tillhouse.functions.decimals import ratio
from tillhouse.functions.parsing import (
    parse_text,
    string_struct_type,
    to_instant,
    with_json,
)
from tillhouse.functions.times import utc_date
from tillhouse.operators.frames import create_literal_df
from tillhouse.sources.inventory_csv import parse_lines, split_records
from tillhouse.sources.schemas import STOCK_COUNT


def parse_texts(spark, texts, parser):
    df = create_literal_df(spark, "text string", [{"text": text} for text in texts])
    return {
        row["text"]: row["value"]
        for row in collect_rows(df.withColumn("value", parser(F.col("text"))))
    }


def test_ratio_is_exact_and_rounds_half_away_from_zero(spark):
    rng = random.Random(3)
    pairs = [
        (5, 1000),
        (-5, 1000),
        (5, -1000),
        (49_999_999_999, 10**13),
        (10**17 + 1, 300),
        (7, 0),
    ]
    pairs += [
        (rng.randint(-(10**6), 10**6), rng.choice([8, 40, 200, 700, 10**6 + 3]))
        for _ in range(300)
    ]
    df = create_literal_df(
        spark, "a decimal(22,2), b decimal(22,2)", [{"a": a, "b": b} for a, b in pairs]
    )

    def reference_ratio(a, b):
        cents = Fraction(a, b) * 100
        return (
            Decimal(int(abs(cents) + Fraction(1, 2)) * (1 if cents > 0 else -1)) / 100
        )

    actual = [
        row["q"]
        for row in collect_rows(df.withColumn("q", ratio(F.col("a"), F.col("b"))))
    ]
    assert actual == [reference_ratio(a, b) if b else None for a, b in pairs]


def test_dates_are_utc_regardless_of_session_time_zone(spread_spark):
    expected = {
        "2025-06-17T23:59:59.999999Z": day("2025-06-17"),
        "2025-06-18T01:00:00+02:00": day("2025-06-17"),
        "1969-12-31T23:59:59.5Z": day("1969-12-31"),
    }
    assert (
        parse_texts(spread_spark, expected, lambda text: utc_date(to_instant(text)))
        == expected
    )


def test_to_instant_requires_time_zone_and_valid_date(spark):
    expected = {
        "2025-06-17T10:00:00.25-0130": at("2025-06-17T11:30:00.25"),
        "2025-06-17T10:00Z": at("2025-06-17T10:00"),
        "2025-06-17T10:00+02:00": at("2025-06-17T08:00"),
        "2025-06-17T10:00:00": None,
        "2025-06-17T10:00:61Z": None,
        "2025-02-30T10:00:00Z": None,
        "2025-06-17T10:00:00Z\n": None,
        "now": None,
    }
    assert parse_texts(spark, expected, to_instant) == expected


def test_timestamp_without_time_zone_is_parsed_as_utc(spread_spark):
    expected = {
        "2025-06-17 10:00:00": at("2025-06-17T10:00"),
        "2025-06-17": at("2025-06-17T00:00"),
        "today": None,
    }
    assert (
        parse_texts(spread_spark, expected, lambda text: parse_text(text, "timestamp"))
        == expected
    )


def test_integer_parsing_rejects_malformed_and_out_of_range_values(spark):
    expected = {
        "+7": 7,
        "-2147483648": -(2**31),
        "2147483648": None,
        " 7": None,
        "7.0": None,
        "1e3": None,
        "": None,
    }
    assert (
        parse_texts(spark, expected, lambda text: parse_text(text, "int")) == expected
    )


def test_json_must_be_exactly_one_well_formed_value(spark):
    valid = ['{"a": 1}', ' {"a": 1, "b": [{}]}\t']
    invalid = [
        '{"a": 1} x',
        '{"a": 1}{"a": 1}',
        '{"a": 1},{"a": 1}',
        '{"a": 1}]}',
        '[{"a": 1}]',
        "{'a': 1}",
        '{"a": NaN}',
    ]
    invalid += [
        '{"a": 1,}',
        '{"a": "\\q"}',
        '{"b": {"c": 1,, "d": 2}}',
        '{"a": 1',
        "null",
        "7",
        "",
    ]
    df = create_literal_df(
        spark, "text string", [{"text": text} for text in valid + invalid]
    )
    parsed = collect_rows(
        with_json(df, "value", F.col("text"), string_struct_type("a"))
    )
    assert {row["text"]: row["value"] for row in parsed} == dict.fromkeys(
        valid, {"a": "1"}
    ) | dict.fromkeys(invalid)


def test_csv_fields_survive_a_round_trip(spark):
    rng = random.Random(5)
    records = [
        ["".join(rng.choices('a1 ,"\\#é', k=rng.randrange(5))) for _ in STOCK_COUNT]
        for _ in range(400)
    ]

    def to_csv_line(fields):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="\r").writerow(fields)
        return buffer.getvalue()

    lines_df = create_literal_df(
        spark, "line string", [{"line": to_csv_line(record)} for record in records]
    )
    parsed_df, rejected_df = split_records(parse_lines(lines_df))
    assert rejected_df.isEmpty()
    assert [
        [value or "" for value in row.values()] for row in collect_rows(parsed_df)
    ] == records
