import csv
import io
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType

from kerbline.functions.clock import (
    as_instant,
    timestamp_or_now,
    to_utc_date,
    format_utc_timestamp,
)
from kerbline.functions.csv import header_line, split_fields
from kerbline.functions.roads import category_name, road_type
from kerbline.functions.values import try_parse
from tests.comparing import to_multiset


def evaluate_expression(frame, build_expression, texts) -> dict:
    df = frame("text string", *((text,) for text in texts))
    return dict(df.select("text", build_expression(F.col("text"))).collect())


# The unparseable strings are synthetic test data.
@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            IntegerType(),
            {"+7": 7, "-007": -7},
            ["", " 7", "7\n", "3.5", "1,204", str(2**31), "٣"],
        ),
        (LongType(), {"2147483648": 2**31}, [str(2**63), "1e3", "7L"]),
        (
            DoubleType(),
            {"-1.5e2": -150.0, "3": 3.0},
            ["12d", "1.2km", "0x1p3", "NaN", ".", "1e"],
        ),
        (
            DateType(),
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-9", "2024-02-09 "],
        ),
    ],
)
def test_try_parse_accepts_only_strict_formats(frame, data_type, readable, unreadable):
    expected = readable | dict.fromkeys([*unreadable, None])
    assert (
        evaluate_expression(frame, lambda text: try_parse(text, data_type), expected)
        == expected
    )


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.lists(st.text(' ,"a\\$é😀', max_size=5), min_size=2, max_size=5), min_size=20
    )
)
def test_split_fields_round_trips_csv_writer_output(frame, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    expected = dict(zip(buffer.getvalue().splitlines(), records))
    assert evaluate_expression(frame, split_fields, expected) == expected


def test_split_fields_preserves_long_quoted_field(frame):
    long_text = 'a, "b" ' * 50_000
    line = '1,"' + long_text.replace('"', '""') + '",2'
    assert evaluate_expression(frame, split_fields, [line]) == {
        line: ["1", long_text, "2"]
    }


def test_header_is_first_non_blank_line(frame):
    expected = {
        "a,b\n1": "a,b",
        "\r\n  \n a\r\n1": " a",
        "a": "a",
        "": None,
        " \n  ": None,
    }
    assert evaluate_expression(frame, header_line, expected) == expected


def test_road_codes_match_exactly(frame):
    expected = {
        "TM": ["Class A Trunk Motor", "Major"],
        "PA": ["Class A Principal road", "Major"],
        "M": ["Class B road", "Minor"],
    } | dict.fromkeys(["ta", "M ", "XX", None], ["NA", "NA"])
    actual = evaluate_expression(
        frame, lambda code: F.array(category_name(code), road_type(code)), expected
    )
    assert actual == expected


def test_naive_timestamps_default_to_utc():
    midnight = datetime(2024, 3, 5, tzinfo=UTC)
    inputs = [
        date(2024, 3, 5),
        "2024-03-05",
        datetime(2024, 3, 5),
        "2024-03-05T01:00+01:00",
    ]
    assert {as_instant(value) for value in inputs} == {midnight}


def test_utc_conversions_ignore_dst_in_session_time_zone(spark):
    timestamp = timestamp_or_now("2024-03-10T02:30:59.999")
    row = (
        spark.range(1)
        .select(format_utc_timestamp(timestamp), to_utc_date(timestamp))
        .first()
    )
    assert tuple(row) == ("2024-03-10 02:30:59", date(2024, 3, 10))


def test_try_parse_requires_digits_on_both_sides_of_decimal_point(frame):
    df = frame("text string", (".5",), ("5.",), ("5.e1",), ("0.5e1",))
    assert to_multiset(df.select(try_parse(F.col("text"), DoubleType()))) == {
        (None,): 3,
        (5.0,): 1,
    }
