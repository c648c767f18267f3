"""Tests for column expression helpers."""

import csv as python_csv
import io
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, strategies
from hypothesis import settings as hypothesis_settings
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType, DecimalType, LongType, TimestampNTZType

from tests.cafe import parse_timestamp
from tests.compare import collect_rows
from tillhouse.functions import csv, dates, scores
from tillhouse.functions.hashing import surrogate_key
from tillhouse.functions.money import MAX_CENTS, cents_to_dollars


def values(df, column):
    return [value for (value,) in collect_rows(df.select(column))]


def test_cents_to_dollars_is_exact(frame):
    cents_df = frame("cents bigint", [(1099,), (-1,), (None,), (MAX_CENTS,)])
    expected = [Decimal("10.99"), Decimal("-0.01"), None, Decimal("99999999999999.99")]
    assert values(cents_df, cents_to_dollars("cents")) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("cents", [MAX_CENTS + 1, -(2**63)])
def test_cents_to_dollars_raises_on_overflow(frame, settings, ansi, cents):
    settings({"spark.sql.ansi.enabled": ansi})
    with pytest.raises(SparkRuntimeException, match="cents does not fit"):
        frame("cents bigint", [(cents,)]).select(cents_to_dollars("cents")).collect()


def test_surrogate_key_treats_null_as_empty_string(frame):
    keys = values(
        frame("a string, b string", [(None, "F1"), ("", "F1"), (None, None)]),
        surrogate_key("a", "b"),
    )
    assert keys == ["f8728fb21297c4ce203fdca093de5665"] * 2 + [
        "336d5ebc5436534e61d16e63ddfca327"
    ]


def test_period_start_returns_first_day_of_period(frame):
    sunday_df = frame(
        "time timestamp_ntz", [(parse_timestamp("2024-08-18 23:59:59.999999"),)]
    )
    starts = sunday_df.select(
        *(dates.period_start("time", grain) for grain in dates.GRAINS)
    ).first()
    assert [str(day) for day in starts] == [
        "2024-08-18",
        "2024-08-12",
        "2024-08-01",
        "2024-07-01",
        "2024-01-01",
    ]
    with pytest.raises(ValueError, match="unknown grain"):
        dates.period_start("time", "fortnight")


def test_start_of_day_truncates_without_rounding(frame):
    df = frame(
        "time timestamp_ntz",
        [
            (parse_timestamp("2031-05-17 23:59:59.999999"),),
            (parse_timestamp("2019-02-01"),),
        ],
    )
    assert values(df, dates.start_of_day("time")) == [
        parse_timestamp("2031-05-17"),
        parse_timestamp("2019-02-01"),
    ]


def test_timestamp_in_session_dst_gap_is_preserved(frame):
    dst_gap_time = parse_timestamp("2024-03-10 02:30:07.9")
    df = frame("time timestamp_ntz", [(dst_gap_time,)])
    assert values(df, dates.format_compact_timestamp("time")) == ["20240310023007"]
    assert values(df, dates.timestamp_ntz_literal(dst_gap_time)) == [dst_gap_time]


def test_each_day_raises_on_reversed_range(spark):
    with pytest.raises(ValueError, match="after its end"):
        dates.each_day(date(2024, 1, 2), date(2024, 1, 1))


@hypothesis_settings(max_examples=10, deadline=None, database=None)
@given(
    strategies.lists(
        strategies.lists(strategies.text('a ,"\\\u00e9\U0001f950'), min_size=1),
        min_size=10,
    ),
    strategies.sampled_from([python_csv.QUOTE_MINIMAL, python_csv.QUOTE_ALL]),
)
def test_csv_fields_round_trip(frame, records, quoting):
    buffer = io.StringIO()
    python_csv.writer(buffer, quoting=quoting).writerows(records)
    lines_df = frame(
        "line string", [(line,) for line in buffer.getvalue().split("\n")[:-1]]
    )
    fields = values(lines_df, csv.split_fields(csv.strip_carriage_return("line")))
    assert fields == [[field or None for field in record] for record in records]


def test_split_fields_returns_null_for_malformed_quoting(frame):
    # Synthetic lines with intentionally malformed quoting.
    lines_df = frame(
        "line string", [('a,"open',), ('5" pan',), ('"a"b',), ('"a" ,b',), ('"""',)]
    )
    assert values(lines_df, csv.split_fields(col("line"))) == [None] * 5


@pytest.mark.parametrize(
    ("data_type", "fitting", "misfitting"),
    [
        (
            LongType(),
            ["0", "+7", "-9223372036854775808"],
            [" 1", "1.0", "1e3", "9223372036854775808", "\u0663", "1\r"],
        ),
        (
            DecimalType(6, 4),
            ["0.0775", "-99.9999", "7", "0.50000"],
            ["100", "0.00001", "1.", ".5", "NaN"],
        ),
        (BooleanType(), ["true", "FALSE", "tRuE"], ["t", "yes", "1", "true "]),
        (
            TimestampNTZType(),
            ["2024-02-29T23:59:59", "2024-03-10T02:30:00.123456789"],
            [
                "2023-02-29T10:00:00",
                "2024-01-01",
                "2024-01-01 10:00:00",
                "2024-01-01T10:00:60",
                "2024-01-01T10:00:00Z",
            ],
        ),
    ],
)
def test_conforms_to_type_rejects_values_that_need_coercion(
    frame, data_type, fitting, misfitting
):
    df = frame("text string", [(text,) for text in [*fitting, *misfitting, None]])
    actual = values(df, csv.conforms_to_type(col("text"), data_type))
    assert actual == [True] * len(fitting) + [False] * len(misfitting) + [None]


def test_cosine_similarity_is_zero_for_zero_or_null_vector(frame):
    df = frame(
        "x double, y double", [(3.0, 4.0), (-1.0, 0.0), (0.0, 0.0), (None, None)]
    )
    assert values(
        df, scores.cosine_similarity([col("x"), col("y")], [lit(2.0), lit(0.0)])
    ) == [0.6, -1.0, 0.0, 0.0]
