"""Unit tests for column expressions. The malformed times and fields are synthetic test data."""

from __future__ import annotations

import csv
import io
from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from laborcost.functions import clock, csv_fields, months, rates, shifts
from laborcost.functions.columns import lookup
from laborcost.operators.hours import with_minutes
from laborcost.schemas import DATE, LONG
from tests.support import make_dataframe


@pytest.fixture
def text(spark):
    return F.col("text")


def evaluate_expressions(spark, schema, rows, *expressions, prepare=lambda df: df):
    """Evaluate the expressions on each row and return the results in input order."""
    results = (
        prepare(make_dataframe(spark, schema, rows)).select(*expressions).collect()
    )
    return [tuple(row) if len(row) > 1 else row[0] for row in results]


def evaluate_on_texts(spark, texts, *expressions):
    """Map each input string to its expression results. Expressions may use the `text` and `digits` columns."""
    rows = [(text,) for text in texts]
    return dict(
        zip(
            texts,
            evaluate_expressions(
                spark, "text string", rows, *expressions, prepare=with_digits
            ),
        )
    )


def with_digits(texts):
    return texts.withColumn("digits", clock.parse_hhmmss("text"))


def test_parses_valid_clock_times(spark, text):
    expected = {
        "08:05:59": ("08:05:59", 485, 29159),
        "8:05:00": ("08:05:00", 485, 29100),
        "  0:00:00 ": ("00:00:00", 0, 0),
        "24:00:00": ("24:00:00", 1440, 86400),
    }
    expressions = (
        clock.parse_clock_time(text),
        clock.minute_of_day("digits"),
        clock.second_of_day("digits"),
    )
    assert evaluate_on_texts(spark, expected, *expressions) == expected


def test_malformed_times_are_flagged_and_left_unchanged(spark, text):
    texts = [
        "24:00:01",
        "25:00:00",
        "08:60:00",
        "08:00:60",
        "8:5:00",
        "008:00:00",
        "08:00",
        "\t08:00:00",
        "08:00:00\n",
    ]
    texts += ["-1:00:00", "０８:３０:００", " day off "]
    minute = clock.minute_of_day("digits")
    expressions = (
        clock.is_clock_time(text),
        clock.is_malformed(text),
        minute,
        clock.normalise_time(text),
    )
    assert evaluate_on_texts(spark, texts, *expressions) == {
        raw: (False, True, None, raw) for raw in texts
    }


def test_blank_times_are_null_rather_than_malformed(spark, text):
    expressions = (
        clock.is_clock_time(text),
        clock.is_malformed(text),
        clock.normalise_time(text),
    )
    assert set(evaluate_on_texts(spark, [None, "", "   "], *expressions).values()) == {
        (False, False, None)
    }


def test_format_and_parse_round_trip_every_second_of_day(spark):
    seconds = with_digits(
        spark.range(86_401).withColumn("text", clock.format_seconds(F.col("id")))
    )
    assert seconds.filter(
        ~clock.second_of_day("digits").eqNullSafe(F.col("id"))
    ).isEmpty()


def test_positional_parser_accepts_same_inputs_as_regex(spark, text):
    edits = [*map(chr, range(128)), "", "é", "８", "  ", "-0", "+1", ".0", "e1"]
    texts = {
        time[:start] + edit + time[start + delete_count :]
        for time in ("08:30:15", "24:00:00", "00:00:00", "19:59:59")
        for start in range(9)
        for delete_count in range(3)
        for edit in edits
    }
    results = evaluate_on_texts(
        spark,
        sorted(texts),
        clock.is_clock_time(text),
        clock.second_of_day("digits").isNotNull(),
    )
    assert set(results.values()) == {(True, True), (False, False)}


def test_worked_minutes(spark):
    expected = {
        ("08:00:50", "17:30:10"): (570, "measured"),
        ("0:00:00", "24:00:00"): (1440, "measured"),
        ("09:00:01", "09:00:59"): (0, "invalid"),
        ("22:00:00", "06:00:00"): (0, "invalid"),
        (None, "17:00:00"): (480, "default"),
        ("08:00:00", "soon"): (480, "default"),
        (None, None): (480, "default"),
    }
    expressions = "minutes", shifts.minutes_basis(F.col("span"))
    actual = evaluate_expressions(
        spark,
        "checkin string, checkout string",
        expected,
        *expressions,
        prepare=with_minutes,
    )
    assert actual == list(expected.values())


def test_hourly_rate_divides_by_one_when_hours_are_zero(spark):
    rows = [(100_000_000, 60_000), (300, 0), (None, 60), (-90, 30)]
    costs = evaluate_expressions(
        spark, "pay long, minutes long", rows, rates.hourly_rate("pay", "minutes")
    )
    assert costs == [100_000, 300, None, -180]


def test_month_range_is_null_for_reversed_or_null_bounds(spark):
    rows = [
        ("2023-12-01", "2024-02-01"),
        ("2024-02-01", "2024-01-01"),
        (None, "2024-01-01"),
    ]
    actual = evaluate_expressions(
        spark,
        "first date, last date",
        rows,
        months.month_range(F.col("first"), F.col("last")),
    )
    assert actual == [
        [date(2023, 12, 1), date(2024, 1, 1), date(2024, 2, 1)],
        None,
        None,
    ]


def test_count_weekdays_matches_brute_force(spark):
    days = [date(1969, 12, 20) + timedelta(offset) for offset in range(24)]
    date_ranges = [(start, end) for start in days for end in days]
    expected = [
        sum(start <= day < end and day.weekday() < 5 for day in days)
        for start, end in date_ranges
    ]
    actual = evaluate_expressions(
        spark,
        "start date, end date",
        date_ranges,
        months.count_weekdays(F.col("start"), F.col("end")),
    )
    assert actual == expected


def test_casts_csv_fields_to_long(spark, text):
    valid = {
        "7": 7,
        "-7": -7,
        "007.0": 7,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808.0": -(2**63),
    }
    invalid = dict.fromkeys(
        [
            "12.5",
            "12.00",
            "12.",
            "1e3",
            "+7",
            "- 7",
            "7 000",
            "４２",
            str(2**63),
            "7\n",
            "\t7",
        ]
    )
    assert (
        evaluate_on_texts(spark, valid | invalid, csv_fields.try_cast_field(text, LONG))
        == valid | invalid
    )


def test_casts_csv_fields_to_date(spark, text):
    valid = {"2024-02-29": date(2024, 2, 29), "0001-01-01": date.min}
    invalid = dict.fromkeys(["2023-02-29", "2024-13-01", "0000-01-01"])
    invalid |= dict.fromkeys(["2024-2-3", "07/01/2025", "2024-01-01 08:00", "2024"])
    assert (
        evaluate_on_texts(spark, valid | invalid, csv_fields.try_cast_field(text, DATE))
        == valid | invalid
    )


def test_clean_field_trims_spaces_inside_and_outside_quotes(spark, text):
    expected = {
        ' " 7 " ': "7",
        '""': None,
        '" "': None,
        " ": None,
        '"a""b"': 'a"b',
        '"7': '"7',
        '"': '"',
    }
    assert evaluate_on_texts(spark, expected, csv_fields.clean_field(text)) == expected


def test_long_quoted_field_is_not_split_or_truncated(spark, text):
    line = '1,"' + 'a,""' * 50_000 + '",2'
    assert [
        len(field)
        for field in evaluate_on_texts(spark, [line], csv_fields.split_fields(text))[
            line
        ]
    ] == [1, 200_002, 1]


@settings(max_examples=10, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text('ab ,"é', max_size=5), min_size=2, max_size=5),
        min_size=10,
        max_size=30,
    )
)
def test_parses_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines = make_dataframe(
        spark, "n long, line string", enumerate(buffer.getvalue().splitlines())
    )
    fields = lines.select(
        "n",
        F.posexplode(csv_fields.split_fields(F.col("line"))).alias("position", "text"),
    )
    parsed = fields.select(
        "n", "position", csv_fields.clean_field(F.col("text"))
    ).collect()
    assert [text for _, _, text in sorted(parsed)] == [
        field.strip(" ") or None for record in records for field in record
    ]


def test_lookup_falls_back_to_its_default(spark, text):
    actual = evaluate_on_texts(
        spark, ["a", "b", None], lookup({"a": 1}, text, 0), lookup({}, text, 0)
    )
    assert actual == {"a": (1, 0), "b": (0, 0), None: (0, 0)}
