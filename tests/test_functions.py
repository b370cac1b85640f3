from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col, explode, lit

from spinlog.functions.clock import Clock, TimeRange, hour_label, weekday_name
from spinlog.functions.durations import is_skip_answer, typed_duration_ms
from spinlog.functions.periods import chart_periods, months_before, recent_period_starts
from spinlog.functions.text import base_title, strip, whole_number
from tests.support import local, rows, utc


@pytest.fixture
def applied(spark):
    """Return a helper that applies a column function to values and collects {input: output}."""

    def apply(column_fn, values):
        input_df = spark.range(1).select(explode(lit(list(values))).alias("text"))
        return dict(input_df.select("text", column_fn(col("text"))).collect())

    return apply


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Kiritimati"])
def test_local_fields_roll_over_at_local_midnight_in_any_session_timezone(
    spark, configure, zone
):
    configure("spark.sql.session.timeZone", zone)
    clock = Clock()
    timestamps_df = spark.range(1_704_052_799, 1_704_052_801).toDF("uts")
    columns = [clock.time(), clock.week(), clock.month(), clock.year(), clock.hour()]
    last_second = datetime(2023, 12, 31, 23, 59, 59)
    assert rows(timestamps_df.select(*columns, weekday_name(clock.weekday()))) == [
        (last_second, date(2023, 12, 25), date(2023, 12, 1), 2023, 23, "Sunday"),
        (datetime(2024, 1, 1), date(2024, 1, 1), date(2024, 1, 1), 2024, 0, "Monday"),
    ]


def test_clock_matches_python_datetime_before_and_after_epoch(spark):
    clock = Clock(-12_600)
    timestamps_df = spark.range(-60_000_000_000, 250_000_000_000, 987_654_321).toDF(
        "uts"
    )
    result_df = timestamps_df.select(
        "uts", clock.time(), clock.day(), clock.hour(), clock.weekday()
    )
    for uts, *actual in rows(result_df):
        expected = datetime(1970, 1, 1) + timedelta(seconds=uts - 12_600)
        assert actual == [
            expected,
            expected.date(),
            expected.hour,
            expected.isoweekday(),
        ]


@pytest.mark.parametrize("uts", [2**63 - 1, -(2**63), 253_402_300_799])
def test_out_of_range_timestamp_returns_null(spark, uts):
    clock = Clock()
    timestamps_df = spark.range(1).select(lit(uts).alias("uts"))
    assert rows(timestamps_df.select(clock.time(), clock.day(), clock.hour())) == [
        (None, None, None)
    ]


def test_hour_labels(applied):
    expected = {
        0: "12 AM",
        1: "1 AM",
        11: "11 AM",
        12: "12 PM",
        13: "1 PM",
        23: "11 PM",
    }
    assert applied(hour_label, expected) == expected


def test_months_before_clamps_to_month_end():
    assert months_before(datetime(2025, 8, 31, 12), 6) == datetime(2025, 2, 28, 12)
    assert months_before(datetime(2024, 2, 29), 12) == datetime(2023, 2, 28)
    assert months_before(datetime(2025, 1, 15), 1) == datetime(2024, 12, 15)


def test_recent_periods_use_local_months_and_chart_periods_use_utc_months():
    as_of = datetime(2025, 8, 31, 22, tzinfo=timezone.utc)
    assert recent_period_starts(as_of, Clock())["half_year"] == local(
        "2025-03-01 02:00"
    )
    assert chart_periods(as_of)["6m"] == (
        TimeRange(utc("2025-02-28 22:00"), utc("2025-08-31 22:00")),
        TimeRange(utc("2024-08-31 22:00"), utc("2025-02-28 21:59:59")),
    )


def test_naive_as_of_datetime_is_treated_as_utc():
    tokyo_time = datetime(2025, 3, 1, 9, tzinfo=timezone(timedelta(hours=9)))
    assert chart_periods(datetime(2025, 3, 1)) == chart_periods(tokyo_time)


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(applied):
    expected = {"\t\u00a0a b\u3000\n": "a b", "\u2003": "", "\u200ba": "\u200ba"}
    assert applied(strip, expected) == expected


def test_whole_number_parses_only_ascii_integers_in_bigint_range(applied):
    valid = {"007": 7, "+5": 5, "-5": -5, str(2**63 - 1): 2**63 - 1}
    invalid = dict.fromkeys(["", " 5", "5\n", "3.5", "1e3", "\u0663", str(2**63)])
    assert applied(whole_number, valid | invalid) == valid | invalid


def test_base_titles(applied):
    expected = {
        "Tide (Live) x": "Tide",
        "Tide(Live)": "Tide",
        "Tide - Edit": "Tide",
        "Tide\t- Edit (2020)": "Tide",
        "Tide (a\nb)\nc": "Tide",
        "Tide (open - Edit": "Tide (open",
        " Tide ": "Tide",
        "\tTide": "\tTide",
        "Tide-B": "Tide-B",
        "Tide\u00a0- Edit": "Tide\u00a0- Edit",
        "Tide :) (x": "Tide :) (x",
        "(Intro)": "",
        " - x": "",
    }
    assert applied(base_title, expected) == expected


def test_base_title_handles_very_long_titles(applied):
    brackets = "(" * 200_000
    spaces = "a" + " " * 200_000 + "b"
    expected = {brackets: brackets, spaces: spaces, f"{spaces} - Edit": spaces}
    assert applied(base_title, expected) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_user_entered_durations(applied, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    valid = {
        "3:35": 215_000,
        "1:02:03": 3_723_000,
        "210": 210,
        "1:75": 135_000,
        "1:-30": 30_000,
        "\u00a0+3 : 05\u3000": 185_000,
        "2147483647": 2**31 - 1,
        f"{10**20}:{1 - 60 * 10**20}": 1_000,
    }
    invalid = [
        "",
        "skip",
        "0:00",
        "-5",
        "1.5",
        "3:",
        "1:2:3:4",
        "2147483648",
        "9" * 38 + ":0",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert applied(typed_duration_ms, expected) == expected


def test_detects_skip_answers(applied):
    expected = {
        None: True,
        " \t": True,
        " Skip ": True,
        "S": True,
        "done": False,
        "q": False,
    }
    assert applied(is_skip_answer, expected) == expected
