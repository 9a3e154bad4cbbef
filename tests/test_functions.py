"""Tests for parsing numbers, dates and timestamps from dirty strings."""

import re
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings, strategies
from pyspark.sql.functions import array, col

from tests import support
from watchtally.functions.numbers import dollar_amount, lenient_long, strict_long
from watchtally.functions.times import (
    date_from_epoch,
    strict_date,
    strict_epoch_seconds,
    format_epoch_seconds,
)

MAX_LONG = 2**63 - 1


def evaluate(spark, function, texts):
    return dict(
        support.lines_frame(spark, texts)
        .select("value", function(col("value")))
        .collect()
    )


def assert_evaluates_to(spark, function, expected, invalid_inputs):
    expected = expected | dict.fromkeys([*invalid_inputs, None])
    assert evaluate(spark, function, expected) == expected


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def any_session(spark, request):
    with support.settings(
        spark,
        {"spark.sql.ansi.enabled": request.param, "spark.sql.session.timeZone": "CET"},
    ):
        yield spark


def test_lenient_long_truncates_decimals(any_session):
    integers = {
        "40": 40,
        "+40": 40,
        "-5": -5,
        "007": 7,
        " 4\t": 4,
        str(MAX_LONG): MAX_LONG,
        str(~MAX_LONG): ~MAX_LONG,
    }
    decimals = {"40.9": 40, "-1.9": -1, "40.": 40, ".5": 0, "-.5": 0, ".": 0}
    invalid = [
        "",
        " ",
        "+",
        "1e2",
        "40m",
        "4 0",
        "1.2.3",
        "1,5",
        "--1",
        "٤٠",
        "1٤1",
        "\xa040",
        "4\x85",
        str(MAX_LONG + 1),
    ]
    padded = {"4\x01": 4, "\x00\x7f-4.5\x1f": -4, "\x1b.5": 0}
    assert_evaluates_to(
        any_session, lenient_long, integers | decimals | padded, invalid
    )


def test_strict_long_accepts_only_plain_integers(any_session):
    assert_evaluates_to(
        any_session,
        strict_long,
        {"7": 7, "+007": 7, "-7": -7},
        ["7.0", " 7", "7\n", "mv7", "", "9" * 20],
    )


def test_dollar_amount_strips_all_dollar_signs(any_session):
    prices = {"$7.49": 7.49, " $$1e1 ": 10.0, "-$1.00": -1.0, "7": 7.0}
    assert_evaluates_to(
        any_session, dollar_amount, prices, ["", "$", "free", "$1,049.00", "7,49 €"]
    )


def test_strict_epoch_seconds_uses_utc_and_rejects_invalid_timestamps(any_session):
    # The second timestamp falls in a Central European DST gap, and the third in the Julian-Gregorian cutover.
    valid = [
        "1969-12-31 23:59:59",
        "2026-03-29 02:30:00",
        "1582-10-10 00:00:00",
        "0001-01-01 00:00:00",
    ]
    seconds = {
        text: datetime.fromisoformat(text).replace(tzinfo=UTC).timestamp()
        for text in valid
    }
    out_of_range = [
        "2026-02-30 10:00:00",
        "2026-01-01 24:00:00",
        "2026-01-01 23:59:60",
        "0000-01-01 00:00:00",
    ]
    malformed = [
        "2026-1-1 10:00:00",
        "2026-01-01T10:00:00",
        "2026-01-01 10:00:00 ",
        "2026-01-01",
        "",
    ]
    assert_evaluates_to(
        any_session, strict_epoch_seconds, seconds, out_of_range + malformed
    )


def test_strict_date_rejects_invalid_and_malformed_dates(any_session):
    assert_evaluates_to(
        any_session,
        strict_date,
        {"2024-02-29": date(2024, 2, 29)},
        ["2025-02-29", "2024", "2024-2-1"],
    )


@settings(max_examples=10, deadline=None)
@given(
    strategies.lists(
        strategies.text("0123456789+-. \te", max_size=5), min_size=200, max_size=200
    )
)
def test_lenient_long_matches_reference_parser(spark, texts):
    def parse_with_regex(text):
        match = re.fullmatch(r"([+-]?)(?=[\d.])(\d*)(\.\d*)?", text.strip())
        return match and int(f"{match[1]}0{match[2]}")

    assert evaluate(spark, lenient_long, texts) == {
        text: parse_with_regex(text) for text in texts
    }


@settings(max_examples=5, deadline=None)
@given(strategies.lists(strategies.datetimes(), min_size=50, max_size=50))
def test_epoch_seconds_round_trip_to_timestamp_string_and_date(spark, times):
    def round_trip(text):
        seconds = strict_epoch_seconds(text)
        return array(
            format_epoch_seconds(seconds), date_from_epoch(seconds).cast("string")
        )

    texts = [time.isoformat(" ", "seconds") for time in times]
    assert evaluate(spark, round_trip, texts) == {
        text: [text, text[:10]] for text in texts
    }
