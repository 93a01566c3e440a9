"""Tests for parsing money, dates, durations, IDs and numbers from synthetic text."""

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from reelstitch.functions import casts, text
from reelstitch.functions.dates import (
    MIN_EPOCH_SECONDS,
    MAX_EPOCH_SECONDS,
    epoch_to_timestamp,
)
from reelstitch.functions.identifiers import extract_identifier
from reelstitch.operators import normalize
from tests.support import assert_same_rows, make_df


def assert_converts(spark, operator, expected):
    input_df = make_df(
        spark, "raw string, value string", [(raw, raw) for raw in expected]
    )
    assert dict(operator(input_df, "value").collect()) == expected


def as_table_operator(column_fn):
    return lambda df, column: df.withColumn(column, column_fn(col(column)))


def test_normalize_money(spark):
    expected = {
        "$21.5 million": 21_500_000,
        "$ 1.5 Billion": 1_500_000_000,
        "$3\xa0millon": 3_000_000,
        "$3 milion": None,
        "$8.2 million": 8.2 * 1e6,
        "US$1,234,567 (est.)": 1_234_567,
        "$4 million (US) $9 million": 4_000_000,
        "$10–12 million": 12_000_000,
        "$10-$12 million": 12_000_000,
        "$5 million (re-release)": 5_000_000,
        "$5 million (1990–91)": None,
        "$5 million\n(1990–91)": 5_000_000,
        "$5 million\r(1990–91)": None,
        "$60 [1] million": None,
        "$1.234": 1.234,
        "$1.234.567": None,
        "$1,234 million": None,
        "$1,234,567 million": 1234,
        "$1234567": None,
        "£3 million": None,
        "": None,
        None: None,
    }
    assert_converts(spark, normalize.normalize_money, expected)


def test_normalize_money_strips_citations_when_enabled(spark):
    def normalize_budget(df, column):
        return normalize.normalize_money(df, column, strip_citations=True)

    assert_converts(
        spark,
        normalize_budget,
        {"$60 [1] million": 60_000_000, "$60 [a] million": None},
    )


def test_normalize_dates(spark):
    expected = {
        "July 14, 1996": date(1996, 7, 14),
        "July\xa014,\xa01996": date(1996, 7, 14),
        "1996/07/14": date(1996, 7, 14),
        "July 4, 1996": date(1996, 1, 1),
        "1996-07-04": date(1996, 1, 1),
        "14 July 1996": date(1996, 7, 1),
        "july 14, 1996": date(1996, 1, 1),
        "1995 (festival) July 14, 1996": date(1995, 1, 1),
        "February 30, 1996": None,
        "1996-13-14": None,
        "0000": None,
        "TBA": None,
        None: None,
    }
    assert_converts(spark, normalize.normalize_dates, expected)


def test_normalize_durations(spark):
    expected = {
        "102 minutes": 102,
        "1 hour 42 minutes": 102,
        "1h 42m": 102,
        "2 hours": 120,
        "1 hr, 30 min": 60,
        "90–95 minutes": 95,
        "88 min 97 min (uncut)": 88,
        "1.5 hours": 300,
        "102 Minutes": 0,
        "": 0,
        None: None,
    }
    assert_converts(spark, normalize.normalize_durations, expected)


def test_parses_value_at_end_of_long_pathological_input(spark):
    filler = "$" * 200_000 + "1" * 200_000 + " " * 200_000 + "; "
    assert_converts(
        spark, normalize.normalize_money, {filler + "$2 million": 2_000_000}
    )
    assert_converts(spark, normalize.normalize_durations, {filler + "90 min": 90})


def test_extracts_title_ids(spark):
    expected = {
        "/title/tt0012345/": "tt0012345",
        "tt12345678": "tt1234567",
        "/name/nm1/": None,
    }
    assert_converts(spark, as_table_operator(extract_identifier), expected)


@pytest.mark.parametrize(
    ("function", "accepted", "refused"),
    [
        (
            casts.whole_number,
            {" 42 ": 42, "+7": 7, "-9223372036854775808": -(2**63)},
            ["", "1.0", "1e3", "9223372036854775808", "\t4", "4\n", "٣", "1,000"],
        ),
        (
            casts.decimal_number,
            {"4": 4, " .5": 0.5, "5.": 5, "-1E-2": -0.01},
            ["", ".", "NaN", "Infinity", "1e999", "1.5d", "0x10", "4\n"],
        ),
        (
            casts.iso_date,
            {" 1999-03-04 ": date(1999, 3, 4)},
            ["", "1999", "1999-3-4", "1999-02-29", "0000-01-01", "1999-03-04T00:00"],
        ),
    ],
)
def test_casts_accept_only_well_formed_text(spark, function, accepted, refused):
    assert_converts(
        spark, as_table_operator(function), accepted | dict.fromkeys([*refused, None])
    )


def test_strict_casts_reject_invalid_rows_or_raise(spark):
    strict_casts = normalize.StrictCasts(
        {"n": casts.whole_number, "day": casts.iso_date}, required={"n"}
    )
    df = make_df(
        spark, "n string, day string", [("1", None), (None, None), ("x", "soon")]
    )

    assert_same_rows(strict_casts.accepted(df), [(1, None)])
    assert_same_rows(
        strict_casts.rejected(df),
        [(None, None, "cannot convert n"), ("x", "soon", "cannot convert n day")],
    )
    with pytest.raises(PySparkException, match="cannot convert n"):
        strict_casts.accepted(df, stop_on_failure=True).count()


def test_epoch_to_timestamp_ignores_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "America/St_Johns"})
    expected = {
        86_400: datetime(1970, 1, 2),
        MIN_EPOCH_SECONDS: datetime.min,
        MAX_EPOCH_SECONDS: datetime.max.replace(microsecond=0),
        MAX_EPOCH_SECONDS + 1: None,
        -(2**63): None,
    }
    seconds_df = make_df(spark, "seconds bigint", [(value,) for value in expected])
    timestamps_df = seconds_df.withColumn("at", epoch_to_timestamp(col("seconds")))
    assert dict(timestamps_df.collect()) == expected


def test_text_normalization(spark):
    titles = {
        "The Café: Part 2 (1999 film)": "thecafépart2",
        "(untitled)": None,
        None: None,
    }
    assert_converts(spark, as_table_operator(text.plain_title), titles)
    assert_converts(
        spark, as_table_operator(text.trim_white_space), {"\xa0a\nb\t": "a\nb", " ": ""}
    )
    assert_converts(
        spark,
        as_table_operator(text.text_shape),
        {"$12.50\xa0 Million": "$9.9 Million"},
    )
    name_lists = {
        """[{'name': "Ann's"}, {'name': ''}, {'name': 'B, C'}]""": ["Ann's", "B, C"],
        "[]": [],
    }
    assert_converts(spark, as_table_operator(text.entry_names), name_lists)
