"""Tests for parsing date strings in the logs."""

import re
from datetime import date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from adshelf.functions.dates import truncate_to_hour, parse_day, parse_iso_day
from adshelf.operators.logs import (
    filter_by_date_range,
    filter_undated_rows,
    with_parsed_date,
)
from tests.builders import make_df
from tests.compare import rows

MAY_1 = date(2023, 5, 1)
MAY_1_FORMATS = [
    "1/5/2023",
    "01/5/2023",
    "1/05/2023",
    "01/05/2023",
    "2023-05-01",
    "2023-05-01 23:59:59",
]
INVALID_DATES = [
    "",
    "31/02/2023",
    "29/2/2023",
    "5/13/2023",
    "1/5/23",
    "001/5/2023",
    "1.5.2023",
    "2023-5-1",
    "2023",
]
INVALID_DATES += [
    "2023-05-01 ",
    " 1/5/2023",
    "2023-05-01\n",
    "2023-05-01T10:00:00",
    "2023-05-01 24:00:00",
    "0000-01-01",
]
INVALID_DATES += [
    "2023-05-01 10:00",
    "2023-05-01 10:00:60",
    "+2023-05-01",
    "\N{ARABIC-INDIC DIGIT ONE}/5/2023",
    "45044",
]


def make_date_strings_df(spark, values):
    return make_df(spark, "date string", [(value,) for value in values])


def parse_values(spark, values, parser=parse_day):
    return dict(
        make_date_strings_df(spark, values)
        .select("date", parser(col("date")))
        .collect()
    )


def reference_parse_date(text):
    formats_by_regex = {
        r"\d{4}-\d\d-\d\d": "%Y-%m-%d",
        r"\d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d": "%Y-%m-%d %H:%M:%S",
        r"\d\d?/\d\d?/\d{4}": "%d/%m/%Y",
    }
    for regex, date_format in formats_by_regex.items():
        if re.fullmatch(regex, text):
            try:
                return datetime.strptime(text, date_format).date()
            except ValueError:
                return None
    return None


def test_supported_formats_parse_to_same_date(spark):
    assert set(parse_values(spark, MAY_1_FORMATS).values()) == {MAY_1}


def test_invalid_dates_parse_to_null(spark):
    assert set(parse_values(spark, [*INVALID_DATES, None]).values()) == {None}


def test_parse_iso_day_accepts_only_iso_dates(spark):
    parsed = parse_values(spark, MAY_1_FORMATS + INVALID_DATES, parse_iso_day)
    assert {text: day for text, day in parsed.items() if day} == {"2023-05-01": MAY_1}


DATE_LIKE_PATTERN = (
    r"[0-3]?[0-9]/[01]?[0-9]/[0-2][0-9]{2,3}"
    r"|[0-2][0-9]{3}-[01][0-9]?-[0-3][0-9]([ T][0-2][0-9](:[0-6][0-9]){2})? ?"
)


@given(
    st.lists(st.from_regex(DATE_LIKE_PATTERN, fullmatch=True), min_size=30, max_size=60)
)
def test_parsing_matches_python_reference(spark, values):
    assert parse_values(spark, values) == {
        text: reference_parse_date(text) for text in values
    }


@pytest.mark.parametrize("first", [MAY_1, date(2020, 1, 1)])
def test_range_filter_keeps_only_in_range_dates_in_all_formats(spark, first):
    log_df = make_date_strings_df(
        spark,
        [
            *MAY_1_FORMATS,
            *INVALID_DATES,
            "2/5/2023",
            "2023-05-02 00:00:00",
            "2019-12-31 23:59:59",
        ],
    )
    assert rows(filter_by_date_range(log_df, first, MAY_1)) == [(MAY_1,)] * len(
        MAY_1_FORMATS
    )


def test_undated_rows_keep_raw_date_string(spark):
    assert rows(
        filter_undated_rows(make_date_strings_df(spark, ["1/5/2023", "soon", None]))
    ) == [(None,), ("soon",)]


def test_strict_parsing_raises_on_invalid_date_but_allows_null(spark):
    assert rows(
        with_parsed_date(make_date_strings_df(spark, ["1/5/2023", None]), strict=True),
        "date",
    ) == [(None,), (MAY_1,)]
    with pytest.raises(PySparkException, match="Unreadable date: 31/02/2023"):
        with_parsed_date(
            make_date_strings_df(spark, ["31/02/2023"]), strict=True
        ).collect()


def test_parsing_accepts_custom_pattern(spark):
    assert rows(
        with_parsed_date(make_date_strings_df(spark, ["5/1/2023"]), pattern="M/d/yyyy"),
        "date",
    ) == [(MAY_1,)]


def test_truncate_to_hour_preserves_hour_in_session_timezone_dst_gap(spark):
    timestamps_df = make_df(
        spark, "at timestamp_ntz", [(datetime(2023, 4, 28, 0, 30),)]
    )
    assert rows(timestamps_df.select(truncate_to_hour(col("at")))) == [
        (datetime(2023, 4, 28, 0),)
    ]
