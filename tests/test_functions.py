"""Tests that compare column expressions with Python's parsers. Malformed input is synthetic."""

from __future__ import annotations

import csv
import datetime as dt
import io
import random
import re
from itertools import combinations, product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shiftlake.functions import csv_text, dates, parsing


@pytest.fixture
def apply(spark):
    def evaluate(function, values: list, data_type: pa.DataType = pa.string()) -> list:
        table = pa.table(
            {"index": range(len(values)), "value": pa.array(values, data_type)}
        )
        result_df = spark.createDataFrame(table).select(
            "index", function(F.col("value"))
        )
        return result_df.toArrow().sort_by("index").column(1).to_pylist()

    return evaluate


def parse_date_strict(text: str) -> dt.date | None:
    if not re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{4}", text):
        return None
    try:
        return dt.date(int(text[6:]), int(text[:2]), int(text[3:5]))
    except ValueError:
        return None


def test_facility_number_pads_or_truncates_without_cleaning(apply):
    cases = {
        "15009": "015009",
        "1234567": "123456",
        "": "000000",
        " a1": "000 a1",
        None: None,
    }
    assert apply(parsing.facility_number, list(cases)) == list(cases.values())


def test_us_date_accepts_only_valid_calendar_dates(apply):
    years = ["0000", "0001", "1582", "1900", "2000", "2023", "2024", "9999"]
    texts = [f"{m:02d}/{d:02d}/{y}" for y, m, d in product(years, range(14), range(33))]
    assert apply(parsing.us_date, texts) == [parse_date_strict(text) for text in texts]


def test_us_date_matches_strict_parser_with_up_to_two_mutated_characters(apply):
    valid = "11/12/2024"
    mutations = ["", " ", "T", "-", "+", "/", "\n", "0", "١", "1 "]
    texts = [
        valid[:i] + first + valid[i + 1 : j] + second + valid[j + 1 :]
        for i, j in combinations(range(len(valid)), 2)
        for first, second in product(mutations, repeat=2)
    ]
    texts += [
        valid[:i] + chars + valid[i + 1 :]
        for i in range(len(valid))
        for chars in mutations
    ]
    assert apply(parsing.us_date, texts) == [parse_date_strict(text) for text in texts]


def test_decimal_number_accepts_only_plain_decimal_notation(apply):
    valid = {" 90 ": 90.0, "90.0": 90.0, "-1": -1.0, "+.5": 0.5, "7.": 7.0}
    invalid = [
        "",
        " ",
        "n/a",
        "7,5",
        "90 beds",
        "90d",
        "NaN",
        "Infinity",
        "0x10",
        ".",
        "9\n",
        None,
    ]
    expected = [*valid.values(), *[None] * len(invalid)]
    assert apply(parsing.decimal_number, [*valid, *invalid]) == expected


def test_whole_number_returns_null_for_decimals_and_overflow(apply):
    assert apply(parsing.whole_number, [" -7 ", "7.0", "9" * 19, "007"]) == [
        -7,
        None,
        None,
        7,
    ]


def test_text_normalization_preserves_accents_and_inner_spaces(apply):
    assert apply(parsing.folded, [" ÉLM  Home ", "  ", None]) == [
        "élm  home",
        None,
        None,
    ]


def test_weeks_start_on_monday_including_before_1970(apply):
    days = [
        dt.date(year, 12, 25) + dt.timedelta(n)
        for year in (1899, 2023)
        for n in range(14)
    ]
    week_starts = apply(dates.week_start_of, days, pa.date32())
    assert week_starts == [day - dt.timedelta(day.weekday()) for day in days]
    assert apply(dates.is_weekend, days, pa.date32()) == [
        day.weekday() > 4 for day in days
    ]


def parsed(text):
    return F.transform(
        csv_text.records(text),
        lambda line: F.transform(csv_text.fields(line), csv_text.unquoted),
    )


def test_csv_writer_output_round_trips(apply):
    rng, tables, texts = random.Random(1), [], []
    for _ in range(300):
        tokens = ["a", " ", ",", '"', "\n", "\r\n", "é", "\\"]
        table = [
            [
                "".join(rng.choices(tokens, k=rng.randrange(4)))
                for _ in range(rng.randint(1, 4))
            ]
            for _ in range(rng.randrange(5))
        ]
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"])).writerows(table)
        tables.append(table)
        texts.append(buffer.getvalue())
    assert apply(parsed, texts) == tables


def test_quote_in_unquoted_field_does_not_consume_later_records(apply):
    assert apply(parsed, ['1,6" ramp\n2,8" ramp']) == [
        [["1", '6" ramp'], ["2", '8" ramp']]
    ]


def test_very_long_quoted_field_is_parsed_in_full(apply):
    field = 'say ""hi"",\n' * 100_000
    assert apply(parsed, [f'1,"{field}"\n2,x']) == [
        [["1", field.replace('""', '"')], ["2", "x"]]
    ]


def test_header_skips_byte_order_mark_and_empty_lines(apply):
    texts = ['\N{BYTE ORDER MARK}\r\n\n PROVNUM ,"Work,Date"\n1,2', "", "\n\n"]
    assert apply(csv_text.header, texts) == [["provnum", "work,date"], None, None]
