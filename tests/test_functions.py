"""Test column expressions on selected inputs with ANSI mode on and off. The malformed values are synthetic."""

from __future__ import annotations

import csv
import random
from datetime import date

import pytest
from pyspark.ml.feature import Tokenizer
from pyspark.sql.functions import array, col, lit

from martkit.functions import arrays, dates, money, places, reviews
from martkit.functions.numeric import is_finite, truncated_integer
from martkit.functions.text import column, tokens
from martkit.workspace import create_small_df
from tests.compare import evaluate, collect_rows
from tests.odd_tables import INF, NAN, TEXTS

pytestmark = pytest.mark.usefixtures("either_ansi_mode")


def assert_expression_results(
    spark, expression, cases: dict, data_type: str = "string"
) -> None:
    assert dict(zip(cases, evaluate(spark, expression, cases, data_type))) == cases


def test_parse_date_strict_requires_valid_zero_padded_dates(spark):
    cases = {
        "04/19/19 09:15": date(2019, 4, 19),
        "12/31/99 23:59": date(2099, 12, 31),
        "02/29/20 00:00": date(2020, 2, 29),
        "03/10/19 02:30": date(2019, 3, 10),
        **dict.fromkeys(
            [
                "02/29/19 10:00",
                "1/2/19 10:00",
                "01/02/19 24:00",
                "01/02/19",
                "01/02/19 10:00\n",
                "",
                None,
            ]
        ),
    }
    assert_expression_results(
        spark,
        lambda text: dates.parse_date_strict(text, dates.ORDER_DATE_FORMAT),
        cases,
    )


def test_parse_date_strict_with_custom_formats(spark):
    cases = {"2015.11.20": date(2015, 11, 20), "2015-11-20": None}
    assert_expression_results(
        spark, lambda text: dates.parse_date_strict(text, "yyyy.MM.dd"), cases
    )
    with pytest.raises(ValueError, match="needs a year"):
        dates.parse_date_strict(lit(""), "MM/dd")


def test_iso_year_returns_week_based_year(spark):
    assert_expression_results(
        spark,
        dates.iso_year,
        {date(2016, 1, 1): 2015, date(2019, 12, 30): 2020, None: None},
        "date",
    )


def test_epoch_text_ignores_session_time_zone(spark):
    cases = {
        -1: "1969-12-31 23:59:59",
        253402300799: "9999-12-31 23:59:59",
        253402300800: None,
        2**63 - 1: None,
    }
    assert_expression_results(spark, dates.epoch_text, cases, "bigint")
    assert_expression_results(
        spark,
        lambda seconds: dates.epoch_text(seconds, "Asia/Tokyo"),
        {0: "1970-01-01 09:00:00"},
        "bigint",
    )


def test_truncated_integer(spark):
    cases = {
        "12.99": 12,
        "-1.9": -1,
        " 7\n": 7,
        "-.5": 0,
        "3.": 3,
        "0.99999999999999999999": 0,
        "2147483647.9": 2147483647,
        **dict.fromkeys(["2147483648", "1e3", "$5", "12,5", ".", "４", "", None]),
    }
    assert_expression_results(spark, truncated_integer, cases)


def test_is_finite(spark):
    assert evaluate(spark, is_finite, [1e308, NAN, INF, -INF, None], "double") == [
        True,
        False,
        False,
        False,
        False,
    ]


@pytest.mark.parametrize(
    "address, raw, trimmed",
    [
        ("12 Oak St, Dallas, TX 75001", (" Dallas", "TX"), ("Dallas", "TX")),
        ("5 Ash St,Austin,TX 73301", ("Austin", "73301"), ("Austin", "TX")),
        ("8 Bay St, San Jose", (" San Jose", None), (None, None)),
        ("a, , ", (" ", ""), (None, None)),
        (None, (None, None), (None, None)),
    ],
)
def test_extracts_city_and_state_from_address(spark, address, raw, trimmed):
    extractors = (
        places.raw_city,
        places.raw_state,
        places.trimmed_city,
        places.trimmed_state,
    )
    assert evaluate(
        spark, lambda text: array(*(fn(text) for fn in extractors)), [address]
    ) == [[*raw, *trimmed]]


def test_is_valid_point(spark):
    valid = ["POINT (-93.5 41.6)", "POINT (180 -90)", "POINT (0 1)"]
    invalid = [
        "POINT (0 -0.0)",
        "POINT (41.6 -93.5)",
        "POINT(1 2)",
        "POINT (1e1 2)",
        "POINT (1 2)\n",
        "junk",
        None,
    ]
    assert_expression_results(
        spark,
        places.is_valid_point,
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


def test_parses_review_fields(spark):
    assert_expression_results(
        spark,
        reviews.valid_score,
        {"4.5": 4.5, "05.00": 5.0, "5.01": None, "0.9": None, "five": None},
    )
    assert_expression_results(
        spark, reviews.whole_score, {"4": 4, "4.0": 4, "4.5": None, "10.0": None}
    )
    assert_expression_results(
        spark,
        reviews.published_year,
        {"1996": 1996, "2005-13-45": 2005, "19??": None, "2005-2": None},
    )
    assert_expression_results(
        spark,
        reviews.author_names,
        {"['A B', 'O'Neil', '']": ["A B", "O'Neil"], "[]": [], "A B": None},
    )


def test_tokens_match_mllib_tokenizer(spark):
    texts = [text for text in TEXTS if text is not None] + [
        " A b ",
        "a\x0bb\fc",
        "ΟΔΟΣ İ",
    ]
    df = Tokenizer(inputCol="text", outputCol="expected").transform(
        create_small_df(spark, zip(texts), "text string")
    )
    for expected, actual in collect_rows(df.select("expected", tokens(col("text")))):
        assert actual == expected


def test_column_handles_special_characters_in_names(spark):
    names = ["review/time", "a.b", "tick`s"]
    assert collect_rows(
        spark.range(1)
        .selectExpr("1", "2", "3")
        .toDF(*names)
        .select(*map(column, names))
    ) == [(1, 2, 3)]


@pytest.mark.parametrize(
    "lines, expected",
    [
        ([(1.005, 1)], 1.01),
        ([(-1.005, 1)], -1.01),
        ([(0.1, 3), (1e14, 1), (-1e14, 1)], 0.3),
        ([(2.5, 2), (NAN, 1), (INF, 1), (None, 1), (1.0, None)], 5.0),
        ([(1e200, 2), (1.0, 1)], 2e200),
        ([(NAN, 1), (None, 1)], None),
    ],
)
def test_totals_are_exact_and_round_half_up(spark, lines, expected):
    df = create_small_df(spark, lines, "price double, quantity int")
    assert collect_rows(
        df.agg(money.total(money.amount(col("price"), col("quantity"))))
    ) == [(expected,)]


def test_array_normalization(spark):
    values = [[3.0, 4.0], [0.0, 0.0]]
    assert evaluate(spark, arrays.unit_length, values, "array<double>") == [
        [0.6, 0.8],
        [0.0, 0.0],
    ]
    assert evaluate(spark, arrays.as_shares, values, "array<double>") == [
        [3 / 7, 4 / 7],
        [0.0, 0.0],
    ]
