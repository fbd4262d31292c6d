"""Tests for column expressions. The malformed inputs are synthetic."""

from datetime import date
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from reeltally import schemas
from reeltally.functions import calendar, documents, parsing, text
from tests.support import create_dataframe


@pytest.fixture
def check(spark):
    def assert_outputs(column_fn, cases, data_type="string"):
        input_df = create_dataframe(
            spark, [(value,) for value in cases], f"value {data_type}"
        )
        assert (
            dict(input_df.select("value", column_fn(F.col("value"))).collect()) == cases
        )

    return assert_outputs


def test_title_key_only_trims_spaces_and_uppercases(check):
    check(
        text.title_key,
        {
            " l'été ": "L'ÉTÉ",
            "a  b": "A  B",
            "\ttab\n": "\tTAB\n",
            "  ": "",
            "ß": "SS",
            None: None,
        },
    )


def test_plain_number_rounds_half_away_from_zero_and_rejects_overflow(check):
    valid = {
        "12.5": 13,
        "-12.5": -13,
        "+007": 7,
        "0.49": 0,
        "9999999999.4": 9_999_999_999,
    }
    invalid = [
        "9999999999.5",
        "1e3",
        " 7",
        "7\n",
        "1,234",
        "$5",
        "",
        "-",
        "٣",
        "9" * 50,
    ]
    check(
        partial(parsing.plain_number, kind=schemas.THEATERS),
        valid | dict.fromkeys(invalid),
    )


def test_padded_number_ignores_surrounding_spaces_and_given_characters(check):
    check(
        partial(parsing.padded_number, kind=schemas.WHOLE_DECIMAL, ignoring="$,"),
        {
            " $1,234 ": 1234,
            "66.5": 67,
            "-$40": -40,
            "1.2K": None,
            "N/A": None,
            "9" * 39: None,
        },
    )


def test_numeric_date_requires_valid_year_month_and_day(check):
    invalid = [
        "2023-02-29",
        "2024",
        "2024-03",
        "24-03-09",
        " 2024-03-09",
        "2024-03-09T01",
    ]
    valid = {"2024-3-9": date(2024, 3, 9), "2024-02-29": date(2024, 2, 29)}
    check(parsing.numeric_date, valid | dict.fromkeys([*invalid, "9.3.2024"]))


def test_numeric_date_supports_additional_formats(check):
    check(
        partial(parsing.numeric_date, other_formats=["d.M.yyyy"]),
        {"9.3.2024": date(2024, 3, 9), "2024-3-9": date(2024, 3, 9)}
        | dict.fromkeys(["31.2.2024", "9.3", "9.3.2024x"]),
    )


def test_written_date_parses_month_case_insensitively(check):
    invalid = ["31 Feb 2019", "05  May 2019", "5 March 2019", "5 May 19", "N/A"]
    valid = {"05 May 2019": date(2019, 5, 5), "1 dEC 1999": date(1999, 12, 1)}
    check(parsing.written_date, valid | dict.fromkeys(invalid))


def test_ratings_are_normalized_to_100_point_scale(check):
    valid = {
        "7.9/10": 79,
        "85/100": 85,
        "87%": 87,
        "75": 75,
        "7.555/10": Decimal("75.6"),
    }
    check(
        parsing.score_out_of_100, valid | dict.fromkeys(["4/5", "100/10", "good", None])
    )


def test_parse_json_object_requires_single_complete_object(check):
    invalid = ["", "null", "[{}]", '"{}"', '{"a":', "{}<html>", "{}{}", "{'a':1}", None]
    check(
        lambda body: documents.parse_json_object(body).isNotNull(),
        {"{}": True, ' {"a": [1]}\n': True} | dict.fromkeys(invalid, False),
    )


def test_get_json_field_is_case_sensitive_and_returns_strings(check):
    check(
        lambda body: documents.get_json_field(
            documents.parse_json_object(body), "Year"
        ),
        {
            '{"Year":2020}': "2020",
            '{"\\u0059ear":"\\u00e9"}': "é",
            '{"Year":"first","Year":"last"}': "last",
            '{"year":"2020"}': None,
            '{"Year":null}': None,
        },
    )


def test_json_types(check):
    check(
        lambda value: documents.json_type(F.parse_json(value)),
        {
            "1": "number",
            "1.5": "number",
            "1e9": "number",
            '"1"': "string",
            "true": "boolean",
        }
        | {"null": "null", "[]": "array", '{"a":[1]}': "object"},
    )


def test_listed_names_are_trimmed_and_deduplicated(check):
    check(
        text.listed_names,
        {" B ,A,, N/A,B,b": ["B", "A", "b"], "\tA": ["\tA"], "": [], None: []},
    )


def test_company_key_normalizes_formatting_but_preserves_spelling(check):
    name_variants = [
        "Ústa & Co. Films",
        " USTA AND CO FILMS, Inc. ",
        "usta&co films ltd",
    ]
    check(
        text.company_key,
        dict.fromkeys(name_variants, "ustaandcofilms")
        | {"Osta Films": "ostafilms", "Inc": "inc", " - ": None, "N/A": None},
    )


def test_dollar_label_preserves_precision(check):
    check(
        text.dollar_label,
        {0: "$0", -1250: "$-1,250", 10**20 + 1: "$100,000,000,000,000,000,001"},
        data_type="decimal(38,0)",
    )


def test_weeks_begin_on_monday(check):
    sunday = date(2021, 1, 3)
    monday = date(2021, 1, 4)
    check(
        calendar.week_start,
        {sunday: date(2020, 12, 28), monday: monday},
        data_type="date",
    )
    check(calendar.date_key, {sunday: 20210103}, data_type="date")
