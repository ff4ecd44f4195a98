"""Tests for parsing and validating feed fields. The malformed values are synthetic."""

import random
from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql.functions import col

from stockweave.functions import times
from stockweave.functions.fields import Boolean, ExternalId, Number, OptionalDate
from stockweave.functions.text import WHITE_SPACE, fold_id, is_blank, strip
from stockweave.operators.validation import validate_fields
from stockweave.session import create_literal_df, session_settings
from tests import brute_force
from tests.helpers import collect_dicts

PRICE_FIELD = Number("text", "decimal(15,2)")
MUTATION_CHARS = [*"0123569+-.:,eETZtdf \t\n\xa0٣", ""]
TIMESTAMP_SAMPLES = [
    "2024-02-29",
    "2024-10-31T23:59:59",
    "1582-10-10 00:00:00.5Z",
    "2025-01-31T09:05:00+03:00",
]


def create_text_df(spark, values):
    return create_literal_df(
        spark, [{"text": value} for value in values], "text string"
    )


def evaluate(spark, column_fn, values):
    results = collect_dicts(
        create_text_df(spark, values).select(column_fn(col("text")).alias("result"))
    )
    return {value: row["result"] for value, row in zip(values, results)}


def read(spark, field, values):
    """Map each input string to its parsed value, or to its error code if it is rejected."""
    results = collect_dicts(validate_fields(create_text_df(spark, values), [field]))
    return {
        value: row["text_error"] or row["text"] for value, row in zip(values, results)
    }


def generate_mutated_strings(samples, count=20_000):
    """Return distinct strings made by applying up to three random character edits to a sample."""
    rng, mutated = random.Random(0), set()
    for text in rng.choices(samples, k=count):
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos] + rng.choice(MUTATION_CHARS) + text[pos + rng.randrange(2) :]
            )
        mutated.add(text)
    return sorted(mutated - {""})


def outcomes(parser, values, error_value):
    def try_parse(text):
        try:
            return parser(text)
        except ValueError:
            return error_value

    return {text: try_parse(text) for text in values}


@pytest.fixture(autouse=True, params=["true", "false"])
def ansi_mode(request, spark):
    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_numbers_are_parsed_exactly_and_rounded_half_up(spark):
    expected = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "10.004": "10",
        "5.": "5",
        "+.5": "0.5",
        "2E-2": "0.02",
        "\t1e3\xa0": "1000",
        "0." + "0" * 45 + "1e46": "1",
        "0.004" + "9" * 60: "0",
        "9999999999999.994": "9999999999999.99",
        "0e400": "0",
        "1e-999999999": "0",
        "1e-99999999999": "0",
        "100e-0000001": "10",
    }
    assert read(spark, PRICE_FIELD, list(expected)) == {
        t: Decimal(v) for t, v in expected.items()
    }


def test_numeric_overflow_returns_null_without_error(spark):
    values = [
        "9999999999999.995",
        "1e13",
        "-1e400",
        "1e99999999999",
        "1e2147483647",
        "5E+02147483646",
    ]
    assert read(spark, PRICE_FIELD, values) == dict.fromkeys(values)


def test_rejects_invalid_and_missing_numbers(spark):
    values = [
        "",
        " ",
        "1,5",
        "1 000",
        "1_000",
        "NaN",
        "Infinity",
        ".",
        "1e",
        "e1",
        "0x1",
        "٣",
        "5d",
    ]
    expected = dict.fromkeys(values, "invalid_decimal") | {None: "missing_value"}
    assert read(spark, PRICE_FIELD, list(expected)) == expected


def test_optional_number_defaults_to_zero_but_rejects_whitespace(spark):
    field = Number("text", "decimal(15,3)", missing_is_zero=True)
    expected = {None: 0, "": 0, " ": "invalid_decimal", "2": 2}
    assert read(spark, field, list(expected)) == expected


def test_boolean_parsing(spark):
    expected = {
        "true": 1,
        " FALSE ": 0,
        "True　": 1,
        None: "missing_value",
        "": "missing_value",
    }
    expected |= dict.fromkeys(["1", "yes", " ", "t", "true false"], "invalid_boolean")
    assert read(spark, Boolean("text"), list(expected)) == expected


def test_date_parsing_ignores_utc_offset(spark):
    suffixes = ["", "T23:30:00-05:00", " 00:10+23:59", "T10:15:00.1234567891Z", "\xa0"]
    expected = {f"\n2024-01-05{suffix}": date(2024, 1, 5) for suffix in suffixes}
    expected |= {"0001-01-01": date.min, None: None, "": None, "  ": None}
    assert read(spark, OptionalDate("text"), list(expected)) == expected


def test_date_validation_is_stricter_than_cast(spark):
    values = [
        "2024",
        "2024-1-5",
        "20240105",
        "0000-01-01",
        "2023-02-29",
        "2023-02-29T00:00:00",
    ]
    values += [
        f"2024-01-05{suffix}"
        for suffix in ("Tnoon", "T24:00", "T10:00:60", "Z", "+03:00", "T10")
    ]
    assert read(spark, OptionalDate("text"), values) == dict.fromkeys(
        values, "invalid_date"
    )


@pytest.mark.parametrize(
    "field, reader, samples, code",
    [
        (
            PRICE_FIELD,
            partial(brute_force.read_number, scale=2),
            ["1.005", "-25e-3", "9" * 13],
            "invalid_decimal",
        ),
        (
            OptionalDate("text"),
            brute_force.read_date,
            TIMESTAMP_SAMPLES,
            "invalid_date",
        ),
        (
            Boolean("text"),
            brute_force.read_boolean,
            ["true", "False"],
            "invalid_boolean",
        ),
    ],
)
def test_field_parsing_matches_stdlib_on_fuzzed_input(
    spark, field, reader, samples, code
):
    values = generate_mutated_strings(samples)
    assert read(spark, field, values) == outcomes(reader, values, code)


def test_timestamp_parsing_matches_stdlib_on_fuzzed_input(spark):
    values = generate_mutated_strings(TIMESTAMP_SAMPLES)
    expected = outcomes(
        lambda text: times.epoch_micros(brute_force.read_time(text)), values, None
    )
    assert evaluate(spark, times.instant_micros, values) == expected


def test_fold_id_normalizes_only_case_and_trailing_spaces(spark):
    expected = {
        "AbC  ": "abc",
        " a": " a",
        "a\t": "a\t",
        "АРТ": "арт",
        "É": "é",
        None: None,
    }
    assert evaluate(spark, fold_id, list(expected)) == expected


def test_id_length_counts_characters_excluding_trailing_spaces(spark):
    expected = {"я" * 36: None, "a" * 36 + " " * 9: None, " " + "a" * 36: "too_long"}
    assert evaluate(spark, ExternalId("text", "key").misfit, list(expected)) == expected


def test_strip_and_is_blank_use_same_whitespace_characters(spark):
    candidates = [chr(code_point) for code_point in range(1, 0x3100)]
    blank = {
        text for text, result in evaluate(spark, is_blank, candidates).items() if result
    }
    trimmed = {
        text
        for text, result in evaluate(spark, strip, candidates).items()
        if not result
    }
    assert blank == trimmed == set(WHITE_SPACE)


def test_timestamps_without_offset_are_parsed_as_local_time(spark):
    valid_values = [
        "2025-01-31",
        "2024-03-10T02:30",
        "2025-01-31 09:05:07.25Z",
        "1969-12-31T23:59-00:30",
    ]
    valid_values += ["2025-01-31T09:05:07.1234569+23:59"]
    valid_values += [
        f"2024-03-10T02:30:00{offset}" for offset in ("+03:00", "-00:30", "+23:59")
    ]
    expected = {
        text: times.epoch_micros(datetime.fromisoformat(text)) for text in valid_values
    }
    expected |= dict.fromkeys([None, "", "unknown", "2025-02-30T00:00", "2025-01-31Z"])
    expected["2025-02-30T00:00:00+03:00"] = None
    assert evaluate(spark, times.instant_micros, list(expected)) == expected


def test_report_timestamps_preserve_local_time_in_session_dst_gap(spark):
    timestamp = times.local_timestamp(datetime(2024, 3, 10, 2, 30, 5, 900_000))
    row = (
        spark.range(1)
        .select(
            times.format_report_time(timestamp), times.format_file_timestamp(timestamp)
        )
        .first()
    )
    assert tuple(row) == ("2024-03-10T02:30:05+03:00", "20240310_023005")
