"""Tests for column expressions. All names and phone numbers are synthetic."""

import re
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.functions import cleaning
from tallyhouse.functions.cleaning import (
    clean_customer_name,
    clean_phone,
    clean_product_name,
    escape_product_name,
)
from tallyhouse.functions.days import (
    batch_day,
    end_of_day_column,
    month_number,
    month_start,
    normalize_run_time,
    whole_seconds,
)
from tallyhouse.functions.headers import standard_name, standardize_columns
from tallyhouse.functions.money import sum_money
from tallyhouse.functions.parsing import parse_amount, parse_date
from tests.builders import UTC_TIMESTAMP, march_timestamp

few_examples_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def texts(tokens, max_tokens):
    return st.lists(
        st.lists(st.sampled_from(tokens), max_size=max_tokens).map("".join),
        min_size=60,
        max_size=120,
    )


def apply(spark, function, values, data_type=pa.string()):
    df = spark.createDataFrame(pa.table({"value": pa.array(list(values), data_type)}))
    return df.select(function(df["value"])).toArrow().column(0).to_pylist()


def assert_function_results(spark, function, expected, data_type=pa.string()):
    assert dict(zip(expected, apply(spark, function, expected, data_type))) == expected


def test_clean_customer_name(spark):
    expected = {
        "Mi.  ..ra Volt": "Mira Volt",
        "Tor%^!vald Ek___)ström": "Torvald Ekstrm",
        "Ulla D'Averne": "Ulla D'Averne",
        "K       ari Lund": "Kari Lund",
        "kari lund": "karilund",
        "Kari - Lund": "KariLund",
        "Ulla d'Averne": "Ullad'Averne",
        "a b c": "ab c",
        "- Kari": " Kari",
        "\tKari ": "\tKari",
        "123": "",
        None: "NA",
    }
    assert_function_results(spark, clean_customer_name, expected)


def test_clean_phone(spark):
    expected = {
        "150.234.6789": "150-234-6789",
        "1502346789": "150-234-6789",
        "(150)234-6789x41": "150-234-6789",
        "001-150-234-6789": "150-234-6789",
        "+1-150-234-6789": "115-023-6789",
        "150-001-6789": "150-678-6789",
        "150-234-6789X41": "150-234-8941",
        "not provided": "--",
        "12-345-----": "123--2345",
        "#ERROR!": None,
        "123456789": None,
        None: None,
    }
    assert_function_results(spark, clean_phone, expected)


@few_examples_settings
@given(texts(["0", "1", "7", "001", "x", "-", ".", " ", "\n", "٣"], 16))
def test_clean_phone_matches_reference_implementation(spark, phones):
    def clean_phone_reference(phone):
        digits = re.sub(
            "[^0-9]", "", re.sub("001[-.]", "", re.sub("x[0-9]+", "", phone))
        )
        groups = [(digits[:3], 3), (digits[3:6], 6), (digits[-4:], 4)]
        return "-".join(
            group if len(digits) >= min_digits else "" for group, min_digits in groups
        )

    assert apply(spark, clean_phone, phones) == [
        clean_phone_reference(phone) if len(phone) >= 10 else None for phone in phones
    ]


def test_clean_product_name(spark):
    expected = {
        "Oak Bench": "Oak Bench",
        '"Rasp 4"" x 9"""': 'Rasp 4" x 9"',
        'Rasp 4"': "Rasp 4",
        '"': "",
        '"""': '"',
        'a""""b': 'a""b',
        '"a"\n': "a\n",
        None: None,
    }
    assert_function_results(spark, clean_product_name, expected)


@few_examples_settings
@given(texts(['"', "a", ",", " "], 8))
def test_product_name_escaping_round_trips(spark, names):
    assert (
        apply(spark, lambda name: clean_product_name(escape_product_name(name)), names)
        == names
    )


def test_parse_date(spark):
    valid_cases = {
        "7/3/2016": date(2016, 3, 7),
        "07/03/2016": date(2016, 3, 7),
        "29/2/2020": date(2020, 2, 29),
    }
    edge_cases = {
        "1/1/0001": date.min,
        "31/12/9999": date.max,
        "10/10/1582": date(1582, 10, 10),
    }
    invalid_inputs = [
        "29/2/2021",
        "7/3/16",
        "2016-03-07",
        " 7/3/2016",
        "7/3/2016\n",
        "7/3/20160",
        "1/1/0000",
        "",
        None,
    ]
    assert_function_results(
        spark, parse_date, valid_cases | edge_cases | dict.fromkeys(invalid_inputs)
    )


def test_parse_amount(spark):
    valid_cases = {
        "1.005": 1.01,
        "-1.005": -1.01,
        " +2.5\t": 2.5,
        "1005e-3": 1.01,
        ".5": 0.5,
        "6.": 6.0,
        "0.005": 0.01,
    }
    edge_cases = {
        "1e300": 1e300,
        "1e-999999999": 0.0,
        "0e999999999": 0.0,
        "1.004" + "9" * 60: 1.0,
        "0" * 60 + "7": 7.0,
    }
    invalid_inputs = [
        "1e999999999",
        "NaN",
        "Infinity",
        "1d",
        "1f",
        "0x1p3",
        "$1",
        "(1)",
        "1,5",
        "1 5",
        "-",
        ".",
        "",
        None,
    ]
    assert_function_results(
        spark, parse_amount, valid_cases | edge_cases | dict.fromkeys(invalid_inputs)
    )


@few_examples_settings
@given(st.lists(st.decimals(-(10**9), 10**9, places=3), min_size=60, max_size=120))
def test_amount_rounding_and_sums_match_decimal_arithmetic(spark, amounts):
    rounded = [amount.quantize(Decimal("0.01"), ROUND_HALF_UP) for amount in amounts]
    assert apply(spark, parse_amount, map(str, amounts)) == [
        float(amount) for amount in rounded
    ]
    assert apply(
        spark, lambda text: sum_money(parse_amount(text)), map(str, amounts)
    ) == [float(sum(rounded))]


def test_header_standardization_is_consistent_for_values_and_column_names(spark):
    expected = {
        "Sub-Category": "sub_category",
        "Q3 (net)": "q___net_",
        'Ä\t{="/:;,.}': "ä" + "_" * 10,
        "a+b'": "a+b'",
    }
    assert_function_results(spark, standard_name, expected)
    df = spark.createDataFrame(pa.table({"a": [1], "b": [2], "c": [3], "d": [4]})).toDF(
        *expected
    )
    assert standardize_columns(df).columns == list(expected.values())


def test_colliding_headers_raise_unless_disambiguated_by_digits(spark):
    df = spark.range(1).select("id", "id").toDF("Note 1", "Note 2")
    assert standardize_columns(df, keep_digits=True).columns == ["note_1", "note_2"]
    with pytest.raises(ValueError, match="note__"):
        standardize_columns(df)


def test_batch_days_use_utc(spark):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 500_000, timezone.utc)
    day_boundary_cases = dict.fromkeys(
        [march_timestamp(18, 0), march_timestamp(18, 23, 59, 59, 999_999)],
        date(2024, 3, 18),
    )
    assert_function_results(
        spark,
        batch_day,
        {**day_boundary_cases, before_epoch: date(1969, 12, 31)},
        UTC_TIMESTAMP,
    )
    assert_function_results(
        spark,
        lambda timestamp: end_of_day_column(batch_day(timestamp)),
        {march_timestamp(18, 0): march_timestamp(18, 23, 59, 59)},
        UTC_TIMESTAMP,
    )
    assert_function_results(
        spark,
        whole_seconds,
        {before_epoch: before_epoch.replace(microsecond=0)},
        UTC_TIMESTAMP,
    )


def test_run_times_are_normalized_to_whole_utc_seconds():
    assert normalize_run_time(datetime(2024, 3, 18, 12, 0, 0, 999)) == march_timestamp(
        18
    )
    assert normalize_run_time(
        datetime(2024, 3, 19, 1, tzinfo=timezone(timedelta(hours=13)))
    ).date() == date(2024, 3, 18)


def test_month_number_converts_back_to_month_start(spark):
    expected = {
        day: day.replace(day=1)
        for day in (date(2024, 2, 29), date(1969, 12, 31), date.min, date.max)
    }
    assert_function_results(
        spark, lambda day: month_start(month_number(day)), expected, pa.date32()
    )


@pytest.mark.parametrize(
    "rule, given, cleaned, nullable",
    [
        (cleaning.with_clean_customer_names, "Mi. . ra Vol#t", "Mira Volt", False),
        (cleaning.with_clean_phones, "(150)234-6789x12", "150-234-6789", True),
        (cleaning.with_clean_product_names, '"Rasp 4"" x 9"""', 'Rasp 4" x 9"', False),
    ],
)
def test_cleaning_rule_replaces_only_the_target_column(
    spark, rule, given, cleaned, nullable
):
    df = spark.createDataFrame(
        [(1, given, given)], "id int, `a.b c` string not null, other string"
    )
    result_df = df.transform(rule, "a.b c")
    assert result_df.dtypes == df.dtypes and [
        field.nullable for field in result_df.schema
    ] == [True, nullable, True]
    assert result_df.collect() == [(1, cleaned, given)]
