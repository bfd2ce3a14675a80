"""Edge-case tests for column expressions. Malformed inputs are synthetic."""

import hashlib
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from martwright.functions import times
from martwright.functions.csv_text import parse_field, split_fields
from martwright.functions.geo import great_circle_km
from martwright.functions.keys import NULL_TOKEN, surrogate_key
from martwright.functions.numbers import safe_divide
from martwright.functions.text import clean_lower, clean_upper
from martwright.session import create_local_dataframe
from martwright.sources.catalog import DEGREES, MONEY, TEXT, TIME, WHOLE
from tests.comparing import assert_rows, collect_tuples


def assert_maps(spark, transform, cases: dict, input_type: str = "string") -> None:
    input_df = create_local_dataframe(
        spark, [(value,) for value in cases], f"value {input_type}"
    )
    assert (
        dict(
            collect_tuples(
                input_df.select("value", transform(col("value")).alias("result"))
            )
        )
        == cases
    )


def test_cleaning_trims_unicode_whitespace_and_preserves_inner_spaces(spark):
    cases = {
        "  São  Paulo\t\r\n": "são  paulo",
        "  ": None,
        "": None,
        None: None,
        "​X": "​x",
    }
    assert_maps(spark, clean_lower, cases)
    assert_maps(spark, clean_upper, {" sp\n": "SP", "\t": None})


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo"])
def test_timestamps_are_parsed_strictly_in_utc(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    valid_cases = {
        "2018-03-04": datetime(2018, 3, 4, tzinfo=UTC),
        "2018-03-04 05:06:07": datetime(2018, 3, 4, 5, 6, 7, tzinfo=UTC),
        "2018-03-04T05:06:07.25Z": datetime(2018, 3, 4, 5, 6, 7, 250_000, tzinfo=UTC),
        "2018-03-04 23:00:00-03:00": datetime(2018, 3, 5, 2, tzinfo=UTC),
    }
    invalid_formats = [
        "",
        "2018",
        "2018-3-4",
        " 2018-03-04",
        "2018-03-04\n",
        "04/03/2018",
        "2018-03-04 05:06",
        None,
    ]
    out_of_range = [
        "2018-02-30",
        "0000-01-01",
        "2018-03-04 24:00:00",
        "2018-03-04 05:06:60",
    ]
    assert_maps(
        spark,
        times.parse_timestamp,
        valid_cases | dict.fromkeys(invalid_formats + out_of_range),
    )

    date_cases = {
        "2018-03-04 01:00:00": date(2018, 3, 4),
        "1969-12-31 23:59:59.5": date(1969, 12, 31),
    }
    assert_maps(
        spark, lambda text: times.utc_date(times.parse_timestamp(text)), date_cases
    )


def test_weeks_start_on_sunday(spark):
    days = [
        date(year, 12, 24) + timedelta(offset)
        for year in range(2015, 2024)
        for offset in range(16)
    ]
    assert_maps(
        spark, times.week_of_year, {day: int(f"{day:%U}") for day in days}, "date"
    )
    assert_maps(
        spark,
        times.week_start,
        {day: day - timedelta(day.isoweekday() % 7) for day in days},
        "date",
    )


def test_date_keys_round_trip(spark):
    keys = {
        date(2016, 2, 29): 20160229,
        date(1, 1, 1): 10101,
        date(2099, 12, 31): 20991231,
        None: None,
    }
    assert_maps(spark, times.date_key, keys, "date")
    assert_maps(
        spark,
        lambda _: times.date_of_key("value"),
        {key: day for day, key in keys.items()},
        "long",
    )


def test_surrogate_keys_are_never_null(spark):
    ids_df = create_local_dataframe(
        spark, [("é", 1), (None, 2)], "id string, number long"
    )
    expected = [
        (hashlib.md5(text.encode()).hexdigest(),) for text in ("é-1", f"{NULL_TOKEN}-2")
    ]
    assert_rows(ids_df.select(surrogate_key("id", "number")), expected)


def test_safe_divide_returns_null_for_zero_or_null_divisor(spark):
    assert_maps(
        spark,
        lambda divisor: safe_divide(lit(1), divisor),
        {4: 0.25, 0: None, None: None},
        "long",
    )


def test_records_split_at_commas_outside_quotes(spark):
    long_text = 'a ""b"",\n' * 20_000
    cases = {
        "a,,c,": ["a", "", "c", ""],
        "": [""],
        '"a,b","",c': ["a,b", "", "c"],
        '"back\\", next': ["back\\", " next"],
        f'1,"{long_text}"': ["1", long_text],
    }
    assert_maps(spark, split_fields, cases)


@pytest.mark.parametrize(
    "data_type, fitting, others",
    [
        (TEXT, {" a ": " a ", 'say ""hi""': 'say "hi"'}, [""]),
        (
            WHOLE,
            {"-007": -7, str(2**63 - 1): 2**63 - 1},
            ["", "+1", " 1", "1.0", "n/a", str(2**63)],
        ),
        (
            MONEY,
            {"129.9": Decimal("129.90"), "-3": Decimal(-3)},
            ["129,90", "1.234", ".5", "1e2", "1" * 17],
        ),
        (DEGREES, {"-23.5": -23.5}, ["NaN", "Infinity", "1.", "9" * 400]),
        (
            TIME,
            {"2018-03-04 05:06:07": datetime(2018, 3, 4, 5, 6, 7, tzinfo=UTC)},
            ["2018-03-04", "soon"],
        ),
    ],
    ids=["text", "whole", "money", "degrees", "time"],
)
def test_parse_field_casts_valid_values_and_returns_null_otherwise(
    spark, data_type, fitting, others
):
    assert_maps(
        spark,
        lambda field: parse_field(field, data_type),
        fitting | dict.fromkeys(others),
    )


def test_great_circle_distance_along_equator(spark):
    def km_from_origin(lng):
        return F.round(great_circle_km(lit(0.0), lit(0.0), lit(0.0), lng))

    assert_maps(
        spark,
        km_from_origin,
        {0.0: 0, 90.0: 10_008, 180.0: 20_015, None: None},
        "double",
    )
