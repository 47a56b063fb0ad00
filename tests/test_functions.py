"""Test column functions with fixed examples and against Python reference implementations on generated text."""

import math
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from haulbook.functions import (
    breakdowns,
    cells,
    dates,
    economy,
    json_text,
    keys,
    numbers,
    ocr,
    places,
)
from tests.support import plain_text
from tests.support.builders import make_ocr_payload
from tests.support.sessions import configured

batch_test_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def text_batch_strategy(*tokens):
    return st.lists(
        st.lists(st.sampled_from(tokens), max_size=9).map("".join),
        min_size=60,
        max_size=120,
    )


def evaluate(spark, function, values, data_type="string"):
    df = spark.createDataFrame(
        [(value,) for value in values], f"value {data_type}"
    ).coalesce(1)
    return [result for (result,) in df.select(function(F.col("value"))).collect()]


def assert_examples(spark, function, examples, data_type="string"):
    assert (
        dict(zip(examples, evaluate(spark, function, examples, data_type))) == examples
    )


def station(address):
    province = places.extract_station_province(address)
    return F.struct(places.station_city(address, province), province)


def test_first_number_ignores_signs_commas_and_units(spark):
    examples = {
        "45.20 L": 45.2,
        "$1,234.56": 1.0,
        ".5": 5.0,
        "-5": 5.0,
        "12.5.7": 12.5,
        "８０.５": 80.5,
        "N/A": 0,
        None: 0,
    }
    assert_examples(spark, numbers.first_number, examples)


def test_cell_number_is_zero_when_empty_and_null_when_unparseable(spark):
    examples = {
        None: 0.0,
        "": 0.0,
        " ": None,
        "\xa0-4.5 ": -4.5,
        "5.": 5.0,
        "1e3": None,
        "NaN": None,
        "1,204": None,
    }
    assert_examples(spark, numbers.cell_number, examples)


def test_written_number_handles_thousands_separators_and_decimal_commas(spark):
    assert_examples(
        spark,
        numbers.written_number,
        {"1,204 km": 1204, "~88,5": 88.5, "1,2345": 1.2345, "tbd": None},
    )


def test_volume_prefers_the_number_with_a_unit(spark):
    examples = {
        "Pump 4 1,080.5 L": ("liter", 1080.5),
        "0.264172 GAL": ("gallon", 1.0),
        "-.75": ("assumed", 0.75),
        "LITRES": ("unreadable", None),
        None: ("unreadable", None),
    }
    assert_examples(spark, numbers.volume_with_unit, examples)


@batch_test_settings
@given(
    text_batch_strategy("1", "23", "456", "٧", ".", ",", "-", "+", " ", "L", "gal", "x")
)
def test_number_parsers_match_reference_implementations(spark, texts):
    parsers = [
        numbers.first_number,
        numbers.cell_number,
        numbers.written_number,
        numbers.volume_with_unit,
    ]
    reference_parsers = [
        plain_text.first_number,
        plain_text.cell_number,
        plain_text.written_number,
        plain_text.volume,
    ]
    results = evaluate(
        spark, lambda text: F.struct(*(parse(text) for parse in parsers)), texts
    )
    assert results == [
        tuple(parse(text) for parse in reference_parsers) for text in texts
    ]


def test_written_date_accepts_only_supported_formats(spark):
    examples = {
        " 2024/1/3\t": "2024-01-03",
        "01/02/2025 7:02 pm": "2025-01-02",
        "13/02/25 09:53:29": "2025-02-13",
        "october 4, 2024": "2024-10-04",
        "29-FEB-2024": "2024-02-29",
        **dict.fromkeys(
            [
                "2025-02-30",
                "2024-10/03",
                "2 oct. 2024",
                "Sept 3, 2024",
                "10/4/202",
                "0000-01-01",
                "",
                None,
            ]
        ),
    }
    assert_examples(spark, dates.written_date, examples)


def test_iso_day_accepts_only_valid_iso_dates(spark):
    examples = {
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(["2025-02-29", "2024-2-9", "2024-02-09\n", "2024", None]),
    }
    assert_examples(spark, dates.iso_day, examples)


def test_quarter_and_deadline(spark):
    assert_examples(
        spark,
        dates.quarter_of,
        {date(2024, 12, 31): "2024-Q4", None: "undated"},
        "date",
    )
    assert_examples(
        spark, dates.filing_deadline, {date(2024, 10, 1): date(2025, 1, 31)}, "date"
    )


def test_hour_of_preserves_hour_in_session_time_zone_dst_gap(spark):
    with configured(spark, {"spark.sql.session.timeZone": "America/Toronto"}):
        assert_examples(
            spark,
            dates.hour_of,
            {datetime(2025, 3, 9, 2, 30): "2025-03-09 02"},
            "timestamp_ntz",
        )


def test_decode_key_decodes_once_and_preserves_malformed_escapes(spark):
    assert_examples(
        spark,
        keys.decode_key,
        {"a+b%2B%C3%A9": "a b+é", "%2520": "%20", "50%.x%2": "50%.x%2", "%E9": "�"},
    )


def test_vehicle_id_is_parsed_from_file_name_not_directory(spark):
    examples = {
        "a_b/T1_x_y.xlsx": "T1",
        "a_b/scan.docx": "abcd",
        "_x": "abcd",
        " t1 _": " t1 ",
        "": "abcd",
    }
    assert_examples(spark, keys.vehicle_of, examples)


def test_record_ids_are_distinct_when_any_upload_id_bit_differs(spark):
    upload_ids = [0, -(2**63), *(1 << bit for bit in range(63))]
    record_ids = evaluate(
        spark, lambda upload_id: keys.record_id(upload_id, F.lit(1)), upload_ids, "long"
    )
    assert len(set(record_ids)) == len(upload_ids)


def test_station_addresses(spark):
    examples = {
        "Barrie, ON": ("Barrie", "ON"),
        "CALGARY ALBERTA": ("Calgary", "AB"),
        "near brandon": ("Brandon", None),
        "trip on hwy 401": ("Hwy", "ON"),
        "123 Main St, Toronto, ON M5V 2T6": ("T", "ON"),
        "Victoria, British Columbia": ("Columbia", "BC"),
        "1 Quebec St, Fir, BC": ("Fir", "QC"),
        "": (None, None),
        None: (None, None),
    }
    assert_examples(spark, station, examples)


@batch_test_settings
@given(
    text_batch_strategy(
        "on",
        "AB",
        "Québec",
        "ontario",
        "st.",
        "l'é",
        "(",
        "4",
        "４",
        "_",
        " ",
        "\xa0",
        ",",
        "-",
        "\n",
    )
)
def test_station_matches_reference_implementation(spark, texts):
    assert evaluate(spark, station, texts) == list(map(plain_text.station, texts))


@batch_test_settings
@given(
    text_batch_strategy(
        "{",
        "}",
        "[",
        "]",
        '"a"',
        '"a":',
        '{"a":1}',
        "[1]",
        "1",
        ",",
        " ",
        "null",
        "'",
        "NaN",
        "\n",
    )
)
def test_is_json_matches_strict_parser(spark, texts):
    expected = [
        plain_text.parse_strict_json(text) is not None or text.strip() == "null"
        for text in texts
    ]
    assert evaluate(spark, json_text.is_json, texts) == expected


def test_extracts_breakdown_from_reply(spark):
    # Synthetic model replies.
    examples = {
        'Sure: {"ON": 80, "QC": 20.5} ok': {"ON": 80.0, "QC": 20.5},
        '{"ON": "x", "QC": null, "ON": 3}': {"ON": 3.0, "QC": None},
        '{"AB": 1}\nor {"BC": 2}': {"AB": 1.0},
        '{"ON": "80"}': {},
        '{"a": {"ON": 1, "ON": 2}}': {},
        **dict.fromkeys(
            ['{\n"ON": 100\n}', '{"ON": 1} or {"QC": 2}', "{'ON': 1}", "no idea", None]
        ),
    }
    assert_examples(spark, breakdowns.breakdown_in_reply, examples)


def test_even_split_totals_50_percent_when_both_jurisdictions_are_unknown(spark):
    examples = {"ON": {"ON": 50.0, "Unknown": 50.0}, "Unknown": {"Unknown": 50.0}}
    assert_examples(
        spark,
        lambda origin: breakdowns.split_evenly(origin, F.lit("Unknown")),
        examples,
    )


def test_rows_in_reply_distinguishes_numbers_from_strings(spark):
    # Synthetic model replies.
    examples = {
        'Here:\n[{"a": 1.5, "b": "1.5",\n"c": null}, 7] bye': [
            {"a": ("1.5", 1.5), "b": ("1.5", None), "c": (None, None)},
            None,
        ],
        "[]": [],
        **dict.fromkeys(['[{"a": 1}', "x [1] y ]", None]),
    }
    assert_examples(spark, cells.rows_in_reply, examples)


def test_long_adversarial_input_is_parsed_in_linear_time(spark):
    size = 300_000
    for function, text in [
        (cells.rows_in_reply, "["),
        (breakdowns.breakdown_in_reply, "{"),
        (numbers.plain_decimal, "1"),
    ]:
        assert evaluate(spark, function, [text * size + "x"]) == [None]


def test_extract_ocr_answers_requires_well_formed_response(spark):
    payload = make_ocr_payload(VOLUME="40 L", OTHER="x")
    examples = {
        payload: "40 L",
        make_ocr_payload(DATE="x"): None,
        payload[:-1]: None,
        payload + "}": None,
        None: None,
    }
    assert_examples(
        spark,
        lambda response: ocr.extract_ocr_answers(response)["VOLUME"]["Text"],
        examples,
    )


def test_fuel_economy_bounds_are_inclusive(spark):
    assert_examples(
        spark,
        economy.is_unreasonable,
        {4.99: True, 5.0: False, 10.0: False, 10.01: True, None: False},
        "double",
    )


@pytest.mark.parametrize("sign", [1, -1])
def test_mileage_bounds_match_economy_check_at_full_float_precision(spark, sign):
    amounts = [
        sign * gallons
        for step in range(1, 2000)
        for gallons in (step * 0.264172, step * 5.0, 1.01**step)
    ]
    bounds = evaluate(spark, economy.reasonable_miles, amounts, "double")
    for gallons, (min_miles, max_miles) in zip(amounts, bounds):
        distances = [
            math.nextafter(min_miles, -math.inf),
            min_miles,
            max_miles,
            math.nextafter(max_miles, math.inf),
        ]
        assert [5 <= miles / gallons <= 10 for miles in distances] == [
            False,
            True,
            True,
            False,
        ]
