"""Tests for scalar parsing and arithmetic functions. The malformed inputs are synthetic."""

import json
import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support.compare import to_normalized_tuples
from tests.support.rows import utc
from tillhouse.functions import json_values as js
from tillhouse.functions.money import parse_amount, percentage, ratio, sum_amounts
from tillhouse.functions.text import folded, non_empty, is_one_of
from tillhouse.functions.times import (
    parse_time,
    add_seconds,
    utc_date,
    utc_hour,
    utc_month,
)
from tillhouse.schemas import ORDER

CENT = Decimal("0.01")


def applied(spark, column_fn, texts):
    """Apply a column function to each string and return a dict of input to result."""
    df = spark.createDataFrame([(text,) for text in texts], "t string")
    return dict(to_normalized_tuples(df.select("t", column_fn(F.col("t")))))


def parsed(spark, column_fn, texts, parser=js.with_json_object, **options):
    """Parse each string as JSON, apply a column function and return a dict of input to result."""
    df = parser(
        spark.createDataFrame([(text,) for text in texts], "t string"),
        "v",
        F.col("t"),
        **options,
    )
    return dict(to_normalized_tuples(df.select("t", column_fn(F.col("v")))))


def test_parse_amount_rounds_to_cents_half_away_from_zero(spark):
    expected = {
        "12.5": "12.50",
        " 1.005 ": "1.01",
        "-1.005": "-1.01",
        "1.00499999999999999999999999999999999999999999": "1.00",
        "+1.": "1",
        ".5": "0.5",
        "1363e-2": "13.63",
        "1E+3": "1000",
        "-0.004": "0",
        "0e99": "0",
        "7e-99999999": "0",
        "9999999999999999.994": "9999999999999999.99",
    }
    assert applied(spark, parse_amount, expected) == {
        text: Decimal(value) for text, value in expected.items()
    }


def test_parse_amount_returns_null_for_invalid_or_out_of_range_input(spark):
    invalid = [
        None,
        "",
        " ",
        ".",
        "NaN",
        "Infinity",
        "12,50",
        "$18.00",
        "1 2",
        "\t1",
        "1\n",
        "١٢",
        "1e",
        "0x10",
        "1d",
    ]
    too_large = ["9999999999999999.995", "1e16", "1e99999999"]
    assert set(applied(spark, parse_amount, invalid + too_large).values()) == {None}


def test_sum_amounts_skips_invalid_values_and_returns_null_if_none_are_valid(spark):
    df = spark.createDataFrame(
        [(["1.005", "x", None, "1.005"],), (["x"],), ([],), (None,)], "a array<string>"
    )
    assert to_normalized_tuples(df.select(sum_amounts(F.col("a")))) == [
        (Decimal("2.02"),),
        (None,),
        (None,),
        (None,),
    ]


def test_ratio_avoids_double_rounding(spark):
    rng = random.Random(1)
    pairs = [
        (Decimal(rng.randint(-(10**9), 10**9)) * CENT, rng.choice([-8, 2, 3, 40, 999]))
        for _ in range(500)
    ]
    # Quotients just under half a cent would incorrectly round up if first rounded to 6 or 12 decimal places.
    pairs += [
        (Decimal("49999.99"), 10**7),
        (Decimal("499999999999.99"), 10**14),
        (Decimal("-0.01"), 2),
    ]
    df = spark.createDataFrame(pairs, "top decimal(18,2), bottom long")
    with localcontext(prec=60):
        expected = [
            ((numerator / denominator).quantize(CENT, ROUND_HALF_UP),)
            for numerator, denominator in pairs
        ]
    assert (
        to_normalized_tuples(df.select(ratio(F.col("top"), F.col("bottom"))))
        == expected
    )


def test_percentage_returns_null_for_zero_denominator(spark):
    percentages_df = spark.range(1).select(
        percentage(F.lit(1), F.lit(3)), percentage(F.lit(1), F.col("id"))
    )
    assert to_normalized_tuples(percentages_df) == [(Decimal("33.33"), None)]


def test_parse_time_assumes_utc_unless_offset_is_given(spark):
    expected = {
        "2024-03-01T23:30:00-05:00": utc(2024, 3, 2, 4, 30),
        "2024-03-01T10:00:00.123456Z": utc(2024, 3, 1, 10, 0, 0, 123_456),
        "2024-03-01T10:00:00,5+0130": utc(2024, 3, 1, 8, 30, 0, 500_000),
        "2024-03-10 02:30:00": utc(2024, 3, 10, 2, 30),
        " 2024-03-01T10:00:00.25 ": utc(2024, 3, 1, 10, 0, 0, 250_000),
        "2024-03-01T10:15": utc(2024, 3, 1, 10, 15),
        "2024-03-01T10:15+02": utc(2024, 3, 1, 8, 15),
        "2024-02-29": utc(2024, 2, 29),
    }
    assert applied(spark, parse_time, expected) == expected


def test_parse_time_returns_null_for_invalid_input(spark):
    malformed = [
        None,
        "",
        "now",
        "2024",
        "2024-03",
        "2024-3-1",
        "10:15:00",
        "31/07/2024 10:15",
        "2024-03-01T",
    ]
    extra_chars = ["2024-03-01T10:00:00 UTC", "2024-03-01T10:00:00Z\n", "\t2024-03-01"]
    out_of_range = [
        "2023-02-29",
        "2024-13-01T00:00:00Z",
        "2024-03-01T24:00:01Z",
        "2024-03-01T10:00:00+25:00",
    ]
    assert set(
        applied(spark, parse_time, malformed + extra_chars + out_of_range).values()
    ) == {None}


def test_datetime_functions_ignore_session_time_zone(spark):
    timestamps_df = spark.createDataFrame(
        [(utc(2024, 11, 3, 1),), (utc(1969, 12, 31, 23, 59, 59, 1),)], "t timestamp"
    )
    result_df = timestamps_df.select(
        utc_date("t").cast("string"),
        utc_month("t").cast("string"),
        utc_hour("t"),
        add_seconds("t", 86_400),
    )
    assert to_normalized_tuples(result_df) == [
        ("2024-11-03", "2024-11-01", 1, utc(2024, 11, 4, 1)),
        ("1969-12-31", "1969-12-01", 23, utc(1970, 1, 1, 23, 59, 59, 1)),
    ]


def test_string_predicates_never_return_null(spark):
    assert applied(spark, non_empty, [None, "", " "]) == {
        None: False,
        "": False,
        " ": True,
    }
    assert applied(spark, lambda text: is_one_of(text, ["A"]), [None, "a", "A"]) == {
        None: False,
        "a": False,
        "A": True,
    }


def test_case_folding_only_lowercases_ascii_and_trims_spaces(spark):
    assert applied(spark, folded, [" ÉA b\t "]) == {" ÉA b\t ": "Éa b\t"}


def test_json_parser_requires_single_complete_strictly_valid_value(spark):
    valid = ["[]", " {} \n", "null", "12", '"a"', '{"a":1,"a":2}', "[1.50,-0,1e2]"]
    nonstandard = [
        "{'a':1}",
        "[NaN]",
        "[1,]",
        "[01]",
        "[01.5]",
        "[1.]",
        "{1.5:2}",
        '["\x01"]',
        "[/**/]",
        "\ufeff[]",
    ]
    incomplete = [None, "", " ", "[1", '{"a":"b', "<html>"]
    trailing = [
        "[1] x",
        "[1]]",
        "[1][2]",
        "[1],[2]",
        "[1],null",
        "1,2",
        "1,2]",
        "1],[2",
        "{} {}",
        "{},{}",
    ]
    texts = valid + nonstandard + incomplete + trailing
    for fractions_as_text in (False, True):
        actual = parsed(
            spark,
            F.isnotnull,
            texts,
            js.with_json_items,
            fractions_as_text=fractions_as_text,
        )
        assert [text for text, is_valid in actual.items() if is_valid] == valid


def test_json_validation_matches_stdlib_on_fuzzed_input(spark):
    rng, texts = random.Random(4), set()
    while len(texts) < 5000:
        text = rng.choice(
            [
                '[{"a":-1.50,"b":[true,null,2e3]},"x\\"y",0]',
                '{"a":{"b":10.5},"c":""}',
                "[1]",
                "1.0",
            ]
        )
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *'[]{},:"\\ \n-+.e01'])
                + text[pos + rng.randrange(2) :]
            )
        texts.add(text)

    def is_valid_json(text):
        try:
            json.loads(text)
        except ValueError:
            return False
        return True

    for fractions_as_text in (False, True):
        actual = parsed(
            spark,
            F.isnotnull,
            texts,
            js.with_json_items,
            fractions_as_text=fractions_as_text,
        )
        assert [text for text in texts if actual[text] != is_valid_json(text)] == []


def test_with_json_object_returns_null_for_non_objects(spark):
    expected = {"\n{}": True, "[{}]": False, '"{}"': False, "null": False, "{": False}
    assert parsed(spark, F.isnotnull, expected) == expected


def test_get_string_at_preserves_number_formatting(spark):
    numbers = [
        "12.50",
        "1e2",
        "-0",
        "-7",
        "100",
        "1000000000000000000000",
        "9223372036854775810",
        "0.10E-3",
    ]
    texts = [
        f'{{"note":"1.0 \\" 2.0","skip":[3,4.0],"n":{number}}}' for number in numbers
    ]
    actual = parsed(spark, lambda value: js.get_string_at(value, "$.n"), texts)
    assert list(actual.values()) == numbers


def test_get_string_at_treats_null_as_present_and_uses_last_duplicate_key(spark):
    expected = {
        "{}": "absent",
        '{"a":null}': None,
        '{"A":"x"}': "absent",
        '{"a":"x","a":"y"}': "y",
    }
    assert (
        parsed(
            spark,
            lambda value: js.get_string_at(value, "$.a", if_absent="absent"),
            expected,
        )
        == expected
    )


def test_order_schema_conformance_requires_lossless_conversion(spark):
    valid = [
        "{}",
        '{"id":7,"status":1.5,"payer":null,"unknown":[true]}',
        '{"purchase_units":[null,{},{"quantity":-9223372036854775808,"amount":{"value":1.25}}]}',
    ]
    invalid = [
        '{"id":true}',
        '{"id":{}}',
        '{"payer":""}',
        '{"payer":[]}',
        '{"payer":{"address":{"country_code":[]}}}',
        '{"purchase_units":{}}',
        '{"purchase_units":["{}"]}',
        *[
            f'{{"purchase_units":[{{"quantity":{value}}}]}}'
            for value in ('"2"', "2.0", "9223372036854775808")
        ],
    ]
    actual = parsed(
        spark, lambda value: js.conforms_to_type(value, ORDER), valid + invalid
    )
    assert actual == dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)


_JSON_SCALAR_STRATEGY = (
    st.none()
    | st.booleans()
    | st.integers(-(10**18), 10**18)
    | st.floats(-1e30, 1e30)
    | st.text()
)
_JSON_STRATEGY = st.recursive(
    _JSON_SCALAR_STRATEGY,
    lambda inner: st.lists(inner, max_size=4)
    | st.dictionaries(st.text(), inner, max_size=4),
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(_JSON_STRATEGY, min_size=10, max_size=20))
def test_fractions_as_text_leaves_other_values_unchanged(spark, values):
    texts = [json.dumps([value], indent=1) for value in values]
    actual = parsed(spark, F.to_json, texts, js.with_json_items, fractions_as_text=True)
    assert all(
        json.loads(actual[text]) == json.loads(text, parse_float=str) for text in texts
    )


def test_large_json_is_parsed_without_truncation(spark):
    text = json.dumps(
        [{"description": 'x\\"' * 200_000, "n": 1}] + [1] * 200_000 + [2.5]
    )
    assert (
        parsed(spark, F.size, [text], js.with_json_items, fractions_as_text=True)[text]
        == 200_002
    )
