"""Compare column expressions with Python's built-in arithmetic, datetime and JSON handling."""

import json
import math
from datetime import UTC, datetime
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import START, create_df
from tests.odd_market import DST_GAP_TIMESTAMP, INVALID_TIME_BOUNDS
from wickwork.config import EPOCH_SECONDS_LIMIT
from wickwork.functions import json_text, numbers, prices, times, validation

spark_test_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def evaluate(spark, data_type, values, build_expr):
    df = create_df(spark, f"n int, candle {data_type}", enumerate(values))
    return [
        row[1] for row in sorted(df.select("n", build_expr(F.col("candle"))).collect())
    ]


@pytest.mark.parametrize("digits", [2, 4])
def test_rounding_at_ties_and_extremes(spark, digits):
    rng = Random(1)
    values = [
        2.675,
        2.665,
        0.125,
        0.375,
        1.005,
        -0.005,
        -0.001,
        0.00005,
        0.00015,
        5e-324,
        1.7e308,
    ]
    values += [
        sum(rng.randint(1, 10**7) / 100 for _ in range(4)) / 4 for _ in range(5_000)
    ]
    values += [(rng.randint(-(10**6), 10**6) + 0.5) / 10**digits for _ in range(5_000)]
    values += [rng.uniform(0.1, 4) * 2.0**52 / 10**digits for _ in range(5_000)]
    rounded = evaluate(
        spark, "double", values, lambda value: numbers.round_exact(value, digits)
    )
    assert list(map(repr, rounded)) == [
        repr(round(value, digits) + 0.0) for value in values
    ]


@spark_test_settings
@given(st.lists(st.floats(allow_nan=False), min_size=100), st.integers(0, 11))
def test_rounding_matches_python_for_arbitrary_doubles(spark, values, digits):
    rounded = evaluate(
        spark, "double", values, lambda value: numbers.round_exact(value, digits)
    )
    assert rounded == [round(value, digits) for value in values]


def test_floor_division_is_exact_for_negative_and_huge_values(spark):
    values = [-3601, -3600, -1, 0, 3599, 2**62 + 3599]
    quotients = evaluate(
        spark, "bigint", values, lambda value: numbers.floor_div(value, 3600)
    )
    assert quotients == [value // 3600 for value in values]


def test_percent_change_from_zero_is_zero(spark):
    changes = evaluate(
        spark,
        "double",
        [0.0, 4.0],
        lambda previous: prices.percent_change(previous, F.lit(5.0)),
    )
    assert changes == [0.0, 25.0]


def test_log_returns_are_finite_for_extreme_prices(spark):
    candles_df = create_df(
        spark, "open double, close double", [(1e-300, 1e300), (1e300, 1e-300), (2, 2)]
    )
    returns = sorted(row[0] for row in candles_df.select(prices.log_return()).collect())
    assert returns == pytest.approx([-600 * math.log(10), 0, 600 * math.log(10)])


def test_timestamps_are_utc_with_microsecond_precision(spark):
    seconds = [
        0.5,
        START,
        START + 0.1,
        START + 0.9999999,
        DST_GAP_TIMESTAMP,
        EPOCH_SECONDS_LIMIT - 1,
    ]
    actual = evaluate(
        spark,
        "double",
        seconds,
        lambda ts: times.format_iso_timestamp(times.from_fractional_seconds(ts)),
    )
    assert actual == [datetime.fromtimestamp(ts, UTC).isoformat() for ts in seconds]


def test_microseconds_round_trip(spark):
    micros = [-1, 0, DST_GAP_TIMESTAMP * 10**6 + 1, EPOCH_SECONDS_LIMIT * 10**6 - 1]
    assert (
        evaluate(
            spark, "bigint", micros, lambda n: times.to_micros(times.from_micros(n))
        )
        == micros
    )


def test_parse_iso_returns_epoch_seconds_or_null(spark):
    expected = {
        "2025-11-17": START,
        "2025-11-17T00:00:01": START + 1,
        "2025-11-17T00:00:00Z": START,
        "2025-11-17T05:30:00+05:30": START,
        "2025-11-16T19:00:00-05:00": START,
        "2025-03-09T02:30:00": DST_GAP_TIMESTAMP,
        **dict.fromkeys(
            [
                None,
                "",
                "17/11/2025",
                "2025-02-29",
                "2025-11-17T00:00",
                *INVALID_TIME_BOUNDS,
            ]
        ),
    }
    assert evaluate(spark, "string", expected, times.parse_iso) == list(
        expected.values()
    )


# Synthetic candles and their expected rejection reasons. Most are deliberately invalid.
RULE_CASES = [
    ([START, 5, 5, 5, 5, 0], None),
    ([START, 5, 6, 50, 1, 1], None),
    ([START + 1.5, 0.001, 0.002, 0.001, 0.002, 1], None),
    (None, "malformed"),
    ([], "bad_arity"),
    ([START, None, 6, 5, 6], "bad_arity"),
    ([START, 5, 6, 5, 6, 1, 9], "bad_arity"),
    ([0, 5, 6, 5, 6, None], "malformed"),
    ([START, math.nan, 6, 5, 6, 1], "malformed"),
    ([START, 5, 6, 5, 6, -math.inf], "malformed"),
    ([0, 5, 6, 5, 6, 1], "bad_timestamp"),
    ([-1, 0, 6, 5, 6, -1], "bad_timestamp"),
    ([START * 1000, 5, 6, 5, 6, 1], "bad_timestamp"),
    ([START, 5, -6, 5, 6, 1], "bad_price"),
    ([START, 5, 6, 0, 6, -1], "bad_price"),
    ([START, 6, 5, 5, 6, -0.01], "bad_volume"),
    ([START, 6, 5, 5, 6, 1], "bad_range"),
]


def test_reject_reason_is_first_failed_rule(spark):
    candles, reasons = zip(*RULE_CASES)
    assert evaluate(
        spark, "array<double>", candles, lambda _: validation.reject_reason()
    ) == list(reasons)


def test_is_valid_is_consistent_with_reject_reason(spark):
    rng = Random(2)
    choices = [1.0, 2.0] * 9 + [
        None,
        math.nan,
        math.inf,
        -math.inf,
        -1.0,
        0.0,
        -0.0,
        EPOCH_SECONDS_LIMIT,
    ]
    candles = [None] + [
        rng.choices(choices, k=rng.choice([5, 6, 6, 6, 7])) for _ in range(5_000)
    ]
    validation_expr = F.struct(validation.is_valid(), validation.reject_reason())
    results = evaluate(spark, "array<double>", candles, lambda _: validation_expr)
    assert {reason for _, reason in results} == {None, *validation.REJECTION_REASONS}
    assert all(bool(is_valid) == (reason is None) for is_valid, reason in results)


json_values = st.recursive(
    st.none()
    | st.booleans()
    | st.integers(-(10**20), 10**20)
    | st.floats()
    | st.sampled_from(["5", "NaN", "[1]", "end", "s", '"', "\\", '\\"', "", "é\n"]),
    lambda children: st.lists(children, max_size=7)
    | st.dictionaries(st.sampled_from(["end", "NaN"]), children),
    max_leaves=12,
)


@spark_test_settings
@given(st.lists(json_values, min_size=30))
def test_json_elements_round_trip_without_coercing_non_numeric_values(spark, values):
    def decode_element(element):
        finite_values = F.transform(
            json_text.element_to_doubles(element), numbers.finite_or_null
        )
        return F.struct(json_text.element_to_json(element), finite_values)

    def to_finite_float(entry):
        return (
            float(entry)
            if type(entry) in (int, float) and math.isfinite(entry)
            else None
        )

    def decode_body(body):
        return F.transform(json_text.array_elements(body), decode_element)

    (elements,) = evaluate(spark, "string", [json.dumps(values)], decode_body)
    assert [json.dumps(json.loads(text)) for text, _ in elements] == list(
        map(json.dumps, values)
    )
    assert [doubles for _, doubles in elements] == [
        list(map(to_finite_float, value)) if isinstance(value, list) else None
        for value in values
    ]


def test_array_elements_requires_single_well_formed_array(spark):
    # Synthetic invalid bodies, including attempts to spoof the end sentinel.
    invalid_bodies = [
        None,
        "",
        "null",
        "5",
        "{}",
        '"[]"',
        "[1",
        "[1,]",
        "[01]",
        "['a']",
        "[1] x",
        "[1],[2]",
    ]
    invalid_bodies += [
        '[1],["end"]]',
        "[1]]",
        '["a',
        '["a\nb"]',
        "[+INF]",
        "[[-INF]]",
        '["a",+Infinity]',
    ]
    invalid_bodies += [
        f"[{'1' * 1_200},]",
        f"[0{'1' * 1_200}]",
        "[" * 1_200 + "]" * 1_199,
    ]
    assert evaluate(spark, "string", invalid_bodies, json_text.array_elements) == [
        None
    ] * len(invalid_bodies)
    assert evaluate(spark, "string", [" [ ]\n"], json_text.array_elements) == [[]]


def test_oversized_value_does_not_affect_other_values(spark):
    # Synthetic elements that exceed the parser's limits on number length, nesting depth and field name length.
    long_number = f"1.{'0' * 1_200}"
    nested_array = "[" * 1_200 + '"]\\"", {"a": 1}' + "]" * 1_200
    body = f'[[{long_number},2], [{"9" * 1_200}], [3,{nested_array}], {{"{"k" * 60_000}": 1}}, ["+INF",1e+2]]'

    def decode_body(text):
        def round_trip_element(element):
            return F.transform(
                json_text.json_to_doubles(json_text.element_to_json(element)),
                numbers.finite_or_null,
            )

        return F.transform(json_text.array_elements(text), round_trip_element)

    assert evaluate(spark, "string", [body], decode_body) == [
        [[1, 2], [None], [3, None], None, [None, 100]]
    ]
    ((archive,),) = evaluate(
        spark, "string", [f'{{"P": {body}}}'], json_text.named_arrays
    )
    assert len(archive.elements) == 5


def test_named_arrays_requires_single_well_formed_object_of_arrays(spark):
    invalid_archives = [
        "",
        "[]",
        "null",
        '{"A":null}',
        '{"A":[],"B":5}',
        '{"A":"[]"}',
        '{"A":[]}x',
        '{},{"end":[]}]',
    ]
    assert evaluate(spark, "string", invalid_archives, json_text.named_arrays) == [
        None
    ] * len(invalid_archives)
    assert evaluate(
        spark, "string", ["{}", '{"":[1],"end":[]}'], json_text.named_arrays
    ) == [
        [],
        [("", ["1"]), ("end", [])],
    ]
