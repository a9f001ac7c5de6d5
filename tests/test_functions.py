"""Tests for parsing, weather rules and random sampling against plain Python references."""

import math
import re
from datetime import datetime
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from skysift.functions import conditions, draws, parsing, statistics
from tests.builders import EDGE_CASE_NUMBERS, EDGE_CASE_TIMESTAMPS, make_df
from tests.comparison import collect_rows


def evaluate(spark, column_fn, texts) -> dict:
    df = make_df(spark, [(text,) for text in texts], "text string")
    return dict(collect_rows(df.select("text", column_fn(col("text")).alias("result"))))


def expected_number(text):
    if not re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text or ""
    ):
        return None
    return float(text) if math.isfinite(float(text)) else None


def expected_time(text):
    try:
        parsed = datetime.fromisoformat(text or "")
    except ValueError:
        return None
    return (
        parsed
        if parsed.replace(tzinfo=None).isoformat(" ", "seconds") == text
        else None
    )


def test_number_parsing_matches_grammar_for_all_short_strings(spark):
    texts = [
        "".join(chars)
        for n in range(5)
        for chars in product("01.eE+- \tdFx/", repeat=n)
    ]
    texts += [
        *EDGE_CASE_NUMBERS,
        "-1e999",
        "1e-999",
        "0X1P3",
        "9" * 400,
        "\x001",
        "1\x00",
        "1_0",
        "-inf",
    ]
    assert evaluate(spark, parsing.parse_number, texts) == {
        t: expected_number(t) for t in texts
    }
    accepted = {
        text
        for text, valid in evaluate(spark, parsing.is_number, texts).items()
        if valid
    }
    assert accepted == {text for text in texts if expected_number(text) is not None}


def test_parse_time_requires_exact_format_and_valid_timestamp(spark):
    dates = product(
        ["0000", "0001", "1900", "2000", "2023"], ["00", "02", "13"], ["00", "29", "30"]
    )
    times = [
        "00:00:00",
        "23:59:59",
        "23:59:60",
        "12:60:00",
        "1:00:00",
        "10:00",
        "10:00:00\n",
    ]
    texts = [f"{'-'.join(date)} {time}" for date, time in product(dates, times)]
    texts += [
        *EDGE_CASE_TIMESTAMPS,
        "2024-01-01 10:00:00.5",
        "2024-01-01 10:00:00Z",
        "2024-01-01",
    ]
    assert evaluate(spark, parsing.parse_time, texts) == {
        t: expected_time(t) for t in texts
    }


@pytest.mark.parametrize(
    ("expected", "texts"),
    [
        ("thunderstorm", ["SQUALLS", "drizzle before a thunderstorm"]),
        ("rainy", ["drizzle", "snow and rain", "snow grains", "é" * 5000 + "RAIN"]),
        ("snowy", ["sleet", "snow clouds"]),
        ("cloudy", ["few clouds", "mist and clouds"]),
        ("foggy", ["fog", "haze", "mist clearing"]),
        ("sunny", ["sky is clear", "Sunny", "unclear"]),
        (None, ["smoke", "hazy", "ra in", "ſun", "MİST", "", None]),
    ],
)
def test_classify_returns_highest_priority_match(spark, expected, texts):
    assert evaluate(spark, conditions.classify, texts) == dict.fromkeys(texts, expected)


def test_custom_rules_ignore_case_for_ascii_only(spark):
    kelvin_sign_text = "SMO\u212aE"
    actual = evaluate(
        spark,
        lambda text: conditions.classify(text, {"smoky": ["smoke"]}),
        ["SMOKE", kelvin_sign_text],
    )
    assert actual == {"SMOKE": "smoky", kelvin_sign_text: None}


def test_weighted_choice_samples_in_proportion_to_weights(spark):
    choice = draws.weighted_choice(
        draws.uniform("test", 1, ["id"]), {"a": 1, "b": 0, "c": 3}
    )
    counts = dict(spark.range(40_000).groupBy(choice).count().collect())
    assert counts == pytest.approx({"a": 10_000, "c": 30_000}, abs=400)


@pytest.mark.parametrize("weights", [{}, {"a": 0}, {"a": 2, "b": -1}])
def test_weighted_choice_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        draws.weighted_choice(lit(0.5), weights)


def test_stddev_of_constant_is_zero_across_partitions(spark):
    df = spark.range(0, 1000, numPartitions=7).select(lit(57.18201).alias("x"))
    assert df.agg(statistics.sample_stddev(col("x"))).first()[0] == 0
