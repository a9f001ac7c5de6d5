"""Test queries on small synthetic datasets against hand-calculated results."""

import math
from datetime import date, datetime

import pyarrow as pa
import pytest

from skysift.plans import archive, balancing, encoding, evaluation, feed
from skysift.schema import DESCRIPTION, REPORT_SCHEMA, SERIES
from skysift.streaming import totals
from skysift.streaming.io import StreamTarget, read_stream
from tests.builders import make_report, table, write_tables
from tests.comparison import assert_same_rows, collect_rows

ONE, TWO, THREE = (datetime(2020, 1, 1, hour) for hour in (1, 2, 3))
SQRT_2 = math.sqrt(2)

# Each row is (timestamp, alder value, elm value). Only alder is in the city lookup table.
WIDE_ROWS_BY_SERIES = dict.fromkeys(SERIES, [(ONE, "1", "1"), (TWO, "1", "1")]) | {
    DESCRIPTION: [(TWO, "snow", "sun"), (TWO, "smoke", "sun"), (ONE, "Rain", "fog")],
    "temperature": [
        *[
            (TWO, "n/a", "5"),
            (TWO, "1000", None),
            (ONE, "998", "5"),
            ("never", "1", "1"),
        ],
        *[(THREE, "3", "5")] * 3,
    ],
}
REPORTS = [
    make_report(
        report_id,
        "2020-01-02",
        **{"time": str(ONE), DESCRIPTION: description, **overrides},
    )
    for report_id, description, overrides in [
        (1, "Grains of snow", {"temperature": "2"}),
        (2, "rain", {"temperature": " 4 "}),
        (3, "drizzle, rain", {"temperature": "9"}),
        (4, "SMOKE", {"temperature": "5"}),
        (5, "smoke", {"temperature": "", "city": "elm"}),
        (6, "unclear squall", {"temperature": None, "time": "noon", "city": "elm"}),
        (7, " ", {"temperature": "1,5", "pressure": ""}),
        (8, None, {"temperature": "5"}),
    ]
]


def make_observation(city: str, humidity: float, label: str) -> tuple:
    return (ONE, city, "Northland", 1.0, 1.0, 1.0, humidity, 1.0, 1.0, 1.0, label)


def make_predictions(
    model: str, fold: int | None, month: int, outcomes: str
) -> list[tuple]:
    """Build one prediction row per outcome: "+" (correct), "-" (incorrect) or "?" (unlabelled)."""
    labels = {"+": "rainy", "-": "sunny", "?": None}
    return [
        (model, fold, datetime(2006, month, 9), "alder", labels[o], "rainy")
        for o in outcomes
    ]


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    """Return a function that runs a query on the test data and collects rows matching a filter."""
    train_rows = [
        ("alder", 1.0, "sunny"),
        ("alder", 3.0, "sunny"),
        ("alder", 5.0, "rainy"),
    ]
    train_rows += [
        ("elm", 1.0, "rainy"),
        ("elm", 15.0, "rainy"),
        ("elm", 99.0, "smoky"),
    ]
    test_rows = [("alder", 8.0, "rainy"), ("elm", 14.0, "sunny")]
    prediction_rows = [
        *make_predictions("a", 0, 1, "+")
        + make_predictions("a", 1, 2, "+---?")
        + make_predictions("a", None, 3, "?"),
        *make_predictions("b", 0, 1, "++-") + make_predictions("B", 3, 1, "++-"),
    ]
    tables = {
        **{
            name: pa.table(
                list(zip(*((str(ts), *vals) for ts, *vals in rows))),
                ["datetime", "alder", "elm"],
            )
            for name, rows in WIDE_ROWS_BY_SERIES.items()
        },
        "city_attributes": table(
            "city_attributes", [("alder", "Northland", "50", "8")]
        ),
        "station_reports": table("station_reports", REPORTS),
        "training_set": table(
            "training_set", [make_observation(*row) for row in train_rows]
        ),
        "testing_set": table(
            "testing_set", [make_observation(*row) for row in test_rows]
        ),
        "predictions": table("predictions", prediction_rows),
    }
    data_dir = write_tables(tables, tmp_path_factory.mktemp("worked"))
    return lambda query, predicate="true": collect_rows(
        query(spark, data_dir).filter(predicate)
    )


def test_series_preview(result):
    actual = result(archive.series_preview, "series = 'temperature' AND city = 'elm'")
    expected = [
        (1, ONE, "5"),
        (2, TWO, "5"),
        (3, TWO, None),
        (4, THREE, "5"),
        (5, THREE, "5"),
    ]
    assert_same_rows([row[2:] for row in actual], expected)


def test_alignment_gaps(result):
    expected = [(TWO, 2, 2, 1, 1, 1, 1, 4), (THREE, 0, 3, 0, 0, 0, 0, 0)]
    assert_same_rows(result(archive.alignment_gaps), expected)


def test_preparation_funnel(result):
    assert_same_rows(
        result(archive.preparation_funnel), [("alder", 5, 5, 3, 2), ("elm", 5, 0, 0, 0)]
    )


def test_column_profile(result):
    profile = {row[0]: row[1:] for row in result(archive.column_profile)}
    assert len(profile) == 11
    assert profile["temperature"] == (
        2,
        999,
        pytest.approx(SQRT_2),
        998,
        1000,
        None,
        None,
    )
    assert profile["latitude"] == (2, 50, 0, 50, 50, None, None)
    assert profile["datetime"] == (
        2,
        *[None] * 4,
        "2020-01-01 01:00:00",
        "2020-01-01 02:00:00",
    )
    assert profile["weather_condition"] == (2, *[None] * 4, "rainy", "snowy")


def test_condition_flags(result):
    flags = {
        row[0]: "".join("x" if flag else "." for flag in row[1:])
        for row in result(feed.condition_flags)
    }
    expected_matches = {1: ".xx...", 2: ".x....", 3: ".x....", 6: "x....x"}
    assert flags == expected_matches | dict.fromkeys((4, 5, 7, 8), "......")


def test_condition_rule_hits(result):
    expected = [
        ("squall", "thunderstorm", 1, 0, 0),
        ("drizzle", "rainy", 1, 0, 0),
        ("rain", "rainy", 3, 0, 1),
        ("snow", "snowy", 1, 1, 0),
        ("clear", "sunny", 1, 1, 0),
        ("sun", "sunny", 0, 0, 0),
    ]
    assert_same_rows(
        result(feed.condition_rule_hits, "n_matched > 0 OR keyword = 'sun'"), expected
    )


def test_unclassified_descriptions(result):
    expected = [("smoke", 2, 2, 2 / 3), (" ", 1, 1, 1 / 3)]
    assert_same_rows(result(feed.unclassified_descriptions), expected)


def test_rejected_reports(result):
    expected = [
        (4, str(ONE), "alder", "unclassified", None),
        (5, str(ONE), "elm", "unknown_city", None),
        (6, "noon", "elm", "bad_time", None),
        (7, str(ONE), "alder", "bad_measure", "temperature"),
        (8, str(ONE), "alder", "no_description", None),
    ]
    assert_same_rows(result(feed.rejected_reports), expected)


def test_city_profiles(result):
    expected = [
        ("alder", "temperature", 3, 5.0, math.sqrt(13), 2.0, 9.0),
        ("alder", "humidity", 3, 1.0, 0.0, 1.0, 1.0),
    ]
    assert_same_rows(
        result(feed.city_profiles, "measure IN ('temperature', 'humidity')"), expected
    )


def test_split_sizes(result):
    expected = [
        ("training", "rainy", 3, 6, 1 / 2, 0.75),
        ("training", "sunny", 2, 6, 1 / 3, 0.75),
        ("training", "smoky", 1, 6, 1 / 6, 0.75),
        ("testing", "rainy", 1, 2, 0.5, 0.25),
        ("testing", "sunny", 1, 2, 0.5, 0.25),
    ]
    assert_same_rows(result(balancing.split_sizes), expected)


def test_standard_scale(result):
    expected = [
        ("humidity", 8.0, 3.0, 8 / math.sqrt(34), 3 / math.sqrt(34)),
        ("pressure", 1.0, 0.0, 0.0, 0.0),
    ]
    actual = result(
        encoding.standard_scale,
        "city = 'alder' AND feature IN ('humidity', 'pressure')",
    )
    assert_same_rows([row[2:] for row in actual], expected)


def test_encode_per_city(result):
    expected = [
        (ONE, "alder", "rainy", 1, 4.0, *[0.0] * 6),
        (ONE, "elm", "sunny", None, SQRT_2, *[0.0] * 6),
    ]
    assert_same_rows(result(encoding.encode_per_city), expected)


def test_monthly_accuracy(result):
    expected = [
        ("a", date(2006, 1, 1), 1, 1, 1.0, 1.0),
        ("a", date(2006, 2, 1), 5, 4, 0.25, 0.4),
        ("a", date(2006, 3, 1), 1, 0, None, 0.4),
    ]
    assert_same_rows(result(evaluation.monthly_accuracy, "model = 'a'"), expected)


def test_cv_model_ranking(result):
    expected = [
        ("B", 1, *[2 / 3] * 3, 1),
        ("b", 1, *[2 / 3] * 3, 2),
        ("a", 2, 0.625, 0.25, 1.0, 3),
    ]
    assert_same_rows(result(evaluation.cv_model_ranking), expected)


def test_streaming_measure_profile(spark, tmp_path):
    batches = {str(i): table("station_reports", REPORTS[i::2]) for i in range(2)}
    landing_dir = write_tables(batches, tmp_path / "landing")
    target = StreamTarget(f"{tmp_path}/job")
    reports_df = read_stream(spark, landing_dir, REPORT_SCHEMA, files_per_batch=1)
    totals.track_measure_profile(reports_df, target).awaitTermination()
    profile = {
        row[0]: row[1:] for row in collect_rows(totals.read_summary(spark, target))
    }
    assert profile["temperature"] == pytest.approx((2, 5, 1, 5, math.sqrt(6.5), 2, 9))
    assert profile["pressure"] == (1, 7, 0, 1, 0, 1, 1)
