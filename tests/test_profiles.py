"""Tests that approximate quantiles and distinct counts stay within their error bounds."""

from bisect import bisect_left, bisect_right
from itertools import product

import pytest

from skysift.plans import encoding, feed
from skysift.plans import sql_terms as sql
from skysift.schema import FEATURES, MEASURES, REPORT_TEXT_COLUMNS
from tests.comparison import collect_rows, run_sql


@pytest.fixture(params=["larger_sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_near_rank(
    value: float, sorted_values: list[float], quantile: float, error: float
) -> None:
    n_below = bisect_left(sorted_values, value)
    n_at_or_below = bisect_right(sorted_values, value)
    assert n_below < n_at_or_below
    assert n_below <= (quantile + error) * len(sorted_values) + 1
    assert n_at_or_below >= (quantile - error) * len(sorted_values) - 1


def test_city_quartiles(spark, data_dir):
    query = f"""
        SELECT city, measure, list(value ORDER BY value)
        FROM {sql.TYPED_REPORTS} UNPIVOT (value FOR measure IN ({sql.expand_template("@", MEASURES)}))
        WHERE country IS NOT NULL GROUP BY ALL"""
    group_values = {
        (city, measure): values for city, measure, values in run_sql(data_dir, query)
    }
    actual = collect_rows(feed.approx_city_quartiles(spark, data_dir))
    assert sorted(row[:3] for row in actual) == sorted(
        (*k, len(v)) for k, v in group_values.items()
    )
    for city, measure, _, *quartiles in actual:
        assert quartiles == sorted(quartiles)
        for value, quantile in zip(quartiles, (0.25, 0.5, 0.75)):
            assert_near_rank(value, group_values[city, measure], quantile, 0.01)


def test_feature_bins(spark, data_dir):
    query = f"SELECT {sql.expand_template('list(@ ORDER BY @)', FEATURES)} FROM {sql.usable('training_set')}"
    feature_values = dict(zip(FEATURES, run_sql(data_dir, query)[0]))
    actual = sorted(collect_rows(encoding.approx_feature_bins(spark, data_dir)))
    assert [row[:2] for row in actual] == sorted(product(FEATURES, range(1, 32)))
    for feature, split_index, n, threshold in actual:
        assert n == len(feature_values[feature])
        assert_near_rank(threshold, feature_values[feature], split_index / 32, 0.005)


def test_distinct_values(spark, data_dir):
    template = "SELECT '@', count(@), count(DISTINCT @) FROM station_reports"
    exact = sorted(
        run_sql(
            data_dir, sql.expand_template(template, REPORT_TEXT_COLUMNS, " UNION ALL ")
        )
    )
    expected = [
        (name, n, pytest.approx(distinct, rel=0.04, abs=2))
        for name, n, distinct in exact
    ]
    assert (
        sorted(collect_rows(feed.approx_distinct_values(spark, data_dir))) == expected
    )
