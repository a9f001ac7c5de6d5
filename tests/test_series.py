"""Tests for wide-table alignment and completeness against hand-computed results."""

from collections import Counter

import pytest

from skysift.operators import series
from skysift.operators.completeness import profile_completeness
from skysift.operators.observations import build_archive_observations
from skysift.schema import DESCRIPTION, SERIES
from tests.builders import CITY_ROWS, make_df

WIDE_SCHEMA = "datetime string, `St. Birch` string, alder string"


@pytest.fixture
def wide_tables(spark):
    """Build six hours of data with a different St. Birch quality issue in each hour but the first."""
    overrides = {
        ("humidity", 1): [""],
        ("pressure", 2): [],
        (DESCRIPTION, 3): ["smoke"],
        ("temperature", 4): ["1", "1"],
        ("temperature", 5): ["broken"],
    }
    tables = {}
    for name in SERIES:
        valid_value = "fog" if name == DESCRIPTION else "1"
        rows = [
            (f"2020-01-01 0{hour}:00:00", value, valid_value)
            for hour in range(6)
            for value in overrides.get((name, hour), [valid_value])
        ]
        tables[name] = make_df(spark, rows, WIDE_SCHEMA)
    return tables


def count_by_hour(rows, city) -> Counter:
    return Counter(row.datetime.hour for row in rows if row.city == city)


def test_alignment_drops_missing_timestamps_and_fans_out_duplicates(wide_tables):
    aligned = series.align_series(wide_tables).collect()
    assert (
        count_by_hour(aligned, "St. Birch")
        == count_by_hour(aligned, "alder")
        == {0: 1, 1: 1, 3: 1, 4: 2, 5: 1}
    )


def test_invalid_value_drops_row_only_for_affected_city(spark, wide_tables):
    actual = build_archive_observations(
        wide_tables, make_df(spark, CITY_ROWS, "city_attributes")
    ).collect()
    assert count_by_hour(actual, "St. Birch") == {0: 1, 4: 2}
    assert count_by_hour(actual, "alder") == {0: 1, 1: 1, 3: 1, 4: 2, 5: 1}
    assert {row[1:5] for row in actual} == {
        ("St. Birch", "Southland", 9.0, 20.0),
        ("alder", "Northland", 50.5, 8.0),
    }


def test_city_missing_from_one_table_has_nulls_and_cannot_be_selected(wide_tables):
    wide_tables["pressure"] = wide_tables["pressure"].drop("alder")
    pressures = {
        (row.city, row.pressure) for row in series.align_series(wide_tables).collect()
    }
    assert pressures == {("alder", None), ("St. Birch", "1")}
    with pytest.raises(ValueError, match="pressure has no column for 'alder'"):
        series.select_cities(wide_tables, ["alder"])


def test_detects_gaps_within_and_across_weeks_for_many_cities(spark):
    """City n has a valid reading every n days, so its longest gap is n days."""
    steps = range(1, 71)
    daily_df = spark.range(1, 366).selectExpr(
        "concat(date_add('2024-01-01', int(id)), ' 02:30:00') AS datetime",
        *(f"if(id % {step} = 0, '1', 'n/a') AS city{step}" for step in steps),
    )
    actual = profile_completeness({"humidity": daily_df}).collect()
    assert {row.city: (row.n_good, row.longest_gap_seconds) for row in actual} == {
        f"city{step}": (365 // step, step * 86_400) for step in steps
    }
