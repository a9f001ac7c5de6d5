"""Tests for physical plan properties that affect scalability, such as shuffles and column pruning."""

import re

import pytest

from skysift.plans import archive, balancing, evaluation, feed, files
from tests.comparison import get_physical_plan


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (archive.city_series, 0),
        (archive.align_measures, 6),
        (archive.alignment_gaps, 1),
        (feed.read_clean_reports, 0),
        (feed.city_profiles, 1),
        (balancing.sample_profile_comparison, 1),
        (balancing.cv_fold_assignment, 0),
        (files.csv_encoding_fallback, 0),
        (files.stacked_records, 0),
        (evaluation.evaluate_predictions, 3),
    ],
)
def test_plan_has_no_python_udfs_cross_joins_or_extra_shuffles(
    spark, sample_dir, query, shuffles
):
    plan = get_physical_plan(query(spark, sample_dir))
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)
    assert len(re.findall(r"\bExchange\b", plan)) == shuffles


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (archive.alignment_gaps, {"datetime"}),
        (feed.attach_city, {"report_id", "datetime", "city"}),
        (feed.condition_rule_hits, {"weather_description"}),
        (feed.classified_reports, {"report_id", "weather_description"}),
        (balancing.split_sizes, {"weather_condition"}),
    ],
)
def test_scans_prune_unused_columns(spark, sample_dir, query, columns):
    schemas = re.findall(
        "ReadSchema: struct<(.*)>",
        get_physical_plan(query(spark, sample_dir), "formatted"),
    )
    assert set(re.findall(r"(\w+):", ",".join(schemas))) == columns


def test_cleaning_parses_each_field_once(spark, sample_dir):
    assert (
        get_physical_plan(feed.read_clean_reports(spark, sample_dir)).count("try_cast(")
        == 6
    )
