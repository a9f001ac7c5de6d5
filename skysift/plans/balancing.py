"""Queries that count, balance and split labelled rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from skysift.functions.draws import DEFAULT_SEED
from skysift.ml.features import RAW
from skysift.operators import sampling
from skysift.operators.observations import get_clean_reports
from skysift.operators.profiles import compare_with_sample
from skysift.plans import sql_terms as sql
from skysift.plans.feed import read_clean_reports, read_feed
from skysift.schema import CONDITION, MEASURES, OBSERVATION_COLUMNS
from skysift.session import map_concurrently
from skysift.sources import csv, storage
from skysift.sources.city_table import write_by_city
from skysift.sources.tables import read_table, overwrite_table

_ID_COLUMNS = ("report_id", "datetime", "city", CONDITION)


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean reports per known city for all six classes, including zero counts."""
    reports_df, cities = read_feed(spark, data_dir)
    counts_df = sampling.count_classes(get_clean_reports(reports_df, cities), ["city"])
    return sampling.fill_missing_classes(counts_df, cities.rows.select("city"))


CLASS_COUNTS_SQL = f"""
SELECT city, weather_condition, count(report_id) AS n
FROM (SELECT city, {sql.UNNEST_CLASSES} FROM {sql.KNOWN_CITIES})
LEFT JOIN {sql.CLEAN_REPORTS} USING (city, weather_condition)
GROUP BY ALL
"""


def balance_fractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sampling fractions that balance the classes, per city and across all cities."""
    clean_df = read_clean_reports(spark, data_dir)
    counts_df = storage.checkpoint(sampling.count_classes(clean_df, ["city"]))
    totals_df = counts_df.groupBy(CONDITION).agg(F.sum("n").alias("n"))
    pooled_fractions_df = sampling.with_sampling_fractions(totals_df).select(
        CONDITION, col("fraction").alias("pooled_fraction")
    )
    return (
        sampling.with_sampling_fractions(counts_df, ["city"])
        .join(broadcast(pooled_fractions_df), CONDITION)
        .select("city", CONDITION, "n", "fraction", "pooled_fraction")
    )


BALANCE_FRACTIONS_SQL = f"""
SELECT city, weather_condition, n, min(n) OVER (PARTITION BY city) / n AS fraction,
       min(total) OVER () / total AS pooled_fraction
FROM (
    SELECT *, sum(n) OVER (PARTITION BY weather_condition) AS total
    FROM (SELECT city, weather_condition, count(*) AS n FROM {sql.CLEAN_REPORTS} GROUP BY ALL))
"""


def undersample(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    output: str | None = None,
) -> DataFrame:
    """Write a roughly class-balanced sample of the clean reports and return its ID columns."""
    sample_df = sampling.balance_classes(read_clean_reports(spark, data_dir), seed)
    return overwrite_table(
        sample_df, output or storage.new_shared_path(spark, "sample")
    ).select(*_ID_COLUMNS)


def undersample_per_city(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    output: str | None = None,
) -> DataFrame:
    """Balance classes within each city, write the samples by city and return their ID columns."""
    samples_df = sampling.balance_classes(
        read_clean_reports(spark, data_dir), seed, ["city"]
    )
    output = output or storage.new_shared_path(spark, "city-samples")
    return write_by_city(samples_df, output).select(*_ID_COLUMNS)


def sample_profile_comparison(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compare per-class measure statistics before and after ``undersample``."""
    flagged_df = sampling.mark_balanced_sample(
        read_clean_reports(spark, data_dir), seed
    )
    return compare_with_sample(flagged_df, col("sampled"), MEASURES, [CONDITION])


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    weights: Mapping[str, float] = sampling.SPLIT_WEIGHTS,
    seed: int = DEFAULT_SEED,
    output: str | None = None,
) -> DataFrame:
    """Randomly split the clean reports and return the split assignments.

    Saves the assignments, and writes each split and a size report as CSV.
    """
    output = output or storage.new_shared_path(spark, "split")
    assignments_df = sampling.assign_splits(
        read_clean_reports(spark, data_dir), weights, seed
    )
    saved_df = overwrite_table(assignments_df, f"{output}/assignments")
    splits = {name: saved_df.filter(col("set_name") == name) for name in weights}

    def write_split(name: str) -> None:
        csv.write_csv(splits[name].select(*OBSERVATION_COLUMNS), f"{output}/{name}.csv")

    map_concurrently(spark, write_split, splits)
    csv.write_reports(
        {"set_sizes": sampling.count_splits(splits, [])}, f"{output}/reports"
    )
    return saved_df.select(*_ID_COLUMNS, "set_name")


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and class distribution of the training and test sets."""
    split_names = ("training", "testing")
    return sampling.compute_split_distribution(
        {name: read_table(spark, data_dir, f"{name}_set") for name in split_names}
    )


_SET_LABELS = "SELECT '@' AS set_name, weather_condition FROM @_set"

SPLIT_SIZES_SQL = f"""
SELECT set_name, weather_condition, n, n_set, n / n_set AS class_share,
       n_set / sum(n) OVER () AS set_share
FROM (
    SELECT set_name, weather_condition, count(*) AS n,
           (sum(count(*)) OVER (PARTITION BY set_name))::BIGINT AS n_set
    FROM ({sql.expand_template(_SET_LABELS, ["training", "testing"], " UNION ALL ")})
    GROUP BY set_name, weather_condition)
"""


def cv_fold_assignment(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each usable training row the cross-validation fold that tuning uses with this seed."""
    usable_df = RAW.usable(read_table(spark, data_dir, "training_set"))
    return sampling.assign_folds(usable_df, seed=seed).select(
        "datetime", "city", CONDITION, "fold"
    )
