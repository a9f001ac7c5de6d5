"""Column profiles. Each takes one pass, and shuffles only partial aggregates or sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    count_if,
    lit,
    percentile_approx,
    posexplode,
    when,
)
from pyspark.sql.types import NumericType, StructField

from skysift.functions.parsing import has_text, named, parse_number
from skysift.functions.statistics import clamped_mean, sample_stddev, numeric_summary
from skysift.operators.frames import (
    aggregate_to_rows,
    fill_missing_counts,
    create_string_df,
)

# A quantile sketch's rank error is at most the inverse of this.
QUANTILE_ACCURACY = 1000

# Relative standard deviation of distinct counts.
DISTINCT_RELATIVE_ERROR = 0.01


def describe_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its non-null count and summary statistics.

    Numeric columns get mean, standard deviation, min and max; others get min and max as strings.
    """

    def build_stats(field: StructField) -> list[Column]:
        value = named(field.name)
        if isinstance(field.dataType, NumericType):
            numeric_value = value
            min_text = lit(None)
            max_text = lit(None)
        else:
            numeric_value = lit(None)
            min_text = F.min(value)
            max_text = F.max(value)
        return [
            count(value).alias("n"),
            *numeric_summary(numeric_value.cast("double")),
            min_text.cast("string").alias("min_text"),
            max_text.cast("string").alias("max_text"),
        ]

    aggregates = {field.name: build_stats(field) for field in df.schema}
    return aggregate_to_rows(df, [], "column_name", aggregates)


def describe_measures(
    df: DataFrame, measures: Sequence[str], group_by: Sequence[str]
) -> DataFrame:
    """Compute count, mean, standard deviation, min and max per group and measure."""
    aggregates = {
        name: [count(name).alias("n"), *numeric_summary(col(name))] for name in measures
    }
    return aggregate_to_rows(df, group_by, "measure", aggregates)


def describe_raw_measures(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Count missing, valid and invalid values per string column, and summarize the valid ones."""

    def build_stats(name: str) -> list[Column]:
        has_value = has_text(col(name))
        numeric_value = col(f"{name}_number")
        return [
            count_if(~has_value).alias("n_missing"),
            count(numeric_value).alias("n_valid"),
            count_if(has_value & numeric_value.isNull()).alias("n_bad"),
            *numeric_summary(numeric_value),
        ]

    parsed_df = df.withColumns(
        {f"{name}_number": parse_number(col(name)) for name in measures}
    )
    return aggregate_to_rows(
        parsed_df, [], "measure", {name: build_stats(name) for name in measures}
    )


def compare_with_sample(
    df: DataFrame, is_sampled: Column, measures: Sequence[str], group_by: Sequence[str]
) -> DataFrame:
    """Compare statistics of all rows and of the ``is_sampled`` rows, per group and measure."""

    def build_stats(value: Column, suffix: str) -> list[Column]:
        return [
            count(value).alias(f"n_{suffix}"),
            clamped_mean(value).alias(f"mean_{suffix}"),
            sample_stddev(value).alias(f"stddev_{suffix}"),
        ]

    aggregates = {
        name: build_stats(col(name), "full")
        + build_stats(when(is_sampled, col(name)), "sampled")
        for name in measures
    }
    return aggregate_to_rows(df, group_by, "measure", aggregates)


def approx_quartiles(
    df: DataFrame, measures: Sequence[str], group_by: Sequence[str]
) -> DataFrame:
    """Compute approximate quartiles for each group and measure that has non-null values."""
    percentiles = (25, 50, 75)
    quantiles_df = _approx_quantiles(
        df, measures, group_by, [p / 100 for p in percentiles]
    )
    quartile_columns = (
        col("quantiles")[i].alias(f"p{p}") for i, p in enumerate(percentiles)
    )
    return quantiles_df.select(
        *group_by, col("column_name").alias("measure"), "n", *quartile_columns
    )


def approx_bin_edges(df: DataFrame, features: Sequence[str], n_bins: int) -> DataFrame:
    """Compute approximate equal-frequency bin edges, returning ``n_bins - 1`` rows per feature."""
    quantiles_df = _approx_quantiles(
        df, features, [], [i / n_bins for i in range(1, n_bins)]
    )
    return quantiles_df.select(
        "*", posexplode("quantiles").alias("place", "threshold")
    ).select(
        col("column_name").alias("feature"),
        (col("place") + 1).alias("cut_no"),
        "n",
        "threshold",
    )


def approx_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the non-null count and approximate distinct count of each string column."""
    estimates_df = (
        df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name")
        .agg(
            count("value").alias("n"),
            approx_count_distinct("value", DISTINCT_RELATIVE_ERROR).alias("n_distinct"),
        )
    )
    return fill_missing_counts(
        estimates_df, create_string_df(df.sparkSession, "column_name", columns)
    )


def _approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    group_by: Sequence[str],
    probabilities: list[float],
) -> DataFrame:
    aggregates = {
        name: [
            count(name).alias("n"),
            percentile_approx(name, probabilities, QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        ]
        for name in columns
    }
    return aggregate_to_rows(df, group_by, "column_name", aggregates).filter(
        col("n") > 0
    )
