"""Build the full, balanced, training and testing datasets from the seven raw CSV files."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, zeroifnull

from skysift.functions.draws import DEFAULT_SEED
from skysift.operators import sampling
from skysift.operators.observations import build_archive_observations
from skysift.operators.profiles import describe_columns
from skysift.operators.series import WideTables, get_earliest_readings, select_cities
from skysift.schema import CONDITION, OBSERVATION_SCHEMA
from skysift.session import map_concurrently
from skysift.sources import csv, storage
from skysift.sources.tables import overwrite_table

SET_NAMES = ("dataset", "sampled", "training", "testing")


@dataclass(frozen=True)
class PreparedSets:
    """Output folder of a preparation run: four CSV datasets, reports and run metadata."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the output path of a dataset."""
        return f"{self.folder}/{name}.csv"

    def read(self, name: str) -> DataFrame:
        """Read a saved dataset using the observation schema."""
        return csv.read_typed_csv(self.spark, self.path(name), OBSERVATION_SCHEMA)

    def reports(self) -> dict[str, DataFrame]:
        """Read the last completed run's reports with string columns, keyed by report name."""
        return {
            name: csv.read_text_csv(
                self.spark, self.path(f"reports/{name}"), line_breaks=True
            )
            for name in self._last_run().get("reports", [])
        }

    def counts(self, by: Sequence[str], names: Sequence[str] = SET_NAMES) -> DataFrame:
        """Count the rows per group in each saved dataset."""
        datasets = map_concurrently(self.spark, self.read, names)
        return sampling.count_splits(dict(zip(names, datasets)), by)

    def is_finished(self, arguments: dict) -> bool:
        """Return whether the folder contains the complete output of a run with these arguments."""
        return self._last_run().get("arguments") == arguments

    def record_run(self, **metadata: object) -> None:
        """Overwrite the run metadata. Call with no arguments to mark the output as incomplete."""
        storage.write_json(self.spark, f"{self.folder}/run.json", metadata)

    def _last_run(self) -> dict:
        return storage.read_json(self.spark, f"{self.folder}/run.json") or {}


def write_observations(
    spark: SparkSession,
    input_dir: str,
    output_path: str,
    line_breaks: csv.LineBreaks = None,
) -> DataFrame:
    """Build all observations from the raw files, overwrite the output CSV and return them."""
    series, city_attributes = csv.read_archive(spark, input_dir, line_breaks)
    with storage.scratch_dir(spark, "observations") as temp_dir:
        csv.write_csv(
            build_archive_observations(
                _stage_as_parquet(spark, series, temp_dir), city_attributes
            ),
            output_path,
        )
    return csv.read_typed_csv(spark, output_path, OBSERVATION_SCHEMA)


def prepare(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    city: str | None = None,
    seed: int = DEFAULT_SEED,
    resume: bool = False,
    line_breaks: csv.LineBreaks = None,
) -> PreparedSets:
    """Build, balance and split the observations, overwriting any existing output.

    Also writes reports: column profiles of the full and balanced datasets, class counts with
    their sampling fractions, and row counts for all four datasets.

    Args:
        spark: The Spark session.
        input_dir: Folder containing ``<name>.csv`` for the six series and ``city_attributes``.
        output_dir: Destination for the datasets and reports; see ``PreparedSets``.
        city: Prepare only this city, which must exist as a column. Adds a series preview report
            and writes each dataset as a single file. By default, all cities in the headers are
            balanced together, and each dataset is written as a folder of part files.
        seed: Random seed for sampling and splitting.
        resume: Skip the job if a run with the same input folder, city and seed has completed.
        line_breaks: Raw tables that may contain multiline fields; see ``csv.read_text_csv``.
    """
    prepared = PreparedSets(spark, output_dir)
    arguments = {"input_dir": input_dir, "city": city, "seed": seed}
    if resume and prepared.is_finished(arguments):
        return prepared

    series, city_attributes = csv.read_archive(spark, input_dir, line_breaks)
    if city is not None:
        series = select_cities(series, [city])

    with storage.scratch_dir(spark, "observations") as temp_dir:
        series = _stage_as_parquet(spark, series, temp_dir)
        full_df = overwrite_table(
            build_archive_observations(series, city_attributes), f"{temp_dir}/dataset"
        )
        tagged_df = sampling.assign_splits(
            sampling.mark_balanced_sample(full_df, seed), seed=seed
        )
        subsets = {
            name: tagged_df.filter(_is_in_set(name)).select(*full_df.columns)
            for name in SET_NAMES[1:]
        }
        datasets = {"dataset": full_df, **subsets}
        reports = _describe_sets(datasets, tagged_df)
        if city is not None:
            reports["series_preview"] = get_earliest_readings(series)
        write_dataset = csv.write_csv if city is None else csv.write_csv_file
        writes = [
            partial(write_dataset, df, prepared.path(name))
            for name, df in datasets.items()
        ]
        writes.append(partial(csv.write_reports, reports, f"{output_dir}/reports"))
        prepared.record_run()
        map_concurrently(spark, lambda write: write(), writes)
    prepared.record_run(arguments=arguments, reports=list(reports))
    return prepared


def _stage_as_parquet(
    spark: SparkSession, series: WideTables, temp_dir: str
) -> WideTables:
    """Stage the raw tables as Parquet so that each CSV file is parsed only once."""
    tables = map_concurrently(
        spark, lambda n: overwrite_table(series[n], f"{temp_dir}/{n}"), series
    )
    return dict(zip(series, tables))


def _is_in_set(name: str) -> Column:
    if name == "dataset":
        return lit(True)
    return (
        col("sampled")
        if name == "sampled"
        else col("sampled") & (col("set_name") == name)
    )


def _describe_sets(
    datasets: dict[str, DataFrame], tagged_df: DataFrame
) -> dict[str, DataFrame]:
    sizes = {f"n_{name}": count_if(_is_in_set(name)) for name in SET_NAMES}
    by_class = tagged_df.groupBy(CONDITION).agg(
        *(size.alias(name) for name, size in sizes.items())
    )
    by_class = storage.checkpoint(by_class)
    class_counts = by_class.select(CONDITION, col("n_dataset").alias("n"))
    return {
        "dataset_profile": describe_columns(datasets["dataset"]),
        "class_fractions": sampling.with_sampling_fractions(
            sampling.fill_missing_classes(class_counts)
        ),
        "sampled_profile": describe_columns(datasets["sampled"]),
        "set_sizes": by_class.agg(
            *(zeroifnull(F.sum(name)).alias(name) for name in sizes)
        ),
    }
