"""Command-line interface with one subcommand per batch job."""

import argparse
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from skysift.functions.draws import DEFAULT_SEED
from skysift.jobs import merging, preparation, training
from skysift.ml.spark_models import compare_models, load_models
from skysift.operators.sampling import NUM_FOLDS
from skysift.schema import OBSERVATION_SCHEMA, SERIES
from skysift.session import session_builder
from skysift.sources.csv import read_typed_csv
from skysift.sources.exports import read_export_files

Reports = Mapping[str, DataFrame]

# Reports are stored in full; this only limits what is printed.
_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and print its reports."""
    arguments = vars(_build_parser().parse_args(argv))
    job = arguments.pop("job")
    for name, report in job(session_builder().getOrCreate(), **arguments).items():
        print(name)
        report.show(_MAX_DISPLAY_ROWS, truncate=False)


def _prepare(spark: SparkSession, **arguments) -> Reports:
    """Turn the seven raw CSV files into full, balanced, training and testing sets."""
    return preparation.prepare(spark, **arguments).reports()


def _train(spark: SparkSession, **arguments) -> Reports:
    """Tune and fit a classifier on a training set, and evaluate it on a testing set."""
    return training.train_and_evaluate(spark, **arguments).reports()


def _evaluate(spark: SparkSession, **arguments) -> Reports:
    """Evaluate a saved classifier on a testing set, without training."""
    return training.evaluate_saved(spark, **arguments).reports()


def _run(spark: SparkSession, **arguments) -> Reports:
    """Prepare, train and evaluate in one go."""
    prepared, trained = training.prepare_and_train(spark, **arguments)
    return prepared.reports() | trained.reports()


def _merge(spark: SparkSession, input_dir: str, output_dir: str) -> Reports:
    """Merge each folder of mixed CSV files below the input folder into one CSV."""
    merged = merging.merge_folders(read_export_files(spark, input_dir), output_dir)
    return {"folders": merged.folders, "skipped": merged.skipped}


def _export(spark: SparkSession, source: str, source_format: str, path: str) -> Reports:
    """Write a table, or a folder of mixed CSV files, as one CSV file."""
    df_or_path = spark.read.parquet(source) if source_format == "parquet" else source
    skipped = merging.export_csv(spark, df_or_path, path)
    return {} if skipped is None else {"skipped": skipped}


def _compare(spark: SparkSession, models_dir: str, testing_path: str) -> Reports:
    """Show what each saved model in a folder is, and how it does on a testing set."""
    test_df = read_typed_csv(spark, testing_path, OBSERVATION_SCHEMA)
    return {"models": compare_models(test_df, load_models(spark, models_dir))}


_OPTIONS = {
    "--input": {"dest": "input_dir", "required": True, "help": "folder to read"},
    "--output": {"dest": "output_dir", "required": True, "help": "folder to write"},
    "--training": {
        "dest": "training_path",
        "required": True,
        "help": "training set as CSV",
    },
    "--testing": {
        "dest": "testing_path",
        "required": True,
        "help": "testing set as CSV",
    },
    "--model": {
        "dest": "model_path",
        "required": True,
        "help": "folder of a saved classifier",
    },
    "--method": {"choices": list(training.METHODS), "default": "random-forest"},
    "--folds": {
        "type": int,
        "default": NUM_FOLDS,
        "help": "folds of the cross-validation",
    },
    "--city": {"help": "prepare only this city"},
    "--seed": {"type": int, "default": DEFAULT_SEED},
    "--resume": {
        "action": "store_true",
        "help": "keep a finished preparation of this input",
    },
    "--line-breaks": {
        "nargs": "*",
        "metavar": "TABLE",
        "choices": [*SERIES, "city_attributes", "training", "testing"],
        "help": "only these tables have line breaks in fields; saves searching all of them",
    },
    "--single-line": {
        "dest": "line_breaks",
        "action": "store_const",
        "const": [],
        "help": "no table has a line break in a field",
    },
    "--source": {
        "required": True,
        "help": "Parquet table, or folder of CSV files to merge",
    },
    "--format": {
        "dest": "source_format",
        "choices": ["csv", "parquet"],
        "default": "csv",
    },
    "--file": {"dest": "path", "required": True, "help": "CSV file to write"},
    "--models": {
        "dest": "models_dir",
        "required": True,
        "help": "folder of Spark ML models",
    },
}

_CSV_INPUT = ["--line-breaks", "--single-line"]

_COMMANDS = {
    "prepare": (
        _prepare,
        ["--input", "--output", "--city", "--seed", "--resume", *_CSV_INPUT],
    ),
    "train": (
        _train,
        [
            "--method",
            "--training",
            "--testing",
            "--output",
            "--folds",
            "--seed",
            *_CSV_INPUT,
        ],
    ),
    "evaluate": (_evaluate, ["--model", "--testing", "--output", *_CSV_INPUT]),
    "compare": (_compare, ["--models", "--testing"]),
    "run": (
        _run,
        ["--input", "--output", "--method", "--seed", "--resume", *_CSV_INPUT],
    ),
    "merge": (_merge, ["--input", "--output"]),
    "export": (_export, ["--source", "--format", "--file"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="skysift")
    subparsers = parser.add_subparsers(required=True)
    for name, (job, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser
