"""End-to-end tests for the batch jobs and CLI, from input CSV files to written output."""

import math
from collections import Counter

import pytest

from skysift import cli
from skysift.jobs import preparation
from skysift.plans import sql_terms as sql
from skysift.schema import CONDITION, DESCRIPTION, OBSERVATION_COLUMNS, SERIES
from tests import builders
from tests.comparison import assert_matches_sql, collect_rows

OBSERVATIONS = f"SELECT * FROM {sql.ARCHIVE_OBSERVATIONS}"


@pytest.fixture(scope="module")
def raw_dir(odd_dir, tmp_path_factory):
    return builders.write_raw_files(odd_dir, tmp_path_factory.mktemp("raw"))


@pytest.fixture(scope="module")
def set_paths(tmp_path_factory):
    """Write train/test CSVs with two learnable classes, a NaN feature and invalid or unseen labels."""
    data_dir = tmp_path_factory.mktemp("sets")
    classes = ["rainy", "sunny"]
    (row,) = builders.make_labelled_rows(1, 3)
    splits = {
        "training_set": [
            *builders.make_labelled_rows(200, 1, classes=classes),
            (*row[:-1], "smoky"),
        ],
        "testing_set": [
            *builders.make_labelled_rows(50, 2, classes=classes),
            (*row[:-1], "snowy"),
            (*row[:-2], math.nan, "rainy"),
        ],
    }
    tables = {name: builders.table(name, rows) for name, rows in splits.items()}
    return [
        builders.write_csv_file(table, data_dir / f"{name}.csv")
        for name, table in tables.items()
    ]


def read_splits(prepared) -> list[Counter]:
    return [
        Counter(collect_rows(prepared.read(name))) for name in preparation.SET_NAMES
    ]


def test_observations_are_built_from_csv_files(spark, raw_dir, odd_dir, tmp_path):
    (tmp_path / "earlier.csv").write_text("stale\n")
    observations_df = preparation.write_observations(spark, raw_dir, str(tmp_path))
    assert_matches_sql(observations_df, OBSERVATIONS, odd_dir)


def test_prepared_splits_are_consistent_and_reproducible(
    spark, raw_dir, odd_dir, tmp_path
):
    prepared = preparation.prepare(spark, raw_dir, str(tmp_path))
    assert_matches_sql(prepared.read("dataset"), OBSERVATIONS, odd_dir)
    splits = dataset, sampled, train, test = read_splits(prepared)
    assert sampled < dataset and train + test == sampled and not train & test

    minority = min(
        prepared.counts([CONDITION]).collect(), key=lambda row: row.n_dataset
    )
    assert minority.n_sampled == minority.n_dataset
    reports = prepared.reports()
    assert collect_rows(reports["set_sizes"]) == [
        tuple(str(rows.total()) for rows in splits)
    ]
    assert {row.n for row in reports["sampled_profile"].collect()} == {
        str(sampled.total())
    }
    assert (minority[0], str(minority.n_dataset), "1.0") in collect_rows(
        reports["class_fractions"]
    )
    assert read_splits(preparation.prepare(spark, raw_dir, str(tmp_path))) == splits


@pytest.mark.parametrize(
    "city", ["St. Birch", "elm"], ids=["known", "without attributes"]
)
def test_single_city_run_writes_one_file_per_split(
    spark, raw_dir, odd_dir, tmp_path, city
):
    prepared = preparation.prepare(spark, raw_dir, str(tmp_path), city)
    assert_matches_sql(
        prepared.read("dataset"), f"{OBSERVATIONS} WHERE city = '{city}'", odd_dir
    )
    assert prepared.reports()["series_preview"].count() == 30
    for name in preparation.SET_NAMES:
        header, *records = (tmp_path / f"{name}.csv").read_text().splitlines()
        assert header == ",".join(OBSERVATION_COLUMNS) and header not in records


def test_missing_city_column_raises_before_writing_output(spark, raw_dir, tmp_path):
    with pytest.raises(ValueError, match="no column for 'ALDER'"):
        preparation.prepare(spark, raw_dir, str(tmp_path), "ALDER")
    assert not list(tmp_path.iterdir())


def test_resume_reuses_output_only_from_completed_run(
    spark, raw_dir, tmp_path, monkeypatch
):
    def run_prepare(seed):
        preparation.prepare(spark, raw_dir, str(tmp_path), seed=seed, resume=True)
        return set(tmp_path.glob("training.csv/*.csv"))

    def interrupt(*_):
        raise InterruptedError

    first_run_files = run_prepare(seed=1)
    assert run_prepare(seed=1) == first_run_files
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(preparation.csv, "write_reports", interrupt)
        run_prepare(seed=2)
    interrupted_run_files = set(tmp_path.glob("training.csv/*.csv"))
    assert run_prepare(seed=1).isdisjoint(first_run_files | interrupted_run_files)


@pytest.mark.parametrize("method", ["softmax-classification", "mlp"])
def test_cli_trains_softmax_and_mlp_models(spark, set_paths, tmp_path, method):
    args = [
        f"--training={set_paths[0]}",
        f"--testing={set_paths[1]}",
        "--line-breaks=testing",
    ]
    cli.main(
        ["train", f"--method={method}", f"--output={tmp_path}", "--folds=2", *args]
    )
    metrics = spark.read.csv(f"{tmp_path}/reports/metrics.csv", header=True).first()
    assert metrics.n == "50" and float(metrics.accuracy) >= 0.95


def test_cli_runs_pipeline_from_raw_files_to_metrics(
    spark, sample_dir, tmp_path, capsys
):
    input_dir = builders.write_raw_files(sample_dir, tmp_path / "raw")
    output = tmp_path / "out"
    cli.main(
        [
            "run",
            "--input",
            input_dir,
            "--output",
            str(output),
            "--method",
            "untuned-forest",
        ]
    )
    stdout = capsys.readouterr().out
    assert "class_fractions" in stdout and "confusion_matrix" in stdout
    model_arg = f"--model={output}/trained/model"
    testing_arg = f"--testing={output}/prepared/testing.csv"
    cli.main(["evaluate", model_arg, testing_arg, f"--output={output}/again"])
    run_metrics, eval_metrics = (
        spark.read.csv(f"{output}/{run}/reports/metrics.csv", header=True).first()
        for run in ("trained", "again")
    )
    assert float(run_metrics.accuracy) == float(eval_metrics.accuracy) >= 0.4


def test_cli_splits_single_line_csv_across_partitions(spark, tmp_path, capsys):
    input_dir = tmp_path / "raw"
    input_dir.mkdir()
    (input_dir / "city_attributes.csv").write_text(
        "City,Country,Latitude,Longitude\nSt. Birch,X,1,2\n"
    )
    for name in SERIES:
        cell = '"fog, ""thick"""' if name == DESCRIPTION else "1"
        lines = "".join(
            f"{year}-01-01 00:00:00,,{cell}\n" for year in range(1900, 2000)
        )
        (input_dir / f"{name}.csv").write_text(f"datetime,alder,St. Birch\n{lines}")
    args = [
        f"--input={input_dir}",
        f"--output={tmp_path}/out",
        "--city=St. Birch",
        "--single-line",
    ]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        cli.main(["prepare", *args])
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert 'fog, "thick"' in capsys.readouterr().out
    dataset_df = preparation.PreparedSets(spark, f"{tmp_path}/out").read("dataset")
    assert sorted(row[0].year for row in collect_rows(dataset_df)) == list(
        range(1900, 2000)
    )


def test_cli_merges_folders_and_exports_files(spark, tmp_path):
    source_dir = tmp_path / "exports" / "north"
    source_dir.mkdir(parents=True)
    (source_dir / "_a.csv").write_text("city,note\nalder,1\n")
    (source_dir / "b.csv").write_text("country\tcity\nX, Y\télm\n", encoding="utf-16")
    cli.main(["merge", f"--input={source_dir.parent}", f"--output={tmp_path}/out"])
    merged = (tmp_path / "out/merged/north.csv").read_text(encoding="utf-8")
    assert merged == 'city,note,country\nalder,1,\nélm,,"X, Y"\n'

    cli.main(["export", f"--source={source_dir}", f"--file={tmp_path}/north.csv"])
    exported = (tmp_path / "north.csv").read_text(encoding="utf-8")
    assert exported.startswith("city,") and sorted(exported.split("\n")) == sorted(
        merged.split("\n")
    )
    cli.main(
        [
            "export",
            f"--source={tmp_path}/out/folders",
            "--format=parquet",
            f"--file={tmp_path}/f.csv",
        ]
    )
    assert (tmp_path / "f.csv").read_text().splitlines()[1:] == [
        "north,merged,2,0,2,3,north.csv"
    ]
