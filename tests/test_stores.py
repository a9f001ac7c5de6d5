"""Test that stored tables stay consistent when batches are replayed, reordered or interrupted."""

import json
import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from skysift.jobs import stores
from skysift.operators.cities import build_city_lookup
from skysift.plans import sql_terms as sql
from skysift.sources import keyed_table, storage
from skysift.sources.tables import read_series, read_table
from tests.builders import CITY_ROWS, make_df, make_report
from tests.comparison import assert_matches_sql, collect_rows

INITIAL_REPORTS = [
    make_report(1, "2024-01-05", "2024-01-05 00:00:00", "1"),
    make_report(2, "2024-02-05", "2024-02-05 00:00:00", "2"),
    make_report(3, "2024-02-09", "2024-02-06 00:00:00", "3"),
    make_report(4, "2024-02-07", "2024-02-07 00:00:00", "4"),
]
SECOND_BATCH = [
    make_report(5, "2024-02-05", "2024-02-05 00:00:00", "5"),
    make_report(6, "2024-02-08", "2024-02-06 00:00:00", "6"),
    make_report(7, "2024-03-01", "2024-02-07 00:00:00", "n/a"),
    *[make_report(8, "2024-03-01", "2024-03-01 00:00:00", "8")] * 2,
]
EXPECTED_MERGED_ROWS = [(1, 1.0), (3, 3.0), (4, 4.0), (5, 5.0), (8, 8.0)]

ALL_YEARS_QUERY = (
    f"SELECT *, year(datetime)::INTEGER AS obs_year FROM {sql.ARCHIVE_OBSERVATIONS}"
)


@pytest.fixture
def upsert(spark, tmp_path):
    city_lookup = build_city_lookup(make_df(spark, CITY_ROWS, "city_attributes"))

    def upsert_batch(reports):
        batch_df = make_df(spark, reports, "station_reports")
        stored_df = stores.upsert_reports(batch_df, city_lookup, str(tmp_path))
        return sorted(collect_rows(stored_df.select("report_id", "temperature")))

    return upsert_batch


def get_parquet_mtimes(directory: Path) -> dict[Path, int]:
    return {file: file.stat().st_mtime_ns for file in directory.rglob("*.parquet")}


def test_upsert_reads_and_rewrites_only_affected_partitions(
    upsert, tmp_path, monkeypatch
):
    assert upsert([]) == []
    upsert(INITIAL_REPORTS)
    before = get_parquet_mtimes(tmp_path)
    assert upsert(SECOND_BATCH) == EXPECTED_MERGED_ROWS
    changed_partitions = {
        file.parent.name
        for file, _ in get_parquet_mtimes(tmp_path).items() ^ before.items()
    }
    assert changed_partitions == {"period=20240205", "period=20240301"}

    read_calls = []
    real_read = keyed_table.read_folders
    monkeypatch.setattr(
        keyed_table,
        "read_folders",
        lambda *args: read_calls.append(args[1]) or real_read(*args),
    )
    upsert([make_report(9, "2024-04-01", "2024-02-06 01:00:00", "9")])
    *merge_reads, _ = read_calls
    scanned_partitions = {Path(path).name for paths in merge_reads for path in paths}
    assert scanned_partitions == {"period=20240206"}


def test_upsert_is_idempotent_and_order_independent(upsert):
    upsert(SECOND_BATCH)
    assert (
        upsert(INITIAL_REPORTS)
        == upsert(INITIAL_REPORTS)
        == upsert(SECOND_BATCH)
        == EXPECTED_MERGED_ROWS
    )


def test_interrupted_upsert_is_atomic_and_retryable(
    spark, upsert, tmp_path, monkeypatch
):
    def fail_during_commit(_, path, content):
        Path(path).write_text(json.dumps(content)[:-3])
        raise InterruptedError

    initial_rows = upsert(INITIAL_REPORTS)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "write_json", fail_during_commit)
        upsert(SECOND_BATCH)
    stored_df = stores.current_observations(spark, str(tmp_path)).read()
    assert (
        sorted(collect_rows(stored_df.select("report_id", "temperature")))
        == initial_rows
    )
    assert upsert(SECOND_BATCH) == EXPECTED_MERGED_ROWS
    upsert([make_report(9, "2024-04-01", "2024-02-05 01:00:00", "9")])
    assert upsert([]) == [*EXPECTED_MERGED_ROWS, (9, 9.0)]


@pytest.fixture
def store_years(spark, odd_dir, tmp_path):
    series = read_series(spark, odd_dir)
    all_cities = read_table(spark, odd_dir, "city_attributes")

    def store_year_range(
        start_year, end_year, cities_df=all_cities, extra_humidity_time=None
    ):
        is_in_range = col("datetime").between(f"{start_year:04}", f"{end_year:04}-99")
        input_dfs = {
            name: wide_df.filter(is_in_range) for name, wide_df in series.items()
        }
        if extra_humidity_time:
            extra_df = (
                series["humidity"]
                .limit(1)
                .withColumn("datetime", lit(extra_humidity_time))
            )
            input_dfs["humidity"] = input_dfs["humidity"].union(extra_df)
        return stores.store_archive_years(
            input_dfs, cities_df, str(tmp_path), start_year, end_year
        )

    return store_year_range


def test_archive_load_overwrites_only_requested_years(
    spark, store_years, odd_dir, tmp_path
):
    store_years(1, 2021)
    mtimes_2020 = get_parquet_mtimes(tmp_path / "obs_year=2020")
    assert_matches_sql(store_years(2021, 9999).observations, ALL_YEARS_QUERY, odd_dir)
    result = store_years(2021, 9999, extra_humidity_time="2020-06-01 00:00:00")
    assert_matches_sql(result.observations, ALL_YEARS_QUERY, odd_dir)
    assert collect_rows(result.strays) == [("humidity", 2020, 1)]
    assert get_parquet_mtimes(tmp_path / "obs_year=2020") == mtimes_2020 != {}

    remaining_df = store_years(
        2021, 2021, make_df(spark, [], "city_attributes")
    ).observations
    assert_matches_sql(
        remaining_df, f"{ALL_YEARS_QUERY} WHERE obs_year <> 2021", odd_dir
    )


def test_interrupted_archive_load_is_retryable(
    store_years, odd_dir, tmp_path, monkeypatch
):
    def fail_during_partition_swap(*_):
        shutil.rmtree(tmp_path / "obs_year=2021")
        raise InterruptedError

    store_years(1, 2021)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(stores.tables, "replace_partitions", fail_during_partition_swap)
        store_years(2021, 9999)
    assert_matches_sql(store_years(2021, 9999).observations, ALL_YEARS_QUERY, odd_dir)


def test_scratch_dir_is_created_under_shared_dir_and_cleaned_up(spark):
    with storage.scratch_dir(spark, "test") as scratch_path:
        storage.write_json(spark, f"{scratch_path}/note.json", {"é": 1})
        assert storage.read_json(spark, f"{scratch_path}/note.json") == {"é": 1}
    assert scratch_path.startswith(storage.get_shared_dir(spark))
    assert not storage.exists(spark, scratch_path)


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
