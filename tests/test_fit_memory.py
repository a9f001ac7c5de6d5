"""Tests that fits share a cluster memory budget and produce the same models at any budget."""

import threading
from dataclasses import dataclass, field

import pytest
from pyspark.ml.classification import RandomForestClassifier
from skysift.ml import memory
from skysift.ml.learners import Forest, build_param_grid
from skysift.plans import models
from tests.builders import make_df, make_labelled_rows, table, write_tables

FOREST_GRID = build_param_grid(Forest, max_depth=(6,), num_trees=(2, 3))
# Enough for one forest's training rows, but not for its node ID cache or a second forest.
LOW_MEMORY_BUDGET = 30_000


@dataclass
class FitRecorder:
    """Records the concurrent fit count and cacheNodeIds setting at the start of each forest fit."""

    running: list[int] = field(default_factory=list)
    cached_nodes: list[bool] = field(default_factory=list)


@pytest.fixture(scope="module")
def training(spark):
    return make_df(spark, make_labelled_rows(200, seed=1), "training_set")


@pytest.fixture
def fits(monkeypatch):
    recorder = FitRecorder()
    active_threads = set()
    original_fit = RandomForestClassifier.fit

    def record_fit(estimator, examples_df):
        active_threads.add(threading.get_ident())
        recorder.running.append(len(active_threads))
        recorder.cached_nodes.append(estimator.getCacheNodeIds())
        try:
            return original_fit(estimator, examples_df)
        finally:
            active_threads.remove(threading.get_ident())

    monkeypatch.setattr(RandomForestClassifier, "fit", record_fit)
    return recorder


@pytest.fixture
def tight_dir(tmp_path, monkeypatch):
    """Write training and test sets, and patch in a two-forest grid with memory for only one fit."""
    monkeypatch.setattr(memory, "fit_budget", lambda _: LOW_MEMORY_BUDGET)
    monkeypatch.setattr(models, "FOREST_GRID", FOREST_GRID)
    dataset = table("training_set", make_labelled_rows(200, seed=1))
    return write_tables({"training_set": dataset, "testing_set": dataset}, tmp_path)


def test_fit_budget_is_a_fraction_of_the_heap(spark):
    heap_bytes = spark._jvm.Runtime.getRuntime().maxMemory()
    assert heap_bytes / 5 < memory.fit_budget(spark) < heap_bytes / 3


def test_failed_fit_releases_reserved_memory(spark):
    semaphore = memory.MemorySemaphore()
    acquired = threading.Event()
    with pytest.raises(ValueError), semaphore.reserved(spark, 1, 10):
        raise ValueError

    def reserve_over_budget() -> None:
        with semaphore.reserved(spark, 11, 10):
            acquired.set()

    thread = threading.Thread(target=reserve_over_budget, daemon=True)
    thread.start()
    thread.join(30)
    assert acquired.is_set()


def test_sequentially_fitted_forests_are_all_saved(spark, tight_dir, fits, tmp_path):
    scored_df = models.model_persistence(spark, tight_dir, str(tmp_path / "model"))
    assert scored_df.filter("confidence_before = confidence_after").count() == 200
    assert len(list(tmp_path.glob("model/search/models/fold-*/*"))) == 10
    assert fits.running == [1] * 11


def test_best_model_refit_respects_memory_budget(spark, tight_dir, fits):
    assert models.random_forest_cv(spark, tight_dir).filter("is_best").count() == 1
    assert (fits.running, fits.cached_nodes) == ([1] * 11, [False] * 11)


def test_concurrent_grid_searches_share_memory_budget(
    spark, tight_dir, fits, monkeypatch
):
    monkeypatch.setattr(models, "FOREST_GRID", [Forest(max_depth=1, num_trees=2)])
    assert models.scaling_variants(spark, tight_dir).count() == 3
    assert fits.running == [1] * 15
