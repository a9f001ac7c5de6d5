"""Tests for CSV write/read round trips and type inference."""

import pytest
from skysift.sources import named_files
from tests.builders import make_df


def test_concat_part_files_writes_byte_ranges_in_parallel(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(named_files, "_RANGE_BYTES", 64, raising=False)
    contents = [
        "".join(f"{n},é\n" for n in range(size)).encode() for size in (300, 0, 1, 77)
    ]
    parts_dir = tmp_path / "parts"
    output_path = tmp_path / "all.csv"
    parts_dir.mkdir()
    for n, content in enumerate(contents):
        (parts_dir / f"part-{n}").write_bytes(content)
    output_path.write_text("earlier\n" * 1000)
    job = (f"file:{parts_dir}", f"file:{output_path}", "n,é")
    jobs_df = make_df(
        spark, [job], "parts string, path string, header string"
    ).coalesce(1)

    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    existing_job_ids = set(tracker.getJobIdsForGroup())
    named_files.concat_part_files(jobs_df)
    assert output_path.read_bytes() == "n,é\n".encode() + b"".join(contents)
    new_jobs = map(
        tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - existing_job_ids
    )
    stages = [
        tracker.getStageInfo(stage_id)
        for info in new_jobs
        for stage_id in info.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) == sc.defaultParallelism
