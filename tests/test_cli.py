"""The command-line launcher lists jobs and runs one."""

from __future__ import annotations

from pinsight.__main__ import job_catalogue, main
from tests.conftest import table_folder


def test_catalogue_holds_runnable_jobs_only():
    jobs = job_catalogue()
    assert {"category_post_counts", "stream_window_followers", "batch_clean_lake"} <= set(jobs)
    assert "run_ingest" not in jobs


def test_runs_a_job_to_parquet(spark, tmp_path):
    out = str(tmp_path / "counts")
    main(["category_post_counts", table_folder("sf0.001"), "--output", out])
    assert spark.read.parquet(out).count() > 0
