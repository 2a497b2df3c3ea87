"""The command line lists every job and runs one."""

from __future__ import annotations

from sensorlake.__main__ import job_table, main


def test_job_table_has_the_lake_jobs():
    table = job_table()
    for name in ("lake_end_to_end", "customer_trusted", "machine_learning_curated", "reading_sessions", "customer_history", "zone_rebuild_plan"):
        assert name in table
    assert "zone_frames" not in table


def test_run_one_job(spark, small_dir, capsys, tmp_path):
    out = tmp_path / "top"
    assert main(["top_reading_users", small_dir, "--out", str(out)]) == 0
    assert spark.read.parquet(str(out)).count() == 10
