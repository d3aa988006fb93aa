"""The command-line runner lists jobs and runs one."""

from starloom.__main__ import jobs, main


def test_lists_jobs(capsys):
    main(["--list"])
    out = capsys.readouterr().out
    assert "revenue.revenue_cube" in out and "streaming" not in out.split()[0]
    assert "ingest.log_stream_ingest" in jobs()


def test_runs_a_job_to_parquet(spark, sf_small, scratch):
    main(["activity.plays_per_hour", sf_small, "--out", f"{scratch}/out"])
    assert spark.read.parquet(f"{scratch}/out").count() > 0
