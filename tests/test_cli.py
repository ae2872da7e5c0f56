"""The command-line runner lists jobs and runs one."""

from weiscope.__main__ import _job_names, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "top_contracts" in out and "stream_recipient_totals" in out
    assert len(out.strip().splitlines()) == len(_job_names())


def test_runs_a_job(spark, sf001, capsys):
    assert main(["monthly_total_value", sf001, "--show", "3"]) == 0
    out = capsys.readouterr().out
    assert "total_value" in out and "only showing top 3 rows" in out
