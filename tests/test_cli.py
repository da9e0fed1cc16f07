"""The command-line entry lists the jobs and runs one."""

from __future__ import annotations

from clickrank.__main__ import available_jobs, main


def test_jobs_listed():
    jobs = available_jobs()
    for name in ("offline_rerank", "validate_action_log", "stream_label_actions", "scan_key_range"):
        assert name in jobs


def test_runs_a_job(spark, small_dir, capsys):
    assert main(["label_balance", small_dir, "--show", "3"]) == 0
    assert "share" in capsys.readouterr().out
