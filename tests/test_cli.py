"""The command-line runner lists the jobs and runs one."""

from __future__ import annotations

from feedmart.__main__ import available_jobs, main

from conftest import data_dir


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = set(capsys.readouterr().out.split())
    assert {"refresh_all", "clean_sales", "daily_revenue", "excluded_records", "upsert_customers"} <= listed
    assert "silver_frames" not in listed


def test_runs_a_job(spark, capsys):
    assert "executive_kpis" in available_jobs()
    assert main(["executive_kpis", data_dir("sf0.001"), "--rows", "1"]) == 0
    assert "total_revenue" in capsys.readouterr().out
