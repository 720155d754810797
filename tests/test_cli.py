"""The command-line entry: jobs write where they are told; bad arguments stop early."""

import os

import pytest

from claimscope.__main__ import main

from .helpers import data_dir


def test_dashboard_job_writes_one_folder_per_portfolio(spark, tmp_path):
    out = str(tmp_path / "chassis")
    assert main(["chassis_dashboard", "--tables", data_dir("sf0.001"), "--out", out]) == 0
    assert len([f for f in os.listdir(out) if f.startswith("portfolio=")]) == 8


def test_rate_job_for_one_plan(spark, tmp_path):
    out = str(tmp_path / "rates")
    main(["rate_plan_accuracy", "--tables", data_dir("sf0.001"), "--out", out,
          "--plan", "RP-2021-115", "--parts", "3"])
    assert os.listdir(out) and any(f.startswith("run_date=") for f in os.listdir(out))


def test_stream_ingest_once(spark, tmp_path):
    landing, out, ck = (str(tmp_path / n) for n in ("landing", "claims", "ck"))
    lines = spark.read.parquet(os.path.join(data_dir("sf0.001"), "claim_lines.parquet"))
    lines.write.parquet(landing)
    main(["claims_ingest", "--landing", landing, "--out", out, "--checkpoint", ck, "--once"])
    stored = spark.read.parquet(out)
    assert stored.count() == lines.select("line_id").distinct().count()


@pytest.mark.parametrize("argv", [
    ["chassis_dashboard", "--out", "x"],
    ["claims_ingest", "--out", "x", "--landing", "y"],
    ["no_such_job", "--out", "x"],
])
def test_bad_arguments_exit(argv):
    with pytest.raises(SystemExit):
        main(argv)
