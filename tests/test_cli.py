"""The command-line entry."""

import pytest

from millwright.__main__ import KEPT_JOBS, jobs, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert {"window_metrics", "consumer_lag", "device_to_metrics", "write_metrics_table"} <= set(names)
    assert set(names) == {*jobs(), *KEPT_JOBS}


def test_writes_result(spark, data_root, tmp_path):
    out = str(tmp_path / "ends")
    assert main(["end_offsets", f"{data_root}/odd", "--output", out]) == 0
    assert spark.read.parquet(out).columns == ["topic", "partition", "end_offset"]
    with pytest.raises(Exception):
        main(["end_offsets", f"{data_root}/odd", "--output", out])


def test_a_second_scheduled_run_appends_nothing(spark, data_root, tmp_path, caplog):
    folder = f"{data_root}/odd"
    job = ["inspect_and_process", folder, "--commits", f"{folder}/offset_commits.parquet"]
    job += ["--sink", str(tmp_path / "metrics"), "--checkpoint", str(tmp_path / "checkpoint")]
    assert main([*job, "--output", str(tmp_path / "first")]) == 0
    assert main([*job, "--output", str(tmp_path / "second")]) == 0
    assert spark.read.parquet(str(tmp_path / "first")).count() > 0
    assert spark.read.parquet(str(tmp_path / "second")).count() == 0
    for shown in ("log topics", "end offsets of machine-data", "unread record of machine-data"):
        assert shown in caplog.text


def test_a_job_names_its_missing_arguments(capsys):
    with pytest.raises(SystemExit):
        main(["metrics_job", "log", "--sink", "table"])
    assert "--checkpoint" in capsys.readouterr().err


def test_the_view_shows_its_schema(spark, data_root, capsys):
    assert main(["machine_data_view", f"{data_root}/odd", "--rows", "1"]) == 0
    assert "temperature: double" in capsys.readouterr().out
