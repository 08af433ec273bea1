"""The command line lists every job and rejects unknown ones."""

from __future__ import annotations

import pytest

from tidewatch.__main__ import available_jobs, job_settings, main


def test_every_job_is_listed():
    jobs = available_jobs()
    for name in ("ingest_site_weeks", "weekly_weather", "nearest_stations", "arimax_forecast",
                 "reload_tables", "stream_weekly_weather", "station_completeness"):
        assert name in jobs
    assert len(jobs) >= 60


def test_unknown_job_is_an_error(capsys):
    with pytest.raises(SystemExit):
        main(["run", "no_such_job", "/nowhere", "/nowhere/out"])
    assert main(["list"]) == 0
    assert "weekly_weather" in capsys.readouterr().out


def test_settings_reach_the_job(spark, small_dir, capsys):
    jobs = available_jobs()
    settings = job_settings(jobs["lice_breaches"], ["threshold=5.5"])
    values = [r.value for r in jobs["lice_breaches"](spark, small_dir, **settings).collect()]
    assert settings == {"threshold": 5.5} and all(v >= 5.5 for v in values)
    assert job_settings(jobs["ingest_site_reports"], ["sites=[1,2]", "path=/data/t"]) == {"sites": [1, 2], "path": "/data/t"}
    with pytest.raises(SystemExit):
        main(["run", "lice_breaches", "/nowhere", "/nowhere/out", "--set", "height=3"])
    assert "threshold" in capsys.readouterr().err
