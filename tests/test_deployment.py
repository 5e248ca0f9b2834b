"""Test the full deployment end to end through the Python API and the CLI."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path

import pytest

from stridewind import catalog
from stridewind.cli import main
from stridewind.plans.core import reconcile
from stridewind.plans.core.consumers import Consumers, Options
from stridewind.plans.core.deployment import Deployment
from stridewind.streaming.jobs import JobFailed
from tests.awkward_tables import write_files
from tests.comparing import collect_rows

LOG = b"1,A,1,1,2,3;\n2,B,1,1,2,3;\n"
EXPORT = b'provincia,prec\nMADRID,"1,5"\n'


@pytest.fixture
def folders(tmp_path) -> list[str]:
    write_files(tmp_path, {"logs/raw/phone/accel/a.txt": LOG, "exports/a.csv": EXPORT})
    return [str(tmp_path / name) for name in ("logs", "exports", "work")]


def test_deployment_requires_both_input_directories(spark, tmp_path, folders):
    with pytest.raises(FileNotFoundError):
        Deployment(spark, folders[0], str(tmp_path / "absent"), folders[2])
    assert not (tmp_path / "work").exists()


def test_relaunch_resumes_stopped_deployment(spark, tmp_path, folders):
    deployment = Deployment(spark, *folders)
    deployment.start(timedelta(seconds=1))
    main(["stop", folders[2]])
    deployment.wait()
    deployment.stop()
    assert not spark.streams.active
    write_files(tmp_path, {"logs/raw/watch/gyro/b.txt": LOG, "exports/b.csv": EXPORT})
    main(["launch", *folders, "--until", "finished"])
    counts = dict(
        collect_rows(reconcile.count_messages_per_job(Consumers(spark, folders[2])))
    )
    assert (
        counts
        == {job: 2 if job in ("weather_raw", "province_stats") else 4 for job in counts}
        and len(counts) == 6
    )


def test_reprocesses_batches_interrupted_by_stop(spark, folders):
    deployment = Deployment(spark, *folders)
    deployment.weather_topic.publish(spark.sql("SELECT '{}' AS payload"))
    deployment.start()
    deployment.stop(patience=timedelta(0))
    deployment.finish()
    assert set(
        dict(
            collect_rows(reconcile.count_messages_per_job(deployment.consumers))
        ).values()
    ) == {2}


def test_rate_limited_backlog_is_fully_processed_and_queryable(
    spark, tmp_path, folders, capsys
):
    write_files(tmp_path, {"exports/b.csv": b'provincia,prec\n"LAS\nPALMAS",2\n'})
    main(
        [
            "launch",
            *folders,
            "--until",
            "finished",
            "--batch-bytes",
            "1",
            "--multi-line",
        ]
    )
    assert len(list(tmp_path.glob("work/topics/weather/[0-9]*"))) == 2
    main(["sql", folders[2], "SELECT sum(prec_acumulada) FROM province_stats"])
    assert "3.5" in capsys.readouterr().out


def test_status_reports_zero_counts_for_empty_directory(spark, tmp_path, capsys):
    main(["status", str(tmp_path)])
    assert capsys.readouterr().out.count(" 0|") == 6


def test_job_failure_stops_all_jobs_and_is_reported(spark, folders):
    deployment = Deployment(spark, *folders, Options(strict=True))
    # Publish a synthetic malformed payload.
    deployment.weather_topic.publish(spark.sql("SELECT '{cut off' AS payload"))
    deployment.start()
    with pytest.raises(JobFailed) as exc_info:
        deployment.wait(timedelta(minutes=2))
    assert exc_info.value.job in ("weather_raw", "province_stats")
    assert not spark.streams.active


def test_cli_lists_describes_and_runs_queries_by_name(
    spark, awkward_dir, tmp_path, capsys
):
    main(["list"])
    assert set(catalog.all_queries()) <= set(capsys.readouterr().out.split())
    main(["describe", "gust_alerts"])
    assert "One row per alert" in capsys.readouterr().out
    main(["run", "wind_rose", awkward_dir, "--output", str(tmp_path / "rose")])
    assert "sector" in spark.read.parquet(str(tmp_path / "rose")).columns


def test_all_queries_are_documented():
    guide = (Path(__file__).parents[1] / "docs" / "queries.md").read_text("utf-8")
    assert [
        name for name in catalog.all_queries() if f"| `{name}` |" not in guide
    ] == []


def test_cli_publishes_and_converts_files_once(spark, tmp_path, folders, capsys):
    main(["publish", "motion", folders[0], folders[2], "--row-cap", "1"])
    assert "published 1 messages" in capsys.readouterr().out
    main(["convert", folders[0], str(tmp_path / "json")])
    assert spark.read.json(str(tmp_path / "json")).count() == 2
