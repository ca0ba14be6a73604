"""The command line runs jobs by name."""

import pytest

from fleetlake import cli
from tests.conftest import landing


def test_every_listed_job_is_a_landing_job():
    assert len(cli.JOBS) >= 61
    assert all(callable(job) for job in cli.JOBS.values())


def test_run_writes_the_result(spark, data_root, tmp_path):
    out = tmp_path / "zone_kpis"
    assert cli.main(["run", "zone_kpis", "--landing", landing(data_root, "sf0.001"),
                     "--output", str(out)]) == 0
    assert spark.read.parquet(str(out)).count() >= 5


def test_storage_goes_to_jobs_that_write(spark, data_root, tmp_path):
    df = cli.run_job(spark, "curate_customers", landing(data_root, "sf0.001"), str(tmp_path / "lake"))
    assert df.count() > 0
    assert (tmp_path / "lake" / "silver" / "clientes").is_dir()


def test_unknown_job():
    with pytest.raises(ValueError, match="unknown job"):
        cli.run_job(None, "zone_kpi", "/nowhere")
