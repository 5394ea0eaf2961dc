"""The command line lists the jobs and runs one."""

import pytest

from crankset.__main__ import main
from crankset.plans.jobs import JOBS


def test_list_shows_every_job(capsys):
    main(["--list"])
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert listed == set(JOBS)


def test_a_job_needs_a_data_folder():
    with pytest.raises(SystemExit):
        main(["daily_online_orders"])


def test_run_one_job(spark, test_data_dir, capsys):
    main(["role_ages_as_of", f"{test_data_dir}/sf0.001", "--rows", "3"])
    out = capsys.readouterr().out
    assert "customer_id" in out and "age" in out
