"""Every job on a data folder whose tables exist but hold no rows."""

import pytest

from crankset import schemas
from crankset.plans import jobs


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name, schema in {**schemas.RAW_SCHEMAS, "product_feed": schemas.PRODUCT_FEED}.items():
        spark.createDataFrame([], schema).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


# Jobs that report one row per fixed check, table, layer or rule even when tables are empty.
FIXED_ROWS = {
    "check_unique": 4,
    "check_not_null": 29,
    "check_relationship": 3,
    "quality_checks_report": 36,
    "enforce_keys": 6,
    "publish_curated": 2,
    "purge_orphans_cascade": 2,
    "load_clean_publish": 4,
    "run_reports": 12,
    "survivor_rule_impact": 2,
}


@pytest.mark.parametrize("name", sorted(jobs.JOBS))
def test_job_runs_on_empty_tables(spark, empty_dir, name):
    rows = jobs.JOBS[name](spark, empty_dir).collect()
    assert len(rows) == FIXED_ROWS.get(name, 0)
