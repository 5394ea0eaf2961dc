"""Physical plans: no Python in the hot path, no pair-producing joins, pushed filters."""

import pytest
from pyspark.sql import functions as F
from crankset.plans import jobs
from crankset.session import BROADCAST_LIMIT, MEASURED_BROADCAST_LIMIT, SMALL_TASKS, small_task_session

WRITING_JOBS = {"csv_typed_load", "publish_curated", "purge_orphans_cascade", "load_clean_publish", "run_reports"}
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(set(jobs.JOBS) - WRITING_JOBS))
def test_no_python_udf_and_no_pair_join(spark, test_data_dir, name):
    plan = executed_plan(jobs.JOBS[name](spark, f"{test_data_dir}/sf0.001"))
    for word in FORBIDDEN:
        assert word not in plan, f"{name} plans {word}"


def test_daily_online_orders_pushes_filters_to_the_scan(spark, test_data_dir):
    df = jobs.daily_online_orders_job(spark, f"{test_data_dir}/sf0.001")
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(online_order), IsNotNull(order_status), EqualTo(online_order,true)" in plan


def test_reports_read_only_needed_columns(spark, test_data_dir):
    df = jobs.car_owners_without_online_orders_job(spark, f"{test_data_dir}/sf0.001")
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "address" not in plan
    assert "first_name" not in plan


def test_top_product_join_is_broadcast(spark, test_data_dir):
    df = jobs.buyers_of_exactly_k_top_products_job(spark, f"{test_data_dir}/sf0.001")
    assert "BroadcastHashJoin" in df._jdf.queryExecution().sparkPlan().toString()


def test_jobs_keep_their_tasks_small_and_the_callers_settings(spark, test_data_dir):
    name = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(name)
    for job in ("buyers_of_at_least_k_top_products", "check_relationship", "orders_without_lines"):
        own = jobs.JOBS[job](spark, f"{test_data_dir}/sf0.001").sparkSession
        assert own.conf.get(name) == SMALL_TASKS[name]
        assert own.conf.get("spark.sql.shuffle.partitions") == spark.conf.get("spark.sql.shuffle.partitions")
    assert spark.conf.get(name) == before != SMALL_TASKS[name]


def test_only_small_files_are_broadcast_unmeasured(spark, tmp_path):
    sizes = {"few": 100, "many": 500_000}
    for name, rows in sizes.items():
        spark.range(rows).select(F.xxhash64("id").alias("id")).coalesce(1).write.parquet(str(tmp_path / name))
    own = small_task_session(spark)
    for name in sizes:
        keys = own.read.parquet(str(tmp_path / name))
        joined = own.read.parquet(str(tmp_path / "many")).join(keys, "id", "left_semi")
        assert ("BroadcastHashJoin" in joined._jdf.queryExecution().sparkPlan().toString()) == (name == "few")
        assert joined.count() == sizes[name]
    assert own.conf.get(MEASURED_BROADCAST_LIMIT) == spark.conf.get(BROADCAST_LIMIT)


def test_a_caller_can_forbid_broadcasts(spark):
    caller = spark.newSession()
    caller.conf.set(BROADCAST_LIMIT, "-1")
    assert small_task_session(caller).conf.get(BROADCAST_LIMIT) == "-1"
