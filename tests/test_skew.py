"""Joins on a key that holds a third of the rows: same result, the key dealt over several tasks."""

from collections import Counter

from pyspark.sql import functions as F

from crankset.operators.cleaning import clean_orders
from crankset.operators.skew import PARTS, join_per_key


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


def _skewed(spark):
    # Made-up lines: key 0 holds a third of 30,000 rows, the rest spread over 1,000 keys,
    # plus a few null keys.
    lines = spark.range(30_000).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).when(F.col("id") % 997 == 1, F.lit(None))
        .otherwise(F.col("id") % 1000 + 1).cast("long").alias("k"),
        F.col("id").alias("line"),
    )
    dim = spark.range(0, 900).select(F.col("id").alias("k"), (F.col("id") * 10).alias("v"))
    return lines, dim


def test_join_per_key_equals_the_plain_join(spark):
    lines, dim = _skewed(spark)
    for how in ("inner", "left", "left_semi", "left_anti"):
        got = join_per_key(lines, dim, "k", how)
        want = lines.join(dim, "k", how)
        assert sorted(got.columns) == sorted(want.columns)
        assert multiset(got.select(*want.columns)) == multiset(want), how


def test_hot_key_is_split_over_tasks(spark):
    lines, dim = _skewed(spark)
    names = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")
    before = {name: spark.conf.get(name) for name in names}
    spark.conf.set(names[0], "-1")
    spark.conf.set(names[1], "false")
    try:
        joined = join_per_key(lines, dim.groupBy("k").agg(F.max("v").alias("v")), "k")
        tasks = joined.where("k = 0").groupBy(F.spark_partition_id()).count().collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(r["count"] for r in tasks) == 10_000
    assert len(tasks) > PARTS // 3 and max(r["count"] for r in tasks) < 6_000


def test_a_repeated_dimension_is_broadcast_only_if_it_stays_small(spark):
    lines, dim = _skewed(spark)

    def joins(**options):
        return join_per_key(lines, dim, "k", **options)._jdf.queryExecution().sparkPlan().toString()

    assert "Broadcast" not in joins() and "SortMergeJoin" in joins()
    assert "BroadcastHashJoin" in joins(small=True)


def test_orders_of_a_reseller_are_cleaned_in_several_tasks(spark):
    # Made-up orders: customer 1 places a third of them, and every tenth order comes twice.
    once = spark.range(9_000).select(F.col("id").alias("order_id"), F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id")).cast("long").alias("customer_id"))
    orders = once.unionByName(once.where("order_id % 10 = 0"))
    customers = spark.range(8_000).select(F.col("id").alias("customer_id"))
    names = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")
    before = {name: spark.conf.get(name) for name in names}
    spark.conf.set(names[0], "-1")
    spark.conf.set(names[1], "false")
    try:
        cleaned = clean_orders(orders, customers).select("*", F.spark_partition_id().alias("task")).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted((r.order_id, r.customer_id) for r in cleaned) == [(i, i if i % 3 else 1) for i in range(9_000) if i % 3 == 0 or i < 8_000]
    tasks = Counter(r.task for r in cleaned if r.customer_id == 1)
    assert len(tasks) > 4 and max(tasks.values()) < 1_000
