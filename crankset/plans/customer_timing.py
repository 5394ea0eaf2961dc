"""When customers order: the time to their next order, and how many are active in any period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Size of a day's summary: 2^SKETCH_BITS registers keep the error of a count near 0.8 percent.
SKETCH_BITS = 14


def time_to_next_order(orders: DataFrame) -> DataFrame:
    """The share of customers who order again within so many days of their first order.

    Customers who have not ordered again are counted as waiting for as long as they could
    be observed, until the latest order of all (the Kaplan-Meier estimate). One row per
    number of days that somebody waited: ``days``, ``customers_waiting``, ``reordered`` and
    ``share_reordered``.
    """
    latest = orders.agg(F.max("order_date")).first()[0]
    # A customer has at most one entry per calendar day here, however many orders.
    days = F.array_sort(F.collect_set("order_date"))
    waits = orders.groupBy("customer_id").agg(F.slice(days, 1, 2).alias("days"))
    again = F.size("days") == 2
    until = F.when(again, F.element_at("days", -1)).otherwise(F.lit(latest))
    waits = waits.select(F.datediff(until, F.element_at("days", 1)).alias("days"), again.alias("again"))
    # From here on there is one row per number of days.
    counts = waits.groupBy("days").agg(F.count(F.lit(1)).alias("n"), F.count_if("again").alias("reordered"))
    later = Window.orderBy(F.desc("days"))
    steps = counts.withColumn("customers_waiting", F.sum("n").over(later)).where("reordered > 0")
    stay = F.product(1 - F.col("reordered") / F.col("customers_waiting")).over(Window.orderBy("days"))
    return steps.select("days", "customers_waiting", "reordered", (1 - stay).alias("share_reordered"))


def summarise_days(orders: DataFrame, path: str) -> None:
    """Add one summary of its customers per ``order_date`` of ``orders`` to the table ``path``.

    A summary takes the same few kilobytes for any number of customers. New days are added
    without reading earlier orders; a day that is added in parts has several summaries,
    which count as one.
    """
    summary = F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("customers")
    orders.where(F.col("customer_id").isNotNull()).groupBy("order_date").agg(summary).write.mode("append").parquet(path)


def active_customers(summaries: DataFrame, first: Column, last: Column) -> DataFrame:
    """About how many different customers ordered from the day ``first`` to the day ``last``, from the days' summaries alone."""
    return summaries.where(F.col("order_date").between(first, last)).agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).cast("double").alias("customer_count"))


def active_customers_by_month(summaries: DataFrame) -> DataFrame:
    """The same for every period of whole months: ``first_month``, ``last_month``, ``customer_count``.

    Days are first combined into months, so that a period combines one summary per month.
    """
    months = summaries.groupBy(F.trunc("order_date", "month").alias("month")).agg(F.hll_union_agg("customers").alias("customers"))
    spans = months.agg(F.sort_array(F.collect_list("month")).alias("months")).select(F.explode("months").alias("first_month"), "months")
    spans = spans.select("first_month", F.explode(F.filter("months", lambda m: m >= F.col("first_month"))).alias("last_month"))
    held = spans.select("*", F.explode(F.sequence("first_month", "last_month", F.expr("interval 1 month"))).alias("month")).join(months, "month")
    return held.groupBy("first_month", "last_month").agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).cast("double").alias("customer_count"))


def active_customers_by_period(spark: SparkSession, orders: DataFrame, path: str) -> DataFrame:
    """Summarise the days of ``orders`` in the new table ``path`` and answer every period of whole months from it."""
    summarise_days(orders, path)
    return active_customers_by_month(spark.read.schema("order_date date, customers binary").parquet(path))
