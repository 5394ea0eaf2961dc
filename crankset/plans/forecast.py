"""Orders to expect per state and day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Days that give a state's level, and weeks that give the shape of a week.
LEVEL_DAYS = 28
SHAPE_WEEKS = 12
# How far the last change of level is carried on: 0 not at all, 1 in full.
TREND = 0.5


def forecast_daily_orders(orders: DataFrame, customers: DataFrame, start: dt.date, days: int = 31) -> DataFrame:
    """``expected_orders`` of every state on each of ``days`` days from ``start``, learnt from earlier orders.

    A forecast is the state's average day over the last four weeks, times the weekday's
    share in a week, times the change that all states together saw against the four weeks
    before, carried on in part. Weekdays and change are taken over all states, as small
    states have too few orders to show them. Days without orders count as 0.
    """
    of = customers.select("customer_id", "state").where(F.col("state").isNotNull())
    before = orders.where(F.col("order_date") < F.lit(start)).join(of, "customer_id")
    daily = before.groupBy("state", "order_date").agg(F.count(F.lit(1)).alias("n"))
    age = F.datediff(F.lit(start), "order_date")
    recent = F.coalesce(F.sum(F.when(age <= LEVEL_DAYS, F.col("n"))), F.lit(0))
    levels = daily.groupBy("state").agg((recent / LEVEL_DAYS).alias("level"))

    # One row per age in days, over all states.
    totals = daily.groupBy(age.alias("age")).agg(F.sum("n").alias("n")).where(F.col("age") <= 7 * SHAPE_WEEKS)
    everything = Window.partitionBy()
    now, earlier = (F.sum(F.when(F.col("age").between(low + 1, low + LEVEL_DAYS), F.col("n"))).over(everything) for low in (0, LEVEL_DAYS))
    change = F.coalesce(F.pow(now / earlier, F.lit(TREND)), F.lit(1.0))
    # Each week weighs the same, so a change of level over the weeks does not tilt the shape.
    weeks = totals.withColumn("change", change).withColumn("week", F.floor((F.col("age") - 1) / 7))
    weeks = weeks.withColumn("share", 7 * F.col("n") / F.sum("n").over(Window.partitionBy("week")))
    shape = weeks.groupBy(F.pmod(-F.col("age"), F.lit(7)).alias("weekday")).agg(F.sum("share").alias("shares"), F.max("week").alias("last"), F.first("change").alias("change"))
    # The share that a weekday has in a week, with the change of level.
    shape = shape.select("weekday", (F.col("change") * F.col("shares") / (F.max("last").over(everything) + 1)).alias("share"))

    ahead = levels.select("state", "level", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("ahead"))
    ahead = ahead.withColumn("weekday", F.col("ahead") % 7).join(shape, "weekday", "left")
    expected = F.col("level") * F.coalesce("share", F.lit(0.0))
    return ahead.select("state", F.date_add(F.lit(start), F.col("ahead")).alias("order_date"), expected.alias("expected_orders"))
