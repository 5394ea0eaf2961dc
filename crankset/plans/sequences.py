"""What customers buy one after another."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crankset.operators.skew import join_per_key
from crankset.session import stored
from crankset.sources.tables import RetailTables

LONGEST = 2**31 - 1


def lines_by_day(t: RetailTables) -> DataFrame:
    """The product lines that each customer bought on each day: ``customer_id``, ``order_date``, ``product_line``.

    ``t.items`` must be clean lines.
    """
    bought = join_per_key(t.items.select("order_id", "product_id"), t.products.select("product_id", "product_line").where("product_line is not null"), "product_id")
    orders = t.orders.select("order_id", "customer_id", "order_date")
    return bought.select("order_id", "product_line").distinct().join(orders, "order_id").select("customer_id", "order_date", "product_line").distinct()


def purchase_sequences(bought: DataFrame, min_share: float = 0.2) -> DataFrame:
    """Product lines that at least ``min_share`` of the buyers bought in that order, each on a later day.

    ``bought`` is as ``lines_by_day`` gives it. Sequences have two or more lines, of which
    any may recur; other purchases may lie between. Sequences are grown line by line, and
    only from those that enough customers follow. A customer's history holds each line at
    most once a day, so it stays short however much the customer buys.
    """
    days = bought.groupBy("customer_id", "order_date").agg(F.array_sort(F.collect_set("product_line")).alias("lines"))
    history = F.array_sort(F.collect_list(F.struct("order_date", "lines")))
    histories = stored(days.groupBy("customer_id").agg(history["lines"].alias("sequence")), "purchase_histories")
    buyers = histories.count()
    # A little lower, as the search rounds the number of customers up.
    search = PrefixSpan(minSupport=max(0.0, min_share - 1e-9), maxPatternLength=LONGEST, sequenceCol="sequence")
    found = search.findFrequentSequentialPatterns(histories.select("sequence"))
    # The search also finds lines bought on one day, which are no sequence.
    found = found.where((F.size("sequence") >= 2) & F.forall("sequence", lambda day: F.size(day) == 1) & (F.col("freq") >= min_share * buyers - 1e-6))
    return found.select(F.flatten("sequence").alias("sequence"), F.col("freq").alias("customer_count"), (F.col("freq") / buyers).alias("share"))
