"""Cleaning: orphan removal and the derivation of the clean tables.

The clean tables are

* ``products``  -- one row per ``product_id``, highest price surviving,
* ``customers`` -- the customer master unchanged,
* ``orders``    -- order headers with exact repeats kept once, less orders of unknown customers,
* ``items``     -- order lines whose order is a clean order and whose product is in ``products``.

``clean_tables`` derives all four exactly. ``report_tables`` derives the same bundle for
the reports, lazily and without filtering the order lines: every report joins lines to
``products``, which drops lines of unknown products, and reaches orders either through
a join (which drops lines of removed orders) or through ``order_lines``. Skipping the
separate filters saves shuffles of the largest table -- one of them on ``product_id``,
where id 0 is hot -- before the lines are aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crankset.operators.dedup import dedup_products
from crankset.operators.skew import join_per_key
from crankset.sources.tables import RetailTables


def known_keys(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-null values of one key column, as a one-column DataFrame."""
    return df.select(column).where(F.col(column).isNotNull()).distinct()


def _with_key_in(rows: DataFrame, holders: DataFrame, key: str) -> DataFrame:
    """``rows`` whose ``key`` some row of ``holders`` has; repeats in either side are fine."""
    return rows.join(holders.select(key).where(F.col(key).isNotNull()), key, "left_semi").select(*rows.columns)


def clean_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders with exact repeats kept once, less orders whose customer is unknown.

    The customer link is checked first, on the raw rows. Both sides reach that join
    straight from a shuffle, so adaptive execution can split a reseller who places many
    orders. The repeats are then removed after a shuffle on all columns. It is asked for:
    Spark would otherwise remove them where the join left them, with all of a reseller's
    orders in one task that it could not split.
    """
    return _with_key_in(orders, customers, "customer_id").repartition(*orders.columns).distinct()


def lines_of_orders(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines whose ``order_id`` is held by ``orders``; repeated lines all stay.

    The order side is not reduced with ``distinct`` (clean orders hold each id once), so
    both sides reach the join straight from a shuffle and AQE can split a hot order.
    """
    return _with_key_in(items, orders, "order_id")


def lines_of_products(items: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines whose ``product_id`` is held by ``products``.

    Pass a stored or raw catalogue: a scan on that side lets adaptive execution split the
    lines of a hot id.
    """
    return _with_key_in(items, products, "product_id")


def clean_tables(raw: RetailTables) -> RetailTables:
    """The exact clean tables, as published by the load-clean-publish pipeline."""
    products = dedup_products(raw.products)
    orders = clean_orders(raw.orders, raw.customers)
    items = lines_of_orders(lines_of_products(raw.items, raw.products), orders)
    return RetailTables(products=products, customers=raw.customers, orders=orders, items=items)


def report_tables(raw: RetailTables) -> RetailTables:
    """Clean tables for the reports, derived lazily from the raw import.

    ``products``, ``customers`` and ``orders`` equal those of ``clean_tables``; ``items``
    is the raw order lines, marked as not yet checked against the orders.
    """
    products = dedup_products(raw.products)
    orders = clean_orders(raw.orders, raw.customers)
    return RetailTables(
        products=products, customers=raw.customers, orders=orders, items=raw.items, lines_checked=False
    )


def order_lines(t: RetailTables) -> DataFrame:
    """Lines whose order is in ``t.orders``; free when the bundle says they all are."""
    return t.items if t.lines_checked else lines_of_orders(t.items, t.orders)


def tag_orphan_cascade(raw: RetailTables) -> tuple[DataFrame, DataFrame]:
    """Mark each order and order line as kept or removed by the orphan purge.

    An order is removed, with all its copies, when its non-null customer id is unknown.
    A line is removed when no kept order holds its ``order_id`` or no catalogue row
    holds its ``product_id``. Both results carry every input row, repeats included,
    plus a boolean ``removed`` column.

    Few ids are missing from the catalogue: they are found from one row per product and
    line table, and lines are flagged against that small set. Only the join with the kept
    orders shuffles the lines.
    """
    customer_ids = known_keys(raw.customers, "customer_id").withColumn("__known", F.lit(True))
    orders = join_per_key(raw.orders, customer_ids, "customer_id", "left").select(
        *raw.orders.columns,
        (F.col("customer_id").isNotNull() & F.col("__known").isNull()).alias("removed"),
    )
    kept_order_ids = known_keys(orders.where(~F.col("removed")), "order_id").withColumn("__order_ok", F.lit(True))
    unknown_products = (
        known_keys(raw.items, "product_id")
        .join(raw.products.select("product_id"), "product_id", "left_anti")
        .withColumn("__unknown", F.lit(True))
    )
    flagged = raw.items.join(kept_order_ids, "order_id", "left").join(unknown_products, "product_id", "left")
    unusable = F.col("__order_ok").isNull() | F.col("product_id").isNull() | F.col("__unknown").isNotNull()
    return orders, flagged.select(*raw.items.columns, unusable.alias("removed"))
