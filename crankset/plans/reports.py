"""The retail reports, each a function of the clean tables and its parameters.

Shared rules: revenue is ``quantity * list_price`` of the deduplicated product; an
Approved order has ``order_status`` exactly ``'Approved'``; text compares exactly (case
and white space matter); optional ``start``/``end`` dates bound ``order_date`` as
``start <= order_date < end``.

Lines reach orders through a join on ``order_id`` in every report except the two costly
ones, which use ``order_lines``; either way only lines of clean orders count.

Plan shape. Order lines are the largest table and ``product_id`` 0 holds about a tenth
of them, one reseller about 3% of the orders, one state two fifths of the customers. The
reports therefore aggregate lines to one row per product (or per customer and product)
*before* joining the product dimension where they can; where lines must meet the
catalogue row by row, and where customers meet their state, they go through
``join_per_key``, which deals each key over several tasks. Lines meet orders on
``order_id``, and per-customer totals are built per order first and then per customer, so
a hot customer's rows are combined map-side rather than in one task. Every join strategy
is left to AQE, which broadcasts a side only after measuring it at run time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crankset.functions.dates import in_calendar_year, in_half_open, one_year_before, whole_years
from crankset.operators.cleaning import order_lines
from crankset.operators.ranking import top_n
from crankset.operators.skew import join_per_key
from crankset.sources.tables import RetailTables

APPROVED = "Approved"
MASS_CUSTOMER = "Mass Customer"


def _revenue(quantity: str = "quantity", price: str = "list_price"):
    return F.col(quantity).cast("decimal(20,0)") * F.col(price)


def _approved(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("order_status") == APPROVED)


def units_per_product(t: RetailTables) -> DataFrame:
    """Total quantity per ``product_id`` over all clean lines, orders of any status."""
    return order_lines(t).groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("units"))


# ---------------------------------------------------------------- costly brands / products


def costly_brands(t: RetailTables, min_cost: Decimal, min_units: int) -> DataFrame:
    """Brands whose dearest product costs more than ``min_cost`` to make and whose
    products together sell at least ``min_units`` units.

    ``max_cost`` ignores null costs (a brand with only null costs has no row); ``units``
    counts every line of every product of the brand, 0 if none. Null brands are skipped.
    """
    per_brand = (
        t.products.where(F.col("brand").isNotNull())
        .join(units_per_product(t), "product_id", "left")
        .groupBy("brand")
        .agg(
            F.max("standard_cost").alias("max_cost"),
            F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
        )
    )
    return per_brand.where((F.col("max_cost") > F.lit(min_cost)) & (F.col("units") >= min_units))


def costly_products(t: RetailTables, min_cost: Decimal, min_units: int) -> DataFrame:
    """Products with at least one line, ``standard_cost > min_cost`` and
    ``units >= min_units``; a null cost never passes."""
    return (
        t.products.where(F.col("standard_cost") > F.lit(min_cost))
        .join(units_per_product(t), "product_id", "inner")
        .where(F.col("units") >= min_units)
        .select("product_id", "brand", "standard_cost", "units")
    )


# ---------------------------------------------------------------- daily online orders


def daily_online_orders(
    t: RetailTables, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Approved online orders and their distinct customers per order day.

    A null ``online_order`` is not online; ``'approved'`` or a null status is not
    Approved. Days without such orders are absent.
    """
    qualifying = t.orders.where(
        (F.col("online_order") == F.lit(True))
        & (F.col("order_status") == APPROVED)
        & in_half_open(F.col("order_date"), start, end)
    )
    return qualifying.groupBy("order_date").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.count_distinct("customer_id").alias("customer_count"),
    )


# ---------------------------------------------------------------- role ages


def role_ages(
    t: RetailTables,
    as_of: dt.date | None = None,
    roles: Sequence[tuple[str, str]] = (("IT", "Senior"), ("Financial Services", "Lead")),
) -> DataFrame:
    """Customers matching any ``(industry, title prefix)`` pair, with whole-year age.

    Industry compares exactly; the title prefix is case-sensitive on the raw text, so
    ``' Senior Analyst'`` fails and ``'Seniors Care Worker'`` passes. ``as_of`` defaults
    to the run date (``current_date``, fixed once per query).
    """
    selected = F.lit(False)
    for industry, prefix in roles:
        selected = selected | (
            (F.col("industry") == industry) & F.col("job_title").startswith(prefix)
        )
    day = F.lit(as_of) if as_of is not None else F.current_date()
    return t.customers.where(F.coalesce(selected, F.lit(False))).select(
        "customer_id", "industry", "job_title", whole_years(F.col("dob"), day).alias("age")
    )


# ---------------------------------------------------------------- industry-exclusive brands


def brands_exclusive_to_industry(
    t: RetailTables,
    include: str = "Financial Services",
    exclude: str = "IT",
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Brands bought by ``include`` customers that no ``exclude`` customer bought.

    A set difference: each brand once, sorted ascending by code point with a null
    brand last. Orders of any status count.
    """
    buyers = t.customers.where(F.col("industry").isin(include, exclude)).select("customer_id", "industry")
    orders = t.orders.where(in_half_open(F.col("order_date"), start, end)).select("order_id", "customer_id")
    order_industry = orders.join(buyers, "customer_id").select("order_id", "industry")
    product_industry = (
        t.items.select("order_id", "product_id").join(order_industry, "order_id").select("product_id", "industry")
        .distinct()
    )
    brand_industry = product_industry.join(t.products.select("product_id", "brand"), "product_id")
    flags = brand_industry.groupBy("brand").agg(
        F.max((F.col("industry") == include).cast("int")).alias("in_a"),
        F.max((F.col("industry") == exclude).cast("int")).alias("in_b"),
    )
    return (
        flags.where((F.col("in_a") == 1) & (F.col("in_b") == 0))
        .select("brand")
        .orderBy(F.col("brand").asc_nulls_last())
    )


# ---------------------------------------------------------------- top brands and their buyers


def brand_revenue(t: RetailTables) -> DataFrame:
    """Revenue per non-null brand over lines of Approved orders."""
    lines = t.items.join(_approved(t.orders).select("order_id"), "order_id", "left_semi")
    units = lines.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    return (
        units.join(t.products.where(F.col("brand").isNotNull()), "product_id")
        .groupBy("brand")
        .agg(F.sum(_revenue("units")).cast("decimal(38,2)").alias("revenue"))
    )


def top_brands_by_revenue(t: RetailTables, top_n_brands: int) -> DataFrame:
    """The ``top_n_brands`` brands by Approved revenue, ties by brand; ``brand_rank`` 1..n."""
    ranked = top_n(
        brand_revenue(t),
        [F.col("revenue").desc(), F.col("brand").asc()],
        top_n_brands,
        "brand_rank",
    )
    return ranked.select("brand", "revenue", "brand_rank")


def state_average_valuation(t: RetailTables) -> DataFrame:
    """Mean valuation per non-null state over all customers, buyers or not."""
    return (
        t.customers.where(F.col("state").isNotNull())
        .groupBy("state")
        .agg(
            F.count("valuation").cast("bigint").alias("customer_count"),
            F.sum("valuation").cast("decimal(38,2)").alias("valuation_sum"),
        )
        .withColumn(
            "avg_valuation",
            F.when(F.col("customer_count") > 0, F.col("valuation_sum").cast("double") / F.col("customer_count")),
        )
    )


def top_brand_buyers_above_state_avg(t: RetailTables, top_n_brands: int) -> DataFrame:
    """Active buyers of the top brands whose valuation beats their state's average.

    A customer is active for a brand when one of their Approved orders has a line of it.
    The state average covers every customer of the state with a valuation, buyers or
    not; it is compared exactly as ``valuation * count > sum``. States are very uneven in
    size, so customers meet the averages through the hot-key-aware join.
    """
    brands = top_brands_by_revenue(t, top_n_brands).select("brand")
    top_products = t.products.join(brands, "brand", "left_semi").select("product_id")
    approved = _approved(t.orders).select("order_id", "customer_id")
    top_lines = join_per_key(t.items.select("order_id", "product_id"), top_products, "product_id", "left_semi")
    active = top_lines.join(approved, "order_id").select("customer_id").distinct()
    averages = state_average_valuation(t).select("state", "customer_count", "valuation_sum")
    valued = t.customers.where(F.col("state").isNotNull() & F.col("valuation").isNotNull()).select(
        "customer_id", "state", "valuation"
    )
    above = join_per_key(valued, averages, "state", small=True).where(
        F.col("valuation") * F.col("customer_count") > F.col("valuation_sum")
    )
    return above.join(active, "customer_id", "left_semi").select("customer_id", "state", "valuation")


# ---------------------------------------------------------------- car owners without online orders


def _car_owners(t: RetailTables) -> DataFrame:
    return t.customers.where(
        (F.col("owns_car") == F.lit(True))
        & F.col("wealth_segment").isNotNull()
        & (F.col("wealth_segment") != MASS_CUSTOMER)
    ).select("customer_id")


def car_owners_without_online_orders(t: RetailTables, year: int = 2017) -> DataFrame:
    """Car owners outside Mass Customer with no online order dated in ``year``.

    Order status is ignored, a null ``online_order`` is not online, and customers with
    no orders qualify.
    """
    online = t.orders.where(
        (F.col("online_order") == F.lit(True)) & in_calendar_year(F.col("order_date"), year)
    ).select("customer_id").distinct()
    return _car_owners(t).join(online, "customer_id", "left_anti")


def car_owners_without_online_orders_trailing(t: RetailTables) -> DataFrame:
    """As above over the year up to the latest order date ``M``: ``M - 1 year < d <= M``.

    ``M`` is a scalar subquery over all clean orders, evaluated once and inlined.
    """
    latest = t.orders.agg(F.max("order_date")).scalar()
    online = t.orders.where(
        (F.col("online_order") == F.lit(True))
        & (F.col("order_date") > one_year_before(latest))
        & (F.col("order_date") <= latest)
    ).select("customer_id").distinct()
    return _car_owners(t).join(online, "customer_id", "left_anti")


# ---------------------------------------------------------------- buyers of top products


def top_products_in_line(t: RetailTables, line: str = "Road", top_n_products: int = 5) -> DataFrame:
    """The dearest ``top_n_products`` products of ``line``, ties by ``product_id``."""
    ranked = top_n(
        t.products.where(F.col("product_line") == line),
        [F.col("list_price").desc(), F.col("product_id").asc()],
        top_n_products,
        "product_rank",
    )
    return ranked.select("product_id", "brand", "list_price", "product_rank")


def _top_product_counts(t: RetailTables, industry: str, line: str, top_n_products: int) -> DataFrame:
    top = top_products_in_line(t, line, top_n_products).select("product_id")
    lines = join_per_key(t.items.select("order_id", "product_id"), top, "product_id", small=True)
    customers = t.customers.where(F.col("industry") == industry).select("customer_id")
    orders = t.orders.select("order_id", "customer_id").join(customers, "customer_id", "left_semi")
    return (
        lines.join(orders, "order_id")
        .select("customer_id", "product_id")
        .distinct()
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("product_count"))
    )


def buyers_of_exactly_k_top_products(
    t: RetailTables, industry: str = "IT", line: str = "Road", top_n_products: int = 5, k: int = 2
) -> DataFrame:
    """``industry`` customers who bought exactly ``k`` distinct top products of ``line``."""
    counts = _top_product_counts(t, industry, line, top_n_products)
    return counts.where(F.col("product_count") == k)


def buyers_of_at_least_k_top_products(
    t: RetailTables, industry: str = "IT", line: str = "Road", top_n_products: int = 5, k: int = 2
) -> DataFrame:
    """``industry`` customers who bought at least ``k`` distinct top products of ``line``."""
    counts = _top_product_counts(t, industry, line, top_n_products)
    return counts.where(F.col("product_count") >= k)


# ---------------------------------------------------------------- high-value customers


def high_value_customers(
    t: RetailTables,
    min_orders: int,
    min_revenue: Decimal,
    industries: Sequence[str] = ("IT", "Health"),
) -> DataFrame:
    """Customers of ``industries`` with at least ``min_orders`` Approved orders that
    have lines and at least ``min_revenue`` revenue from them, online or not.

    Totals are built per order first and then per customer, so a customer with many
    orders is combined map-side.
    """
    customers = t.customers.where(F.col("industry").isin(*industries)).select("customer_id", "industry")
    orders = _approved(t.orders).select("order_id", "customer_id").join(customers, "customer_id")
    # Most lines belong to other orders; only the rest need a price.
    lines = t.items.select("order_id", "product_id", "quantity").join(orders, "order_id")
    priced = join_per_key(lines, t.products.select("product_id", "list_price"), "product_id")
    per_order = (
        priced.groupBy("customer_id", "industry", "order_id")
        .agg(F.sum(_revenue()).alias("order_revenue"))
    )
    per_customer = per_order.groupBy("customer_id", "industry").agg(
        F.count(F.lit(1)).cast("bigint").alias("order_count"),
        F.sum("order_revenue").cast("decimal(38,2)").alias("revenue"),
    )
    return per_customer.where(
        (F.col("order_count") >= min_orders) & (F.col("revenue") >= F.lit(min_revenue))
    )


# ---------------------------------------------------------------- monthly revenue per line


def monthly_line_revenue(t: RetailTables) -> DataFrame:
    """Approved revenue per calendar month and product line.

    Lines meet the catalogue through the hot-key-aware join, then their orders on
    ``order_id``; totals are built per order first, so counting orders needs no
    distinct-count expansion of the lines.
    """
    approved = _approved(t.orders).select("order_id", F.trunc("order_date", "month").alias("month"))
    priced = join_per_key(
        t.items.select("order_id", "product_id", "quantity"),
        t.products.select("product_id", "product_line", "list_price"),
        "product_id",
    )
    per_order = (
        priced.join(approved, "order_id")
        .groupBy("month", "product_line", "order_id")
        .agg(F.sum("quantity").alias("units"), F.sum(_revenue()).alias("revenue"))
    )
    return per_order.groupBy("month", "product_line").agg(
        F.count(F.lit(1)).cast("bigint").alias("order_count"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
    )


# ---------------------------------------------------------------- recency, frequency, revenue


def customer_recency_frequency(t: RetailTables) -> DataFrame:
    """Per customer with Approved orders that have lines: the latest such order date, days
    from it to the latest order date of all clean orders, the number of those orders and
    their revenue -- the usual inputs of a customer segmentation.

    Totals are built per order first and then per customer, so a customer with many
    orders is combined map-side.
    """
    latest = t.orders.agg(F.max("order_date")).scalar()
    orders = _approved(t.orders).select("order_id", "customer_id", "order_date")
    priced = join_per_key(
        t.items.select("order_id", "product_id", "quantity"), t.products.select("product_id", "list_price"), "product_id"
    )
    per_order = (
        priced.join(orders, "order_id")
        .groupBy("customer_id", "order_id", "order_date")
        .agg(F.sum(_revenue()).alias("order_revenue"))
    )
    return per_order.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.count(F.lit(1)).cast("bigint").alias("order_count"),
        F.sum("order_revenue").cast("decimal(38,2)").alias("revenue"),
    ).select(
        "customer_id",
        "last_order_date",
        F.datediff(latest, F.col("last_order_date")).alias("recency_days"),
        "order_count",
        "revenue",
    )
