"""Runnable jobs: each reads the raw tables from a data folder and returns its result.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds ``product.parquet``,
``shopper.parquet``, ``shop_order.parquet``, ``order_items.parquet`` and
``product_feed.parquet``. Reports run on the clean tables, derived lazily from the raw
ones (see ``crankset.operators.cleaning``). Jobs that write datasets write them to a new
folder under the cluster's shared folder (``spark.checkpoint.dir``) and return counts
read back from what they wrote.

The standard parameters of the reports are kept here, next to the jobs that use them;
``reference_sql`` renders the matching DuckDB statements with the same values.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from crankset.operators import quality
from crankset.operators.cleaning import clean_tables, report_tables
from crankset.operators.dedup import dedup_products, survivor_rule_impact
from crankset.operators.dependencies import column_dependencies
from crankset.plans import checks, customer_timing, forecast, publish, recommendations, reports, sales, segments, sequences
from crankset.plans import reference_sql as sqlref
from crankset.session import feed_dir, new_output_dir, small_task_session, stored
from crankset.sources.catalogue_csv import LINE_PATTERN, load_feed, quarantine_summary
from crankset.sources.tables import RetailTables, read_feed, read_raw, stream_feed, stream_table
from crankset.streaming.catalogue_history import follow_catalogue
from crankset.streaming.order_admission import admit_orders

# ---------------------------------------------------------------- standard parameters

COSTLY_BRANDS = {"min_cost": Decimal("1500.00"), "min_units": 10000}
COSTLY_PRODUCTS = {"min_cost": Decimal("1000.00"), "min_units": 100}
DAILY_ONLINE_ORDERS: dict = {}
ROLE_AGES: dict = {"as_of": None}
ROLE_AGES_AS_OF = {"as_of": dt.date(2017, 1, 1)}
BRANDS_EXCLUSIVE = {"include": "Financial Services", "exclude": "IT"}
TOP_BRANDS = {"top_n_brands": 3}
CAR_OWNERS = {"year": 2017}
TOP_PRODUCTS = {"line": "Road", "top_n_products": 5}
TOP_PRODUCT_BUYERS = {"industry": "IT", "line": "Road", "top_n_products": 5, "k": 2}
HIGH_VALUE = {"min_orders": 10, "min_revenue": Decimal("50000.00"), "industries": ("IT", "Health")}
FORECAST = {"start": dt.date(2017, 12, 1), "days": 31}
RECOMMENDED = {"n": 10}
SEQUENCES = {"min_share": 0.2}

# The twelve report variants with their parameters, as run on published clean tables.
STANDARD_REPORTS = {
    "costly_brands": (reports.costly_brands, COSTLY_BRANDS),
    "costly_products": (reports.costly_products, COSTLY_PRODUCTS),
    "daily_online_orders": (reports.daily_online_orders, DAILY_ONLINE_ORDERS),
    "role_ages": (reports.role_ages, ROLE_AGES),
    "role_ages_as_of": (reports.role_ages, ROLE_AGES_AS_OF),
    "brands_exclusive_to_industry": (reports.brands_exclusive_to_industry, BRANDS_EXCLUSIVE),
    "top_brand_buyers_above_state_avg": (reports.top_brand_buyers_above_state_avg, TOP_BRANDS),
    "car_owners_without_online_orders": (reports.car_owners_without_online_orders, CAR_OWNERS),
    "car_owners_without_online_orders_trailing": (reports.car_owners_without_online_orders_trailing, {}),
    "buyers_of_exactly_k_top_products": (reports.buyers_of_exactly_k_top_products, TOP_PRODUCT_BUYERS),
    "buyers_of_at_least_k_top_products": (reports.buyers_of_at_least_k_top_products, TOP_PRODUCT_BUYERS),
    "high_value_customers": (reports.high_value_customers, HIGH_VALUE),
}


def _raw(spark: SparkSession, data_dir: str) -> RetailTables:
    return read_raw(small_task_session(spark), data_dir)


def _clean(spark: SparkSession, data_dir: str) -> RetailTables:
    return report_tables(_raw(spark, data_dir))


def _report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    fn, params = STANDARD_REPORTS[name]
    return fn(_clean(spark, data_dir), **params)


# ---------------------------------------------------------------- load, publish, clean


def csv_typed_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the catalogue feed; write typed rows and quarantined lines; return typed rows."""
    return load_feed(spark, read_feed(spark, data_dir), new_output_dir(spark, "csv_typed_load"))


def publish_curated_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw catalogue and its deduplicated copy; return each layer's row count."""
    raw = _raw(spark, data_dir)
    return publish.publish_curated(spark, raw.products, new_output_dir(spark, "publish_curated"))


def purge_orphans_cascade_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge orphan orders and stranded lines into new datasets; return kept/removed counts."""
    return publish.purge_orphans_cascade(
        spark, _raw(spark, data_dir), new_output_dir(spark, "purge_orphans_cascade")
    )


def load_clean_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish validated clean tables; return raw, clean and removed rows per table."""
    spark = small_task_session(spark)
    return publish.load_clean_publish(
        spark, read_raw(spark, data_dir), new_output_dir(spark, "load_clean_publish")
    )


def run_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the clean tables, then run the twelve reports on them and write each."""
    spark = small_task_session(spark)
    published = new_output_dir(spark, "load_clean_publish")
    publish.load_clean_publish(spark, read_raw(spark, data_dir), published)
    return publish.run_reports(spark, published, new_output_dir(spark, "run_reports"), STANDARD_REPORTS)


# ---------------------------------------------------------------- data quality


def duplicate_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue ids held by two or more raw rows."""
    return quality.duplicate_keys(_raw(spark, data_dir).products, ["product_id"])


def dedup_by_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One catalogue row per id, the highest-price copy surviving."""
    return dedup_products(_raw(spark, data_dir).products)


def check_unique_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each raw table's key identifies its rows."""
    return checks.check_unique(_raw(spark, data_dir))


def check_not_null_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls in every column of the four raw tables."""
    return checks.check_not_null(_raw(spark, data_dir))


def check_relationship_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched, unmatched, ambiguous and null-key child rows of the three table links."""
    return checks.check_relationship(_raw(spark, data_dir))


def quality_checks_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniqueness, null and relationship findings on the raw tables in one shape."""
    return checks.quality_checks_report(_raw(spark, data_dir))


def find_orphans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows whose customer is missing from the customer master."""
    raw = _raw(spark, data_dir)
    return quality.find_orphans(raw.orders, raw.customers, "customer_id")


def orphan_incident_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per missing customer: orders, order rows, order lines and date range."""
    raw = _raw(spark, data_dir)
    return quality.orphan_incident_summary(raw.orders, raw.customers, raw.items)


def enforce_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six key constraints checked on the raw tables (which are expected to fail)."""
    return publish.enforce_keys(_raw(spark, data_dir))


def duplicate_product_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the copies of each repeated catalogue id disagree."""
    return quality.duplicate_conflicts(_raw(spark, data_dir).products)


def survivor_rule_impact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest-price versus lowest-price survivor rules: totals, changed ids, top Road ids."""
    return survivor_rule_impact(_raw(spark, data_dir).products)


# ---------------------------------------------------------------- reports


def costly_brands_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brands with a high unit cost and many units sold (standard thresholds)."""
    return _report(spark, data_dir, "costly_brands")


def costly_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with a high unit cost and many units sold (standard thresholds)."""
    return _report(spark, data_dir, "costly_products")


def daily_online_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved online orders and distinct customers per order day."""
    return _report(spark, data_dir, "daily_online_orders")


def role_ages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Senior IT and Lead Financial Services staff with whole-year age today."""
    return _report(spark, data_dir, "role_ages")


def role_ages_as_of_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Senior IT and Lead Financial Services staff with whole-year age on 2017-01-01."""
    return _report(spark, data_dir, "role_ages_as_of")


def brands_exclusive_to_industry_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brands bought by Financial Services customers that no IT customer bought, sorted."""
    return _report(spark, data_dir, "brands_exclusive_to_industry")


def top_brand_buyers_above_state_avg_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active buyers of the top three brands whose valuation beats their state's average."""
    return _report(spark, data_dir, "top_brand_buyers_above_state_avg")


def car_owners_without_online_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Car owners outside Mass Customer with no online order in 2017.

    Read from the raw tables: repeated orders and orders of unknown customers cannot
    change which customers have none.
    """
    return reports.car_owners_without_online_orders(_raw(spark, data_dir), **CAR_OWNERS)


def car_owners_without_online_orders_trailing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Car owners outside Mass Customer with no online order in the year up to the latest order."""
    return _report(spark, data_dir, "car_owners_without_online_orders_trailing")


def buyers_of_exactly_k_top_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """IT customers who bought exactly two of the five dearest Road products."""
    return _report(spark, data_dir, "buyers_of_exactly_k_top_products")


def buyers_of_at_least_k_top_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """IT customers who bought at least two of the five dearest Road products."""
    return _report(spark, data_dir, "buyers_of_at_least_k_top_products")


def high_value_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """IT and Health customers with many Approved orders and high revenue (standard thresholds)."""
    return _report(spark, data_dir, "high_value_customers")


def top_brands_by_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three brands with the highest Approved revenue, ranked."""
    return reports.top_brands_by_revenue(_clean(spark, data_dir), **TOP_BRANDS)


def top_products_in_line_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five dearest Road products, ranked."""
    return reports.top_products_in_line(_clean(spark, data_dir), **TOP_PRODUCTS)


def state_average_valuation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average customer valuation per state over all customers."""
    return reports.state_average_valuation(_clean(spark, data_dir))


def orders_without_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order headers that no order line refers to."""
    raw = _raw(spark, data_dir)
    return quality.orders_without_lines(raw.orders, raw.items)


def category_spelling_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical values stored in several spellings."""
    return checks.category_spelling_variants(_raw(spark, data_dir))


def quarantine_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed catalogue export lines per file and reason."""
    return quarantine_summary(read_feed(spark, data_dir))


def monthly_line_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved revenue per month and product line."""
    return reports.monthly_line_revenue(_clean(spark, data_dir))


def customer_recency_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, order count and revenue per customer from Approved orders."""
    return reports.customer_recency_frequency(_clean(spark, data_dir))


# ---------------------------------------------------------------- catalogue history, sales and segments


def catalogue_change_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalogue exports as a stream and return every product's successive versions.

    A run for the same folder goes on where the last one ended, or stopped.
    """
    out_dir = feed_dir(spark, "catalogue_change_history", data_dir)
    return follow_catalogue(spark, stream_feed(spark, data_dir), f"{out_dir}/lines", f"{out_dir}/progress")


def admit_streamed_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read customers, orders and lines as streams; return which orders are admitted and what the others lack.

    A run for the same folder goes on where the last one ended, or stopped.
    """
    out_dir = feed_dir(spark, "admit_streamed_orders", data_dir)
    streams = (stream_table(spark, data_dir, name) for name in ("shopper", "shop_order", "order_items"))
    return admit_orders(*streams, f"{out_dir}/tables", f"{out_dir}/progress").status()


def publish_sales_mart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one wide table of clean order lines; return its rows."""
    return sales.publish_sales_mart(spark, _clean(spark, data_dir), new_output_dir(spark, "publish_sales_mart"))


def products_bought_together_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products bought in the same order at least twice, with their lift."""
    return sales.products_bought_together(stored(sales.baskets(clean_tables(_raw(spark, data_dir))), "baskets"))


def _customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored(reports.customer_recency_frequency(_clean(spark, data_dir)), "customer_activity")


def customer_rfm_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores from 1 to 5 on recency, order frequency and revenue for every buying customer."""
    return segments.customer_rfm_scores(_customer_activity(spark, data_dir))


def predict_high_value_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that a customer's profile brings high revenue, for every customer."""
    return segments.predict_high_value_customers(_raw(spark, data_dir).customers, _customer_activity(spark, data_dir))


# ---------------------------------------------------------------- timing, sequences and forecasts


def products_under_several_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products entered in the catalogue under several ids."""
    return quality.products_under_several_ids(_raw(spark, data_dir).products)


def catalogue_dependencies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns of the raw catalogue determine others, and how many rows break each rule."""
    return column_dependencies(_raw(spark, data_dir).products, max_breaking=0.3)


def _clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = _clean(spark, data_dir).orders
    return stored(orders.select("order_id", "customer_id", "order_date"), "clean_orders")


def time_to_next_order_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of customers who order again within so many days."""
    return customer_timing.time_to_next_order(_clean_orders(spark, data_dir))


def active_customers_by_period_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Different customers per period of whole months, from one small stored summary per day."""
    out_dir = new_output_dir(spark, "active_customers_by_period")
    return customer_timing.active_customers_by_period(spark, _clean(spark, data_dir).orders, out_dir)


def purchase_sequences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product lines that a fifth of the buyers bought one after another."""
    return sequences.purchase_sequences(sequences.lines_by_day(clean_tables(_raw(spark, data_dir))), **SEQUENCES)


def forecast_daily_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders to expect per state and day in December 2017, from those before."""
    return forecast.forecast_daily_orders(_clean_orders(spark, data_dir), _raw(spark, data_dir).customers, **FORECAST)


def recommend_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten products for each customer to buy next, learnt from purchases before December 2017."""
    t = clean_tables(_raw(spark, data_dir))
    bought = stored(recommendations.purchases(t, FORECAST["start"]), "purchases")
    return recommendations.recommend_products(bought, t.products, **RECOMMENDED)


# Every job by name, for the command line.
JOBS = {
    "csv_typed_load": csv_typed_load_job,
    "publish_curated": publish_curated_job,
    "purge_orphans_cascade": purge_orphans_cascade_job,
    "load_clean_publish": load_clean_publish_job,
    "run_reports": run_reports_job,
    "duplicate_keys": duplicate_keys_job,
    "dedup_by_key": dedup_by_key_job,
    "check_unique": check_unique_job,
    "check_not_null": check_not_null_job,
    "check_relationship": check_relationship_job,
    "quality_checks_report": quality_checks_report_job,
    "find_orphans": find_orphans_job,
    "orphan_incident_summary": orphan_incident_summary_job,
    "enforce_keys": enforce_keys_job,
    "duplicate_product_conflicts": duplicate_product_conflicts_job,
    "survivor_rule_impact": survivor_rule_impact_job,
    "costly_brands": costly_brands_job,
    "costly_products": costly_products_job,
    "daily_online_orders": daily_online_orders_job,
    "role_ages": role_ages_job,
    "role_ages_as_of": role_ages_as_of_job,
    "brands_exclusive_to_industry": brands_exclusive_to_industry_job,
    "top_brand_buyers_above_state_avg": top_brand_buyers_above_state_avg_job,
    "car_owners_without_online_orders": car_owners_without_online_orders_job,
    "car_owners_without_online_orders_trailing": car_owners_without_online_orders_trailing_job,
    "buyers_of_exactly_k_top_products": buyers_of_exactly_k_top_products_job,
    "buyers_of_at_least_k_top_products": buyers_of_at_least_k_top_products_job,
    "high_value_customers": high_value_customers_job,
    "top_brands_by_revenue": top_brands_by_revenue_job,
    "top_products_in_line": top_products_in_line_job,
    "state_average_valuation": state_average_valuation_job,
    "orders_without_lines": orders_without_lines_job,
    "category_spelling_variants": category_spelling_variants_job,
    "quarantine_summary": quarantine_summary_job,
    "monthly_line_revenue": monthly_line_revenue_job,
    "customer_recency_frequency": customer_recency_frequency_job,
    "catalogue_change_history": catalogue_change_history_job,
    "publish_sales_mart": publish_sales_mart_job,
    "products_bought_together": products_bought_together_job,
    "customer_rfm_scores": customer_rfm_scores_job,
    "predict_high_value_customers": predict_high_value_customers_job,
    "admit_streamed_orders": admit_streamed_orders_job,
    "products_under_several_ids": products_under_several_ids_job,
    "catalogue_dependencies": catalogue_dependencies_job,
    "recommend_products": recommend_products_job,
    "time_to_next_order": time_to_next_order_job,
    "active_customers_by_period": active_customers_by_period_job,
    "purchase_sequences": purchase_sequences_job,
    "forecast_daily_orders": forecast_daily_orders_job,
}


# ---------------------------------------------------------------- reference statements


def report_sql() -> dict[str, str]:
    """DuckDB statements of the twelve reports with the standard parameters."""
    r = sqlref
    return {
        "costly_brands": r.render("plans/costly_brands.sql", **COSTLY_BRANDS),
        "costly_products": r.render("plans/costly_products.sql", **COSTLY_PRODUCTS),
        "daily_online_orders": r.render("plans/daily_online_orders.sql", **DAILY_ONLINE_ORDERS),
        "role_ages": r.role_ages_sql(ROLE_AGES["as_of"]),
        "role_ages_as_of": r.role_ages_sql(ROLE_AGES_AS_OF["as_of"]),
        "brands_exclusive_to_industry": r.render("plans/brands_exclusive_to_industry.sql", **BRANDS_EXCLUSIVE),
        "top_brand_buyers_above_state_avg": r.render(
            "plans/top_brand_buyers_above_state_avg.sql", top_n=TOP_BRANDS["top_n_brands"]
        ),
        "car_owners_without_online_orders": r.render("plans/car_owners_without_online_orders.sql", **CAR_OWNERS),
        "car_owners_without_online_orders_trailing": r.render(
            "plans/car_owners_without_online_orders_trailing.sql"
        ),
        "buyers_of_exactly_k_top_products": r.buyers_of_top_products_sql(
            TOP_PRODUCT_BUYERS["industry"], TOP_PRODUCT_BUYERS["line"], TOP_PRODUCT_BUYERS["top_n_products"],
            TOP_PRODUCT_BUYERS["k"], at_least=False,
        ),
        "buyers_of_at_least_k_top_products": r.buyers_of_top_products_sql(
            TOP_PRODUCT_BUYERS["industry"], TOP_PRODUCT_BUYERS["line"], TOP_PRODUCT_BUYERS["top_n_products"],
            TOP_PRODUCT_BUYERS["k"], at_least=True,
        ),
        "high_value_customers": r.high_value_customers_sql(
            HIGH_VALUE["industries"], HIGH_VALUE["min_orders"], HIGH_VALUE["min_revenue"]
        ),
    }


def reference_sql() -> dict[str, str]:
    """DuckDB statements for every job whose result SQL can state."""
    r = sqlref
    out = report_sql()
    out.update(
        {
            "top_brands_by_revenue": r.render("plans/top_brands_by_revenue.sql", top_n=TOP_BRANDS["top_n_brands"]),
            "top_products_in_line": r.render(
                "plans/top_products_in_line.sql", line=TOP_PRODUCTS["line"], top_n=TOP_PRODUCTS["top_n_products"]
            ),
            "state_average_valuation": r.render("plans/state_average_valuation.sql"),
            "csv_typed_load": r.render("sources/csv_typed_load.sql", line_pattern=LINE_PATTERN),
            "publish_curated": r.render("plans/publish_curated.sql"),
            "duplicate_keys": r.render("operators/duplicate_keys.sql"),
            "dedup_by_key": r.render("operators/dedup_by_key.sql"),
            "check_unique": r.render("operators/check_unique.sql"),
            "check_not_null": r.render("operators/check_not_null.sql"),
            "check_relationship": r.render("operators/check_relationship.sql"),
            "find_orphans": r.render("operators/find_orphans.sql"),
            "purge_orphans_cascade": r.render("plans/purge_orphans_cascade.sql"),
            "enforce_keys": r.render("operators/enforce_keys.sql"),
            "load_clean_publish": r.render("plans/load_clean_publish.sql"),
            "quality_checks_report": r.quality_checks_report_sql(),
            "orphan_incident_summary": r.render("operators/orphan_incident_summary.sql"),
            "duplicate_product_conflicts": r.render("operators/duplicate_product_conflicts.sql"),
            "survivor_rule_impact": r.render("operators/survivor_rule_impact.sql"),
            "run_reports": r.run_reports_sql(report_sql()),
            "orders_without_lines": r.render("operators/orders_without_lines.sql"),
            "category_spelling_variants": r.render("operators/category_spelling_variants.sql"),
            "quarantine_summary": r.render("sources/quarantine_summary.sql", line_pattern=LINE_PATTERN),
            "monthly_line_revenue": r.render("plans/monthly_line_revenue.sql"),
            "customer_recency_frequency": r.render("plans/customer_recency_frequency.sql"),
            "publish_sales_mart": r.render("plans/publish_sales_mart.sql"),
            "products_bought_together": r.render("plans/products_bought_together.sql"),
            "customer_rfm_scores": r.customer_rfm_scores_sql(),
            "admit_streamed_orders": r.render("streaming/admit_streamed_orders.sql"),
            "products_under_several_ids": r.products_under_several_ids_sql(quality.BLANKS),
            "time_to_next_order": r.render("plans/time_to_next_order.sql"),
            "purchase_sequences": r.render("plans/purchase_sequences.sql", **SEQUENCES),
            "catalogue_change_history": r.catalogue_change_history_sql(LINE_PATTERN),
        }
    )
    return out
