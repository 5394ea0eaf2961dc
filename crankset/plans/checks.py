"""The fixed data-quality checks on the raw retail tables.

Uniqueness of each table's key, nulls in every column, and the three links between the
tables, each as its own report and all together in one shape.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crankset.operators import quality
from crankset.sources.tables import RetailTables

# (table, key columns) whose uniqueness is checked.
UNIQUE_KEYS = (
    ("product", ("product_id",)),
    ("shopper", ("customer_id",)),
    ("shop_order", ("order_id",)),
    ("order_items", ("order_id", "product_id")),
)

# (child table, child column, parent table, parent column) links between the tables.
LINKS = (
    ("shop_order", "customer_id", "shopper", "customer_id"),
    ("order_items", "order_id", "shop_order", "order_id"),
    ("order_items", "product_id", "product", "product_id"),
)


# Categorical columns whose values should have one spelling each.
CATEGORY_COLUMNS = (
    ("product", ("product_line", "product_class", "product_size")),
    ("shopper", ("gender", "job_title", "industry", "wealth_segment", "state")),
    ("shop_order", ("order_status",)),
)


def _by_name(raw: RetailTables) -> dict[str, DataFrame]:
    return {"product": raw.products, "shopper": raw.customers, "shop_order": raw.orders, "order_items": raw.items}


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def key_counts(raw: RetailTables) -> dict[tuple[str, tuple[str, ...]], DataFrame]:
    """Per-key row counts for every key the fixed checks look at, built once.

    Checks that use the same table and key share one count DataFrame, so in one report
    they share its shuffle. Single-column counts are taken from the table itself: lines
    arrive roughly in order, so the partial aggregate shrinks them well before the
    shuffle, which deriving them from the near-unique (order, product) pairs would not.
    """
    t = _by_name(raw)
    wanted = {(table, tuple(keys)) for table, keys in UNIQUE_KEYS}
    wanted |= {(c, (cc,)) for c, cc, _, _ in LINKS} | {(p, (pc,)) for _, _, p, pc in LINKS}
    return {(table, keys): quality.key_counts(t[table], list(keys)) for table, keys in sorted(wanted)}


def check_unique(raw: RetailTables, counts=None) -> DataFrame:
    """Whether each raw table's key identifies its rows."""
    counts = counts or key_counts(raw)
    return _union([quality.unique_from_counts(counts[(t, keys)], list(keys), t) for t, keys in UNIQUE_KEYS])


def check_not_null(raw: RetailTables) -> DataFrame:
    """Nulls in every column of the four raw tables."""
    return _union([quality.check_not_null(df, name) for name, df in _by_name(raw).items()])


def check_relationship(raw: RetailTables, counts=None) -> DataFrame:
    """Matched, unmatched, ambiguous and null-key child rows of the three links."""
    counts = counts or key_counts(raw)
    return _union(
        [
            quality.relationship_from_counts(counts[(c, (cc,))], cc, counts[(p, (pc,))], pc, c, p)
            for c, cc, p, pc in LINKS
        ]
    )


def quality_checks_report(raw: RetailTables) -> DataFrame:
    """All findings of the three checks as ``check_kind``, ``subject``, ``failing_rows``, ``passed``."""
    counts = key_counts(raw)
    unique = check_unique(raw, counts).select(
        F.lit("unique").alias("check_kind"),
        F.concat("table_name", F.lit("("), "key_columns", F.lit(")")).alias("subject"),
        F.col("surplus_rows").alias("failing_rows"),
    )
    nulls = check_not_null(raw).select(
        F.lit("not_null").alias("check_kind"),
        F.concat("table_name", F.lit("."), "column_name").alias("subject"),
        F.col("null_count").alias("failing_rows"),
    )
    links = check_relationship(raw, counts).select(
        F.lit("relationship").alias("check_kind"),
        F.concat_ws("", "child_table", F.lit("."), "child_column", F.lit("->"), "parent_table", F.lit("."),
                    "parent_column").alias("subject"),
        (F.col("unmatched") + F.col("ambiguous")).alias("failing_rows"),
    )
    return _union([unique, nulls, links]).withColumn("passed", F.col("failing_rows") == 0)


def category_spelling_variants(raw: RetailTables) -> DataFrame:
    """Categorical values stored in several spellings that differ only by case or
    surrounding spaces, such as ``'Road'``, ``'road'`` and ``' Road'``."""
    tables = _by_name(raw)
    return _union([quality.spelling_variants(tables[t], t, list(cols)) for t, cols in CATEGORY_COLUMNS])
