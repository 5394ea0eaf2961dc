"""Keep one row per key, chosen by a total order the caller states.

``dropDuplicates`` keeps an arbitrary row, and the catalogue's copies of an id disagree
on price, cost and brand, so the survivor must come from an explicit order that ends in
every column. Rows that still tie are equal in all columns and interchangeable, so the
result does not depend on input order or partitioning.

The window below is filtered to its first row, which Spark turns into a partial
``WindowGroupLimit`` before the shuffle: each map task forwards at most one row per
key, so a hot id (id 0 holds a tenth of the catalogue) never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TEXT_COLUMNS = ("brand", "product_line", "product_class", "product_size")

def highest_price_first() -> list[Column]:
    """Survivor order of a repeated catalogue id: highest list price, then highest cost
    (a null cost ranks below every value), then the smallest text values by code point,
    with null after every value and the empty string before every other value."""
    return [
        F.col("list_price").desc_nulls_last(),
        F.col("standard_cost").desc_nulls_last(),
        *(F.col(c).asc_nulls_last() for c in TEXT_COLUMNS),
    ]


def lowest_price_first() -> list[Column]:
    """The opposite price rule, kept for comparing survivor rules: lowest list price,
    then lowest cost with nulls last, then the same text order."""
    return [
        F.col("list_price").asc_nulls_last(),
        F.col("standard_cost").asc_nulls_last(),
        *(F.col(c).asc_nulls_last() for c in TEXT_COLUMNS),
    ]


def dedup_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """One row per distinct ``keys`` value: the first row under ``order_by``.

    ``order_by`` should be a total order over the non-key columns; rows it cannot tell
    apart should be identical. Null keys form one group, as in ``GROUP BY``.
    """
    rank = "__survivor_rank"
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank, F.row_number().over(window)).where(F.col(rank) == 1).drop(rank)


def dedup_products(product: DataFrame, order_by: Sequence[Column] | None = None) -> DataFrame:
    """Deduplicate the catalogue by ``product_id`` (highest price survives by default)."""
    return dedup_by_key(product, ["product_id"], order_by if order_by is not None else highest_price_first())


def _top_ids(survivors: DataFrame, line: str, n: int) -> DataFrame:
    """Ids of the ``n`` dearest survivors of ``line`` as one ordered array."""
    best = survivors.where(F.col("product_line") == line).orderBy(
        F.col("list_price").desc(), F.col("product_id").asc()
    ).limit(n)
    ordered = F.sort_array(
        F.collect_list(F.struct((-F.col("list_price")).alias("neg_price"), F.col("product_id").alias("id")))
    )
    return best.agg(F.transform(ordered, lambda s: s["id"]).alias("top_road_ids"))


def survivor_rule_impact(product: DataFrame, line: str = "Road", top_n: int = 5) -> DataFrame:
    """Compare the highest-price and lowest-price survivor rules.

    One row per rule: ``product_count``, ``list_price_sum``, ``changed_products`` (ids
    whose survivor differs in any column from the highest-price survivor) and
    ``top_road_ids`` (the ``top_n`` dearest survivors of ``line``, best first).
    """
    rules = {
        "highest_price": dedup_products(product, highest_price_first()),
        "lowest_price": dedup_products(product, lowest_price_first()),
    }
    high = rules["highest_price"]
    columns = [c for c in product.columns if c != "product_id"]
    rows = None
    for rule, survivors in rules.items():
        if rule == "highest_price":
            changed = F.lit(0).cast("bigint")
        else:
            same = F.lit(True)
            for c in columns:
                same = same & F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
            changed = (
                high.alias("a").join(survivors.alias("b"), "product_id").where(~same).select(F.count(F.lit(1)))
                .scalar().cast("bigint")
            )
        totals = survivors.agg(
            F.count(F.lit(1)).cast("bigint").alias("product_count"),
            F.sum("list_price").cast("decimal(38,2)").alias("list_price_sum"),
        )
        top_ids = _top_ids(survivors, line, top_n).scalar()
        row = totals.select(
            F.lit(rule).alias("rule"),
            "product_count",
            "list_price_sum",
            changed.alias("changed_products"),
            F.coalesce(top_ids, F.array().cast("array<bigint>")).alias("top_road_ids"),
        )
        rows = row if rows is None else rows.unionByName(row)
    return rows
