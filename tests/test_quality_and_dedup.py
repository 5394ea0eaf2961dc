"""Data-quality and deduplication operators on small made-up tables with odd rows,
checked against brute-force Python versions of the same rules."""

from collections import Counter
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from crankset import schemas
from crankset.operators import dedup
from crankset.operators.cleaning import tag_orphan_cascade
from crankset.plans import checks
from crankset.sources.tables import RetailTables
from tests import fixture_data

# Conflicting catalogue copies: a hot id 0, an exact repeat, a null cost, empty and
# null text, padded line names and a tie on price settled by cost and then brand.
CATALOGUE = [
    (0, "Solex", "Road", "high", "small", D("100.00"), D("80.00")),
    (0, "Solex", "Road", "high", "small", D("100.00"), None),
    (0, "Trek", "Road", "high", "small", D("100.00"), D("80.00")),
    (0, "", "Road", "high", "small", D("100.00"), D("80.00")),
    (0, None, "Road", "high", "small", D("100.00"), D("80.00")),
    (0, "Zed", "Road", "low", "small", D("99.99"), D("90.00")),
    (1, "A", "Road ", "low", "small", D("10.00"), D("5.00")),
    (1, "A", "Road ", "low", "small", D("10.00"), D("5.00")),
    (2, "B", " Road", "low", "small", D("20.00"), None),
    (3, "C", "Road", "medium", "medium", D("30.00"), D("10.00")),
    (3, "C", "road", "medium", "medium", D("31.00"), D("10.00")),
    (4, "", "", "", "", D("15.00"), None),
]


def _key(row):
    """Survivor order of the highest-price rule as a Python sort key."""
    def text(v):
        return (1, "") if v is None else (0, v)

    cost = row[6]
    return (-row[5], (1, 0) if cost is None else (0, -cost), *(text(v) for v in row[1:5]))


def brute_force_dedup(rows):
    best = {}
    for r in rows:
        if r[0] not in best or _key(r) < _key(best[r[0]]):
            best[r[0]] = r
    return sorted(best.values(), key=lambda r: r[0])


@pytest.fixture(scope="module")
def catalogue(spark):
    return spark.createDataFrame(CATALOGUE, schemas.PRODUCT)


def test_dedup_matches_brute_force(catalogue):
    got = sorted((tuple(r) for r in dedup.dedup_products(catalogue).collect()), key=lambda r: r[0])
    assert got == brute_force_dedup(CATALOGUE)
    # The empty brand sorts before every other value; the null brand after all of them.
    assert got[0][1] == ""


def test_dedup_is_idempotent_and_partition_independent(catalogue):
    once = dedup.dedup_products(catalogue)
    twice = dedup.dedup_products(once)
    shuffled = dedup.dedup_products(catalogue.repartition(5, F.rand(7)).orderBy(F.rand(3)))
    def multiset(df):
        return Counter(tuple(r) for r in df.collect())

    assert multiset(once) == multiset(twice) == multiset(shuffled)


def test_dedup_plan_limits_each_key_before_the_shuffle(catalogue):
    plan = dedup.dedup_products(catalogue)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_survivor_rule_impact(catalogue):
    got = {r.rule: r for r in dedup.survivor_rule_impact(catalogue, "Road", 5).collect()}
    assert got["highest_price"].product_count == got["lowest_price"].product_count == 5
    assert got["highest_price"].changed_products == 0
    # Ids 0 and 3 change survivor; the others have one distinct row.
    assert got["lowest_price"].changed_products == 2
    assert list(got["highest_price"].top_road_ids) == [0]
    assert list(got["lowest_price"].top_road_ids) == [0, 3]


def test_purge_keeps_multiplicity_on_both_sides(spark):
    raw = fixture_data.raw_tables(spark)
    doubled = RetailTables(raw.products, raw.customers, raw.orders.unionByName(raw.orders),
                           raw.items.unionByName(raw.items))
    orders, items = tag_orphan_cascade(doubled)
    assert Counter(r.removed for r in orders.collect()) == {False: 12, True: 6}
    assert Counter(r.removed for r in items.collect()) == {False: 24, True: 6}


def test_quality_report_counts_equal_their_sources(spark):
    raw = fixture_data.raw_tables(spark)
    report = {(r.check_kind, r.subject): r.failing_rows for r in checks.quality_checks_report(raw).collect()}
    links = {r.child_table + "." + r.child_column: r.unmatched + r.ambiguous
             for r in checks.check_relationship(raw).collect()}
    assert report[("relationship", "shop_order.customer_id->shopper.customer_id")] == links["shop_order.customer_id"] == 3
    assert report[("unique", "order_items(order_id,product_id)")] == 1
    assert report[("not_null", "shopper.dob")] == 1
