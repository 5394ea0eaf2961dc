"""Summaries, sales tables and segments on small made-up data, with results worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest

from crankset import schemas
from crankset.operators.cleaning import clean_tables
from crankset.plans import reports, segments
from crankset.sources.catalogue_csv import quarantine_summary
from crankset.streaming.catalogue_history import follow_catalogue, product_versions
from tests import fixture_data
from tests.test_catalogue_csv import HEADER, LINES


@pytest.fixture(scope="module")
def raw(spark):
    return fixture_data.raw_tables(spark)


@pytest.fixture(scope="module")
def t(raw):
    return clean_tables(raw)


@pytest.fixture(scope="module")
def activity(t):
    return reports.customer_recency_frequency(t)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_quarantine_summary_names_each_reason(spark):
    feed = spark.createDataFrame([("a.csv", i + 1, line) for i, line in enumerate(LINES)], schemas.PRODUCT_FEED)
    assert rows(quarantine_summary(feed)) == [
        ("a.csv", "field_count_or_quoting", 3, 8),
        ("a.csv", "list_price", 5, 11),
        ("a.csv", "product_id", 2, 10),
        ("a.csv", "standard_cost", 1, 15),
    ]


def test_monthly_line_revenue_counts_approved_orders_once(t):
    assert rows(reports.monthly_line_revenue(t)) == [
        (dt.date(2016, 12, 1), "Road", 1, 1, D("600.00")),
        (dt.date(2016, 12, 1), "Standard", 1, 5, D("250.00")),
        (dt.date(2017, 1, 1), "Road", 3, 12, D("5600.00")),
        (dt.date(2017, 6, 1), "Road", 1, 2, D("1000.00")),
    ]


def test_recency_is_measured_from_the_latest_order_of_any_status(activity):
    assert rows(activity) == [
        (1, dt.date(2017, 1, 5), 148, 2, D("2200.00")),
        (2, dt.date(2017, 1, 5), 148, 1, D("3400.00")),
        (3, dt.date(2016, 12, 31), 153, 1, D("850.00")),
        (5, dt.date(2017, 6, 1), 1, 1, D("1000.00")),
    ]


def test_scores_count_strictly_worse_buyers(activity):
    assert rows(segments.customer_rfm_scores(activity)) == [(1, 2, 4, 3), (2, 2, 1, 4), (3, 1, 1, 1), (5, 4, 1, 2)]


def test_scores_equal_ranking_everyone(spark):
    # Amounts on both sides of every change of length, and negative ones.
    cents = sorted({s * (10**k + d) for k in range(2, 9) for d in (-1, 0, 1, 37) for s in (1, 1, -1)})
    amounts = [D(c).scaleb(-2) for c in cents for _ in range(1 + c % 3)]
    buyers = [(i, i % 4, 7, x) for i, x in enumerate(amounts)]
    schema = "customer_id bigint, recency_days int, order_count bigint, revenue decimal(38,2)"
    found = {r.customer_id: tuple(r)[1:] for r in segments.customer_rfm_scores(spark.createDataFrame(buyers, schema)).collect()}
    n = len(buyers)
    for i, recency, _, revenue in buyers:
        worse = sum(b[1] > recency for b in buyers), 0, sum(b[3] < revenue for b in buyers)
        assert found[i] == tuple(1 + 5 * w // n for w in worse)


def test_high_value_buyers_exceed_the_average(t, activity):
    found = {r.customer_id: r for r in segments.predict_high_value_customers(t.customers, activity).collect()}
    assert {i: r.is_high_value for i, r in found.items()} == {1: True, 2: True, 3: False, 4: None, 5: False, 6: None}
    assert all(0 <= r.probability <= 1 for r in found.values())
    one_buyer = segments.predict_high_value_customers(t.customers, activity.where("customer_id = 1"))
    assert all(r.probability < 0.5 for r in one_buyer.collect())
    nobody = segments.predict_high_value_customers(t.customers, activity.where("false")).collect()
    assert len(nobody) == 6 and all(r.is_high_value is None and r.probability is None for r in nobody)


def test_probabilities_match_the_share_of_each_group(spark, test_data_dir):
    from crankset.plans import jobs

    data_dir = f"{test_data_dir}/sf0.1"
    found = jobs.predict_high_value_customers_job(spark, data_dir).toPandas()
    people = spark.read.parquet(f"{data_dir}/shopper.parquet").toPandas()
    buyers = people.merge(found.dropna(subset=["is_high_value"]), on="customer_id")
    assert len(found) == len(people) and found.probability.between(0, 1).all()
    for column in ("industry", "wealth_segment", "state"):
        for _, group in buyers.groupby(column):
            if len(group) >= 1000:
                assert abs(group.probability.mean() - group.is_high_value.astype(float).mean()) < 0.01
    profile = ["dob", "gender", "industry", "wealth_segment", "owns_car", "tenure", "state", "valuation"]
    assert (people.merge(found, on="customer_id").groupby(profile, dropna=False).probability.nunique() == 1).all()


def _line(file_name, line_no, brand, price="12.5", product_id=1):
    return (file_name, line_no, product_id, brand, "Road", "low", "small", D(price), None)


def test_versions_begin_where_a_field_changes(spark):
    lines = [
        _line("b.csv", 2, ""), _line("a.csv", 10, None), _line("a.csv", 2, "Trek"), _line("a.csv", 9, "Trek", "12.50"),
        _line("a.csv", 11, None), _line("b.csv", 3, "Trek"), _line("b.csv", 3, "Trek"), _line("a.csv", 4, "Solex", product_id=2),
    ]
    found = product_versions(spark.createDataFrame(lines, schemas.FEED_PRODUCT)).collect()
    assert sorted((r.product_id, r.version, r.file_name, r.line_no, r.brand, r.is_current) for r in found) == [
        (1, 1, "a.csv", 2, "Trek", False), (1, 2, "a.csv", 10, None, False), (1, 3, "b.csv", 2, "", False),
        (1, 4, "b.csv", 3, "Trek", True), (2, 1, "a.csv", 4, "Solex", True),
    ]


def test_versions_of_one_product_over_many_parts(spark):
    prices = [str(1 + i // 7 % 5) for i in range(3000)]
    lines = [_line(f"{i // 100:03}.csv", i % 100 + 2, "Trek", price) for i, price in enumerate(prices)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = product_versions(spark.createDataFrame(lines, schemas.FEED_PRODUCT)).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    found = sorted(found, key=lambda r: r.version)
    begun = [i for i in range(3000) if i % 7 == 0]
    assert [(r.version, r.file_name, r.line_no) for r in found] == [(k + 1, f"{i // 100:03}.csv", i % 100 + 2) for k, i in enumerate(begun)]
    assert [r.version for r in found if r.is_current] == [len(begun)]


def test_history_goes_on_after_a_stop(spark, tmp_path):
    landing, out, progress = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "progress")

    def arrive(name, *lines):
        feed = [(name, i + 1, line) for i, line in enumerate((HEADER, *lines))]
        spark.createDataFrame(feed, schemas.PRODUCT_FEED).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(schemas.PRODUCT_FEED).parquet(landing)
        return rows(follow_catalogue(spark, stream, out, progress).select("version", "file_name", "brand", "is_current"))

    # Made-up exports; the later file arrives first, and one line is malformed.
    assert arrive("2.csv", "1,Solex,Road,low,small,1,\r", "x\r") == [(1, "2.csv", "Solex", True)]
    assert arrive("1.csv", "1,Trek,Road,low,small,1,\r") == [(1, "1.csv", "Trek", False), (2, "2.csv", "Solex", True)]
    assert spark.read.parquet(f"{out}/quarantine").count() == 1
