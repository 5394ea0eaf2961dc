"""Time to the next order, active customers, sequences and forecasts on made-up and given orders."""

import datetime as dt
from itertools import combinations

import pytest
from crankset.plans import customer_timing, forecast, jobs, sequences

START = dt.date(2017, 1, 30)


def _orders(spark, rows):
    days = [(i, c, START + dt.timedelta(d)) for i, (c, d) in enumerate(rows)]
    return spark.createDataFrame(days, "order_id bigint, customer_id bigint, order_date date")


def test_customers_who_have_not_reordered_still_count(spark):
    # Customers 1 and 2 wait 3 days, 3 waits 10; 4 is seen for 5 days and 5 for none.
    orders = _orders(spark, [(1, 0), (1, 0), (1, 3), (1, 9), (2, 1), (2, 4), (3, 0), (3, 10), (4, 5), (5, 10)])
    found = [tuple(r) for r in customer_timing.time_to_next_order(orders).orderBy("days").collect()]
    assert found == [(3, 4, 2, pytest.approx(0.5)), (10, 1, 1, 1.0)]
    assert customer_timing.time_to_next_order(orders.where("false")).count() == 0


def test_day_summaries_answer_any_period(spark, out_dir):
    rows = [(c, d) for d in range(70) for c in range(40 * d, 40 * d + 900, 1 + d % 3)]
    orders = _orders(spark, rows)
    customer_timing.summarise_days(orders.where("order_date < '2017-03-10'"), out_dir)
    customer_timing.summarise_days(orders.where("order_date >= '2017-03-10'"), out_dir)
    summaries = spark.read.parquet(out_dir)
    assert summaries.count() == 70 and summaries.selectExpr("max(octet_length(customers))").first()[0] < 20_000

    def exact(first, last):
        return len({c for c, d in rows if first <= START + dt.timedelta(d) <= last})

    week = (dt.date(2017, 2, 26), dt.date(2017, 3, 4))
    assert customer_timing.active_customers(summaries, *week).first()[0] == pytest.approx(exact(*week), rel=0.05)
    ends = {dt.date(2017, m, 1): dt.date(2017, m + 1, 1) - dt.timedelta(1) for m in (1, 2, 3, 4)}
    found = {tuple(r)[:2]: r[2] for r in customer_timing.active_customers_by_month(summaries).collect()}
    assert set(found) == {*combinations(ends, 2), *((m, m) for m in ends)}
    for (first, last), count in found.items():
        assert count == pytest.approx(exact(first, ends[last]), rel=0.05)


def test_sequences_need_later_days(spark):
    bought = [(1, 0, "A"), (1, 0, "B"), (1, 1, "A"), (2, 0, "A"), (2, 2, "B"), (2, 3, "A"), (3, 5, "A"), (4, 1, "B")]
    rows = spark.createDataFrame([(c, START + dt.timedelta(d), x) for c, d, x in bought], "customer_id bigint, order_date date, product_line string")
    found = {tuple(r.sequence): (r.customer_count, r.share) for r in sequences.purchase_sequences(rows, 0.5).collect()}
    assert found == {("A", "A"): (2, 0.5), ("B", "A"): (2, 0.5)}
    assert sequences.purchase_sequences(rows.where("false")).count() == 0


@pytest.mark.parametrize("start", [dt.date(2017, 12, 1), dt.date(2017, 6, 1), dt.date(2017, 9, 1)])
def test_forecast_beats_repeating_the_average_day(spark, test_data_dir, start):
    orders = jobs._clean_orders(spark, f"{test_data_dir}/sf0.1")
    customers = spark.read.parquet(f"{test_data_dir}/sf0.1/shopper.parquet")
    found = forecast.forecast_daily_orders(orders, customers, start, 30).toPandas().set_index(["state", "order_date"]).expected_orders
    came = orders.join(customers, "customer_id").groupBy("state", "order_date").count().toPandas()
    age = came.order_date.map(lambda d: (start - d).days)
    average = came[(age > 0) & (age <= 28)].groupby("state")["count"].sum() / 28
    actual = came.set_index(["state", "order_date"])["count"].reindex(found.index, fill_value=0)
    plain = average.reindex(found.index.get_level_values(0)).to_numpy()
    assert len(found) == 30 * came.state.nunique() and (found >= 0).all()
    assert (found - actual).abs().sum() < 0.95 * abs(plain - actual).sum()


def test_forecast_without_recent_orders(spark):
    customers = spark.createDataFrame([(1, "A"), (2, "B"), (3, None)], "customer_id bigint, state string")
    orders = _orders(spark, [(1, 0), (1, 7), (2, -200), (3, 1)])
    found = forecast.forecast_daily_orders(orders, customers, START + dt.timedelta(8), 7).collect()
    assert len(found) == 14 and all(r.expected_orders >= 0 for r in found)
    assert sum(r.expected_orders for r in found if r.state == "A") == pytest.approx(0.5)
    assert forecast.forecast_daily_orders(orders, customers, START - dt.timedelta(300)).count() == 0
