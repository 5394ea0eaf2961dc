"""Reports and cleaning on the hand-made dataset, with results worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest
from crankset.operators.cleaning import clean_tables, report_tables
from crankset.plans import reports
from tests import fixture_data


@pytest.fixture(scope="module")
def raw(spark):
    return fixture_data.raw_tables(spark)


@pytest.fixture(scope="module", params=["clean", "report"])
def t(request, raw):
    return clean_tables(raw) if request.param == "clean" else report_tables(raw)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_clean_tables_drop_orphan_orders_and_their_lines(raw):
    clean = clean_tables(raw)
    assert clean.orders.count() == 6
    assert clean.items.count() == 12


def test_costly_brands_passes_x_only_at_brand_grain(t):
    got = rows(reports.costly_brands(t, D("300"), 10))
    assert got == [("X", D("500.00"), 11), ("Y", D("350.00"), 13)]


def test_costly_products(t):
    assert rows(reports.costly_products(t, D("300"), 10)) == [(3, "Y", D("350.00"), 12)]


def test_daily_online_orders_drops_offline_null_and_unapproved(t):
    assert rows(reports.daily_online_orders(t)) == [
        (dt.date(2016, 12, 31), 1, 1),
        (dt.date(2017, 1, 5), 2, 1),
    ]


def test_daily_online_orders_bounds_are_half_open(t):
    got = rows(reports.daily_online_orders(t, start=dt.date(2017, 1, 1), end=dt.date(2017, 1, 5)))
    assert got == []


def test_role_ages_leap_day_birthday(t):
    assert rows(reports.role_ages(t, as_of=dt.date(2018, 2, 28))) == [
        (1, "IT", "Senior Developer", 38),
        (3, "Financial Services", "Lead Analyst", 17),
    ]
    got = rows(reports.role_ages(t, as_of=dt.date(2018, 3, 1)))
    assert got[1][3] == 18


def test_role_ages_birthday_on_the_date_counts(t):
    assert rows(reports.role_ages(t, as_of=dt.date(2017, 1, 1))) == [
        (1, "IT", "Senior Developer", 37),
        (3, "Financial Services", "Lead Analyst", 16),
    ]


def test_brands_exclusive_is_a_set_difference(t):
    assert [r.brand for r in reports.brands_exclusive_to_industry(t).collect()] == ["W"]


def test_state_average_counts_all_customers(t):
    assert rows(reports.top_brand_buyers_above_state_avg(t, 1)) == [(5, "B", D("7.00"))]


def test_top_brands_by_revenue(t):
    assert rows(reports.top_brands_by_revenue(t, 2)) == [("X", D("5900.00"), 1), ("Y", D("1100.00"), 2)]


def test_car_owners_calendar_year(t):
    assert rows(reports.car_owners_without_online_orders(t, 2017)) == [(3,), (4,)]


def test_car_owners_trailing_year(t):
    assert rows(reports.car_owners_without_online_orders_trailing(t)) == [(4,)]


def test_top_products_tie_settled_by_id(t):
    got = rows(reports.top_products_in_line(t, "Road", 5))
    assert [r[0] for r in got] == [1, 2, 3, 4, 5]
    assert [r[3] for r in got] == [1, 2, 3, 4, 5]


def test_buyers_exactly_and_at_least(t):
    exactly = rows(reports.buyers_of_exactly_k_top_products(t, "IT", "Road", 5, 2))
    at_least = rows(reports.buyers_of_at_least_k_top_products(t, "IT", "Road", 5, 2))
    assert exactly == [(1, 2)]
    assert at_least == [(1, 2), (2, 3)]


def test_high_value_counts_offline_but_not_unapproved(t):
    got = rows(reports.high_value_customers(t, 1, D("1500"), ("IT", "Health")))
    assert got == [(1, "IT", 2, D("2200.00")), (2, "IT", 1, D("3400.00"))]


def test_state_average_valuation(t):
    got = {r.state: (r.customer_count, r.valuation_sum, r.avg_valuation)
           for r in reports.state_average_valuation(t).collect()}
    assert got == {"A": (4, D("40.00"), 10.0), "B": (2, D("10.00"), 5.0)}
