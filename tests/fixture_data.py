"""A tiny hand-made retail dataset on which each misreading of a report gives a
different answer. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import SparkSession

from crankset import schemas
from crankset.sources.tables import RetailTables


def _customer(cid, industry, title, dob, state, valuation, owns_car, segment):
    return (cid, None, None, None, dob, title, industry, segment, owns_car, None, None, None, state,
            None if valuation is None else D(valuation))


CUSTOMERS = [
    _customer(1, "IT", "Senior Developer", dt.date(1980, 1, 1), "A", "10", True, "Other"),
    _customer(2, "IT", "Lead Developer", dt.date(1990, 6, 15), "A", "8", True, "Mass Customer"),
    _customer(3, "Financial Services", "Lead Analyst", dt.date(2000, 2, 29), "A", "9", True, "Other"),
    _customer(4, "Health", "Nurse", None, "A", "13", True, "Other"),
    _customer(5, "Health", "Doctor", dt.date(1970, 3, 3), "B", "7", True, None),
    _customer(6, "Financial Services", "Senior Analyst", dt.date(1985, 12, 31), "B", "3", False, "Other"),
]

# Already one row per id; the raw catalogue tests add conflicting copies themselves.
PRODUCTS = [
    (1, "X", "Road", "medium", "medium", D("600"), D("500")),
    (2, "X", "Road", "medium", "medium", D("500"), D("100")),
    (3, "Y", "Road", "medium", "medium", D("400"), D("350")),
    (4, "Y", "Road", "medium", "medium", D("300"), D("100")),
    (5, "Y", "Road", "medium", "medium", D("200"), D("100")),
    (6, "Z", "Road", "medium", "medium", D("200"), D("100")),
    (7, "W", "Standard", "medium", "medium", D("50"), None),
]

ORDERS = [
    (10, 1, dt.date(2017, 1, 5), True, "Approved"),
    (11, 1, dt.date(2017, 1, 5), True, "Approved"),
    (12, 2, dt.date(2017, 1, 5), False, "Approved"),
    (13, 3, dt.date(2016, 12, 31), True, "Approved"),
    (14, 5, dt.date(2017, 6, 1), None, "Approved"),
    (15, 5, dt.date(2017, 6, 2), True, "Other"),
    (16, 5034, dt.date(2017, 3, 1), True, "Approved"),
    (17, 5034, dt.date(2017, 3, 2), False, "Approved"),
    (18, 5034, dt.date(2017, 3, 3), True, "Other"),
]

ITEMS = [
    (10, 1, 1), (11, 1, 1), (11, 3, 2), (11, 6, 1), (12, 1, 1), (12, 2, 5), (12, 4, 1),
    (13, 1, 1), (13, 7, 4), (13, 7, 1), (14, 2, 2), (15, 3, 10), (16, 1, 9), (17, 2, 9), (18, 3, 9),
]


def raw_tables(spark: SparkSession) -> RetailTables:
    return RetailTables(
        products=spark.createDataFrame(PRODUCTS, schemas.PRODUCT),
        customers=spark.createDataFrame(CUSTOMERS, schemas.SHOPPER),
        orders=spark.createDataFrame(ORDERS, schemas.SHOP_ORDER),
        items=spark.createDataFrame(ITEMS, schemas.ORDER_ITEMS),
    )
