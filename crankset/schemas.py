"""Declared schemas of the retail tables.

Every load applies one of these schemas; nothing is inferred from the data.
Money is ``decimal(12,2)`` throughout, so sums stay exact.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)

# Raw catalogue import; product_id is not unique in it.
PRODUCT = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("brand", T.StringType()),
        T.StructField("product_line", T.StringType()),
        T.StructField("product_class", T.StringType()),
        T.StructField("product_size", T.StringType()),
        T.StructField("list_price", MONEY),
        T.StructField("standard_cost", MONEY),
    ]
)

# Catalogue CSV exports held one text line per row.
PRODUCT_FEED = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Customer master.
SHOPPER = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("dob", T.DateType()),
        T.StructField("job_title", T.StringType()),
        T.StructField("industry", T.StringType()),
        T.StructField("wealth_segment", T.StringType()),
        T.StructField("owns_car", T.BooleanType()),
        T.StructField("tenure", T.IntegerType()),
        T.StructField("address", T.StringType()),
        T.StructField("postcode", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("valuation", MONEY),
    ]
)

# Order headers.
SHOP_ORDER = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("online_order", T.BooleanType()),
        T.StructField("order_status", T.StringType()),
    ]
)

# Order lines; no key of their own.
ORDER_ITEMS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
    ]
)

RAW_SCHEMAS = {
    "product": PRODUCT,
    "shopper": SHOPPER,
    "shop_order": SHOP_ORDER,
    "order_items": ORDER_ITEMS,
}

# Typed rows parsed from the catalogue feed, keyed by their source line.
FEED_PRODUCT = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        *PRODUCT.fields,
    ]
)
