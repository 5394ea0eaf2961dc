"""Reading the four retail tables under their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crankset import schemas


@dataclass(frozen=True)
class RetailTables:
    """The four retail tables as one bundle.

    The same shape carries the raw import (``product``, ``shopper``, ``shop_order``,
    ``order_items``) and the clean tables (``products``, ``customers``, ``orders``,
    ``items``); which one a bundle holds is up to whoever built it.

    ``lines_checked`` says whether every row of ``items`` already belongs to a row of
    ``orders``. When it is false, code that needs lines of known orders must join them
    to ``orders`` itself (see ``crankset.operators.cleaning``).
    """

    products: DataFrame
    customers: DataFrame
    orders: DataFrame
    items: DataFrame
    lines_checked: bool = True


def table_path(data_dir: str, name: str) -> str:
    """Location of one table file inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema (never an inferred one)."""
    return spark.read.schema(schemas.RAW_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_raw(spark: SparkSession, data_dir: str) -> RetailTables:
    """Read the raw import: product, shopper, shop_order and order_items."""
    return RetailTables(
        products=read_table(spark, data_dir, "product"),
        customers=read_table(spark, data_dir, "shopper"),
        orders=read_table(spark, data_dir, "shop_order"),
        items=read_table(spark, data_dir, "order_items"),
    )


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalogue CSV exports stored one text line per row."""
    return spark.read.schema(schemas.PRODUCT_FEED).parquet(table_path(data_dir, "product_feed"))


def _stream(spark: SparkSession, data_dir: str, name: str, schema: StructType) -> DataFrame:
    # A stream can read a table of one file only by a pattern, hence the braces.
    return spark.readStream.schema(schema).parquet(table_path(data_dir, f"{{{name}}}"))


def stream_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same lines as a stream."""
    return _stream(spark, data_dir, "product_feed", schemas.PRODUCT_FEED)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table as a stream."""
    return _stream(spark, data_dir, name, schemas.RAW_SCHEMAS[name])
