"""Tables that jobs of this package read and the intermediate tables they write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crankset.session import stored
from crankset.sources.tables import table_path

__all__ = ["read", "stored"]


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One corpus table of a data folder with the columns it has."""
    return spark.read.parquet(table_path(data_dir, name))
