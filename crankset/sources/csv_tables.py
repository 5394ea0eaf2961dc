"""Loading the four raw tables from CSV files under their declared schemas.

Spark's CSV reader parses the files in parallel (files are split by size), applies the
declared schema -- never an inferred one -- and checks the header names against it. A row
that does not fit the schema (wrong field count, text in a number or date column) keeps
its raw text in a corrupt-record column and goes to the quarantine instead of the table.

Empty fields follow the exports' convention: an unquoted empty field is null, a quoted
``""`` is the empty string. ``nullValue`` is therefore set to a marker that never occurs
(``\\N``), which leaves empty-string handling to the quoting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crankset import schemas
from crankset.session import stored

CORRUPT = "_corrupt_record"

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "enforceSchema": "false",
    "dateFormat": "yyyy-MM-dd",
    # Text is kept as stored: leading and trailing spaces are values.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of the CSV files at ``path`` under ``schema``, plus the corrupt-record column
    (null for rows that parsed)."""
    with_corrupt = T.StructType([*schema.fields, T.StructField(CORRUPT, T.StringType())])
    return spark.read.options(**CSV_OPTIONS).schema(with_corrupt).csv(path)


def split_loaded(parsed: DataFrame, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """``(rows, quarantine)``: well-formed rows under ``schema`` and the raw text of the rest."""
    rows = parsed.where(F.col(CORRUPT).isNull()).select(*schema.fieldNames())
    quarantine = parsed.where(F.col(CORRUPT).isNotNull()).select(F.col(CORRUPT).alias("line"))
    return rows, quarantine


def load_csv_tables(spark: SparkSession, csv_dir: str, out_dir: str) -> DataFrame:
    """Load ``<csv_dir>/<table>.csv`` for the four raw tables into ``<out>/<table>.parquet``.

    Malformed rows go to ``<out>/_quarantine/<table>``. The output folder can be handed
    to every job as its data folder. Each table is parsed once, into the shared folder, and
    divided from there. Returns ``table_name``, ``loaded_rows``,
    ``quarantined_rows`` counted from the written files.
    """
    counts = None
    for name, schema in schemas.RAW_SCHEMAS.items():
        parsed = stored(read_csv_table(spark, f"{csv_dir.rstrip('/')}/{name}.csv", schema), "parsed_csv")
        rows, quarantine = split_loaded(parsed, schema)
        rows.write.mode("errorifexists").parquet(f"{out_dir}/{name}.parquet")
        quarantine.write.mode("errorifexists").parquet(f"{out_dir}/_quarantine/{name}")
        loaded = spark.read.parquet(f"{out_dir}/{name}.parquet").select(F.count(F.lit(1))).scalar()
        row = (
            spark.read.parquet(f"{out_dir}/_quarantine/{name}")
            .agg(F.count(F.lit(1)).cast("bigint").alias("quarantined_rows"))
            .select(F.lit(name).alias("table_name"), loaded.cast("bigint").alias("loaded_rows"), "quarantined_rows")
        )
        counts = row if counts is None else counts.unionByName(row)
    return counts
