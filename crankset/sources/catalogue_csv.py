"""Typed loading of catalogue CSV exports, with a quarantine for malformed lines.

The exports arrive as text lines (``file_name``, ``line_no``, ``line``): the feed table
holds them that way, and ``feed_from_files`` produces the same shape from CSV files.
Parsing is a per-row projection of built-in expressions, so it runs in whole-stage
codegen on every partition with no shuffle; the declared schema decides every type.

Rules: line 1 of each file is the header and is skipped; a line that is empty apart from
its final carriage return is ignored. A data line is well formed when it has exactly
seven fields, ``product_id`` is digits, ``list_price`` is digits optionally followed by
a point and one or two digits, and ``standard_cost`` is empty or of that form, and the
values fit their types. Everything else goes to the quarantine with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crankset import schemas
from crankset.functions.csv_fields import (
    DIGITS,
    MONEY_TEXT,
    covers_line,
    line_pattern,
    split_fields,
    strip_line_end,
    unquote,
)

CATALOGUE_COLUMNS = [f.name for f in schemas.PRODUCT.fields]
# The well-formedness rule as one anchored pattern, for checks in other engines.
LINE_PATTERN = line_pattern(len(CATALOGUE_COLUMNS))


def _parsed(feed: DataFrame) -> DataFrame:
    data = (
        feed.where(F.col("line_no") != 1)
        .select("file_name", "line_no", "line", strip_line_end(F.col("line")).alias("__body"))
        .where(F.col("__body") != "")
        .select("file_name", "line_no", "line", "__body", split_fields(F.col("__body")).alias("__raw"))
    )
    width = len(CATALOGUE_COLUMNS)
    data = data.select(
        "file_name",
        "line_no",
        "line",
        ((F.size("__raw") == width) & covers_line(F.col("__raw"), F.col("__body"))).alias("__shape_ok"),
        *(F.try_element_at("__raw", F.lit(i + 1)).alias(f"__raw_{c}") for i, c in enumerate(CATALOGUE_COLUMNS)),
    )
    data = data.select(
        "file_name",
        "line_no",
        "line",
        "__shape_ok",
        *(unquote(F.col(f"__raw_{c}")).alias(f"__txt_{c}") for c in CATALOGUE_COLUMNS),
    )
    cost_txt = F.col("__txt_standard_cost")
    cost_empty = cost_txt.isNull() | (cost_txt == "")
    typed = {
        "product_id": F.col("__txt_product_id").try_cast("bigint"),
        "list_price": F.col("__txt_list_price").try_cast(schemas.MONEY),
        "standard_cost": F.when(~cost_empty, cost_txt.try_cast(schemas.MONEY)),
    }
    reason = (
        F.when(~F.col("__shape_ok"), "field_count_or_quoting")
        .when(
            F.col("__txt_product_id").isNull()
            | ~F.col("__txt_product_id").rlike(DIGITS)
            | typed["product_id"].isNull(),
            "product_id",
        )
        .when(
            F.col("__txt_list_price").isNull()
            | ~F.col("__txt_list_price").rlike(MONEY_TEXT)
            | typed["list_price"].isNull(),
            "list_price",
        )
        .when(~cost_empty & (~cost_txt.rlike(MONEY_TEXT) | typed["standard_cost"].isNull()), "standard_cost")
    )
    return data.select(
        "file_name",
        "line_no",
        "line",
        reason.alias("reason"),
        typed["product_id"].alias("product_id"),
        *(F.col(f"__txt_{c}").alias(c) for c in ("brand", "product_line", "product_class", "product_size")),
        typed["list_price"].alias("list_price"),
        typed["standard_cost"].alias("standard_cost"),
    )


def parse_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split feed lines into typed catalogue rows and quarantined lines.

    Returns ``(typed, quarantine)``. ``typed`` has ``file_name``, ``line_no`` and the
    seven catalogue columns under the declared schema; ``quarantine`` has
    ``file_name``, ``line_no``, the raw ``line`` and a ``reason``.
    """
    parsed = _parsed(feed)
    typed = parsed.where(F.col("reason").isNull()).select(
        "file_name", "line_no", *(F.col(c).cast(schemas.PRODUCT[c].dataType) for c in CATALOGUE_COLUMNS)
    )
    quarantine = parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    return typed, quarantine


def load_feed(spark: SparkSession, feed: DataFrame, out_dir: str) -> DataFrame:
    """Parse the feed into the new folder ``out_dir`` and return the typed rows as written.

    Every line is parsed and written once, divided by ``outcome`` into typed rows and
    quarantined lines; ``loaded_feed`` reads both.
    """
    bad = F.col("reason").isNotNull()
    parsed = _parsed(feed).withColumn("line", F.when(bad, F.col("line")))
    parsed = parsed.withColumn("outcome", F.when(bad, "quarantine").otherwise("typed"))
    parsed.write.mode("errorifexists").partitionBy("outcome").parquet(out_dir)
    return loaded_feed(spark, out_dir)[0]


def loaded_feed(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """``(typed, quarantine)`` as ``load_feed`` wrote them; each reads only its own files."""
    columns = [*schemas.FEED_PRODUCT.fields, T.StructField("line", T.StringType()), T.StructField("reason", T.StringType())]
    written = spark.read.schema(T.StructType([*columns, T.StructField("outcome", T.StringType())])).parquet(out_dir)
    typed = written.where(F.col("outcome") == "typed").select(*schemas.FEED_PRODUCT.fieldNames())
    return typed, written.where(F.col("outcome") == "quarantine").select("file_name", "line_no", "line", "reason")


def feed_from_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Catalogue CSV files as feed lines: ``file_name``, 1-based ``line_no``, ``line``.

    Each export file (a couple of thousand lines) is read whole by one task, which is
    what numbering its lines needs; many files spread over many tasks. CRLF line ends
    keep their carriage return, as in the feed table.
    """
    return lines_of_files(spark.read.text(paths, wholetext=True))


def lines_of_files(files: DataFrame) -> DataFrame:
    """Split whole-file text rows (``value``, with the file source's ``_metadata``) into
    numbered lines. Works on batch and streaming reads alike."""
    named = files.select(F.col("_metadata.file_name").alias("file_name"), "value")
    lines = named.select("file_name", F.posexplode(F.split(F.col("value"), "\n")).alias("pos", "line"))
    # A final line ending leaves one empty piece after the last line.
    return lines.where(F.col("line") != "").select(
        "file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line"
    )


def quarantine_summary(feed: DataFrame) -> DataFrame:
    """Malformed lines per export file and reason: ``file_name``, ``reason``,
    ``line_count``, ``first_line_no``."""
    _, quarantine = parse_feed(feed)
    return quarantine.groupBy("file_name", "reason").agg(
        F.count(F.lit(1)).cast("bigint").alias("line_count"),
        F.min("line_no").alias("first_line_no"),
    )
