"""Successive versions of every catalogue product, from the stream of its exports.

The stream only parses lines and appends them, so stopping, restarting or late files
cannot lose or repeat anything; the versions follow from all lines loaded so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crankset import schemas
from crankset.session import stored
from crankset.streaming.feed_ingest import ingest_lines

FIELDS = [f.name for f in schemas.PRODUCT.fields if f.name != "product_id"]


def product_versions(lines: DataFrame) -> DataFrame:
    """One row per version of a product: the line that began it, its number and whether it is current.

    ``lines`` are typed catalogue rows. A product's lines follow each other by file name
    and line number; a version begins where any other field changes.

    The lines are sorted over all tasks, so a product that holds a large share of them
    spans several parts. Within a part, lines are compared with the one before; between
    parts, only the last line and the number of versions are carried over.
    """
    ranged = lines.repartitionByRange("product_id", "file_name", "line_no").withColumn("part", F.spark_partition_id())
    ranged = stored(ranged, "catalogue_lines").withColumn("fields", F.struct(*FIELDS))
    place = ["product_id", "part"]
    in_order = Window.partitionBy(*place).orderBy("file_name", "line_no")
    by_part = Window.partitionBy("product_id").orderBy("part")

    last = ranged.groupBy(*place).agg(F.max_by("fields", F.struct("file_name", "line_no")).alias("last"))
    carried = last.select(*place, F.lag("last").over(by_part).alias("carried"))
    compared = ranged.withColumn("before", F.lag("fields").over(in_order)).join(carried, place)
    begun = compared.where(~F.col("fields").eqNullSafe(F.coalesce("before", "carried")))
    begun = stored(begun.select(*place, "file_name", "line_no", *FIELDS), "catalogue_versions")

    counts = begun.groupBy(*place).agg(F.count(F.lit(1)).alias("n"))
    earlier = F.sum("n").over(by_part) - F.col("n")
    counts = counts.select(*place, earlier.alias("earlier"), F.sum("n").over(Window.partitionBy("product_id")).alias("versions"))
    numbered = begun.withColumn("number", F.row_number().over(in_order)).join(counts, place)
    version = F.col("earlier") + F.col("number")
    return numbered.select(
        "product_id", version.cast("int").alias("version"), "file_name", "line_no", *FIELDS, (version == F.col("versions")).alias("is_current")
    )


def follow_catalogue(spark: SparkSession, feed: DataFrame, out_dir: str, checkpoint_dir: str) -> DataFrame:
    """Load what is new in the streaming ``feed`` and return the versions of all lines so far.

    Calling it again with the same folders goes on where the last call ended, or stopped.
    Malformed lines go to ``<out>/quarantine``.
    """
    ingest_lines(feed, out_dir, checkpoint_dir).await_termination()
    return product_versions(spark.read.schema(schemas.FEED_PRODUCT).parquet(f"{out_dir}/typed"))
