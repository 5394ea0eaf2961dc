"""Admitting orders and their lines as they stream in, however late their customers arrive.

Customers, orders and order lines arrive as three streams in any order. An order is
admitted once its customer is known, and a line once its order is admitted; until then
they are held, without a time limit. What is held is written with every batch, so the next
batch joins only new and held rows with the keys known so far, and nothing has to stay in
memory.

Every batch writes its rows under a name of its own and is then entered in the table
``batches``. Rows of a batch that was never entered, because the job stopped halfway, are
not read, and a batch that was entered is not processed again. So every row counts once,
whenever the job stops.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crankset import schemas
from crankset.operators.skew import join_per_key

ADMITTED, HELD = "admitted", "held"
BATCHES = "batch_id bigint, batch string"
TABLES = {"customers": T.StructType([schemas.SHOPPER["customer_id"]]), "orders": schemas.SHOP_ORDER, "items": schemas.ORDER_ITEMS}


class Admissions:
    """The tables ``customers``, ``orders`` and ``items`` under ``out_dir``, as the batches entered so far left them."""

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        self.spark, self.out_dir = spark, out_dir
        for table in TABLES:
            self._write(spark.createDataFrame([], TABLES[table]), table, "", F.lit(ADMITTED))
        spark.createDataFrame([], BATCHES).write.mode("append").parquet(f"{out_dir}/batches")

    def _batches(self) -> dict[int, str]:
        """The name of every entered batch by its number: one short row per batch."""
        return dict(map(tuple, self.spark.read.schema(BATCHES).parquet(f"{self.out_dir}/batches").orderBy("batch").collect()))

    def _write(self, rows: DataFrame, table: str, batch: str, outcome) -> None:
        marked = rows.withColumn("outcome", outcome).withColumn("batch", F.lit(batch)).select(*TABLES[table].names, "outcome", "batch")
        marked.write.mode("append").partitionBy("batch", "outcome").parquet(f"{self.out_dir}/{table}")

    def _read(self, table: str, batches: list[str], outcome: str) -> DataFrame:
        schema = T.StructType([*TABLES[table].fields, T.StructField("batch", T.StringType()), T.StructField("outcome", T.StringType())])
        rows = self.spark.read.schema(schema).parquet(f"{self.out_dir}/{table}")
        return rows.where(F.col("batch").isin(batches) & (F.col("outcome") == outcome)).select(*TABLES[table].names)

    def admitted(self, table: str) -> DataFrame:
        """All rows of a table admitted so far; of customers, all that arrived."""
        return self._read(table, list(self._batches().values()), ADMITTED)

    def held(self, table: str) -> DataFrame:
        """The orders or lines that still wait."""
        batches = self._batches()
        return self._read(table, [batches[max(batches)]] if batches else [], HELD)

    def add(self, arrived: DataFrame, batch_id: int) -> None:
        """Admit what the rows of one more batch allow; a batch that was entered before is left out.

        ``arrived`` has a struct column per table, of which each row fills one. Repeated
        order headers are one order, repeated lines all stay.
        """
        entered = self._batches()
        if batch_id in entered:
            return
        batch = f"{batch_id:012}-{uuid.uuid4().hex}"
        known_batches = [*entered.values(), batch]

        def new(table: str) -> DataFrame:
            return arrived.where(F.col(table).isNotNull()).select(f"{table}.*")

        def known(holders: str, key: str) -> DataFrame:
            return self._read(holders, known_batches, ADMITTED).select(key).distinct().withColumn("known", F.lit(True))

        outcome = F.when(F.col("known"), ADMITTED).otherwise(HELD)

        self._write(new("customers"), "customers", batch, F.lit(ADMITTED))
        orders = new("orders").join(self.admitted("orders").select("order_id"), "order_id", "left_anti").select(*TABLES["orders"].names)
        orders = self.held("orders").unionByName(orders).distinct()
        self._write(join_per_key(orders, known("customers", "customer_id"), "customer_id", "left"), "orders", batch, outcome)
        # An order has few lines, so orders repeated for join_per_key would outnumber them.
        items = self.held("items").unionByName(new("items"))
        self._write(items.join(known("orders", "order_id").hint("merge"), "order_id", "left"), "items", batch, outcome)
        self.spark.createDataFrame([(batch_id, batch)], BATCHES).coalesce(1).write.mode("append").parquet(f"{self.out_dir}/batches")

    def status(self) -> DataFrame:
        """One row per order that arrived or that a line names: ``order_id``, ``status``, ``customer_id``, ``item_rows``.

        ``status`` is ``admitted``, ``customer missing`` or ``order missing``.
        """
        headers = self.admitted("orders").withColumn("status", F.lit(ADMITTED)).unionByName(self.held("orders").withColumn("status", F.lit("customer missing")))
        lines = self.admitted("items").unionByName(self.held("items")).groupBy("order_id").agg(F.count(F.lit(1)).alias("item_rows"))
        found = headers.select("order_id", "status", "customer_id").join(lines, "order_id", "full")
        return found.select(
            "order_id", F.coalesce("status", F.lit("order missing")).alias("status"), "customer_id", F.coalesce("item_rows", F.lit(0)).alias("item_rows")
        )


def admit_orders(customers: DataFrame, orders: DataFrame, items: DataFrame, out_dir: str, checkpoint_dir: str) -> Admissions:
    """Process what is new in three streams and return the tables under ``out_dir``.

    Calling it again with the same folders goes on where the last call ended, or stopped.
    """
    admissions = Admissions(customers.sparkSession, out_dir)
    streams = {"customers": customers, "orders": orders, "items": items}

    def tagged(name: str) -> DataFrame:
        own = F.struct(*TABLES[name].names)
        return streams[name].select(*((own if table == name else F.lit(None).cast(TABLES[table])).alias(table) for table in TABLES))

    arrived = tagged("customers").unionByName(tagged("orders")).unionByName(tagged("items"))
    progress = arrived.writeStream.foreachBatch(admissions.add).option("checkpointLocation", checkpoint_dir)
    progress.trigger(availableNow=True).start().awaitTermination()
    return admissions
