"""Vectors as the searches take them, and searches that build an index once per shard."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crankset.llm.storage import stored


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` (doubles), less vectors that are null or hold a null or non-finite component.

    Where lengths differ, shorter vectors end in zeros.
    """
    x = F.transform(vector_col, lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    known = rows.where(F.col(vector_col).isNotNull() & F.coalesce(finite, F.lit(False))).select(F.col(id_col).alias("id"), x.alias("vector"))
    longest = known.agg(F.max(F.size("vector"))).first()[0] or 0
    missing = F.array_repeat(F.lit(0.0), F.lit(longest) - F.size("vector"))
    return known.withColumn("vector", F.when(F.size("vector") < longest, F.concat("vector", missing)).otherwise(F.col("vector")))


def stacked(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(float)


def search_shards(
    candidates: DataFrame,
    queries: DataFrame,
    build: Callable[[np.ndarray, np.ndarray], object],
    search: Callable[[object, np.ndarray, np.ndarray], pd.DataFrame],
    shard_rows: int,
    schema: str,
) -> DataFrame:
    """The rows that ``search(index, query_ids, query_vectors)`` finds in every shard of the candidates.

    Candidates are dealt into shards of about ``shard_rows`` by hash, smaller where that
    would leave cores without one. A task gets a shard's candidates first and builds its
    index once; the queries follow as a stream, so a task's memory depends on the shard
    alone. Both tables have ``id`` and ``vector``.
    """
    spark = candidates.sparkSession
    candidates = stored(candidates, "vectors")
    count = candidates.count()
    cores = spark.sparkContext.defaultParallelism
    shards = max(1, -(-count // shard_rows), min(cores, count // 1000))
    dealt = candidates.select(F.pmod(F.xxhash64("id", "vector"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("asked"), "id", "vector")
    every = queries.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("asked"), "id", "vector")

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, waiting, index = None, [], None
        for batch in batches:
            for (number, asked), rows in batch.groupby(["shard", "asked"]):
                if number != shard:
                    shard, waiting, index = number, [], None
                if not asked:
                    waiting.append((rows["id"].to_numpy(), stacked(rows["vector"])))
                elif waiting or index is not None:
                    if index is None:
                        index, waiting = build(*(np.concatenate(part) for part in zip(*waiting, strict=True))), []
                    yield search(index, rows["id"].to_numpy(), stacked(rows["vector"]))

    return dealt.unionByName(every).repartitionById(shards, "shard").sortWithinPartitions("shard", "asked").mapInPandas(answer, schema)


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows per ``query_id`` by ``score``, ties to the smaller ``id``, with their ``rank``."""
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
