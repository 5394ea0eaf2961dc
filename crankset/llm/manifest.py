"""A Merkle manifest of a dataset: one root digest, and a proof for every row.

Each group of rows, such as a language, is a tree: its rows' digests in key order are the
leaves, and every run of eight neighbours has the digest of their texts joined as parent,
until one node is left, the group's subroot. The subroots in group order are the leaves of
one more tree, whose top is the root. A row's proof lists, level by level, the digests that
stand before and after its own in its run; folding them over the row's digest must give
the root.

Only every second level is written. A row of a written level holds one aligned subtree: up
to 64 neighbours, whose missing parents are computed again when proofs are taken, and
forgotten afterwards. So the manifest stays small, and no task holds more than one subtree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crankset.llm.storage import read, stored

# A node has up to 2^RUN_BITS children; one level in STRIDE is written.
RUN_BITS = 3
STRIDE = 2
RUN = 1 << RUN_BITS
SUBTREE = 1 << (RUN_BITS * STRIDE)
# Subtrees whose proofs are in memory at a time.
SUBTREES_AT_ONCE = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values in turn: ``-`` for null, else the number of UTF-8 bytes, ``:`` and the value."""

    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, values)), 256)


# ---------------------------------------------------------------- one subtree


def _parents(nodes: list[str]) -> list[str]:
    return [sha256("".join(nodes[i : i + RUN]).encode()).hexdigest() for i in range(0, len(nodes), RUN)]


def subtree_levels(nodes: list[str], above: int) -> list[list[str]]:
    """The written ``nodes`` of a subtree and the levels missing above them; ``above`` is how
    many levels the whole tree still has."""
    levels = [nodes]
    for _ in range(min(STRIDE, above)):
        levels.append(_parents(levels[-1]))
    return levels


def neighbours(levels: list[list[str]], i: int) -> tuple[list[str], list[str]]:
    """Per level below the top, the digests before and after the ancestor of node ``i`` in its run, joined."""
    before, after = [], []
    for level in levels[:-1]:
        start = i // RUN * RUN
        before.append("".join(level[start:i]))
        after.append("".join(level[i + 1 : start + RUN]))
        i //= RUN
    return before, after


# ---------------------------------------------------------------- trees


@dataclass(frozen=True)
class Manifest:
    """``groups`` has one row per tree (``tree``, ``group``, ``subroot``); the others are the
    written levels, lowest first, of the groups' trees and of the tree over their subroots."""

    root: str | None
    groups: DataFrame
    levels: list[DataFrame]
    top_levels: list[DataFrame]


def _height(count: Column) -> Column:
    """Levels above the leaves of a tree with ``count`` leaves."""
    return F.when(count > 1, F.ceil(F.length(F.bin(count - 1)) / F.lit(RUN_BITS))).otherwise(0).cast("int")


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Write the levels of every tree of ``nodes``; returns them and each tree's top.

    ``nodes`` has ``tree``, ``place`` from 0, ``above`` (the levels of the tree) and
    ``node``, a struct whose first field is ``digest``. Neighbours are gathered by 64, so
    a tree that holds most rows is spread over all tasks.
    """
    levels = []

    @F.arrow_udf("string")
    def top(digests: pa.Array, above: pa.Array) -> pa.Array:
        return pa.array([subtree_levels(d, a)[-1][0] for d, a in zip(digests.to_pylist(), above.to_pylist(), strict=True)])

    while True:
        gathered = nodes.groupBy("tree", F.floor(F.col("place") / SUBTREE).alias("block"), "above")
        nodes_in_order = F.sort_array(F.collect_list(F.struct("place", "node")))
        level = stored(gathered.agg(nodes_in_order.alias("nodes")).withColumn("nodes", F.col("nodes.node")), "manifest")
        levels.append(level)
        above = F.greatest(F.col("above") - STRIDE, F.lit(0))
        nodes = level.select("tree", F.col("block").alias("place"), F.struct(top("nodes.digest", "above").alias("digest")).alias("node"), above.alias("above"))
        if level.where(F.col("above") > STRIDE).isEmpty():
            return levels, stored(nodes.select("tree", "node.digest"), "manifest")


def build_manifest(leaves: DataFrame) -> Manifest:
    """The manifest of ``leaves``: ``group``, ``key``, ``digest`` and any further columns,
    which come out again beside each leaf's proof.

    Groups follow each other by value, null first; leaves by key, null first, and by digest
    where keys repeat. An empty table has no root.
    """
    # Sorting over all tasks and counting per part numbers the leaves without gathering a group.
    place = ["group", "key", "digest"]
    parts = stored(leaves, "manifest").repartitionByRange(*place).withColumn("part", F.spark_partition_id())
    parts = stored(parts, "manifest")
    counts = parts.groupBy("group", "part").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("earlier", F.sum("n").over(Window.partitionBy("group").orderBy("part")) - F.col("n"))
    counts = stored(counts.withColumn("leaves", F.sum("n").over(Window.partitionBy("group"))).drop("n"), "manifest")
    trees = counts.select("group").distinct()
    trees = stored(trees.withColumn("tree", F.row_number().over(Window.orderBy(F.asc_nulls_first("group"))) - 1), "manifest")

    numbered = parts.withColumn("number", F.row_number().over(Window.partitionBy("group", "part").orderBy(*place[1:])) - 1)
    known = counts.join(trees.select(F.col("group").alias("of"), "tree"), F.col("group").eqNullSafe(F.col("of"))).select("of", F.col("part").alias("of_part"), "earlier", "leaves", "tree")
    found = numbered.join(known, F.col("group").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part")))
    others = [c for c in leaves.columns if c != "digest"]
    node = F.struct("digest", *others).alias("node")
    levels, subroots = _climb(found.select("tree", (F.col("earlier") + F.col("number")).alias("place"), _height(F.col("leaves")).alias("above"), node))

    groups = stored(trees.select("tree", "group").join(subroots.withColumnRenamed("digest", "subroot"), "tree"), "manifest")
    height = _height(F.lit(groups.count()))
    top_levels, root = _climb(groups.select(F.lit(0).alias("tree"), F.col("tree").alias("place"), height.alias("above"), F.struct(F.col("subroot").alias("digest")).alias("node")))
    found_root = root.first()
    return Manifest(found_root and found_root["digest"], groups, levels, top_levels)


def _continued(level: DataFrame, paths: DataFrame) -> DataFrame:
    """The proof of every node of a written level, from those of its subtrees (``tree``, ``block``, ``before``, ``after``)."""
    node = level.schema["nodes"].dataType.elementType
    schema = f"tree int, place bigint, node {node.simpleString()}, before array<string>, after array<string>"
    lists = pa.list_(pa.string())

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SUBTREES_AT_ONCE):
                some = batch.slice(start, SUBTREES_AT_ONCE)
                nodes = some["nodes"].flatten()
                digests = iter(nodes.field("digest").to_pylist())
                trees, places, before, after = [], [], [], []
                rows = zip(*(some[c].to_pylist() for c in ("tree", "block", "above", "size", "before", "after")), strict=True)
                for tree, block, above, size, before_top, after_top in rows:
                    levels = subtree_levels([next(digests) for _ in range(size)], above)
                    for i in range(size):
                        left, right = neighbours(levels, i)
                        before.append(left + before_top)
                        after.append(right + after_top)
                    trees += [tree] * size
                    places += range(SUBTREE * block, SUBTREE * block + size)
                columns = [pa.array(trees, pa.int32()), pa.array(places, pa.int64()), nodes, pa.array(before, lists), pa.array(after, lists)]
                yield pa.RecordBatch.from_arrays(columns, ["tree", "place", "node", "before", "after"])

    return level.withColumn("size", F.size("nodes")).join(paths, ["tree", "block"]).mapInArrow(extend, schema)


def proofs(manifest: Manifest) -> DataFrame:
    """Every leaf with its proof: ``tree``, the leaf's columns, and ``before`` and ``after``,
    the digests around its ancestor per level from the leaves to the root, joined."""
    spark = manifest.groups.sparkSession
    none = F.array().cast("array<string>")
    paths = spark.range(1).select(F.lit(0).alias("tree"), F.col("id").alias("block"), none.alias("before"), none.alias("after"))
    for level in reversed(manifest.top_levels):
        paths = _continued(level, paths).select("tree", F.col("place").alias("block"), "before", "after")
    paths = paths.select(F.col("block").cast("int").alias("tree"), F.lit(0).cast("bigint").alias("block"), "before", "after")
    for level in reversed(manifest.levels[1:]):
        paths = _continued(level, paths).select("tree", F.col("place").alias("block"), "before", "after")
    return _continued(manifest.levels[0], paths).select("tree", "node.*", "before", "after")


def folded(digest: Column, before: Column, after: Column) -> Column:
    """The root that a leaf's ``digest`` leads to with the digests of its proof around it."""
    return F.aggregate(F.arrays_zip(before.alias("before"), after.alias("after")), digest, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def proof_digest(before: Column, after: Column) -> Column:
    """SHA-256 of all digests of a proof, level by level."""
    return F.sha2(F.array_join(F.zip_with(before, after, lambda x, y: F.concat(x, y)), ""), 256)


def audited_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of ``documents`` checked against the manifest of all of them.

    A third of the rows, chosen by their ids, are presented with their text's capitals
    turned into small letters; those whose text this changes are found out.
    """
    docs = read(spark, data_dir, "documents")
    altered = {"text": F.translate("text", CAPITALS, CAPITALS.lower())}
    presented = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, row_digest(*(altered.get(c, F.col(c)) for c in FIELDS)))
    leaves = docs.select(F.col("lang").alias("group"), F.col("doc_id").alias("key"), row_digest(*map(F.col, FIELDS)).alias("digest"), presented.alias("presented"))
    manifest = build_manifest(leaves)
    found = proofs(manifest).select(
        F.col("key").alias("doc_id"), "tree", F.col("digest").alias("leaf"), F.lit(manifest.root).cast("string").alias("root"),
        proof_digest(F.col("before"), F.col("after")).alias("proof_sha256"),
        folded(F.coalesce("presented", "digest"), F.col("before"), F.col("after")).alias("folded_root"),
    )
    found = found.join(manifest.groups.select("tree", "subroot"), "tree")
    return found.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
