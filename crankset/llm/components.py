"""Connected components of a link table, in a few rounds of joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crankset.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """One row per linked node: ``node`` and ``component``, its component's smallest node.

    ``links`` has two columns ``a`` and ``b`` of one orderable type; order, repeats and
    links of a node to itself do not matter, and links with a null end are ignored. An
    empty table gives an empty result.

    Each round points every node to its smallest neighbour, follows those pointers once
    more, and then keeps only the links between different targets. A component shrinks
    by at least half per round, so the rounds grow with the logarithm of its size. Nodes
    with very many neighbours are pre-aggregated before the shuffle, and every joined
    side is a stored table, which lets adaptive execution split a hot node's partition.
    """
    links = stored(links.select("a", "b").where("a < b or a > b").distinct(), "links")
    found = None
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("to")), "pointers")
        further = step.select(F.col("node").alias("to"), F.col("to").alias("last"))
        step = stored(step.join(further, "to").select("node", F.col("last").alias("to")), "pointers")
        left = step.select(F.col("node").alias("a"), F.col("to").alias("a_to"))
        right = step.select(F.col("node").alias("b"), F.col("to").alias("b_to"))
        links = stored(
            links.join(left, "a").join(right, "b").where("a_to <> b_to").select(F.col("a_to").alias("a"), F.col("b_to").alias("b")).distinct(),
            "links",
        )
        if found is None:
            found = step.select("node", F.col("to").alias("component"))
        else:
            moved = step.select(F.col("node").alias("component"), F.col("to").alias("moved"))
            found = stored(found.join(moved, "component", "left").select("node", F.coalesce("moved", "component").alias("component")), "components")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")) if found is None else found
