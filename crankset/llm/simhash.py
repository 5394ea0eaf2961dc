"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

A fingerprint holds, per bit, the majority of the 64-bit hashes of a document's word
shingles; documents whose fingerprints differ in few bits share most of their shingles.
Every pair of different fingerprints within the radius is found, without sampling or
banding. Two fingerprints that differ in ``r`` bits also differ by at most ``r`` in the
number of bits set in their two halves together. Fingerprints are therefore laid out on
the 33 x 33 grid of those two counts, and a tile of the grid is compared only with tiles
within the radius; inside a task, smaller tiles sorted by finer counts are skipped the
same way before any exclusive-or is computed.

Equal fingerprints are merged before anything is compared, and a task returns a spanning
forest of the links it finds, so a group of thousands of near copies costs thousands of
links and not millions.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crankset.llm.components import connected_components
from crankset.llm.storage import read, stored

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
# Fingerprints of one grid cell that a task compares at a time, and those of an inner tile.
TILE = 1 << 16
INNER_TILE = 512
QUARTERS = np.array([0xFFFF << shift for shift in (0, 16, 32, 48)], dtype=np.uint64)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit SimHash of a text; 0 for a text without words.

    Words are runs without ASCII white space, with A-Z lower-cased. A text with fewer
    words than a shingle counts as one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), dtype=np.uint64)
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i : i + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def with_fingerprints(docs: DataFrame, text_col: str, name: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the column ``name``: the text's fingerprint as a signed 64-bit integer."""

    @F.pandas_udf("bigint")
    def signed(texts: pd.Series) -> pd.Series:
        found = np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
        return pd.Series(found.view(np.int64))

    return docs.withColumn(name, signed(F.col(text_col)))


def _forest(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Of the links a[i]-b[i], a subset that connects the same nodes, one less than the
    nodes of each component."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    root = np.arange(len(nodes))
    x, y = ends[: len(a)], ends[len(a) :]
    while True:
        low, high = np.minimum(root[x], root[y]), np.maximum(root[x], root[y])
        apart = low != high
        if not apart.any():
            break
        np.minimum.at(root, high[apart], low[apart])
        while (root != root[root]).any():
            root = root[root]
        x, y = x[apart], y[apart]
    child = np.flatnonzero(root != np.arange(len(nodes)))
    return np.stack([nodes[root[child]], nodes[child]])


def _inner_tiles(values: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Small tiles of fingerprints alike in the bits set per quarter, with those counts' bounds."""
    counts = np.bitwise_count(values[:, None] & QUARTERS)
    order = np.lexsort(counts.T)
    for i in range(0, len(values), INNER_TILE):
        part = order[i : i + INNER_TILE]
        yield values[part], counts[part].min(axis=0).astype(int), counts[part].max(axis=0).astype(int)


def linked_in_tile(own: np.ndarray, others: np.ndarray, max_bits: int) -> np.ndarray:
    """Links that connect all pairs of ``own`` x ``others`` within ``max_bits``, as 2 rows."""
    links = np.empty((2, 0), dtype=np.uint64)
    waiting: list[np.ndarray] = []
    right = list(_inner_tiles(others))
    for a, a_low, a_high in _inner_tiles(own):
        for b, b_low, b_high in right:
            if np.maximum(0, np.maximum(a_low - b_high, b_low - a_high)).sum() > max_bits:
                continue
            i, j = np.nonzero(np.bitwise_count(a[:, None] ^ b) <= max_bits)
            differ = a[i] != b[j]
            if differ.any():
                waiting.append(np.stack([a[i[differ]], b[j[differ]]]))
        if sum(x.shape[1] for x in waiting) > 1 << 20:
            links, waiting = _forest(*np.concatenate([links, *waiting], axis=1)), []
    return _forest(*np.concatenate([links, *waiting], axis=1))


def fingerprint_links(fingerprints: DataFrame, max_bits: int = MAX_BITS, tile: int = TILE) -> DataFrame:
    """Links ``a``-``b`` that connect every two distinct fingerprints within ``max_bits`` bits.

    ``fingerprints`` has the column ``fingerprint``, without repeats. The links returned
    connect the same fingerprints as all pairs within the radius would.
    """
    low, high = F.expr("bit_count(fingerprint & 4294967295L)"), F.expr("bit_count(shiftrightunsigned(fingerprint, 32))")
    cells = fingerprints.select("fingerprint", low.alias("low"), high.alias("high"))
    # At most 33 x 33 rows: in how many parts a cell's own and facing fingerprints are dealt.
    reach = [(x, y) for x in range(-max_bits, max_bits + 1) for y in range(-max_bits, max_bits + 1) if abs(x) + abs(y) <= max_bits]
    parts = cells.groupBy("low", "high").agg(F.ceil(F.count(F.lit(1)) / tile).cast("int").alias("parts"))
    half = [(x, y) for x, y in reach if (x, y) >= (0, 0)]
    facing = F.explode(F.array(*(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x, y in half)))
    own = cells.withColumn("own", F.lit(True))
    others = cells.withColumn("to", facing).select("fingerprint", (F.col("low") + F.col("to.x")).alias("low"), (F.col("high") + F.col("to.y")).alias("high"), F.lit(False).alias("own"))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    dealt = (
        own.unionByName(others)
        .join(F.broadcast(parts), ["low", "high"])
        .withColumn("other_part", F.explode(every))
        .select("fingerprint", "own", "low", "high", F.when(F.col("own"), part).otherwise(F.col("other_part")).alias("i"), F.when(F.col("own"), F.col("other_part")).otherwise(part).alias("j"))
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        values, mine = group["fingerprint"].to_numpy().view(np.uint64), group["own"].to_numpy(dtype=bool)
        a, b = linked_in_tile(values[mine], values[~mine], max_bits)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return dealt.groupBy("low", "high", "i", "j").applyInPandas(compare, "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id that can be reached over links, the document's own
    included. Null and empty texts have fingerprint 0 and link like any other. Rows with a
    null id take part and get the smallest id they reach, null if there is none. Repeated
    rows each stay. An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = stored(with_fingerprints(rows, "text", "fingerprint", shingle_words).select("id", "fingerprint"), "fingerprints")
    nodes = stored(rows.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "fingerprints")
    groups = connected_components(fingerprint_links(nodes.select("fingerprint"), max_bits))
    labelled = nodes.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "fingerprint"))
    labelled = stored(labelled, "fingerprints")
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    members = stored(labelled.join(stored(smallest, "fingerprints"), "component").select("fingerprint", "component_id"), "fingerprints")
    return rows.join(members, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options: int) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one of smallest id.

    Rows that repeat its id and text are reduced to one. If different texts share an id,
    each is judged by its own group. Rows with a null id cannot be named as a group's
    survivor or as its copy and all stay.
    """
    id_ = F.col(id_col)
    named = docs.withColumn("id_and_text", F.when(id_.isNotNull(), F.struct(id_.alias("id"), F.xxhash64(text_col).alias("text"))))
    groups = near_duplicates(named, "id_and_text", text_col, **options)
    survivors = stored(groups.where("id_and_text = component_id").select("id_and_text").distinct(), "survivors")
    kept = named.join(survivors, "id_and_text", "left_semi").dropDuplicates(["id_and_text"])
    return kept.select(*docs.columns).unionByName(docs.where(id_.isNull()))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every row of ``documents``."""
    found = near_duplicates(read(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
