"""Mixing document sources to target weights by Pareto order sampling.

Each source gets a target number of words. Its documents are expected to appear
``target / words`` times: the whole part of that number is allocated to every document as
certain copies, and the fraction is the inclusion probability ``p`` of one more copy.
Documents are ranked by their random odds ``u / (1 - u)`` divided by the inclusion odds
``p / (1 - p)``, and the lowest ranks are taken until the source's remaining words are
used up, which fixes the size of the sample. Documents too long for the words that are
still missing are passed over.

The random number of a document is a hash of its id and text, so reruns agree and a
document's copies follow from its own row and one small row per source. The rank at which
the first document does not fit is found by histograms of the source's ranks, never by
sorting a source in one task. Behind it the search goes on among the documents that are
short enough, until hardly any words are missing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crankset.llm.storage import read, stored

WEIGHTS = (3.0, 1.0, 2.0)
TOTAL_SHARE = 1.5
MOST_COPIES = 2.0
# A rank is an integer of RANK_BITS bits; a histogram tells BIN_BITS of them apart.
RANK_BITS = 48
BIN_BITS = 12
# A source is filled when this share of its target is missing, or nothing fits.
CLOSE = 0.001


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.size(F.array_remove(F.split(text, "[ \\t-\\r]+"), "")), F.lit(0)).cast("bigint")


def _draw(id_col: Column, text: Column, seed: int) -> Column:
    """A number in (0, 1) that depends on the row's id and text alone."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col, text), 11)
    return (bits + F.lit(0.5)) / F.lit(float(1 << 53))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE, most_copies: float = MOST_COPIES) -> DataFrame:
    """One row per source: ``source``, ``source_size`` and ``target``, in words.

    ``sizes`` has the columns ``source`` and ``size``. Sources in code-point order, null
    last, take the weights in turn and share ``total_share`` of all words by weight; a
    target stops at ``most_copies`` times its source's size and what is above is shared
    again. All windows run over one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.asc_nulls_last("source"))
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int"))
    ranked = totals.withColumn("weight", weight).withColumn("top", F.col("source_size") * F.lit(float(most_copies)))
    # Sources reach their top in the order of top / weight. With the first k at their top,
    # the others share the rest at one level; it holds if the next source can take it.
    filled = Window.orderBy(F.col("top") / F.col("weight"), F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    before = F.sum("top").over(filled) - F.col("top")
    open_weight = F.sum("weight").over(everything) - F.sum("weight").over(filled) + F.col("weight")
    wanted = F.sum("source_size").over(everything) * F.lit(float(total_share))
    levels = ranked.withColumn("before", before).withColumn("level", (wanted - F.col("before")) / open_weight)
    holds = F.when(F.col("level") * F.col("weight") <= F.col("top"), F.col("level"))
    levels = levels.withColumn("level", F.min(F.struct(F.when(holds.isNull(), 1).otherwise(0), "before", holds.alias("level"))).over(everything)["level"])
    target = F.coalesce(F.least("top", F.col("level") * F.col("weight")), F.col("top"))
    return levels.select("source", "source_size", target.alias("target"))


def _with_source(rows: DataFrame, per_source: DataFrame) -> DataFrame:
    """``rows`` with the columns of their source's row; a null source matches null."""
    known = per_source.withColumnRenamed("source", "source_of")
    return rows.join(known, rows["source"].eqNullSafe(known["source_of"]), "left").drop("source_of")


def _rank(draw: Column, inclusion: Column) -> Column:
    """The Pareto order as an integer below 2^48; null for documents that cannot be included."""
    odds = (draw / (1 - draw)) * (1 - inclusion) / inclusion
    return F.when(inclusion > 0, F.floor(odds / (1 + odds) * (1 << RANK_BITS)))


def source_cuts(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: ``whole`` certain copies, ``inclusion`` in one more, and the ranks taken.

    ``rows`` has ``source``, ``size`` and ``draw``. Each of the ``stretches`` takes the ranks
    from ``start`` until before ``stop`` whose documents have at most ``longest`` words; last
    comes ``closing_rank``, which fits the words missing at the end best. Documents of equal
    rank, such as repeated rows, are taken or left together.
    """
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    cuts = targets.withColumn("whole", F.floor(copies)).withColumn("inclusion", copies - F.col("whole"))
    cuts = cuts.withColumn("missing", F.col("target") - F.col("whole") * F.col("source_size")).withColumn("low", F.lit(0).cast("bigint"))
    cuts = stored(cuts.withColumn("stretches", F.array().cast("array<struct<start: bigint, stop: bigint, longest: double>>")), "mix")
    ranked = _with_source(rows, cuts.select("source", "inclusion"))
    ranked = stored(ranked.select("source", "size", _rank(F.col("draw"), F.col("inclusion")).alias("rank")).where("size > 0 and rank is not null"), "mix")
    fitting = F.col("missing") > CLOSE * F.col("target")
    while not _with_source(ranked, cuts.select("source", "target", "missing", "low")).where(fitting & F.expr("rank >= low and size <= missing")).isEmpty():
        cuts = _next_stretch(ranked, cuts)
    left = _with_source(ranked, cuts.select("source", "stretches", "missing")).where(F.col("size") < 2 * F.col("missing")).where(~_in_stretches())
    left = left.groupBy("source", "rank").agg(F.sum("size").alias("size"), F.first("missing").alias("missing")).where(F.col("size") < 2 * F.col("missing"))
    closing = left.groupBy("source").agg(F.min_by("rank", F.struct(F.abs(F.col("size") - F.col("missing")), "rank")).alias("closing_rank"))
    return stored(_with_source(cuts, closing).drop("missing", "low"), "mix")


def _next_stretch(ranked: DataFrame, cuts: DataFrame) -> DataFrame:
    """``cuts`` with one more stretch per source: from ``low`` to the first document that does
    not fit, among those that are not too long for the words ``missing``."""
    cuts = cuts.withColumn("start", F.col("low")).withColumn("longest", F.col("missing"))
    for shift in range(RANK_BITS - BIN_BITS, -1, -BIN_BITS):
        # Everything below ``low`` is settled, and the document sought is in the next 2^(shift + BIN_BITS) ranks.
        place = F.shiftright(F.col("rank") - F.col("low"), shift)
        here = _with_source(ranked, cuts.select("source", "low", "longest")).where((F.col("size") <= F.col("longest")) & (place >= 0) & (place < 1 << BIN_BITS))
        bins = here.groupBy("source", place.alias("bin")).agg(F.sum("size").alias("words"))
        bins = bins.withColumn("through", F.sum("words").over(Window.partitionBy("source").orderBy("bin")))
        fits = F.col("through") <= F.col("missing")
        found = _with_source(bins, cuts.select("source", "missing")).groupBy("source").agg(F.min(F.when(~fits, F.col("bin"))).alias("bin"), F.max(F.when(fits, F.col("through"))).alias("words"))
        cuts = _with_source(cuts, found).withColumn("missing", F.col("missing") - F.coalesce("words", F.lit(0)))
        # Where all documents fit, nothing is left above.
        low = F.coalesce(F.col("low") + F.shiftleft("bin", shift), F.lit(1 << RANK_BITS))
        cuts = stored(cuts.withColumn("low", low).drop("bin", "words"), "mix")
    stretch = F.struct("start", F.col("low").alias("stop"), "longest")
    return cuts.withColumn("stretches", F.concat("stretches", F.array(stretch))).withColumn("low", F.col("low") + 1).drop("start", "longest")


def _in_stretches() -> Column:
    rank, size = F.col("rank"), F.col("size")
    return F.exists("stretches", lambda s: (rank >= s["start"]) & (rank < s["stop"]) & (size <= s["longest"]))


def _with_copies(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    """``rows`` (with ``source``, ``size`` and ``draw``), their source's figures and ``copies``."""
    ranked = _with_source(rows, cuts).withColumn("rank", _rank(F.col("draw"), F.col("inclusion")))
    taken = F.coalesce(_in_stretches() | F.col("rank").eqNullSafe(F.col("closing_rank")), F.lit(False)) & F.col("rank").isNotNull()
    return ranked.withColumn("copies", F.col("whole") + F.when(taken, 1).otherwise(0))


def mix(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 0, **shares: object
) -> DataFrame:
    """One row per document: id, ``size``, its source's ``source_size`` and ``target``, and ``copies``.

    ``shares`` are the arguments of ``source_targets``. Null and blank texts have size 0
    and follow their source's draw like others. A null source is a source of its own;
    a source without words has target 0 and its documents 0 copies. An empty table gives
    an empty result.
    """
    id_, text = F.col(id_col), F.col(text_col)
    rows = docs.select(id_.alias("id"), F.col(source_col).alias("source"), word_count(text).alias("size"), _draw(id_, text, seed).alias("draw"))
    rows = stored(rows, "mix")
    mixed = _with_copies(rows, source_cuts(rows, source_targets(rows, **shares)))
    return mixed.select(F.col("id").alias(id_col), "size", "source_size", "target", "copies")


def mixed_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 0, **shares: object
) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as it has copies, none if it has none.

    A document's copies follow from its own columns and its source's row, so the texts
    are not shuffled.
    """
    own = [F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"), _draw(F.col(id_col), F.col(text_col), seed).alias("draw")]
    rows = stored(docs.select(*own), "mix")
    cuts = source_cuts(rows, source_targets(rows, **shares))
    whole_rows = docs.select(F.struct(*docs.columns).alias("row"), *own)
    repeated = _with_copies(whole_rows, cuts).withColumn("copy", F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int"))))
    return repeated.select("row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix of ``documents`` takes from each row, towards its source's target."""
    mixed = mix(read(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("bigint").alias("taken"), "copies")
