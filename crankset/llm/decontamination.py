"""Finding benchmark items inside training documents with a positional inverted index.

The index lists, for every term of the benchmark, each document and word position where
it occurs. A phrase is looked up from its rarest term: that term's few postings, moved
back by its offset in the item, give the places where the item could stand, and only at
those places are the lists of the neighbouring terms intersected. Runs of agreeing
positions are exact phrase matches; the index also answers which documents have an
item's rarest terms close together.

All steps are joins and aggregations. Lists of frequent terms are never gathered in one
task: they are joined by document and position.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crankset.llm.storage import read, stored
from crankset.operators.skew import join_per_key

WINDOW_WORDS = 10
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Runs of ASCII letters and digits and of all other characters beyond ASCII, A-Z lower-cased."""
    lowered = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.coalesce(F.array_remove(F.split(lowered, BETWEEN_WORDS), ""), F.array().cast("array<string>"))


@dataclass(frozen=True)
class PositionalIndex:
    """``terms`` (item, item_id, offset, item_words, term) and ``postings`` (row, term, position).

    ``documents`` has one row per indexed document: row, id, text_hash and n_words.
    """

    terms: DataFrame
    postings: DataFrame
    documents: DataFrame


def build_index(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id") -> PositionalIndex:
    """Index the whole texts of ``docs`` for the terms of ``items`` (columns ``item_col``, ``text``).

    The texts are read and split once. Null texts have no words. Repeated documents are
    indexed one by one; repeated items count once.
    """
    distinct = items.select(F.col(item_col).alias("item_id"), words(F.col("text")).alias("words")).distinct()
    numbered = stored(distinct.withColumn("item", F.monotonically_increasing_id()), "items")
    spelled = numbered.select("item", "item_id", F.size("words").alias("item_words"), F.posexplode("words").alias("offset", "word"))
    # Position 0 of every document holds an empty word, so that each has a posting.
    marker = items.sparkSession.createDataFrame([("",)], "word string")
    vocabulary = stored(spelled.select("word").union(marker).distinct().withColumn("term", F.monotonically_increasing_id()), "vocabulary")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), words(F.col(text_col)).alias("words"))
    found = rows.select("row", "id", "text_hash", F.size("words").alias("n_words"), F.posexplode(F.concat(F.array(F.lit("")), "words")).alias("position", "word"))
    postings = stored(found.join(vocabulary, "word").drop("word"), "postings")
    return PositionalIndex(
        terms=stored(spelled.join(vocabulary, "word").drop("word"), "terms"),
        postings=postings.where("position > 0").select("row", "term", "position"),
        documents=postings.where("position = 0").select("row", "id", "text_hash", "n_words"),
    )


def _by_rarity(index: PositionalIndex) -> DataFrame:
    """The item terms with ``postings``, the number of places where each occurs."""
    counts = index.postings.groupBy("term").agg(F.count(F.lit(1)).alias("postings"))
    return stored(index.terms.join(counts, "term", "left").fillna(0, ["postings"]), "rarity")


def phrase_matches(index: PositionalIndex, window: int = WINDOW_WORDS) -> DataFrame:
    """Every place where ``window`` consecutive words of an item stand in a document.

    One row per run of agreeing words: ``row`` of the document, ``item_id``, ``item``,
    and the ``first`` and ``last`` position in the document, from 1. An item of fewer
    words must occur whole.
    """
    terms = _by_rarity(index)
    size = F.least("item_words", F.lit(window))
    windows = terms.withColumn("window", F.explode(F.sequence(F.greatest(F.lit(0), F.col("offset") - size + 1), F.least("offset", F.col("item_words") - size))))
    rarest = windows.groupBy("item", "window").agg(F.min_by(F.struct("offset", "term"), F.struct("postings", "offset")).alias("rarest"))
    anchors = stored(rarest.select("item", "rarest.*").distinct(), "anchors")
    # Where the item would begin in the document, by the postings of its rare terms alone.
    places = index.postings.join(anchors, "term").select("row", "item", "offset", (F.col("position") - F.col("offset")).alias("begin"))
    around = terms.select("item", "item_id", "item_words", "term", F.col("offset").alias("at"))
    near = [F.col("at") > F.col("offset") - window, F.col("at") < F.col("offset") + window]
    # An item that many documents quote has its places dealt over several tasks.
    expected = join_per_key(places, around, "item", small=True).where(near[0] & near[1]).select("row", "item", "item_id", "item_words", "begin", "term", (F.col("begin") + F.col("at")).alias("position"))
    agreeing = expected.where("position > 0").distinct().join(index.postings, ["row", "position", "term"])
    in_order = Window.partitionBy("row", "item", "begin").orderBy("position")
    runs = agreeing.withColumn("run", F.col("position") - F.row_number().over(in_order))
    runs = runs.groupBy("row", "item", "item_id", "item_words", "begin", "run").agg(F.min("position").alias("first"), F.max("position").alias("last"))
    return runs.where(F.col("last") - F.col("first") + 1 >= size).select("row", "item", "item_id", "first", "last")


def proximity_matches(index: PositionalIndex, n_terms: int = 3, within: int = 20) -> DataFrame:
    """Documents in which an item's ``n_terms`` rarest terms occur near each other.

    One row per place of the rarest term that has each other term at most ``within`` words
    away, in any order: ``row``, ``item_id``, ``item`` and ``position``. An item with
    fewer distinct terms needs all of them.
    """
    each = _by_rarity(index).groupBy("item", "item_id", "term").agg(F.min("postings").alias("postings"))
    ranked = each.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy("postings", "term"))).where(F.col("rank") <= n_terms)
    ranked = stored(ranked.withColumn("needed", F.max("rank").over(Window.partitionBy("item"))), "rarity")
    places = index.postings.join(ranked, "term").select("row", "item", "item_id", "rank", "needed", "position")
    first = places.where("rank = 1")
    others = places.where("rank > 1").select("row", "item", F.col("rank").alias("other"), F.col("position").alias("at"))
    met = first.join(others, ["row", "item"], "left").where((F.col("needed") == 1) | (F.abs(F.col("at") - F.col("position")) <= within))
    met = met.groupBy("row", "item", "item_id", "needed", "position").agg(F.count_distinct("other").alias("others"))
    return met.where("others = needed - 1").select("row", "item", "item_id", "position")


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, **columns: str) -> DataFrame:
    """One row per document: id, text_hash, ``n_words``, ``n_hit`` and the ``items`` found.

    ``n_hit`` counts the document's words inside any phrase match; ``items`` holds the
    distinct ids of the items matched. Items without an id still count as hits. An empty
    document table gives an empty result, and without items nothing is hit.
    """
    index = build_index(docs, items, **columns)
    spans = phrase_matches(index, window).groupBy("row").agg(F.array_sort(F.collect_set(F.struct("first", "last"))).alias("spans"), F.collect_set("item_id").alias("items"))
    start = F.struct(F.lit(0).alias("until"), F.lit(0).alias("hit"))

    def add(seen: Column, span: Column) -> Column:
        new = F.greatest(F.lit(0), span["last"] - F.greatest(seen["until"], span["first"] - 1))
        return F.struct(F.greatest(seen["until"], span["last"]).alias("until"), (seen["hit"] + new).alias("hit"))

    hit = F.coalesce(F.aggregate("spans", start, add)["hit"], F.lit(0))
    return index.documents.join(spans, "row", "left").select("id", "text_hash", "n_words", hit.alias("n_hit"), F.coalesce("items", F.array()).alias("items"))


def without_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text", **options: object) -> DataFrame:
    """``docs`` without the documents that hold a phrase of a benchmark item."""
    hit = contamination(docs, items, text_col=text_col, **options).where("n_hit > 0").select("text_hash").distinct()
    hit = stored(hit.withColumnRenamed("text_hash", "hash_of_hit"), "contaminated")
    return docs.join(hit, F.xxhash64(docs[text_col]) == hit["hash_of_hit"], "left_anti")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark words and items found in every row of ``documents``."""
    found = contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    listed = F.sha2(F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ","), 256)
    return found.select(
        F.col("id").alias("doc_id"),
        F.col("n_words").cast("bigint").alias("n_words"),
        F.col("n_hit").cast("bigint").alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        listed.alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
