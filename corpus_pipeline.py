"""From raw documents to token-id shards, in five stages.

Each stage takes the documents that the one before it kept and returns a table; all but
the last return whole documents. ``run`` writes every stage's result to the cluster's
shared folder, so a stage that fails starts again from files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from crankset.llm import decontamination, mixing, quality, simhash, token_shards
from crankset.llm.storage import read, stored


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; the labelled documents teach it."""
    return quality.keep_good(docs, quality.fit(docs, read(spark, data_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates by SimHash."""
    return simhash.without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.without_contaminated(docs, read(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as often as the mix of their sources takes them."""
    return mixing.mixed_documents(docs)


def write_token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token-id shards of the documents, described per document as read back."""
    return token_shards.encoded_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], token_shards.TOKENIZER_FILE))


STAGES = [
    ("quality classifier", keep_good),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("mixing to target weights", mix_sources),
    ("token-id output", write_token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in turn over ``documents``; returns what the last one wrote."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-").lower())
    return docs
