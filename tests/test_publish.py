"""Publishing jobs: curated layer, orphan purge, clean tables and report runs."""

import datetime as dt
from collections import Counter

import pytest
from crankset.plans import jobs


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


def test_job_outputs_go_under_the_shared_folder(spark, test_data_dir):
    from crankset.session import new_output_dir, shared_dir

    root = spark.conf.get("spark.checkpoint.dir")
    assert shared_dir(spark) == root.rstrip("/")
    first, second = new_output_dir(spark, "publish_curated"), new_output_dir(spark, "publish_curated")
    assert first.startswith(f"{root.rstrip('/')}/publish_curated/run-") and first != second
