"""Streaming ingestion of catalogue exports against the batch loader."""

from collections import Counter

from crankset.sources.catalogue_csv import feed_from_files, parse_feed
from crankset.streaming.feed_ingest import start_feed_ingest
from tests.test_catalogue_csv import LINES


def _write_export(folder, name, lines):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_bytes("\n".join(lines).encode() + b"\n")


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


def test_stream_loads_new_files_once_and_matches_batch(spark, tmp_path):
    landing, out, ckpt = tmp_path / "landing", str(tmp_path / "out"), str(tmp_path / "ckpt")
    _write_export(landing, "export_1.csv", LINES)
    start_feed_ingest(spark, str(landing), out, ckpt).await_termination()
    assert spark.read.parquet(f"{out}/typed").count() == 5

    _write_export(landing, "export_2.csv", LINES[:4])
    start_feed_ingest(spark, str(landing), out, ckpt).await_termination()

    typed_batch, quarantine_batch = parse_feed(feed_from_files(spark, str(landing)))
    assert multiset(spark.read.parquet(f"{out}/typed")) == multiset(typed_batch)
    assert multiset(spark.read.parquet(f"{out}/quarantine")) == multiset(quarantine_batch)
    assert spark.read.parquet(f"{out}/typed").count() == 8
