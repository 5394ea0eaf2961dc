"""Incremental loading of catalogue CSV exports as they arrive in a folder.

Two Structured Streaming queries read the same landing folder: one writes the typed
catalogue rows, the other the quarantined lines, each through Spark's Parquet file sink,
which commits every micro-batch exactly once through its own log. The checkpoint folders
record which files have been read, so a restarted ingest picks up only new exports and a
file is never loaded twice. Parsing is the batch loader's (``parse_feed``), so a file
streamed in gives the same rows as the same file loaded in batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crankset.sources.catalogue_csv import lines_of_files, parse_feed


@dataclass
class FeedIngest:
    """The two running queries of one ingest."""

    typed: StreamingQuery
    quarantine: StreamingQuery

    def await_termination(self) -> None:
        self.typed.awaitTermination()
        self.quarantine.awaitTermination()

    def stop(self) -> None:
        self.typed.stop()
        self.quarantine.stop()


def ingest_lines(lines: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> FeedIngest:
    """Start parsing the streaming feed lines ``lines`` (``file_name``, ``line_no``, ``line``).

    Typed rows go to ``<out>/typed`` and bad lines to ``<out>/quarantine``; progress is
    kept under ``checkpoint_dir`` (on the cluster's shared storage). With
    ``available_now`` the queries load everything present and stop.
    """
    typed, quarantine = parse_feed(lines)

    def sink(df: DataFrame, name: str) -> StreamingQuery:
        writer = (
            df.writeStream.format("parquet")
            .option("path", f"{out_dir}/{name}")
            .option("checkpointLocation", f"{checkpoint_dir}/{name}")
            .outputMode("append")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    return FeedIngest(typed=sink(typed, "typed"), quarantine=sink(quarantine, "quarantine"))


def start_feed_ingest(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_batch: int = 100,
) -> FeedIngest:
    """Start ingesting CSV exports from ``landing_dir``; see ``ingest_lines``.

    Without ``available_now`` the queries keep watching the folder.
    """
    files = (
        spark.readStream.option("maxFilesPerTrigger", max_files_per_batch)
        .option("wholetext", True)
        .format("text")
        .load(landing_dir)
    )
    return ingest_lines(lines_of_files(files), out_dir, checkpoint_dir, available_now)
