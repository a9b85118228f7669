"""Continuous ingestion of delivered files.

Landing lines arrive as Parquet files in a landing folder.  A file stream
reads each new file once, runs the same loader as the batch job (a stateless
projection, see :mod:`cartera.sources.landing`) and appends the rows to a
Parquet table through Spark's file sink.

Exactly-once comes from Spark itself: the checkpoint records which files each
micro-batch read, and the file sink's commit log records which output files
each batch committed.  After a stop at any point, a restart replays the
unfinished batch and readers of the table see only committed files -- no line
is lost and none appears twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cartera.sources.landing import load_feed
from cartera.sources.schemas import LANDING_LINES


def landing_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landing lines as a stream; ``source`` is a folder or a glob of Parquet files."""
    reader = spark.readStream.schema(LANDING_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def start_feed_ingest(
    spark: SparkSession,
    source: str,
    feed: str,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start appending the loaded rows of ``feed`` to the Parquet table at ``table_path``.

    With ``available_now`` the query processes everything delivered so far and
    stops; otherwise it keeps running and picks up files as they arrive.
    """
    loaded = load_feed(landing_stream(spark, source, max_files_per_trigger), feed)
    writer = (
        loaded.writeStream.format("parquet")
        .outputMode("append")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint_path)
        .queryName(f"ingest_{feed}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_available(
    spark: SparkSession, source: str, feed: str, table_path: str, checkpoint_path: str, **options
) -> DataFrame:
    """Ingest every file delivered so far, wait for it, and return the appended table."""
    query = start_feed_ingest(spark, source, feed, table_path, checkpoint_path, available_now=True, **options)
    query.awaitTermination()
    return spark.read.parquet(table_path)
