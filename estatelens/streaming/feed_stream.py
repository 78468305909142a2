"""Structured Streaming jobs over monthly change files as they arrive.

The source is a folder that receives the lines of each monthly file as its
own Parquet file (columns line_id, file_name, line_no, line).  A month may
arrive as several files; taken in one micro-batch, they are parsed side by side.

The upsert stream stores each micro-batch's operations as version
``batch_id + 1`` inside ``foreachBatch`` and readers merge them on read.  A
batch replayed after a stop rewrites the same version from the same input, so
no line is ever applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from estatelens.plans.feed import FeedState, added_lines, new_sales_per_month
from estatelens.sources import feed
from estatelens.sources.tables import FEED_SCHEMA


def read_feed_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """Monthly-file lines as a stream, ``files_per_batch`` arriving files per micro-batch."""
    return (spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", False).parquet(source))


def start_feed_upsert(spark: SparkSession, source: str, state_dir: str, checkpoint_dir: str,
                      available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    """Start the stream that records each arriving file's operations in ``state_dir``."""
    state = FeedState(spark, state_dir)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # a month can arrive as several files; a batch that is replayed rewrites its own version
        state.write_version(batch_id + 1, feed.parse_lines(batch), state.commits().get(batch_id, set()))

    writer = read_feed_stream(spark, source, files_per_batch).writeStream.foreachBatch(upsert).option(
        "checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_sales(spark: SparkSession, base_sales: DataFrame, state_dir: str) -> DataFrame:
    """The sales table as of the last committed micro-batch (merged on read)."""
    return FeedState(spark, state_dir).current(base_sales)


def quarantined_lines(spark: SparkSession, state_dir: str) -> DataFrame:
    return FeedState(spark, state_dir).quarantine()


def start_new_sales_counts(spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str,
                           available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    """Start the stream that records each arriving file's new sales in ``out_dir``.

    Only digests of the lines are stored.  A replayed batch overwrites its own folder.
    """
    def store(batch: DataFrame, batch_id: int) -> None:
        added_lines(feed.parse_lines(batch)).write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    writer = read_feed_stream(spark, source, files_per_batch).writeStream.foreachBatch(store).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def new_sales_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Number and total price of the new sales recorded so far, per file month and district."""
    return new_sales_per_month(spark.read.parquet(out_dir))
