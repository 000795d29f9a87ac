"""Streaming deduplication: write each distinct row once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp

from deskgauge.feeds import Feed
from deskgauge.sources.tables import Table
from deskgauge.streaming.runner import StreamJob, StreamRun


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Return an update-mode stream that emits each distinct row in the first batch containing it.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a row sent
    millions of times does not cause task skew. ``current_timestamp`` is the micro-batch timestamp,
    which is constant within a batch and across replays of it.
    """
    return (
        df.withColumn("_batch_time", current_timestamp())
        .groupBy(*df.columns)
        .agg(F.min("_batch_time").alias("_first"), F.max("_batch_time").alias("_last"))
        .filter(col("_first") == col("_last"))
        .select(*df.columns)
    )


def append_distinct(df: DataFrame, table_name: str, run: StreamRun) -> DataFrame:
    """Append each distinct row to ``table_name`` once, however far apart its duplicates arrive."""
    log_table = Table(df.sparkSession, run.output, table_name)
    with StreamJob(df.sparkSession, run) as job:
        job.for_each_batch(
            table_name, deduplicate_stream(df), "update", log_table.append_batch
        )
    return log_table.read(df.schema)


def run_deduplication(records_df: DataFrame, feed: Feed, run: StreamRun) -> DataFrame:
    """Deduplicate cleaned records on all of the feed's typed fields and store the result."""
    return append_distinct(
        records_df.select(*feed.fields), f"distinct_{feed.name}", run
    )
