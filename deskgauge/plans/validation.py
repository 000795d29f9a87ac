"""Validate raw records, writing valid rows to clean tables and quarantining the rest."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, isnull, when

from deskgauge.feeds import Feed
from deskgauge.operators.cleaning import clean, rejection_reason
from deskgauge.operators.reshape import union_with_label
from deskgauge.session import run_concurrently
from deskgauge.sources.tables import Table


def validate_feeds(raw_dfs: Mapping[Feed, DataFrame], output: str) -> DataFrame:
    """Overwrite ``clean_<feed>`` (partitioned by date) and ``quarantine_<feed>`` for each feed.

    Quarantined rows keep their raw values and gain a ``reason`` column. Returns the stored row
    counts per feed and outcome, which sum to the feed's input row count.
    """
    spark = next(iter(raw_dfs.values())).sparkSession

    def validate_feed(feed: Feed) -> DataFrame:
        raw_df = raw_dfs[feed]
        clean_table = Table(
            spark, output, f"clean_{feed.name}", partition_by=("record_date",)
        )
        valid_df = clean_table.replace(clean(raw_df, feed))
        quarantined_df = Table(spark, output, f"quarantine_{feed.name}").replace(
            raw_df.withColumn("reason", rejection_reason(feed)).dropna(
                subset=["reason"]
            )
        )
        outcome = when(isnull("record_date"), "kept_undated").otherwise("kept")
        return valid_df.select(outcome.alias("outcome")).union(
            quarantined_df.select("reason")
        )

    outcome_dfs = run_concurrently(spark, validate_feed, raw_dfs)
    return (
        union_with_label(
            "feed", {feed.name: df for feed, df in zip(raw_dfs, outcome_dfs)}
        )
        .groupBy("feed", "outcome")
        .agg(count("*").alias("row_count"))
    )
