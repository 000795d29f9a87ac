"""Monthly full refresh: rebuild all fifteen indicator tables from the CSV exports."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from deskgauge.feeds import DEVICES, FEEDS, SENTIMENTS, USERS, Feed
from deskgauge.indicators import catalog, digest, satisfaction
from deskgauge.operators.cleaning import with_user_id, clean
from deskgauge.scratch import stage
from deskgauge.session import run_concurrently
from deskgauge.sources.csv_exports import parse_feed_records
from deskgauge.sources.keyed_table import KeyedTable, TableSpec
from deskgauge.sources.tables import Table


def refresh_from_exports(
    files_df: DataFrame, output: str, as_of: date
) -> dict[TableSpec, DataFrame]:
    """Overwrite every indicator table under ``output``, and return the stored rows of each.

    The files are parsed and cleaned once, into the ``exported_<feed>`` tables. Late rows and
    duplicates are included. The job fails if any table fails, but is safe to rerun because each
    table is fully overwritten.
    """
    spark = files_df.sparkSession

    def load_feed(feed: Feed) -> DataFrame:
        table = Table(spark, output, f"exported_{feed.name}")
        return table.replace(clean(parse_feed_records(files_df, feed), feed))

    indicator_dfs = compute_all_indicators(
        dict(zip(FEEDS, run_concurrently(spark, load_feed, FEEDS))), as_of
    )

    def write_table(spec: TableSpec) -> DataFrame:
        return KeyedTable(spark, output, spec).replace(indicator_dfs[spec])

    return dict(zip(indicator_dfs, run_concurrently(spark, write_table, indicator_dfs)))


def compute_all_indicators(
    feeds: Mapping[Feed, DataFrame], as_of: date
) -> dict[TableSpec, DataFrame]:
    """Build a DataFrame for each indicator table, computing shared intermediate results once."""
    users_df = feeds[USERS]
    shared_dfs = {
        "score-totals": satisfaction.score_totals(
            feeds[SENTIMENTS], users_df, feeds[DEVICES], catalog.SATISFACTION_DIMENSIONS
        ),
        "user-days": digest.summarize_feed_tables(feeds),
    }
    totals_df, user_days_df = run_concurrently(
        users_df.sparkSession, lambda label: stage(shared_dfs[label], label), shared_dfs
    )

    indicator_dfs = {}
    for feed, df in feeds.items():
        indicator_dfs |= catalog.build_feed_indicators(feed, df, as_of)
    for spec, dimension in catalog.SATISFACTION_TABLES.items():
        indicator_dfs[spec] = satisfaction.compute_mean_scores(totals_df, dimension)
    indicator_dfs[catalog.RISKY_USERS] = digest.get_highest_user_risk(
        user_days_df, as_of
    )
    indicator_dfs[catalog.COMPLAINT_CONTEXT] = digest.complaint_context(
        user_days_df
    ).join(with_user_id(users_df).select("user_id").distinct(), "user_id", "left_semi")
    return indicator_dfs
