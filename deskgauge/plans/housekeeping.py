"""Indicator table maintenance: expire old rows and export tables to a serving store."""

from datetime import datetime

from pyspark.sql import SparkSession

from deskgauge.indicators.catalog import ALL_TABLES, HEAVY_APPLICATIONS
from deskgauge.session import run_concurrently
from deskgauge.sources.keyed_table import KeyedTable
from deskgauge.sources.serving import ServingStore


def expire_tables(spark: SparkSession, root: str, now: datetime) -> list[str]:
    """Compact each table, dropping superseded rows and rows past the ten-day TTL as of ``now``.

    Returns the directories from earlier runs that are no longer referenced by any table.
    """
    tables = _tables(spark, root)
    run_concurrently(spark, lambda table: table.compact(expire_at=now), tables)
    return [folder for table in tables for folder in table.unused_folders()]


def export_tables(
    spark: SparkSession,
    root: str,
    store: ServingStore,
    now: datetime,
    since: datetime | None = None,
) -> None:
    """Export each table's current rows, or its changes from ``since`` on, to a serving store."""

    def export_table(table: KeyedTable) -> None:
        if table.spec is HEAVY_APPLICATIONS:
            store.replace(table.spec, table.rows(), now)
        else:
            store.upsert(
                table.spec, table.changes(since) if since else table.rows(), now
            )

    run_concurrently(spark, export_table, _tables(spark, root))


def _tables(spark: SparkSession, root: str) -> list[KeyedTable]:
    return [KeyedTable(spark, root, spec) for spec in ALL_TABLES]
