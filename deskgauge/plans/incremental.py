"""Daily application statistics, updated incrementally with new and late-arriving records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide, when

from deskgauge.functions.days import collect_distinct_dates, is_in_dates
from deskgauge.scratch import materialize
from deskgauge.sources.tables import Table

_KEY_COLUMNS = ["name", "record_date"]
_TOTAL_COLUMNS = ("row_count", "total_days_used", "crash_sum", "crash_count")


class DailyApplicationStats:
    """Sums and counts per application name and day, partitioned by date.

    Each group tracks the first and last increment merged into it and skips increments already
    applied. Merges are therefore idempotent and safe to retry, even after a partial failure.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._table = Table(spark, output, "daily_application_stats", ("record_date",))

    def merge(self, applications_df: DataFrame, increment: int) -> None:
        """Merge newly arrived clean records. Increments must be numbered in arrival order.

        Only the affected date partitions are read and rewritten.
        """
        updates_df = materialize(
            applications_df.dropna(subset=_KEY_COLUMNS)
            .groupBy(*_KEY_COLUMNS)
            .agg(
                count("*").alias("row_count"),
                F.sum("total_active_days").alias("total_days_used"),
                F.sum("crash_rate").alias("crash_sum"),
                count("crash_rate").alias("crash_count"),
                lit(increment).cast("bigint").alias("first_increment"),
                lit(increment).cast("bigint").alias("last_increment"),
            )
        )
        existing_df = self._stored().filter(
            is_in_dates(
                "record_date", collect_distinct_dates(updates_df, "record_date")
            )
        )
        already_applied_df = existing_df.filter(col("last_increment") >= increment)
        merged_df = (
            existing_df.unionByName(
                updates_df.join(already_applied_df, _KEY_COLUMNS, "left_anti")
            )
            .groupBy(*_KEY_COLUMNS)
            .agg(
                *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS),
                F.min("first_increment").alias("first_increment"),
                F.max("last_increment").alias("last_increment"),
            )
        )
        self._table.replace_partitions(merged_df)

    def read(self, since: int) -> DataFrame:
        """Return the statistics with each row's change ``status`` from increment ``since`` on."""
        status = (
            when(col("last_increment") < since, "kept")
            .when(col("first_increment") >= since, "inserted")
            .otherwise("updated")
        )
        return self._stored().select(
            *_KEY_COLUMNS,
            "row_count",
            "total_days_used",
            try_divide("crash_sum", "crash_count").alias("avg_crash_rate"),
            status.alias("status"),
        )

    def _stored(self) -> DataFrame:
        return self._table.read(
            "name string, record_date date, row_count bigint, total_days_used bigint, "
            "crash_sum double, crash_count bigint, first_increment bigint, last_increment bigint"
        )
