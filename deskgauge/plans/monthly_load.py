"""Clean tables partitioned by month, where each regular load overwrites only the latest month."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from deskgauge.feeds import Feed
from deskgauge.functions.evaluation import once
from deskgauge.functions.parsing import parse_int
from deskgauge.operators.cleaning import clean
from deskgauge.sources.tables import Table

_PERIOD_COLUMNS = ("year", "month")


class MonthlyLoad:
    """Cleans a feed's raw records into ``monthly_<feed>``, partitioned by ``year`` and ``month``.

    Records whose period is unparseable, invalid or after the ``as_of`` month are dropped, so a
    future date from an incorrect clock is never treated as the latest month.
    """

    def __init__(self, raw_df: DataFrame, feed: Feed, output: str, as_of: date):
        self._feed = feed
        self._table = Table(
            raw_df.sparkSession, output, f"monthly_{feed.name}", _PERIOD_COLUMNS
        )
        period = struct(*(parse_int(col(name)).alias(name) for name in _PERIOD_COLUMNS))
        self._raw = (
            raw_df.withColumn("period", once(period))
            .withColumns({name: col("period")[name] for name in _PERIOD_COLUMNS})
            .drop("period")
            .filter(
                col("month").between(1, 12)
                & (_month_index() <= as_of.year * 12 + as_of.month)
            )
        )
        self._newest = lit(clean(self._raw, feed).agg(F.max(_month_index())).first()[0])

    def load_history(self) -> None:
        """Load every month except the latest. Only needed for the initial load."""
        self._load(_month_index() < self._newest)

    def load_latest(self) -> None:
        """Overwrite the latest month's partition, leaving other partitions untouched."""
        self._load(_month_index() == self._newest)

    def stored_months(self) -> DataFrame:
        """Return the stored row count per month, with a ``latest`` flag."""
        return (
            self._table.read("year int, month int")
            .groupBy(*_PERIOD_COLUMNS)
            .agg(count("*").alias("row_count"))
            .withColumn("latest", _month_index().eqNullSafe(self._newest))
        )

    def _load(self, predicate: Column) -> None:
        self._table.replace_partitions(clean(self._raw.filter(predicate), self._feed))


def _month_index() -> Column:
    return col("year").cast("bigint") * 12 + col("month")
