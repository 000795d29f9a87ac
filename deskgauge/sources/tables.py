"""Plain Parquet tables with full overwrites, partition overwrites and idempotent batch appends.

A table is always a named directory under an output root. The root itself is never overwritten, and
neither is a directory that this library did not create as a table.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from deskgauge.functions.days import collect_distinct_dates, is_in_dates
from deskgauge.scratch import materialize
from deskgauge.sources import filesystem


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns).limit(0)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream a Parquet file, or all files under a directory, oldest first."""
    if filesystem.is_file(spark, path):
        # The file source accepts only directories and globs, so match a single file with a glob.
        parent, name = path.rsplit("/", 1)
        path = f"{parent}/{{{name}}}"
    reader = spark.readStream.schema(schema).options(**(options or {}))
    return reader.parquet(path, recursiveFileLookup=True)


@dataclass(frozen=True)
class Table:
    """The Parquet table ``name`` under ``root``, optionally partitioned.

    Overwrites rebalance the rows so that a small partition gets one file and a large one is split
    across tasks.
    """

    spark: SparkSession
    root: str
    name: str
    partition_by: tuple[str, ...] = ()

    @property
    def path(self) -> str:
        """The table's directory."""
        return f"{self.root.rstrip('/')}/{self.name}"

    def read(self, schema: StructType | str) -> DataFrame:
        """Read the given columns, or return an empty DataFrame if the table does not exist."""
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        if not self.exists():
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.path).select(*schema.names)

    def follow(
        self, schema: StructType | str, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Stream an unpartitioned table's rows as they are appended. It need not exist yet."""
        filesystem.make_folder(self.spark, self.path)
        return stream_parquet(self.spark, self.path, schema, options)

    def exists(self) -> bool:
        """Return whether the table's directory exists."""
        return filesystem.exists(self.spark, self.path)

    def claim(self) -> None:
        """Mark the directory as managed by this library, or fail if it holds unmanaged files."""
        marker_path = f"{self.root}/.{self.name}.table"
        if not filesystem.exists(self.spark, marker_path):
            if filesystem.list_names(self.spark, self.path):
                raise FileExistsError(
                    f"{self.path} holds files that deskgauge did not write."
                )
            filesystem.write_text(self.spark, marker_path, "")

    def append(self, df: DataFrame) -> None:
        """Append rows with their current partitioning, without a shuffle."""
        self.claim()
        df.write.partitionBy(*self.partition_by).mode("append").parquet(self.path)

    def append_batch(self, df: DataFrame, batch_id: int | str) -> None:
        """Append a micro-batch exactly once, even if it is replayed.

        The batch is committed with a single rename, so a streaming reader never sees a partial
        batch.
        """
        batch_path = f"{self.path}/batch={batch_id}"
        if filesystem.exists(self.spark, batch_path):
            # A stateful stream commits its state only when its batch is consumed.
            df.write.format("noop").mode("append").save()
            return
        staging_path = filesystem.hidden_sibling(batch_path)
        df.write.partitionBy(*self.partition_by).parquet(staging_path)
        filesystem.rename(self.spark, staging_path, batch_path)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the whole table with ``df`` and return the stored rows."""
        self._overwriter(df, "STATIC").parquet(self.path)
        return self.read(df.schema)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving all others untouched.

        Old files remain until the write commits, so ``df`` may be derived from the table itself.
        """
        self._overwriter(df, "DYNAMIC").parquet(self.path)

    def replace_days(self, df: DataFrame, days: Iterable[date]) -> None:
        """Overwrite the given date partitions, including those with no rows in ``df``."""
        (partition_col,) = self.partition_by
        days = set(days)
        df = materialize(df.filter(is_in_dates(partition_col, days)))
        self.replace_partitions(df)
        for day in days.difference(collect_distinct_dates(df, partition_col)):
            self._replace_with_no_rows(day, df.drop(partition_col).schema)

    def _replace_with_no_rows(self, partition: date | str, schema: StructType) -> None:
        """Truncate a partition, since a dynamic overwrite skips partitions with no new rows."""
        (partition_col,) = self.partition_by
        path = f"{self.path}/{partition_col}={partition}"
        if filesystem.exists(self.spark, path):
            self.claim()
            empty_dataframe(self.spark, schema).write.mode("overwrite").parquet(path)

    def _overwriter(self, df: DataFrame, overwrite_mode: str) -> DataFrameWriter:
        self.claim()
        if self.partition_by:
            df = df.hint("rebalance", *self.partition_by)
        writer = df.write.partitionBy(*self.partition_by)
        return writer.mode("overwrite").option("partitionOverwriteMode", overwrite_mode)
