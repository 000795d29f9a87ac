"""Serving stores: database or file sinks that expose keyed tables to dashboards."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from deskgauge.sources.keyed_table import TIME_TO_LIVE, KeyedTable, TableSpec

CASSANDRA = "org.apache.spark.sql.cassandra"


class ServingStore(Protocol):
    """A store in which a write replaces the row with the same key."""

    def upsert(self, spec: TableSpec, df: DataFrame, written_at: datetime) -> None:
        """Insert or update a table's rows by key."""

    def replace(self, spec: TableSpec, df: DataFrame, written_at: datetime) -> None:
        """Overwrite a table with ``df``."""

    def compact(self, spec: TableSpec, now: datetime) -> None:
        """Reclaim storage that a table no longer needs."""


@dataclass(frozen=True)
class ConnectorStore:
    """A Spark data source and its writer options, where ``{table}`` is a table name placeholder.

    ``names`` overrides table names in the store. A sink with a ``path`` option has no keys and its
    files are never deleted, so it acts as an append-only change log. See ``FileStore``.
    """

    source: str
    options: Mapping[str, str]
    names: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def cassandra(
        cls, keyspace: str, options: Mapping[str, str], names: Mapping[str, str]
    ) -> "ConnectorStore":
        """Create a Cassandra store with the keyed tables' columns and, unless overridden, TTL."""
        ttl_seconds = str(int(TIME_TO_LIVE.total_seconds()))
        defaults = {"keyspace": keyspace, "table": "{table}", "ttl": ttl_seconds}
        return cls(
            CASSANDRA, {**defaults, "confirm.truncate": "true", **options}, names
        )

    def writer_options(self, spec: TableSpec) -> dict[str, str]:
        """Return the writer options for a table."""
        name = self.names.get(spec.name, spec.name)
        return {
            key: value.replace("{table}", name) for key, value in self.options.items()
        }

    def upsert(self, spec: TableSpec, df: DataFrame, written_at: datetime) -> None:
        """Append the rows. The store assigns its own write timestamps."""
        self._write(spec, df, "append")

    def replace(self, spec: TableSpec, df: DataFrame, written_at: datetime) -> None:
        """Truncate and reload a database table, or append if the sink has a ``path``."""
        self._write(
            spec,
            df,
            "append" if "path" in map(str.lower, self.options) else "overwrite",
        )

    def compact(self, spec: TableSpec, now: datetime) -> None:
        """Do nothing, as the database handles its own compaction."""

    def _write(self, spec: TableSpec, df: DataFrame, mode: str) -> None:
        df.write.format(self.source).options(**self.writer_options(spec)).mode(
            mode
        ).save()


class FileStore:
    """Keyed tables under ``root`` whose rows expire ten days after their last write."""

    def __init__(
        self, spark: SparkSession, root: str, names: Mapping[str, str] | None = None
    ):
        self._spark = spark
        self._root = root
        self._names = names or {}
        self._tables: dict[TableSpec, KeyedTable] = {}

    def spec_of(self, spec: TableSpec) -> TableSpec:
        """Return the spec with this store's table name and last-write-wins semantics."""
        return TableSpec(self._names.get(spec.name, spec.name), spec.columns, spec.key)

    def upsert(self, spec: TableSpec, df: DataFrame, written_at: datetime) -> None:
        """Upsert the rows, resetting their TTL."""
        self._table(spec).upsert(df, 0, written_at)

    def replace(self, spec: TableSpec, df: DataFrame, written_at: datetime) -> None:
        """Overwrite a table with ``df``."""
        self._table(spec).replace(df, written_at)

    def read(self, spec: TableSpec, now: datetime) -> DataFrame:
        """Read the unexpired rows, with ``written_at`` and ``expires_at``."""
        return self._table(spec).read(alive_at=now)

    def compact(self, spec: TableSpec, now: datetime) -> None:
        """Drop a table's superseded and expired rows."""
        self._table(spec).compact(expire_at=now)

    def _table(self, spec: TableSpec) -> KeyedTable:
        table = KeyedTable(self._spark, self._root, self.spec_of(spec))
        return self._tables.setdefault(spec, table)
