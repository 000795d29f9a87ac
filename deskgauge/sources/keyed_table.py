"""Parquet tables with a primary key, upserts and row expiry.

An upsert appends to a log, so its cost scales with the batch size rather than the table size.
Reads deduplicate by key, which also makes batch replays idempotent. Compaction merges the log into
one partition per day and rewrites only the partitions that have changed.

Files are never modified in place. New directories are committed through one small version file, so
a failure at any point leaves the table unchanged. Concurrent writers are not supported.
"""

import functools
import json
import operator
import uuid
from collections.abc import Collection
from dataclasses import asdict, dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    current_timestamp,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import DateType, StructType, TimestampType

from deskgauge.functions.days import to_utc_date
from deskgauge.functions.ordering import sort_key
from deskgauge.operators.selection import best_per_key
from deskgauge.session import get_shuffle_partitions
from deskgauge.sources import filesystem
from deskgauge.sources.tables import Table, empty_dataframe

# Row TTL, measured from the last write: 864,000 seconds.
TIME_TO_LIVE = timedelta(days=10)
# Number of hash buckets for a table with no date or timestamp column in its key.
KEY_BUCKETS = 16

_STORED, _REJECTED = "stored", "rejected"
_WRITE_METADATA_COLUMNS = {
    "written_at": "timestamp",
    "write_seq": "bigint",
    "turn": "bigint",
}


@dataclass(frozen=True)
class TableSpec:
    """The definition of a keyed table.

    Attributes:
        name: The table's directory name.
        columns: The schema, as a DDL string.
        key: The primary key columns. A row with a null in any of them is rejected.
        prefer: Sort terms, as for ``sort_key``, that select among rows with the same key regardless
            of write order. If empty, the last write wins.
        internal: Marks a job's internal state table, which allows null keys, never expires and is
            not published to the serving store.
    """

    name: str
    columns: str
    key: tuple[str, ...]
    prefer: tuple[str, ...] = ()
    internal: bool = False

    @functools.cached_property
    def schema(self) -> StructType:
        """The columns as a Spark schema."""
        return StructType.fromDDL(self.columns)

    def part(self) -> Column:
        """Return the partition expression: the key's date if it has one, else a hash bucket."""
        partition = pmod(F.hash(*self.key), KEY_BUCKETS)
        for name in self.key:
            if isinstance(self.schema[name].dataType, DateType):
                partition = col(name)
            elif isinstance(self.schema[name].dataType, TimestampType):
                partition = to_utc_date(name)
        return coalesce(partition.cast("string"), lit("none"))


@dataclass(frozen=True)
class _TableVersion:
    """A manifest of the log directory and each compacted ``status=/part=`` partition's location."""

    number: int = 0
    log: str = "log"
    parts: dict[str, str] = field(default_factory=dict)

    def folders(self) -> set[str]:
        return {
            self.log,
            *(f"{base_dir}/{subdir}" for subdir, base_dir in self.parts.items()),
        }


class KeyedTable:
    """A keyed table under ``root`` that stores rejected rows in separate directories."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spec = spec
        self._spark = spark
        self._home = Table(spark, root, spec.name)
        self._made: set[str] = set()

    def upsert(
        self, df: DataFrame, batch_id: int, written_at: datetime | None = None
    ) -> int:
        """Upsert a batch and return its commit ID. Keys must be unique unless ``prefer`` is set.

        Commit IDs (the ``turn`` column) increase monotonically and take precedence over timestamps.
        """
        version = self._version()
        log_file_count = sum(
            filesystem.count_entries(
                self._spark, self._path(version.log, f"status={status}")
            )
            for status in (_STORED, _REJECTED)
        )
        commit_id = (version.number << 32) + log_file_count + 1
        self._append(self._stamped(df, batch_id, commit_id, written_at), version.log)
        return commit_id

    def apply(self, writes: DataFrame) -> None:
        """Append writes that are ordered by their own ``written_at`` and then ``write_seq``.

        Any upsert takes precedence over them, so do not mix ``apply`` and ``upsert`` on one table.
        """
        self._append(writes.withColumn("turn", lit(0)), self._version().log)

    def replace(self, df: DataFrame, written_at: datetime | None = None) -> DataFrame:
        """Overwrite the whole table, including rejected rows, and return the stored rows."""
        old = self._version()
        new = _TableVersion(old.number + 1, _unique_name("log"))
        self._append(self._stamped(df, 0, new.number << 32, written_at), new.log)
        self._switch(old, new)
        return self._writes(_STORED, new).select(*self.spec.schema.names)

    def read(self, alive_at: datetime | None = None) -> DataFrame:
        """Return one row per key, with ``written_at`` and ``expires_at``.

        If ``alive_at`` is given, rows that have expired by then are excluded.
        """
        df = self._resolve(self._writes(_STORED, self._version())).filter(
            _is_unexpired(alive_at)
        )
        return df.drop("write_seq", "turn").withColumn("expires_at", _expiry_time())

    def rows(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Return the declared columns for each key, optionally limited to ``partitions``."""
        writes = self._writes(_STORED, self._version(), partitions)
        return self._resolve(writes).select(*self.spec.schema.names)

    def parts_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values of ``df``: at most one per date or hash bucket."""
        return df.agg(collect_set(self.spec.part())).first()[0]

    def changes(self, since: datetime | int) -> DataFrame:
        """Return the current rows for keys written at or after a timestamp or commit ID."""
        version = self._version()
        is_recent = col("turn" if isinstance(since, int) else "written_at") >= since
        is_in_log = isinstance(since, int) and since >> 32 == version.number
        scan_version = _TableVersion(log=version.log) if is_in_log else version
        writes = self._writes(_STORED, scan_version).filter(is_recent)
        if self.spec.prefer:
            # An earlier write for the same key may still be the preferred one.
            writes = self._writes(_STORED, version, self.parts_of(writes))
        return self._resolve(writes).filter(is_recent).select(*self.spec.schema.names)

    def rejects(self) -> DataFrame:
        """Return rows rejected for a null key column: all applied writes, deduplicated upserts."""
        writes = self._writes(_REJECTED, self._version())
        return self._resolve_rejects(writes).drop("written_at", "turn")

    def compact(self, expire_at: datetime | None = None) -> None:
        """Rewrite the partitions with uncompacted writes or rows that expire by ``expire_at``."""
        self._home.claim()
        old = self._version()
        log_only = _TableVersion(log=old.log)
        pending = self._writes(_STORED, log_only).union(
            self._writes(_REJECTED, log_only)
        )
        partitions = self.parts_of(
            pending.union(self._writes(_STORED, old).filter(~_is_unexpired(expire_at)))
        )
        if not partitions:
            return

        stored = self._resolve(self._writes(_STORED, old, partitions)).filter(
            _is_unexpired(expire_at)
        )
        merged = stored.union(
            self._resolve_rejects(self._writes(_REJECTED, old, partitions))
        )
        base_dir = _unique_name("parts")
        output = self._routed(merged).withColumn("part", self.spec.part())
        # Range partitioning writes a small partition as one file and splits large ones over tasks.
        output = output.repartitionByRange(
            get_shuffle_partitions(self._spark), "part", *self.spec.key
        )
        output.write.partitionBy("status", "part").parquet(self._path(base_dir))

        rewritten = {subdir: base_dir for subdir in self._parts_in(base_dir)}
        self._made.update(f"{base_dir}/{subdir}" for subdir in rewritten)
        unchanged = {
            subdir: base
            for subdir, base in old.parts.items()
            if _partition_value(subdir) not in partitions
        }
        self._switch(
            old,
            _TableVersion(old.number + 1, _unique_name("log"), unchanged | rewritten),
        )

    def unused_folders(self) -> list[str]:
        """List orphaned directories from earlier runs. Each run deletes only what it created."""
        existing = []
        for name in filesystem.list_names(self._spark, self._home.path):
            if name.startswith("log"):
                existing.append(name)
            elif name.startswith("parts"):
                existing += [f"{name}/{subdir}" for subdir in self._parts_in(name)]
        return [
            self._path(name)
            for name in sorted(set(existing) - self._version().folders())
        ]

    def _path(self, *segments: str) -> str:
        return "/".join([self._home.path, *segments])

    def _parts_in(self, base_dir: str) -> list[str]:
        return [
            f"status={status}/{name}"
            for status in (_STORED, _REJECTED)
            for name in filesystem.list_names(
                self._spark, self._path(base_dir, f"status={status}")
            )
        ]

    def _version(self) -> _TableVersion:
        names = filesystem.list_names(self._spark, self._path("versions"))
        if not (latest := max(filter(str.isdigit, names), key=int, default=None)):
            return _TableVersion()
        manifest_json = filesystem.read_text(
            self._spark, self._path("versions", latest)
        )
        return _TableVersion(**json.loads(manifest_json))

    def _switch(self, old: _TableVersion, new: _TableVersion) -> None:
        name = f"versions/{new.number}"
        filesystem.write_text(self._spark, self._path(name), json.dumps(asdict(new)))
        self._made.add(name)
        for name in self._made & {
            f"versions/{old.number}",
            *(old.folders() - new.folders()),
        }:
            filesystem.remove(self._spark, self._path(name))
            self._made.remove(name)

    def _append(self, writes: DataFrame, log_dir: str) -> None:
        self._home.claim()
        if not filesystem.exists(self._spark, self._path(log_dir)):
            self._made.add(log_dir)
        self._routed(writes).write.partitionBy("status").mode("append").parquet(
            self._path(log_dir)
        )

    def _stamped(
        self, df: DataFrame, batch_id: int, commit_id: int, written_at: datetime | None
    ) -> DataFrame:
        df = df.select(*self.spec.schema.names)
        if self.spec.prefer:
            df = best_per_key(df, self.spec.key, self.spec.prefer)
        metadata = (written_at or current_timestamp(), batch_id, commit_id)
        return df.withColumns(dict(zip(_WRITE_METADATA_COLUMNS, map(lit, metadata))))

    def _routed(self, writes: DataFrame) -> DataFrame:
        has_null_key = functools.reduce(
            operator.or_, (col(c).isNull() for c in self.spec.key)
        )
        is_rejected = lit(False) if self.spec.internal else has_null_key
        return writes.select(
            *(col(column.name).cast(column.dataType) for column in self.spec.schema),
            *(col(name).cast(dtype) for name, dtype in _WRITE_METADATA_COLUMNS.items()),
            when(is_rejected, _REJECTED).otherwise(_STORED).alias("status"),
        )

    def _writes(
        self,
        status: str,
        version: _TableVersion,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        status_dir = f"status={status}"
        paths = [
            self._path(base_dir, subdir)
            for subdir, base_dir in version.parts.items()
            if subdir.startswith(status_dir)
            and (partitions is None or _partition_value(subdir) in partitions)
        ]
        if filesystem.exists(self._spark, self._path(version.log, status_dir)):
            paths.append(self._path(version.log, status_dir))
        schema = ", ".join(
            [self.spec.columns, *map(" ".join, _WRITE_METADATA_COLUMNS.items())]
        )
        if not paths:
            return empty_dataframe(self._spark, StructType.fromDDL(schema))
        writes = self._spark.read.schema(schema).parquet(*paths)
        return (
            writes
            if partitions is None
            else writes.filter(self.spec.part().isin(*partitions))
        )

    def _resolve(self, writes: DataFrame, *extra_keys: Column) -> DataFrame:
        columns = self.spec.schema.names
        key = self.spec.key
        values = struct(*(name for name in columns if name not in key), "write_seq")
        if self.spec.prefer:
            selected_values = min_by(values, sort_key(*self.spec.prefer))
        else:
            selected_values = max_by(values, struct("turn", "written_at", "write_seq"))
        latest_metadata = (F.max(name).alias(name) for name in ("written_at", "turn"))
        return (
            writes.groupBy(*key, *extra_keys)
            .agg(selected_values.alias("winner"), *latest_metadata)
            .select(*key, "winner.*", "written_at", "turn")
            .select(*columns, *_WRITE_METADATA_COLUMNS)
        )

    def _resolve_rejects(self, writes: DataFrame) -> DataFrame:
        return self._resolve(writes, when(col("turn") == 0, col("write_seq")))


def _unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}"


def _partition_value(partition_dir: str) -> str:
    return partition_dir.rpartition("=")[2]


def _is_unexpired(as_of: datetime | None) -> Column:
    return lit(True) if as_of is None else col("written_at") > as_of - TIME_TO_LIVE


def _expiry_time() -> Column:
    ttl_micros = TIME_TO_LIVE // timedelta(microseconds=1)
    return timestamp_micros(unix_micros("written_at") + ttl_micros)
