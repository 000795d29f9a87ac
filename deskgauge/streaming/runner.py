"""Run a job's streaming queries together, either live or until the available input is consumed."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from deskgauge.session import get_shuffle_partitions, temporary_settings
from deskgauge.sources import filesystem
from deskgauge.sources.keyed_table import KeyedTable, TableSpec
from deskgauge.sources.serving import ServingStore
from deskgauge.sources.tables import Table

LIVE_INTERVAL = "30 seconds"

# RocksDB keeps state off-heap, and changelog checkpointing uploads only each batch's changes.
# Disabling row count tracking saves a read per write, and join state format 3 uses one state store
# per partition instead of four.
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
STATE_SETTINGS = {
    _PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
# A plain rename is atomic on a local disk, whereas the default checkpoint file manager spawns
# subprocesses for each file.
LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


def utc_now() -> datetime:
    """Return the current time in UTC."""
    return datetime.now(timezone.utc)


@dataclass(frozen=True)
class StreamRun:
    """Output and trigger settings for a streaming job. Rerunning with them resumes the job.

    Attributes:
        output: Root directory for the job's tables.
        interval: Processing-time trigger interval; the job runs until stopped. If None, the job
            processes the available input and exits.
        checkpoints: Directory for offsets and state. Defaults to a subdirectory of ``output``.
        compact_every: Number of batches between compactions of keyed tables.
        expire_rows: Whether compaction also removes rows past their TTL.
        serving: Optional serving store that receives each batch's changes to the keyed tables.
        final: Whether the last delivery in the input is complete. If False, reaching the end of
            the input only pauses the job, and that delivery may continue in a later run.
        clock: Time source used to timestamp writes and, in a live job, to detect the end of an
            arrival day.
    """

    output: str
    interval: str | None = None
    checkpoints: str | None = None
    compact_every: int = 120
    expire_rows: bool = False
    serving: ServingStore | None = None
    final: bool = False
    clock: Callable[[], datetime] = utc_now

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location for the named query."""
        return f"{self.checkpoints or self.output + '/checkpoints'}/{name}"


class StreamJob:
    """Context manager for a group of streaming queries with a shared lifecycle.

    Exiting the ``with`` block awaits termination. If one query fails, the others are stopped and
    its error is raised, so a failed write is never mistaken for a completed batch.
    """

    def __init__(self, spark: SparkSession, run: StreamRun):
        self.spark = spark
        self.run = run
        self._queries: list[StreamingQuery] = []
        self._stages: list[StreamingQuery] = []
        self._helpers: list[Future] = []
        self._tables: dict[TableSpec, KeyedTable] = {}
        self._compaction_due: dict[str, int] = {}

    def __enter__(self) -> "StreamJob":
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        try:
            if exc_value is None:
                self._wait()
        finally:
            for query in self._queries:
                query.stop()

    @property
    def is_live(self) -> bool:
        """Whether the job runs until it is stopped."""
        return self.run.interval is not None

    def table(self, spec: TableSpec) -> KeyedTable:
        """Return the job's keyed table for ``spec``."""
        return self._tables.setdefault(
            spec, KeyedTable(self.spark, self.run.output, spec)
        )

    def catch_up(self, stage: StreamingQuery) -> None:
        """Register an upstream stage whose output the next stage reads.

        In available-now mode, block until the stage finishes. Live stages run concurrently.
        """
        self._stages.append(stage)
        if not self.is_live:
            stage.awaitTermination()

    def drain(self) -> bool:
        """Process all available input in each live stage in order. Return False if any stopped."""
        for stage in self._stages:
            stage.processAllAvailable()
        return all(stage.isActive for stage in self._stages)

    def refuse_checkpoints_of(self, *query_names: str) -> None:
        """Raise if any named query has a checkpoint, as resuming would double-count records."""
        for checkpoint in map(self.run.checkpoint, query_names):
            if filesystem.exists(self.spark, checkpoint):
                raise FileExistsError(
                    f"{checkpoint} belongs to a job that this one cannot resume. "
                    "Use new output and checkpoint folders."
                )

    def alongside(self, task: Callable[[], None]) -> None:
        """Run a background task. It must exit when the queries do; an exception fails the job."""
        pool = ThreadPoolExecutor(1)
        self._helpers.append(pool.submit(task))
        pool.shutdown(wait=False)

    def start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query with the job's trigger and its own checkpoint location."""
        checkpoint = self.run.checkpoint(name)
        writer = writer.queryName(name).option("checkpointLocation", checkpoint)
        if self.is_live:
            writer = writer.trigger(processingTime=self.run.interval)
        else:
            writer = writer.trigger(availableNow=True)
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(get_shuffle_partitions(self.spark))
        }
        with temporary_settings(
            self.spark, shuffle_conf, self._default_settings(checkpoint)
        ):
            query = writer.start()
        self._queries.append(query)
        return query

    def for_each_batch(
        self,
        name: str,
        df: DataFrame,
        mode: str,
        write_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Start a ``foreachBatch`` query. Batches may replay; ``write_batch`` must be idempotent."""
        return self.start(
            name, df.writeStream.outputMode(mode).foreachBatch(write_batch)
        )

    def append_to(self, table: Table, df: DataFrame) -> StreamingQuery:
        """Write an append-only stream to a Parquet table with exactly-once semantics."""
        writer = df.writeStream.format("parquet").option("path", table.path)
        return self.start(table.name, writer.partitionBy(*table.partition_by))

    def keep_updated(self, table: KeyedTable, df: DataFrame) -> None:
        """Upsert each trigger's changed rows into a keyed table."""
        self.for_each_batch(
            table.spec.name,
            df,
            "update",
            lambda batch_df, batch_id: self.upsert(table, batch_df, batch_id),
        )

    def replace(self, table: KeyedTable, df: DataFrame) -> None:
        """Overwrite a small keyed table and its copy in the serving store, if configured."""
        now = self.run.clock()
        stored = table.replace(df, now)
        if self.run.serving:
            self.run.serving.replace(table.spec, stored, now)

    def upsert(self, table: KeyedTable, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch into a keyed table and compact the table when due."""
        now = self.run.clock()
        is_public = not table.spec.internal
        serving_store = self.run.serving if is_public else None
        version = table.upsert(batch_df, batch_id, now)
        if serving_store:
            serving_store.upsert(table.spec, table.changes(version), now)

        period = self.run.compact_every
        due = self._compaction_due.setdefault(
            table.spec.name, (batch_id // period + 1) * period
        )
        if batch_id + 1 >= due:
            table.compact(now if self.run.expire_rows and is_public else None)
            if serving_store:
                serving_store.compact(table.spec, now)
            self._compaction_due[table.spec.name] = batch_id + 1 + period

    def _default_settings(self, checkpoint: str) -> dict[str, str]:
        # Cached micro-batches are too short-lived to benefit from compression.
        settings = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}
        if self.spark.conf.get(_PROVIDER, None) in (None, STATE_SETTINGS[_PROVIDER]):
            settings |= STATE_SETTINGS
        if filesystem.is_on_local_disk(self.spark, checkpoint):
            settings |= LOCAL_DISK_SETTINGS
        return settings

    def _wait(self) -> None:
        running = list(self._queries)
        while running:
            terminated = [
                query for query in running if query.awaitTermination(timeout=1)
            ]
            if terminated and self.is_live:
                return
            running = [query for query in running if query not in terminated]
            for future in filter(Future.done, self._helpers):
                future.result()
