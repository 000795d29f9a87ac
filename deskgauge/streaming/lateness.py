"""Late-data handling for multiple feeds: close days as the feeds advance and flag late rows.

A delivery is all rows that arrive on one UTC day. A feed's progress is the latest ``record_date``
in its earlier deliveries. A day is closed once it starts before the slowest feed's progress minus
a delay, and a row for a closed day is late.

A standard watermark advances with every micro-batch, so the rows it drops would depend on the
trigger and differ between a live run and a replay. ``LatenessFilter`` uses arrival times instead.
Along with the accepted rows it emits a heartbeat row (a tick) whenever days close, and these
heartbeats drive the watermark of downstream joins and aggregations.

A delivery ends when a later one begins, when a live job has read all data for a past day, or when
the caller declares the input final. Stopping a job does not end a delivery.
"""

import json
import threading
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, field
from datetime import timedelta
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_from_unix_date,
    explode,
    from_json,
    get,
    lit,
    timestamp_seconds,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from deskgauge.feeds import Feed
from deskgauge.functions.days import SECONDS_PER_DAY, to_utc_date, utc_midnight
from deskgauge.functions.rules import holds
from deskgauge.scratch import staged
from deskgauge.session import get_shuffle_partitions
from deskgauge.sources import filesystem
from deskgauge.sources.tables import Table
from deskgauge.streaming.runner import StreamJob

DEFAULT_DELAY = timedelta(minutes=10)
# Maximum expected lag between a message's arrival time and when a live job can read it.
VISIBILITY_LAG = timedelta(minutes=15)

# Per state partition: target backlog rows between two heartbeats, and bytes per micro-batch.
ROWS_PER_STEP = 2_000_000
BYTES_PER_BATCH = 64 * 2**20

# Event-time column downstream of the filter: midnight at the start of ``record_date``.
EVENT_TIME = "day"

_TICK = "tick"
_DELIVERY = "delivery"


@dataclass
class FeedProgress:
    """Event-time progress of a set of feeds. Days are counted from the Unix epoch (1970-01-01).

    Attributes:
        delivery: The arrival day of the latest delivery seen.
        newest: The latest ``record_date`` seen in each feed that has rows.
        first_open: The earliest day that still accepts rows, or None while all days are open.
    """

    delivery: int | None = None
    newest: dict[str, int] = field(default_factory=dict)
    first_open: int | None = None


class Delivery(NamedTuple):
    """An arrival day, its row count, and the earliest ``record_date`` accepted for its rows."""

    day: int
    rows: int
    first_open: int | None


@dataclass(frozen=True)
class LatenessRule:
    """Determines which rows of the given feeds are late, in a micro-batch or a whole table."""

    feeds: Sequence[Feed]
    delay: timedelta = DEFAULT_DELAY

    def mark(self, rows: DataFrame, progress: FeedProgress) -> DataFrame:
        """Add a ``late`` flag to dated, unioned rows, and advance ``progress`` in place."""
        return rows.withColumn("late", _is_late(self.deliveries(rows, progress)))

    def deliveries(self, rows: DataFrame, progress: FeedProgress) -> list[Delivery]:
        """Return the ordered deliveries of dated, unioned rows, and advance ``progress`` in place."""
        # Safe to collect: at most one row per feed and calendar day.
        summary = rows.groupBy(_arrival_day(), "feed")
        summary = summary.agg(F.max(unix_date("record_date")), count("*")).collect()
        deliveries = []
        for arrival_day, feeds in groupby(sorted(summary), key=lambda row: row[0]):
            if progress.delivery is None or arrival_day > progress.delivery:
                self.end_delivery(progress)
                progress.delivery = arrival_day
            total_rows = 0
            for _, feed, latest_day, row_count in feeds:
                progress.newest[feed] = max(
                    latest_day, progress.newest.get(feed, latest_day)
                )
                total_rows += row_count
            deliveries.append(Delivery(arrival_day, total_rows, progress.first_open))
        return deliveries

    def end_delivery(self, progress: FeedProgress) -> None:
        """Close days before the slowest feed's progress minus the delay, if all feeds have rows."""
        if all(feed.name in progress.newest for feed in self.feeds):
            progress.first_open = min(progress.newest.values()) - self.delay.days


class LatenessFilter:
    """The first stage of a multi-feed job: writes each row to a log table as accepted or late.

    It uses no state store, so it can ingest any backlog at once. The backlog is written in arrival
    order, in chunks separated by heartbeats, and stateful stages read the log with a rate limit.
    If ``counted``, identical rows in a chunk are written once, with their count in ``copies``.
    """

    def __init__(
        self,
        job: StreamJob,
        name: str,
        unioned_df: DataFrame,
        rule: LatenessRule,
        counted: bool = False,
    ):
        self._job = job
        self._stacked = unioned_df
        self._rule = rule
        self._counted = counted
        self._log = Table(job.spark, job.run.output, name)
        self._ledger = job.run.checkpoint(f"{name}_progress")
        self._schema = self._entries(unioned_df, []).schema
        self._turnstile = threading.Lock()
        # Persist the chunk size: a replayed batch must split identically, even on another cluster.
        default_chunk_size = str(ROWS_PER_STEP * get_shuffle_partitions(job.spark))
        self._step_rows = int(
            filesystem.get_or_create_marker(
                job.spark, f"{self._ledger}/step", default_chunk_size
            )
        )

    def open(self) -> None:
        """Start the query that flags incoming rows and writes them to the log table."""
        job = self._job
        query = job.for_each_batch(self._log.name, self._stacked, "append", self._admit)
        job.catch_up(query)
        if job.is_live:
            job.alongside(lambda: self._end_past_deliveries(query))
        else:
            self._announce(self._latest_progress(), is_complete=job.run.final)

    def follow(self) -> "AcceptedStream":
        """Return a rate-limited stream of accepted rows for the job's next stage."""
        read_options = {
            "maxBytesPerTrigger": str(
                BYTES_PER_BATCH * get_shuffle_partitions(self._job.spark)
            )
        }
        return AcceptedStream(
            self._log.follow(self._schema, read_options).filter("not late").drop("late")
        )

    def logged_rows(self) -> DataFrame:
        """Return all rows written so far, with ``late`` and ``closed`` flags.

        ``closed`` means that a row for the same day would be late in a subsequent delivery.
        """
        progress = self._latest_progress()
        self._rule.end_delivery(progress)
        is_closed = holds(
            unix_date("record_date") < lit(progress.first_open).cast("int")
        )
        records_df = self._log.read(self._schema).filter(col("feed") != _TICK)
        return records_df.withColumn("closed", is_closed)

    def _admit(self, batch_df: DataFrame, batch_id: int) -> None:
        # A cached backlog would take many times its stored size and be fully scanned on each pass.
        # With Parquet, the summary reads three columns and each chunk skips other days' row groups.
        with_delivery_df = batch_df.withColumn(_DELIVERY, _arrival_day())
        with self._turnstile, staged(with_delivery_df, "backlog") as backlog_df:
            progress = self._progress_before(batch_id)
            emitted_cutoff = progress.first_open
            for chunk_index, chunk in enumerate(
                self._steps(self._rule.deliveries(backlog_df, progress))
            ):
                chunk_df = backlog_df.filter(
                    col(_DELIVERY).between(chunk[0].day, chunk[-1].day)
                )
                entries_df = self._entries(chunk_df.drop(_DELIVERY), chunk)
                # No accepted row predates its chunk's initial heartbeat, so they can share a write.
                if chunk[0].first_open != emitted_cutoff:
                    emitted_cutoff = chunk[0].first_open
                    entries_df = entries_df.unionByName(
                        self._tick(emitted_cutoff), allowMissingColumns=True
                    )
                self._log.append_batch(entries_df, f"{batch_id}-{chunk_index}")
            if self._job.is_live and progress.first_open != emitted_cutoff:
                self._log.append_batch(
                    self._tick(progress.first_open), f"{batch_id}-tick"
                )
            self._save(progress, batch_id)

    def _steps(self, deliveries: list[Delivery]) -> Iterator[list[Delivery]]:
        chunk, row_count = [], 0
        for delivery in deliveries:
            chunk.append(delivery)
            row_count += delivery.rows
            if row_count >= self._step_rows or delivery is deliveries[-1]:
                yield chunk
                chunk, row_count = [], 0

    def _entries(self, rows: DataFrame, deliveries: list[Delivery]) -> DataFrame:
        flagged_df = rows.withColumn("late", _is_late(deliveries))
        if not self._counted:
            return flagged_df
        return flagged_df.groupBy(*flagged_df.drop("arrived_at").columns).agg(
            count("*").alias("copies")
        )

    def _end_past_deliveries(self, query: StreamingQuery) -> None:
        """End a live job's latest delivery once its day is over and the sources are drained."""
        last_checked_day = None
        while not query.awaitTermination(timeout=1):
            today = (
                self._job.run.clock() - VISIBILITY_LAG
            ).timestamp() // SECONDS_PER_DAY
            if today != last_checked_day:
                is_drained = self._job.drain()
                with self._turnstile:
                    progress = self._latest_progress()
                    if is_drained and progress.delivery is not None:
                        self._announce(progress, is_complete=progress.delivery < today)
                last_checked_day = today

    def _announce(self, progress: FeedProgress, is_complete: bool) -> None:
        if is_complete:
            self._rule.end_delivery(progress)
            self._save(progress, f"{self._batches() - 1}-end")
        if progress.first_open is not None:
            # Even a heartbeat that closes no new days makes a resumed stage finish pending work.
            self._log.append_batch(
                self._tick(progress.first_open), f"end-{uuid.uuid4().hex}"
            )

    def _tick(self, first_open: int) -> DataFrame:
        return self._job.spark.range(1, numPartitions=1).select(
            lit(_TICK).alias("feed"),
            date_from_unix_date(lit(first_open)).alias("record_date"),
            lit(False).alias("late"),
        )

    def _latest_progress(self) -> FeedProgress:
        return self._progress_before(self._batches())

    def _batches(self) -> int:
        file_names = filesystem.list_names(self._job.spark, self._ledger)
        return max((int(name) + 1 for name in file_names if name.isdigit()), default=0)

    def _progress_before(self, batch_id: int) -> FeedProgress:
        for checkpoint_id in (f"{batch_id - 1}-end", batch_id - 1):
            path = f"{self._ledger}/{checkpoint_id}"
            if filesystem.exists(self._job.spark, path):
                return FeedProgress(
                    **json.loads(filesystem.read_text(self._job.spark, path))
                )
        return FeedProgress()

    def _save(self, progress: FeedProgress, checkpoint_id: int | str) -> None:
        path = f"{self._ledger}/{checkpoint_id}"
        if not filesystem.exists(self._job.spark, path):
            filesystem.write_text(self._job.spark, path, json.dumps(asdict(progress)))


@dataclass(frozen=True)
class AcceptedStream:
    """The output stream of a ``LatenessFilter``: accepted rows and heartbeats."""

    log: DataFrame

    def rows(self, *feeds: Feed) -> DataFrame:
        """Return the accepted rows of the given feeds, unioned, with a watermarked event time.

        Heartbeats are included, with no user, so that an idle feed does not stall the watermark.
        """
        feed_names = [_TICK, *(feed.name for feed in feeds)]
        return _with_watermark(self.log.filter(col("feed").isin(feed_names)))

    def rows_also_undated(self) -> DataFrame:
        """Return the rows of all feeds plus a null-dated copy of each, for non-expiring state."""
        record_dates = explode(array("record_date", lit(None)))
        return _with_watermark(self.log.withColumn("record_date", record_dates))

    def paced(self, rows: DataFrame) -> DataFrame:
        """Union heartbeats into one input of a query, so that it closes days when the filter does.

        A query uses its minimum watermark, and the heartbeat watermark is never ahead of a feed's.
        Heartbeats are padded with empty strings and zeros; no cleaned record has an empty
        ``user_id``, so they never match one.
        """
        defaults_by_type = {"string": "", "int": 0, "bigint": 0}
        heartbeats_df = _with_watermark(
            self.log.filter(col("feed") == _TICK).select("record_date")
        )
        padding = {
            name: lit(defaults_by_type.get(dtype)).cast(dtype)
            for name, dtype in rows.dtypes
            if name not in heartbeats_df.columns
        }
        return rows.union(heartbeats_df.withColumns(padding).select(*rows.columns))


def _arrival_day() -> Column:
    return unix_date(to_utc_date("arrived_at"))


def _is_late(deliveries: Sequence[Delivery]) -> Column:
    cutoffs = {
        delivery.day: delivery.first_open
        for delivery in deliveries
        if delivery.first_open is not None
    }
    days = range(min(cutoffs, default=0), max(cutoffs, default=0) + 1)
    # Passing the list as JSON adds it to the plan in one call, and Spark constant-folds it.
    cutoff_array = from_json(lit(json.dumps([*map(cutoffs.get, days)])), "array<int>")
    return holds(
        unix_date("record_date") < get(cutoff_array, _arrival_day() - days.start)
    )


def _with_watermark(rows: DataFrame) -> DataFrame:
    # Clamp the event time: Spark's initial watermark of zero would drop rows dated at the epoch.
    midnight = utc_midnight("record_date")
    min_event_time = timestamp_seconds(lit(SECONDS_PER_DAY))
    event_time = when(midnight < min_event_time, min_event_time).otherwise(midnight)
    return rows.withColumn(EVENT_TIME, event_time).withWatermark(EVENT_TIME, "1 second")
