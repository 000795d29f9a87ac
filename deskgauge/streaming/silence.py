"""Detect when devices stop and resume reporting."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    isnull,
    lead,
    lit,
    unix_micros,
    when,
)

from deskgauge.functions.rules import holds
from deskgauge.operators.reshape import union_all
from deskgauge.scratch import cached
from deskgauge.sources.keyed_table import TableSpec
from deskgauge.streaming.runner import StreamJob, StreamRun

SILENCE_LIMIT = timedelta(hours=168)
# Number of full device scans while stream time advances by one silence limit.
CHECKS_PER_SILENCE_LIMIT = 7

SILENCES = TableSpec(
    "device_silences",
    "device_id string, last_heard timestamp, resumed_at timestamp",
    key=("device_id", "last_heard"),
)
LAST_MESSAGES = TableSpec(
    "device_last_messages",
    "device_id string, heard bigint, reported int",
    key=("device_id",),
    prefer=("-heard", "-reported"),
    internal=True,
)
QUIET_DEVICES = replace(LAST_MESSAGES, name="quiet_devices", prefer=())


def run_silence_monitor(
    devices: DataFrame, run: StreamRun, limit: timedelta = SILENCE_LIMIT
) -> DataFrame:
    """Maintain and return a table of gaps longer than ``limit`` between each device's messages.

    A silence is written as soon as stream time is more than ``limit`` past the device's last
    message. Its ``resumed_at`` is set when the next one arrives. Batches must be in arrival order.
    """
    with StreamJob(devices.sparkSession, run) as job:
        monitor = _SilenceMonitor(job, limit // timedelta(microseconds=1))
        arrivals = devices.select("device_id", "arrived_at")
        job.for_each_batch(SILENCES.name, arrivals, "append", monitor.advance)
    return job.table(SILENCES).rows()


class _SilenceMonitor:
    """Tracks each device's last message in keyed tables. Times are in microseconds.

    State store timers would follow the watermark, which is coarser than the arrival times and lags
    them by one batch. Instead, a full scan finds the quiet devices: those that could exceed the
    silence limit by a given horizon. Until stream time reaches it, triggers read only that subset.
    """

    def __init__(self, job: StreamJob, gap_micros: int):
        self._job = job
        self._gap = gap_micros
        self._horizon: int | None = None
        self._stream_end: int | None = None

    def advance(self, messages: DataFrame, batch_id: int) -> None:
        job = self._job
        last_seen = unix_micros("last_heard")
        is_latest = isnull("resumed_at")
        needs_full_scan = not self._is_within_horizon(messages)
        state_df = job.table(LAST_MESSAGES if needs_full_scan else QUIET_DEVICES).rows()
        state_df = state_df.selectExpr(
            "device_id",
            "timestamp_micros(heard) as arrived_at",
            "boolean(reported) as reported",
        )
        with cached(
            _sessionize_messages(union_all([state_df, messages]), self._gap)
        ) as sessions:
            (stream_end,) = sessions.agg(
                greatest(F.max(last_seen), lit(self._stream_end))
            ).first()
            if stream_end is None:
                return
            self._stream_end = stream_end
            if needs_full_scan:
                self._horizon = stream_end + self._gap // CHECKS_PER_SILENCE_LIMIT

            is_silent = (
                coalesce(unix_micros("resumed_at"), lit(stream_end)) - last_seen
                > self._gap
            )
            has_changed = ~(is_latest & holds(col("reported") == is_silent))
            state_columns = {"heard": last_seen, "reported": is_silent.cast("int")}
            # Write silences before state so that a failure between the writes cannot lose one.
            job.upsert(
                job.table(SILENCES), sessions.filter(has_changed & is_silent), batch_id
            )
            changed_df = sessions.filter(has_changed & is_latest).withColumns(
                state_columns
            )
            job.upsert(job.table(LAST_MESSAGES), changed_df, batch_id)
            quiet_df = sessions.filter(
                is_latest & (last_seen < self._horizon - self._gap)
            )
            job.table(QUIET_DEVICES).replace(quiet_df.withColumns(state_columns))

    def _is_within_horizon(self, messages: DataFrame) -> bool:
        if self._horizon is None:
            return False
        in_range = unix_micros("arrived_at").between(
            self._horizon - self._gap, self._horizon
        )
        return messages.filter(~in_range).isEmpty()


def _sessionize_messages(messages: DataFrame, gap_micros: int) -> DataFrame:
    """Group each device's messages into sessions using time buckets too short to contain a silence.

    A session's ``resumed_at`` is the start of the next session. The last message from stored state
    is identified by a non-null ``reported``, and sessions that end before it are dropped.
    """
    device_window = Window.partitionBy("device_id")
    stored_arrival = when(col("reported").isNotNull(), col("arrived_at"))
    return (
        messages.groupBy(
            "device_id", floor(unix_micros("arrived_at") / gap_micros).alias("spell")
        )
        .agg(
            F.min("arrived_at").alias("first_heard"),
            F.max("arrived_at").alias("last_heard"),
            F.max(stored_arrival).alias("stored"),
            when(F.max(stored_arrival) == F.max("arrived_at"), F.max("reported")).alias(
                "reported"
            ),
        )
        .withColumns(
            {
                "resumed_at": lead("first_heard").over(device_window.orderBy("spell")),
                "stored": F.max("stored").over(device_window),
            }
        )
        .filter(~holds(col("last_heard") < col("stored")))
    )
