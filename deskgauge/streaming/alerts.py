"""Real-time helpdesk alerts for high-risk records and crashes that precede a complaint."""

import math
from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    pmod,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

from deskgauge.functions import rules
from deskgauge.functions.days import SECONDS_PER_DAY, to_utc_date
from deskgauge.operators.joins import spread_join
from deskgauge.operators.reshape import union_with_label, union_all
from deskgauge.scratch import cached
from deskgauge.sources.keyed_table import TableSpec
from deskgauge.sources.tables import Table
from deskgauge.streaming.deduplication import append_distinct
from deskgauge.streaming.runner import StreamJob, StreamRun

COMPLAINT_CRASHES = "complaint_crashes"
_ENTRY_COLUMNS = {
    "response_offset": "bigint",
    "app_offset": "bigint",
    "user_id": "string",
    "score_sentiment": "int",
    "app_id": "string",
    "crash_rate": "double",
}
_EVENTS = TableSpec(
    "complaints_and_crashes",
    "kind string, msg_offset bigint, arrived_at timestamp, user_id string, score_sentiment int, "
    "app_id string, crash_rate double",
    key=("kind", "msg_offset", "arrived_at"),
    internal=True,
)


def risk_alerts(devices: DataFrame, applications: DataFrame) -> DataFrame:
    """Return an alert with reasons for each high-risk record. Uptime is as of the arrival date."""

    def build_alerts(
        records: DataFrame, id_col: str, flags: Mapping[str, Column]
    ) -> DataFrame:
        return records.select(
            "msg_offset",
            col(id_col).alias("subject_id"),
            "user_id",
            col("record_date").alias("date"),
            rules.risk_score(flags).alias("score_risk"),
            rules.risk_reasons(flags).alias("reasons"),
        ).filter(col("score_risk") >= rules.MIN_RISK_SCORE)

    alerts_by_kind = {
        "device": build_alerts(
            devices, "device_id", rules.device_flags(to_utc_date("arrived_at"))
        ),
        "application": build_alerts(applications, "id", rules.application_flags()),
    }
    return union_with_label("kind", alerts_by_kind)


def run_risk_alerts(
    devices: DataFrame, applications: DataFrame, run: StreamRun
) -> DataFrame:
    """Log each alert exactly once, even for late or redelivered messages, and return the log."""
    return append_distinct(risk_alerts(devices, applications), "risk_alerts", run)


def run_complaint_crashes(
    sentiments: DataFrame,
    applications: DataFrame,
    run: StreamRun,
    lookback: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Join each negative response to its user's crashes that arrived within the lookback window.

    Returns one row per match, or one with null crash columns for an unmatched response. Every
    response is logged on arrival, and that placeholder is replaced by any matches at read time.

    No rows are buffered in streaming state, so late data is never dropped. Responses and crashes
    are stored by arrival date instead, and each batch joins only the partitions within range.
    """
    spark = sentiments.sparkSession
    log = Table(spark, run.output, COMPLAINT_CRASHES)
    common_cols = ["msg_offset", "arrived_at", "user_id"]
    crashes = applications.filter(rules.is_crashing()).withColumnRenamed("id", "app_id")
    events_by_kind = {
        "response": sentiments.filter(rules.is_negative()).select(
            *common_cols, "score_sentiment"
        ),
        "crash": crashes.select(*common_cols, "app_id", "crash_rate"),
    }
    days = math.ceil(lookback / timedelta(days=1))
    deltas = range(-days * SECONDS_PER_DAY, days * SECONDS_PER_DAY + 1, SECONDS_PER_DAY)
    lookup_times = array(
        *(timestamp_seconds(unix_seconds("arrived_at") + d) for d in deltas)
    )

    with StreamJob(spark, run) as job:
        events = job.table(_EVENTS)

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            stored = events.rows(
                events.parts_of(batch.withColumn("arrived_at", explode(lookup_times)))
            )
            with cached(
                batch.distinct().join(stored, list(_EVENTS.key), "left_anti")
            ) as new_df:
                old_df = stored.join(
                    new_df.select("user_id").distinct(), "user_id", "left_semi"
                )
                entries = [
                    _select_responses(new_df),
                    _join_responses_to_crashes(
                        new_df, new_df.unionByName(old_df), lookback
                    ),
                    _join_responses_to_crashes(old_df, new_df, lookback),
                ]
                # Write the log first: once the events are stored, a replay finds no new rows.
                log.append_batch(union_all(entries).select(*_ENTRY_COLUMNS), batch_id)
                job.upsert(events, new_df, batch_id)

        job.for_each_batch(
            log.name, union_with_label("kind", events_by_kind), "append", process_batch
        )
    return read_complaint_crashes(spark, run.output)


def read_complaint_crashes(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the matches and unmatched responses logged by ``run_complaint_crashes``."""
    schema = ", ".join(f"{name} {dtype}" for name, dtype in _ENTRY_COLUMNS.items())
    log = Table(spark, output_dir, COMPLAINT_CRASHES).read(schema)
    is_match = col("app_offset").isNotNull()
    matches = log.filter(is_match)
    matched_offsets = matches.select("response_offset").distinct()
    return matches.unionByName(
        log.filter(~is_match).join(matched_offsets, "response_offset", "left_anti")
    )


def _select_responses(events: DataFrame) -> DataFrame:
    return events.filter("kind = 'response'").selectExpr(
        "msg_offset as response_offset", "user_id", "score_sentiment", "arrived_at"
    )


def _join_responses_to_crashes(
    response_events: DataFrame, crash_events: DataFrame, lookback: timedelta
) -> DataFrame:
    # The join key includes a lookback-sized time bucket, so a response is compared with crashes
    # from at most two buckets instead of all of its user's crashes.
    lookback_micros = lookback // timedelta(microseconds=1)
    arrival_micros = unix_micros("arrived_at")
    bucket_start = arrival_micros - pmod(arrival_micros, lookback_micros)
    crashes = crash_events.filter("kind = 'crash'").select(
        col("msg_offset").alias("app_offset"),
        *("user_id", "app_id", "crash_rate"),
        arrival_micros.alias("crashed"),
        explode(array(bucket_start, bucket_start + lookback_micros)).alias("period"),
    )
    responses = _select_responses(response_events).withColumn("period", bucket_start)
    candidates = spread_join(responses, crashes, ["user_id", "period"])
    return candidates.filter(
        (arrival_micros - col("crashed")).between(0, lookback_micros)
    )
