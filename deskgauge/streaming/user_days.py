"""Update the cross-feed tables as soon as a user has matching records for the same day.

A single aggregation keeps one state row per user and open day, plus one undated row per user that
tracks whether the user has ever had a record. Each trigger therefore touches only the users in its
micro-batch.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, expr, when

from deskgauge.feeds import APPLICATIONS, DEVICES, USERS
from deskgauge.functions import rules
from deskgauge.indicators import catalog, digest, risk
from deskgauge.operators.cleaning import filter_dated_records
from deskgauge.operators.reshape import union_all
from deskgauge.scratch import cached, staged
from deskgauge.session import run_concurrently
from deskgauge.sources.keyed_table import TableSpec
from deskgauge.streaming.lateness import EVENT_TIME, AcceptedStream
from deskgauge.streaming.runner import StreamJob

PENDING_COMPLAINT_CONTEXT = TableSpec(
    "held_complaint_context",
    f"{catalog.COMPLAINT_CONTEXT.columns}, held boolean",
    key=catalog.COMPLAINT_CONTEXT.key,
    internal=True,
)


def start_user_day_updates(
    job: StreamJob, accepted: AcceptedStream, as_of: date | None
) -> None:
    """Start the query that maintains the risky users and complaint context tables.

    A key is upserted, and thereby refreshed, exactly when it gains a qualifying combination.
    """
    conditions = _record_kind_conditions()
    # current_timestamp() is the micro-batch timestamp, which stays the same on replay.
    records = accepted.paced(accepted.rows_also_undated()).withColumn(
        "now", current_timestamp()
    )
    last_seen = [
        F.max(when(cond, col("now"))).alias(name) for name, cond in conditions.items()
    ]
    user_days = digest.aggregate_user_days(
        records, [EVENT_TIME], last_seen
    ).withColumns(
        {name: rules.holds(col(name) >= current_timestamp()) for name in conditions}
    )

    def write_risky_users(changed_df: DataFrame, batch_id: int) -> None:
        risky_df = digest.get_highest_user_risk(
            changed_df.filter(_has_new_risky_combination()), as_of
        )
        job.upsert(job.table(catalog.RISKY_USERS), risky_df, batch_id)

    def write_context(changed_df: DataFrame, batch_id: int) -> None:
        _write_complaint_context(job, changed_df, batch_id)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df.filter(_affects_output()), "user-days") as changed_df:
            if changed_df.count():
                writers = [write_risky_users, write_context]
                run_concurrently(
                    job.spark, lambda write: write(changed_df, batch_id), writers
                )

    job.for_each_batch("cross_feed_user_days", user_days, "update", write_batch)


def _record_kind_conditions() -> dict[str, Column]:
    """Return a predicate for each kind of record that can add a combination to a user-day."""
    feed = col("feed")
    shortfall = rules.MIN_RISK_SCORE - risk.device_score()
    return {
        "new_person": feed == USERS.name,
        "new_device": feed == DEVICES.name,
        "new_doubtful_device": shortfall == 1,
        "new_risky_device": shortfall <= 0,
        "new_application": feed == APPLICATIONS.name,
        "new_crash": rules.is_crashing(),
        "new_complaint": rules.is_negative(),
    }


def _affects_output() -> Column:
    """Match undated per-user state rows and user-days with a complaint or a risky combination."""
    return expr(
        f"record_date is null or complained or device_score + crash_score >= {rules.MIN_RISK_SCORE}"
    )


def _has_new_risky_combination() -> Column:
    """Match user-days that gained a risky combination, assuming they have at least one."""
    return expr(
        "new_person or new_risky_device or new_crash or new_doubtful_device and crash_score > 0"
        f" or new_application and device_score >= {rules.MIN_RISK_SCORE}"
    )


def _write_complaint_context(
    job: StreamJob, changed_df: DataFrame, batch_id: int
) -> None:
    """Upsert complaint context for known users and buffer the rest until a user record arrives.

    The user record may have any date, so pending rows can outlive the state for their own day.
    """
    pending_table = job.table(PENDING_COMPLAINT_CONTEXT)
    # Force a sort-merge join: size estimates from compressed files would let Spark broadcast far
    # too many users.
    known_users = changed_df.filter("record_date is null and person is not null").hint(
        "merge"
    )
    new_context = digest.complaint_context(
        filter_dated_records(changed_df).filter(
            "new_complaint or new_device or new_application"
        )
    )
    candidates = union_all([new_context, pending_table.rows().filter("held")])
    joined_df = candidates.join(
        known_users.selectExpr("user_id", "true as known"), "user_id", "left"
    )
    was_pending = col("held").isNotNull()
    is_known = col("known").isNotNull()
    with cached(joined_df):
        job.upsert(
            job.table(catalog.COMPLAINT_CONTEXT), joined_df.filter(is_known), batch_id
        )
        # Select pending rows whose user is now known and new rows that must be buffered.
        pending_updates = joined_df.filter(was_pending == is_known)
        job.upsert(
            pending_table, pending_updates.withColumn("held", ~is_known), batch_id
        )
