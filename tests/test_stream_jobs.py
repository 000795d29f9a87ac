"""Tests for streaming jobs across micro-batch boundaries, stops, restarts and failures."""

import re
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from deskgauge.cli import discover_queries
from deskgauge.definitions import resolve_definition
from deskgauge.feeds import APPLICATIONS, DEVICES, FEEDS, SENTIMENTS, USERS
from deskgauge.indicators import catalog
from deskgauge.sources.dataset import REPORT_DATE, stream_clean, stream_messages
from deskgauge.sources.keyed_table import KeyedTable
from deskgauge.sources.tables import Table
from deskgauge.streaming import cross_feed, feed_jobs, lateness, queries, silence
from deskgauge.streaming.runner import StreamRun
from tests.records import (
    DAY,
    DataFolder,
    application,
    at,
    device,
    january_date,
    generate_dirty_records,
    response,
    user,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    get_physical_plan,
    override_spark_conf,
    run_concurrently,
    capture_started_queries,
)

JOBS = discover_queries("streaming")
WATERMARKED_JOBS = [
    "stream_late_data",
    "stream_join",
    "stream_join_agg",
    "cross_feed_stream_job",
]


@pytest.fixture(autouse=True)
def two_state_partitions(spark):
    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def streams(spark, folder, *feeds):
    return dict(zip(feeds, stream_clean(spark, folder.path, *feeds)))


def make_records_for_all_feeds(day, arrived_at=None, score=4):
    """Return one record per feed for a user whose device and application are at risk."""
    time_fields = {"record_date": at(day).date(), "arrived_at": arrived_at or at(day)}
    return [
        user(**time_fields),
        device(**time_fields, cpu_usage=99),
        application(**time_fields, crash_rate=0.9),
        response(**time_fields, score_sentiment=score),
    ]


def strip_timezone(timestamp):
    return timestamp.replace(tzinfo=None)


@contextmanager
def expect_failure_after(monkeypatch, owner, method):
    """Patch ``method`` to raise after it completes, and assert that the job fails."""
    original = getattr(owner, method)

    def call_then_raise(*args):
        original(*args)
        raise OSError("connection lost")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        patch.setattr(owner, method, call_then_raise)
        yield


@contextmanager
def run_in_background(spark, job, *stages):
    """Run a job in the background and yield a function that waits until all its queries are idle."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job)
        try:
            while len(spark.streams.active) < len(stages) and not future.done():
                time.sleep(0.1)
            active_queries = {query.name: query for query in spark.streams.active}
            yield lambda: [
                active_queries[stage].processAllAvailable() for stage in stages
            ]
        finally:
            for query in spark.streams.active:
                query.stop()
            future.result()


def assert_resume_matches_single_run(spark, root, first, second, name):
    """Assert that running a job on ``first`` and resuming with ``second`` matches a single run."""
    folder = DataFolder(spark, root / name / "data")
    output = str(root / name / "output")
    JOBS[name](spark, folder.deliver(*first).path, output)
    final_kwargs = {"final": True} if name in WATERMARKED_JOBS else {}
    result_df = JOBS[name](spark, folder.deliver(*second).path, output, **final_kwargs)
    assert_matches_sql(result_df, folder.path, resolve_definition(name))
    return Path(output)


@pytest.fixture(scope="module")
def resumed_runs(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("resumed")
    records = generate_dirty_records()
    # All feeds have reached January 12 by midday, but January 11 stays open until midnight.
    first = [
        *make_records_for_all_feeds(11),
        *make_records_for_all_feeds(12, at(12, 9)),
    ]
    second = make_records_for_all_feeds(11, at(12, 15), score=1)
    for record in records:
        (first if record.arrived_at < at(12) else second).append(record)
    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": "2"}):
        return run_concurrently(
            request,
            partial(assert_resume_matches_single_run, spark, root, first, second),
        )


@pytest.mark.parametrize("name", JOBS)
def test_job_resumed_at_midday_matches_reference_sql(resumed_runs, name):
    resumed_runs[name].result()


@pytest.fixture(scope="module")
def paced_runs(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("paced")
    first = [
        *make_records_for_all_feeds(1),
        *make_records_for_all_feeds(2),
        *make_records_for_all_feeds(1, at(3), score=1),
        *make_records_for_all_feeds(3),
    ]
    second = [
        *make_records_for_all_feeds(2, at(3, 20), score=2),
        *make_records_for_all_feeds(2, at(4), score=1),
        *make_records_for_all_feeds(4),
    ]
    single_partition_conf = override_spark_conf(
        spark, {"spark.sql.shuffle.partitions": "1"}
    )
    with single_partition_conf, pytest.MonkeyPatch.context() as patch:
        patch.setattr(lateness, "ROWS_PER_STEP", 1)
        patch.setattr(lateness, "BYTES_PER_BATCH", 9_000)
        return run_concurrently(
            request,
            partial(assert_resume_matches_single_run, spark, root, first, second),
        )


@pytest.mark.parametrize("name", WATERMARKED_JOBS)
def test_stepwise_backlog_includes_new_rows_for_previously_read_day(paced_runs, name):
    batch_dirs = {
        path.name for path in paced_runs[name].result().glob("*deliveries/batch=*")
    }
    assert {
        "batch=0-0",
        "batch=0-1",
        "batch=0-2",
        "batch=1-0",
        "batch=1-1",
    } <= batch_dirs


def test_backlog_steps_push_down_delivery_filter_and_clean_up_staging_files(
    spark, folder, output, monkeypatch
):
    plans = {}
    original_append_batch = Table.append_batch

    def spy_append_batch(table, df, batch_id):
        plans[batch_id] = get_physical_plan(df)
        original_append_batch(table, df, batch_id)

    monkeypatch.setattr(Table, "append_batch", spy_append_batch)
    monkeypatch.setattr(lateness, "ROWS_PER_STEP", 1)
    folder.deliver(
        *make_records_for_all_feeds(1),
        *make_records_for_all_feeds(2),
        *make_records_for_all_feeds(1, at(3)),
    )
    audit_df = queries.stream_late_data(spark, folder.path, output, final=True)

    assert_matches_sql(audit_df, folder.path, resolve_definition("stream_late_data"))
    for step in range(3):
        plan = plans[f"0-{step}"]
        epoch_day = (january_date(step + 1) - date(1970, 1, 1)).days
        assert "InMemoryTableScan" not in plan
        assert (
            f"GreaterThanOrEqual(delivery,{epoch_day}), LessThanOrEqual(delivery,{epoch_day})"
            in plan
        )
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("backlog-*"))


def test_very_late_rows_still_trigger_alerts_and_join_to_crashes(spark, folder, output):
    def make_risky_records(day):
        time_fields = {"arrived_at": at(day)}
        return [
            device(**time_fields, cpu_usage=99, ram_usage=99),
            application(**time_fields, cpu_consumption=99, crash_rate=0.9),
            response(arrived_at=at(day, 15), score_sentiment=1),
        ]

    late_records = [
        *make_risky_records(5),
        response(arrived_at=at(20, 12), score_sentiment=2),
    ]
    for records in (make_risky_records(20), late_records):
        folder.deliver(*records)
        alerts_df = queries.stream_live_risk_alerts(spark, folder.path, output)
        context_df = queries.stream_feedback_context(spark, folder.path, output)
    assert alerts_df.count() == 4
    assert_same_rows(
        context_df.select("score_sentiment", "app_id"),
        [(1, "a1"), (1, "a1"), (2, "a1")],
    )


def test_job_expires_rows_not_updated_for_ten_days(spark, folder, output):
    table = KeyedTable(spark, output, feed_jobs.CRASH_TOTALS)
    for app_id, day in [("stale", 20), ("fresh", 30)]:
        (applications_df,) = stream_clean(
            spark, folder.deliver(application(id=app_id)).path, APPLICATIONS
        )
        run_config = StreamRun(
            output, compact_every=1, expire_rows=True, clock=partial(at, day)
        )
        feed_jobs.run_crash_totals(applications_df, table, run_config)
    assert_same_rows(table.rows().select("id"), [("fresh",)])


def test_failed_write_stops_job_and_replay_is_idempotent(
    spark, folder, output, monkeypatch
):
    table = KeyedTable(spark, output, feed_jobs.CRASH_TOTALS)

    def run_job():
        (applications_df,) = stream_clean(spark, folder.path, APPLICATIONS)
        feed_jobs.run_crash_totals(
            applications_df, table, StreamRun(output, compact_every=2)
        )

    folder.deliver(application(crash_rate=0.25), application(record_date=None))
    run_job()
    folder.deliver(application(crash_rate=0.5))
    with expect_failure_after(monkeypatch, KeyedTable, "upsert"):
        run_job()
    run_job()
    files_before = list_data_files(Path(output, "crash_totals"))
    run_job()
    assert list_data_files(Path(output, "crash_totals")) == files_before
    assert_same_rows(table.rows(), [("a1", DAY, 2, 0.75)])
    assert table.rejects().count() == 1
    assert spark.read.parquet(f"{output}/crash_totals/*/status=stored").count() == 1


@pytest.mark.parametrize("name", ["stream_dedup", "stream_late_data"])
def test_log_recovers_from_failure_after_append(
    spark, folder, output, monkeypatch, name
):
    folder.deliver(
        *make_records_for_all_feeds(1),
        *make_records_for_all_feeds(2),
        *make_records_for_all_feeds(3),
    )
    with expect_failure_after(monkeypatch, Table, "append_batch"):
        JOBS[name](spark, folder.path, output)
    folder.deliver(
        *make_records_for_all_feeds(1, arrived_at=at(4)), *make_records_for_all_feeds(4)
    )
    assert_matches_sql(
        JOBS[name](spark, folder.path, output), folder.path, resolve_definition(name)
    )


def test_live_job_closes_days_on_new_delivery_or_clock_advance(spark, folder, output):
    feed_streams, now = streams(spark, folder, SENTIMENTS, USERS, DEVICES), at(2)

    def run_job():
        run_config = StreamRun(output, interval="100 milliseconds", clock=lambda: now)
        cross_feed.run_department_scores(feed_streams, run_config)

    def read_published_scores():
        scores_df = cross_feed.published_department_scores(spark, output)
        return scores_df.select("date", "avg_sentiment_score")

    folder.deliver(*make_records_for_all_feeds(1), *make_records_for_all_feeds(2))
    with run_in_background(
        spark, run_job, "department_scores_deliveries", "department_scores"
    ) as wait_until_idle:
        wait_until_idle()
        # All feeds have reached January 2, but that day's delivery is still in progress.
        folder.deliver(
            response(
                record_date=january_date(1), arrived_at=at(2, 23), score_sentiment=2
            )
        )
        wait_until_idle()
        assert read_published_scores().count() == 0
        folder.deliver(
            response(
                record_date=january_date(1), arrived_at=at(3, 0), score_sentiment=1
            )
        )
        folder.deliver(*make_records_for_all_feeds(3))
        wait_until_idle()
        assert_same_rows(read_published_scores(), [(january_date(1), 3.0)])
        # Advance the clock past the last delivery date without sending new data.
        now, deadline = at(4, 1), time.monotonic() + 120
        while read_published_scores().count() < 2 and time.monotonic() < deadline:
            wait_until_idle()
    assert_same_rows(
        read_published_scores(), [(january_date(1), 3.0), (january_date(2), 4.0)]
    )


def test_live_job_can_start_before_first_message(spark, folder, output):
    messages_df = stream_messages(spark, folder.path, DEVICES)

    def run_job():
        feed_jobs.run_feed_job(
            messages_df, DEVICES, StreamRun(output, interval="100 milliseconds")
        )

    with run_in_background(
        spark, run_job, "devices_log", "avg_usage_by_model", "risky_devices"
    ) as wait_until_idle:
        for cpu in (10, 30):
            folder.deliver(device(cpu_usage=cpu))
            wait_until_idle()
    stored_df = KeyedTable(spark, output, catalog.MODEL_LOAD).rows()
    assert_same_rows(stored_df, [("Slim", DAY, 20.0, None, None)])


def test_longer_watermark_delay_keeps_days_open(spark, folder, output):
    folder.deliver(
        *make_records_for_all_feeds(1),
        *make_records_for_all_feeds(2),
        *make_records_for_all_feeds(3),
        *make_records_for_all_feeds(1, at(4)),
        *make_records_for_all_feeds(2, at(4)),
    )
    audit_df = cross_feed.run_late_data_audit(
        streams(spark, folder, *FEEDS), StreamRun(output), timedelta(days=1)
    )
    assert_same_rows(
        audit_df.filter("feed = 'users'").drop("feed"),
        [
            (january_date(1), 1, 1, True),
            (january_date(2), 2, 0, False),
            (january_date(3), 1, 0, False),
        ],
    )


def test_clock_skew_does_not_drop_rows_or_close_days(spark, folder, output):
    epoch_offset_days = (date(1970, 1, 1) - date(2023, 12, 31)).days
    future_record = device(record_date="2031-01-01", arrived_at=at(1))
    folder.deliver(
        *make_records_for_all_feeds(epoch_offset_days, at(1)),
        *make_records_for_all_feeds(1),
        future_record,
        *make_records_for_all_feeds(2),
    )
    published_df = queries.stream_join_agg(
        spark, folder.path, output, final=True
    ).select("date")
    assert_same_rows(published_df, [(date(1970, 1, 1),), (january_date(1),)])


def test_closed_days_are_evicted_once_and_joined_in_bounded_partitions(
    spark, folder, output, monkeypatch
):
    plans = []
    original_append_batch = Table.append_batch

    def spy_append_batch(table, df, batch_id):
        if table.name == cross_feed.DEPARTMENT_SCORES:
            plans.append(get_physical_plan(df))
        original_append_batch(table, df, batch_id)

    monkeypatch.setattr(Table, "append_batch", spy_append_batch)
    monkeypatch.setattr(cross_feed, "TALLIES_PER_TASK", 3)
    started_queries = capture_started_queries(monkeypatch)
    folder.deliver(
        *(record for day in range(1, 9) for record in make_records_for_all_feeds(day))
    )
    scores_df = queries.stream_join_agg(spark, folder.path, output, final=True)

    assert_matches_sql(scores_df, folder.path, resolve_definition("stream_join_agg"))
    # Seven days close, each with three aggregate rows in state.
    batches = started_queries[cross_feed.DEPARTMENT_SCORES].recentProgress
    assert sum(batch.stateOperators[0].numRowsRemoved for batch in batches) == 21
    (plan,) = plans
    assert (
        re.findall(r"hashpartitioning\(user_id#\d+, record_date#\d+, (\d+)\)", plan)
        == ["7"] * 3
    )
    assert "Broadcast" not in plan


def test_join_evicts_state_for_closed_days(spark, folder, output):
    folder.deliver(
        *make_records_for_all_feeds(1),
        *make_records_for_all_feeds(2),
        *make_records_for_all_feeds(3),
    )
    assert queries.stream_join(spark, folder.path, output, final=True).count() == 3
    checkpoint = StreamRun(output).checkpoint("risk_matches")
    state_df = (
        spark.read.format("statestore").option("joinSide", "right").load(checkpoint)
    )
    assert_same_rows(
        state_df.select("value.day").distinct(), [(strip_timezone(at(3, 0)),)]
    )


@pytest.mark.parametrize("name", ["cross_feed_stream_job", "stream_join"])
def test_all_stateful_operators_evict_old_state(spark, folder, output, name):
    folder.deliver(
        *(
            record
            for day in range(1, 31)
            for record in make_records_for_all_feeds(day, score=1)
        )
    )
    JOBS[name](spark, folder.path, output)
    operator_dirs = list(Path(output).glob("checkpoints/*/state/*"))
    assert operator_dirs
    for operator_dir in operator_dirs:
        checkpoint = str(operator_dir.parent.parent)
        metadata_df = spark.read.format("state-metadata").load(checkpoint)
        operator_name = (
            metadata_df.filter(f"operatorId = {operator_dir.name}").first().operatorName
        )
        for join_options in (
            [{"joinSide": "left"}, {"joinSide": "right"}]
            if "Join" in operator_name
            else [{}]
        ):
            state_df = spark.read.load(
                checkpoint, "statestore", operatorId=operator_dir.name, **join_options
            )
            # Joins store rows as state values; other operators have the event time in the state key.
            state_rows = state_df.selectExpr(
                f"to_json(struct({'value' if join_options else 'key'}.*))"
            ).collect()
            days = re.findall(r"2024-01-(\d\d)", str(state_rows))
            assert days and min(map(int, days)) > 20


def test_complaint_joins_user_record_arriving_after_day_closes(spark, folder, output):
    unknown_user_fields = {
        "user_id": "stranger",
        "record_date": january_date(1),
        "arrived_at": at(1),
    }
    complaint_records = [
        device(**unknown_user_fields),
        application(**unknown_user_fields),
        response(**unknown_user_fields, score_sentiment=1),
    ]
    context_table = KeyedTable(spark, output, catalog.COMPLAINT_CONTEXT)
    deliveries = [
        (
            [
                *complaint_records,
                *make_records_for_all_feeds(1),
                *make_records_for_all_feeds(2),
                *make_records_for_all_feeds(3),
            ],
            [],
        ),
        (
            [user(id="stranger", record_date=january_date(4), arrived_at=at(4))],
            [("stranger", january_date(1), "Slim")],
        ),
    ]
    for records, expected in deliveries:
        folder.deliver(*records)
        cross_feed.run_cross_feed_job(
            streams(spark, folder, *FEEDS), StreamRun(output), REPORT_DATE
        )
        assert_same_rows(
            context_table.rows().select("user_id", "date", "model"), expected
        )


def test_application_can_leave_and_reenter_daily_leaderboard(spark, folder, output):
    folder.deliver(application(name="Steady", cpu_consumption=50, ram_consumption=0))
    for cpu, expected_leader in [(60, "Moody"), (0, "Steady"), (99, "Moody")]:
        folder.deliver(
            application(name="Moody", cpu_consumption=cpu, ram_consumption=0)
        )
        (applications_df,) = stream_clean(spark, folder.path, APPLICATIONS)
        leaderboard = feed_jobs.run_daily_leaderboard(
            applications_df, StreamRun(output), size=1
        )
        assert_same_rows(
            leaderboard.rows().select("place", "name"), [(1, expected_leader)]
        )


def test_inactivity_is_reported_after_threshold_and_closed_on_next_message(
    spark, folder, output
):
    just_past_threshold = at(8) + timedelta(microseconds=1)
    steps = [
        ([device(arrived_at=at(1)), device(device_id="other", arrived_at=at(8))], []),
        (
            [device(device_id="other", arrived_at=just_past_threshold)],
            [("d1", strip_timezone(at(1)), None)],
        ),
        (
            [device(arrived_at=at(9))],
            [("d1", strip_timezone(at(1)), strip_timezone(at(9)))],
        ),
    ]
    for records, expected in steps:
        folder.deliver(*records)
        assert_same_rows(
            queries.stream_silent_devices(spark, folder.path, output), expected
        )


def test_live_inactivity_monitor_reads_only_idle_devices_between_full_scans(
    spark, folder, output, monkeypatch
):
    specs_read, original_rows = [], KeyedTable.rows
    monkeypatch.setattr(
        KeyedTable,
        "rows",
        lambda table: specs_read.append(table.spec) or original_rows(table),
    )
    (devices_df,) = stream_clean(spark, folder.path, DEVICES)
    run_job = partial(
        silence.run_silence_monitor, devices_df, StreamRun(output, "100 milliseconds")
    )

    folder.deliver(
        device(arrived_at=at(1)), device(device_id="busy", arrived_at=at(8, 6))
    )
    with run_in_background(spark, run_job, "device_silences") as wait_until_idle:
        for device_id, hour in [("busy", 13), ("d1", 20)]:
            wait_until_idle()
            folder.deliver(device(device_id=device_id, arrived_at=at(8, hour)))
        wait_until_idle()
    assert specs_read.count(silence.LAST_MESSAGES) == 1
    inactivity_df = KeyedTable(spark, output, silence.SILENCES).rows()
    assert_same_rows(
        inactivity_df, [("d1", strip_timezone(at(1)), strip_timezone(at(8, 20)))]
    )


def test_complaint_is_emitted_immediately_and_joins_crashes_at_both_window_bounds(
    spark, folder, output
):
    def run_feedback_context():
        return queries.stream_feedback_context(spark, folder.path, output).select(
            "user_id", "app_id"
        )

    folder.deliver(
        application(
            id="too early", crash_rate=0.9, arrived_at=at(9) - timedelta(microseconds=1)
        ),
        application(id="a day before", crash_rate=0.9, arrived_at=at(9), user_id="u2"),
        response(score_sentiment=1, arrived_at=at(10)),
        response(score_sentiment=2, arrived_at=at(10), user_id="u2"),
    )
    assert_same_rows(run_feedback_context(), [("u1", None), ("u2", "a day before")])
    folder.deliver(application(id="same instant", crash_rate=0.9, arrived_at=at(10)))
    assert_same_rows(
        run_feedback_context(), [("u1", "same instant"), ("u2", "a day before")]
    )
