"""Tests for indicator thresholds, weighting, edge cases and physical plans."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col, lit, when

from deskgauge.analytics import irritants
from deskgauge.cli import discover_queries
from deskgauge.feeds import DEVICES, FEEDS, SENTIMENTS, USERS
from deskgauge.functions.periods import Between
from deskgauge.indicators import digest, queries, risk, satisfaction
from deskgauge.operators.joins import lookup
from deskgauge.sources.tables import Table
from tests.records import DAY, application, device, january_date, response, user
from tests.support import assert_same_rows, get_physical_plan, override_spark_conf


def test_user_is_active_if_seen_within_five_days(spark, folder):
    active_days_by_idle_days = {5: 10, -1: None, 6: 99, None: 99}
    folder.deliver(
        *(
            user(
                number_of_days_since_last_seen=idle_days, total_active_days=active_days
            )
            for idle_days, active_days in active_days_by_idle_days.items()
        )
    )
    assert_same_rows(
        queries.user_activity_by_department(spark, folder.path),
        [("Sales", DAY, 2, 10.0)],
    )


def test_unknown_os_counts_only_toward_total(spark, folder):
    folder.deliver(
        user(seen_on_windows=True, seen_on_mac_os=True),
        user(seen_on_windows=True),
        user(),
    )
    assert_same_rows(
        queries.user_os_usage_stats(spark, folder.path), [(DAY, 2, 1, 3, 2 / 3, 1 / 3)]
    )


def test_heavy_apps_allows_repeated_names_and_breaks_ties_by_earliest_date(
    spark, folder
):
    folder.deliver(
        *(
            application(
                record_date=january_date(n), cpu_consumption=50, ram_consumption=30
            )
            for n in range(1, 7)
        ),
        application(record_date=january_date(6), cpu_consumption=90),
        application(name="Unmeasured"),
    )
    assert_same_rows(
        queries.heavy_apps(spark, folder.path),
        [("Mail", january_date(n), 80.0) for n in range(1, 6)],
    )


def test_value_equal_to_threshold_is_not_flagged(spark, folder):
    folder.deliver(
        application(id="on", cpu_consumption=80, ram_consumption=81, crash_rate=0.3),
        application(id="over", cpu_consumption=81, ram_consumption=81, crash_rate=0.3),
    )
    assert_same_rows(
        queries.risky_apps(spark, folder.path).select("app_id", "score_risk"),
        [("over", 2)],
    )


def test_uptime_uses_report_date_and_null_encryption_is_not_flagged(spark, folder):
    folder.deliver(
        device(
            device_id="90 days", is_encrypted=False, last_boot="2023-11-17 00:00:00"
        ),
        device(
            device_id="91 days", is_encrypted=False, last_boot="2023-11-16 23:59:59"
        ),
        device(device_id="unknown", cpu_usage=86),
    )
    assert_same_rows(
        queries.risky_devices(spark, folder.path).select("device_id"), [("91 days",)]
    )


def test_period_defaults_to_calendar_month_before_report_date_or_today(folder):
    month_end = datetime.now(timezone.utc).date().replace(day=1) - timedelta(days=1)
    days = [
        date(2023, 12, 31),
        january_date(1),
        january_date(31),
        date(2024, 2, 1),
        None,
        month_end,
    ]
    folder.deliver(
        *(device(record_date=day, cpu_usage=99, ram_usage=99) for day in days)
    )
    (devices_df,) = folder.clean(DEVICES)
    default_period_df = risk.risky_devices(devices_df, date(2024, 2, 29)).select("date")
    assert_same_rows(default_period_df, [(january_date(1),), (january_date(31),)])
    assert_same_rows(
        risk.risky_devices(devices_df, None).select("date"), [(month_end,)]
    )
    custom_period_df = risk.risky_devices(
        devices_df, None, Between(days[0], days[1])
    ).select("date")
    assert_same_rows(custom_period_df, [(days[0],), (days[1],)])


def test_risk_flags_are_not_summed_across_devices(spark, folder):
    folder.deliver(
        user(), device(cpu_usage=99), device(ram_usage=99), application(crash_rate=0.1)
    )
    assert queries.risky_users(spark, folder.path).count() == 0
    folder.deliver(user(), application(crash_rate=0.9))
    assert_same_rows(
        queries.risky_users(spark, folder.path).select("score_risk"), [(2,)] * 4
    )


def test_responses_are_weighted_by_device_record_count(spark, folder):
    for user_id, score, device_count in [("two", 1, 2), ("one", 4, 1), ("none", 5, 0)]:
        readings = [device(user_id=user_id) for _ in range(device_count)]
        folder.deliver(
            user(id=user_id),
            response(user_id=user_id, score_sentiment=score),
            *readings,
        )
    assert_same_rows(queries.sentiment_by_date(spark, folder.path), [(DAY, 2.0)])


def test_sentiment_aggregation_avoids_join_explosion(spark, folder):
    records = [
        user(),
        device(),
        response(score_sentiment=1),
        response(score_sentiment=4),
    ]
    folder.deliver(*records * 2_000)
    assert_same_rows(
        queries.sentiment_by_department(spark, folder.path), [("Sales", DAY, 2.5)]
    )


def test_weighted_mean_avoids_int64_overflow(folder):
    folder.deliver(
        user(), device(), response(score_sentiment=1), response(score_sentiment=4)
    )
    feed_dfs = folder.clean(SENTIMENTS, USERS, DEVICES)
    weighted_dfs = [df.withColumn("copies", lit(10**10)) for df in feed_dfs]
    assert_same_rows(
        satisfaction.aggregate_satisfaction_by(*weighted_dfs, None), [(DAY, 2.5)]
    )


def test_feedback_context_requires_negative_response_and_user_record_on_any_date(
    spark, folder
):
    for user_id, score in [("known", 2), ("content", 3), ("unknown", 1)]:
        folder.deliver(
            response(user_id=user_id, score_sentiment=score),
            device(user_id=user_id),
            application(user_id=user_id, total_active_days=4),
        )
    folder.deliver(
        user(id="known", record_date=None),
        user(id="known", record_date=None),
        user(id="content"),
    )
    assert_same_rows(
        queries.sentiment_tech_correlation(spark, folder.path),
        [("known", DAY, "Slim", None, 4, None, None)],
    )


@pytest.mark.parametrize("name", discover_queries("indicators"))
def test_indicator_plans_avoid_udfs_cross_joins_and_single_task_bottlenecks(
    spark, messy, name
):
    plan = get_physical_plan(discover_queries("indicators")[name](spark, messy.path))
    for operator in ("Python", "Cartesian", "NestedLoop", "SinglePartition"):
        assert operator not in plan


@pytest.mark.parametrize("name", ["sentiment_tech_correlation", "irritant_ranking"])
def test_aqe_splits_skewed_user_without_forced_skew_optimization(
    spark, monkeypatch, name
):
    user_id = when(col("id") % 2 == 0, "shared").otherwise(col("id").cast("string"))
    string_col = col("id").cast("string")
    int_col = col("id").cast("int")
    skewed_df = spark.range(20_000, numPartitions=8).withColumns(
        {"user_id": user_id, "record_date": lit(DAY), "score_sentiment": lit(1)}
        | dict.fromkeys(["model", "os", "name"], string_col)
        | dict.fromkeys(["cpu_usage", "ram_usage", "total_active_days"], int_col)
    )
    joined_dfs = []

    def spy_lookup(*args):
        joined_dfs.append(lookup(*args))
        return joined_dfs[-1]

    low_skew_threshold_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with override_spark_conf(spark, low_skew_threshold_conf):
        if name == "irritant_ranking":
            monkeypatch.setattr(irritants, "lookup", spy_lookup)
            irritants.rank_dissatisfaction_factors(skewed_df, skewed_df, skewed_df)
        else:
            monkeypatch.setattr(satisfaction, "lookup", spy_lookup)
            users_df = skewed_df.selectExpr("user_id as id")
            satisfaction.join_negative_feedback_context(
                users_df, skewed_df, skewed_df, skewed_df
            )
        assert len(joined_dfs[0].collect()) == 40_000
        assert "skew=true" in get_physical_plan(joined_dfs[0])


def test_unused_columns_are_pruned(spark, messy):
    plan = get_physical_plan(queries.sum_crash_rate(spark, messy.path))
    assert "description" not in plan and "cpu_consumption" not in plan


@pytest.mark.parametrize("name", ["risky_apps", "risky_devices", "risky_users"])
def test_month_filter_is_pushed_down_to_every_raw_scan(spark, messy, name):
    plan = get_physical_plan(discover_queries("indicators")[name](spark, messy.path))
    pushed_filters = "GreaterThanOrEqual(record_date,2024-01-01), LessThanOrEqual(record_date,2024-01-31)"
    assert plan.count(pushed_filters) == plan.count("FileScan") > 0


def test_application_records_are_hash_aggregated_before_sorting(messy):
    plan = get_physical_plan(
        digest.summarize_feed_tables(dict(zip(FEEDS, messy.clean(*FEEDS))))
    )
    plan_above_scan = plan[: plan.index("application_feed")]
    assert plan_above_scan.rindex("HashAggregate") > plan_above_scan.rindex("Sort")


def test_month_filter_prunes_clean_table_partitions(spark, folder, output):
    table = Table(spark, output, "devices", ("record_date",))
    stored_df = table.replace(*folder.deliver(device()).clean(DEVICES))
    plan = get_physical_plan(risk.risky_devices(stored_df, date(2024, 2, 15)))
    assert "2024-01-01" in plan.split("PartitionFilters")[1].split("PushedFilters")[0]
