"""Brute-force checks for analytics without a SQL definition, and edge cases for the rest."""

from collections import defaultdict
from datetime import date, timedelta
from math import ceil, floor
from statistics import mean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, lit, when

from deskgauge.analytics import estimates, queries, stability
from deskgauge.cli import discover_queries
from deskgauge.definitions import resolve_definition
from deskgauge.feeds import FEEDS
from deskgauge.operators.joins import spread_join
from tests.records import DAY, application, device, january_date, response, user
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    fetch_sql_rows,
    collect_rows,
)


def test_crash_attribution_matches_brute_force_backfitting(spark, messy):
    observations = fetch_sql_rows(
        messy.path,
        """-- uses: valid_applications, valid_devices
        SELECT id, model, crash_rate FROM valid_applications
        JOIN (SELECT user_id, record_date, min(model) AS model FROM valid_devices
              GROUP BY ALL HAVING count(DISTINCT model) = 1) USING (user_id, record_date)
        WHERE crash_rate IS NOT NULL""",
    )
    grouped = {"application": defaultdict(list), "model": defaultdict(list)}
    for app, model, rate in observations:
        grouped["application"][app].append((("model", model), rate))
        grouped["model"][model].append((("application", app), rate))
    factors = [
        (kind, factor, rows)
        for kind in grouped
        for factor, rows in grouped[kind].items()
    ]
    effects = defaultdict(float)
    for kind, factor, rows in factors * 10:
        effects[kind, factor] = mean(rate - effects[other] for other, rate in rows)
    assert_same_rows(
        queries.crash_attribution(spark, messy.path),
        [
            (
                kind,
                factor,
                len(rows),
                mean(rate for _, rate in rows),
                effects[kind, factor],
            )
            for kind, factor, rows in factors
        ],
    )


def test_column_profile_matches_brute_force_stats(spark, messy):
    expected = []
    for feed in FEEDS:
        fields = ", ".join(feed.fields)
        raw = fetch_sql_rows(messy.path, f"SELECT {fields} FROM {feed.entity}_feed")
        typed = fetch_sql_rows(
            messy.path,
            f"-- uses: typed_{feed.name}\nSELECT {fields} FROM typed_{feed.name}",
        )
        for (field, dtype), texts, values in zip(
            feed.fields.items(), zip(*raw), zip(*typed)
        ):
            non_blank = [text for text in texts if text and text.strip(" ")]
            parsed = (
                non_blank
                if dtype == "string"
                else [value for value in values if value is not None]
            )
            numbers = [float(value) for value in parsed if dtype in ("int", "double")]
            counts = (
                len(texts),
                len(texts) - len(non_blank),
                len(non_blank) - len(parsed),
                len(set(non_blank)),
            )
            expected.append(
                (
                    feed.name,
                    field,
                    *counts,
                    min(numbers, default=None),
                    max(numbers, default=None),
                )
            )
    assert_same_rows(queries.feed_column_profile(spark, messy.path), expected)


def test_sketches_are_exact_for_small_groups(spark, messy):
    reach_sql = """-- uses: valid_applications
        SELECT id, date_trunc('month', record_date)::DATE, count(*), count(DISTINCT user_id),
               count(DISTINCT user_id) FILTER (crash_rate > 0.3)
        FROM valid_applications WHERE record_date IS NOT NULL GROUP BY ALL"""
    assert_same_rows(
        queries.approx_app_reach(spark, messy.path),
        fetch_sql_rows(messy.path, reach_sql),
    )
    rolling_sql = """-- uses: valid_users
        WITH active AS (FROM valid_users WHERE number_of_days_since_last_seen < 6)
        SELECT a.department, a.record_date,
               count(DISTINCT b.id) FILTER (a.record_date - b.record_date < 7), count(DISTINCT b.id)
        FROM active AS a JOIN active AS b ON a.department IS NOT DISTINCT FROM b.department
            AND a.record_date - b.record_date BETWEEN 0 AND 27
        GROUP BY a.department, a.record_date"""
    estimates_df = queries.approx_rolling_active_users(spark, messy.path)
    assert_same_rows(estimates_df, fetch_sql_rows(messy.path, rolling_sql))


def test_merged_sketches_stay_within_five_percent_of_large_counts(spark):
    # Every day has 10,000 active users, half of whom were also active the day before.
    day = F.floor(col("id") / 10_000).cast("int")
    user_offset = col("id") % 10_000
    users_df = spark.range(300_000).select(
        (day * 5_000 + user_offset).cast("string").alias("id"),
        lit("Sales").alias("department"),
        date_add(lit(january_date(1)), day).alias("record_date"),
        lit(0).alias("number_of_days_since_last_seen"),
    )
    rolling_rows = estimates.estimate_rolling_active_users(
        estimates.active_user_sketches(users_df)
    ).collect()
    assert len(rolling_rows) == 30
    for row in rolling_rows:
        for window_days, estimate in [(7, row.users_7d), (28, row.users_28d)]:
            assert (
                abs(estimate / (5_000 * (min(row.date.day, window_days) + 1)) - 1)
                < 0.05
            )


def test_percentile_rank_error_is_within_half_a_percent(spark):
    count = 100_000
    readings_df = spark.range(count, numPartitions=8).select(
        lit(None).cast("string").alias("model"),
        (col("id") * 7_919 % count + 1.0).alias("cpu_usage"),
        lit(None).cast("double").alias("ram_usage"),
        when(col("id") == 0, 1.0).alias("disk_usage"),
    )
    rows_by_metric = {
        row.metric: row
        for row in estimates.estimate_usage_percentiles(readings_df).collect()
    }
    assert {metric: row.readings for metric, row in rows_by_metric.items()} == {
        "cpu_usage": count,
        "disk_usage": 1,
    }
    for name, fraction in estimates.PERCENTILES.items():
        min_rank = floor((fraction - 0.005) * count)
        max_rank = ceil((fraction + 0.005) * count)
        assert min_rank <= rows_by_metric["cpu_usage"][name] <= max_rank
        assert rows_by_metric["disk_usage"][name] == 1


def test_user_history_starts_new_version_when_attributes_revert(spark, folder):
    snapshots = [
        (1, "Sales"),
        (5, "Wrong"),
        (5, "Sales"),
        (6, None),
        (7, None),
        (9, "Sales"),
    ]
    folder.deliver(
        *(
            user(record_date=january_date(day), department=name)
            for day, name in snapshots
        )
    )
    assert_same_rows(
        queries.user_history(spark, folder.path).drop("user_id", "job_title"),
        [
            (january_date(1), january_date(6), "Sales", 2),
            (january_date(6), january_date(9), None, 2),
            (january_date(9), None, "Sales", 1),
        ],
    )


def test_overload_episode_spans_missing_days_and_ends_on_non_overloaded_day(
    spark, folder
):
    loads = {1: 90, 2: 91, 9: 92, 10: None, 11: 99, 12: 99}
    folder.deliver(
        *(
            device(record_date=january_date(day), cpu_usage=load)
            for day, load in loads.items()
        )
    )
    assert_same_rows(
        queries.device_overload_episodes(spark, folder.path),
        [("d1", january_date(1), january_date(9), 3, 92.0, None, False)],
    )


def test_outlier_must_exceed_upper_iqr_bound(spark, folder):
    for model, max_load in [("beyond", 70.5), ("on", 70)]:
        loads = [10, 20, 30, 40, max_load]
        folder.deliver(
            *(device(device_id=load, model=model, cpu_usage=load) for load in loads)
        )
    assert_same_rows(
        queries.device_load_outliers(spark, folder.path),
        [("70.5", "beyond", DAY, 70.5, 20.0, 40.0, 5)],
    )


def test_shared_days_are_counted_across_multiple_bitmasks(spark, folder):
    days = [date(1969, 11, 1) + timedelta(days=offset) for offset in range(200)]
    folder.deliver(
        *(
            application(id="a", record_date=day, crash_rate=n % 2)
            for n, day in enumerate(days)
        ),
        *(
            application(id="b", record_date=day, crash_rate=n % 4 // 3)
            for n, day in enumerate(days)
        ),
        *(application(id="rare", record_date=day) for day in days[:4]),
    )
    assert_same_rows(
        queries.app_pair_crashes(spark, folder.path),
        [("a", "b", 200, 100, 50, 50, 2.0)],
    )


@pytest.fixture
def pairings(monkeypatch):
    """Return a list that records the output row count of each application self-join."""
    row_counts = []

    def spy_spread_join(*args):
        joined_df = spread_join(*args)
        row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(stability, "spread_join", spy_spread_join)
    return row_counts


def test_app_pairs_are_joined_once_per_user_across_days(spark, folder, pairings):
    folder.deliver(
        *(
            application(
                id=app, record_date=january_date(day), crash_rate=(day + app) % 3 / 4
            )
            for day in range(1, 21)
            for app in range(5)
            if day % 5 != app
        )
    )
    pairs_df = queries.app_pair_crashes(spark, folder.path)
    assert_matches_sql(pairs_df, folder.path, resolve_definition("app_pair_crashes"))
    assert pairs_df.count() == 10
    assert pairings == [5 * 5]


def test_app_pairs_are_joined_per_day_when_cooccurrence_is_sparse(
    spark, folder, pairings
):
    def make_app(app, day, **fields):
        return application(id=app, record_date=january_date(day), **fields)

    folder.deliver(
        *(
            make_app(f"tool-{n}", 1 + n // 4, user_id=user_id)
            for n in range(80)
            for user_id in range(5)
        ),
        *(make_app("a", day, user_id=0, crash_rate=day % 2) for day in (21, 22, 23)),
        *(make_app("b", day, user_id=0, crash_rate=1) for day in (21, 22, 23)),
        *(make_app(app, day, user_id="steady") for app in "ab" for day in (1, 2)),
    )
    pairs_df = queries.app_pair_crashes(spark, folder.path)
    assert_matches_sql(pairs_df, folder.path, resolve_definition("app_pair_crashes"))
    assert_same_rows(pairs_df.filter("app_a = 'a'"), [("a", "b", 5, 2, 3, 2, 5 / 3)])
    assert sum(pairings) <= 5 * 20 * 4**2 + 5 * 2**2


def test_pairs_count_each_day_once_and_skip_incomplete_rows(spark, folder):
    assert queries.app_pair_crashes(spark, folder.path).isEmpty()
    # The blank and unparseable values are synthetic test data.
    for day in map(january_date, range(1, 6)):
        folder.deliver(
            *[application(id="a", record_date=day, crash_rate=0.5)] * 2,
            *(
                application(id="a", record_date=day, crash_rate=rate)
                for rate in (None, 0)
            ),
            *(
                application(id="A", record_date=day, crash_rate=rate)
                for rate in ("n/a", 0.3)
            ),
            *(application(id=app, record_date=day) for app in (None, " ")),
            *(application(id=app, record_date=day, user_id=None) for app in "aA"),
            *(application(id=app, record_date=None) for app in "aA"),
        )
    assert_same_rows(
        queries.app_pair_crashes(spark, folder.path), [("A", "a", 5, 0, 5, 0, None)]
    )


def test_temporary_device_is_not_counted_as_replacement(spark, folder):
    for name, days, load, score in [
        ("old", 5, 90, 1),
        ("loaner", 1, 50, 3),
        ("new", 5, 30, 5),
    ]:
        start = {"old": 1, "loaner": 6, "new": 7}[name]
        folder.deliver(
            *(
                device(
                    device_id=name, record_date=january_date(start + n), cpu_usage=load
                )
                for n in range(days)
            ),
            response(record_date=january_date(start), score_sentiment=score),
        )
    assert_same_rows(
        queries.device_replacement_effect(spark, folder.path),
        [("u1", january_date(7), "old", "new", 90.0, 30.0, 1.0, 5.0)],
    )


@pytest.mark.thorough
@pytest.mark.parametrize("name", discover_queries("analytics"))
def test_analytics_plans_avoid_udfs_cross_joins_and_single_task_bottlenecks(
    spark, messy, name
):
    plan = get_physical_plan(
        discover_queries("analytics")[name](spark, messy.path)
    ).splitlines()
    for line, next_line in zip(plan, plan[1:]):
        assert not any(
            operator in line for operator in ("Python", "Cartesian", "NestedLoop")
        )
        assert "Exchange SinglePartition" not in line or "partial_" in next_line


def test_constant_metric_has_null_correlation_despite_rounding_error(spark, folder):
    for score in (1, 2, 3):
        readings = [
            device(user_id=score, cpu_usage=0.1, ram_usage=-score) for _ in range(score)
        ]
        folder.deliver(response(user_id=score, score_sentiment=score), *readings)
    correlations = collect_rows(
        queries.sentiment_metric_correlation(spark, folder.path)
    )
    assert_same_rows(
        correlations[:3],
        [("cpu_usage", 3, None), ("ram_usage", 3, -1.0), ("disk_usage", 0, None)],
    )
