"""Small test cases with hand-calculated expected results, one per query."""

import math
from datetime import datetime

import pytest

from deskgauge.cli import PACKAGES, discover_queries
from tests.records import (
    DAY,
    DataFolder,
    application,
    at,
    device,
    january_date,
    response,
    user,
)
from tests.support import assert_same_rows, run_concurrently, collect_rows

QUERIES = {
    name: query
    for package in PACKAGES
    for name, query in discover_queries(package).items()
}


def on(day, factory, **fields):
    return factory(record_date=at(day).date(), **fields)


def overloaded(day, device_id="d1", **fields):
    return on(day, device, device_id=device_id, cpu_usage=86, ram_usage=86, **fields)


def active(day, user_id, idle=0):
    return on(day, user, id=user_id, number_of_days_since_last_seen=idle)


MAIL_AND_WIKI_RECORDS = [
    application(
        total_active_days=2, crash_rate=0.5, cpu_consumption=81, ram_consumption=9
    ),
    application(id="a2", total_active_days=3, crash_rate=0.25, cpu_consumption=10),
    application(id="a3", name="Wiki"),
]
# The first user has two devices, so that their score of 1 counts twice.
TWO_RESPONDENT_RECORDS = [
    *(user(id=user_id, job_title="Clerk") for user_id in ("u1", "u2")),
    *(device(), device(model="Tower"), device(user_id="u2")),
    *(response(score_sentiment=1), response(user_id="u2", score_sentiment=4)),
]

CASES = {
    "app_usage_stats": (MAIL_AND_WIKI_RECORDS, [("Mail", DAY, 5), ("Wiki", DAY, None)]),
    "app_crash_stats": (
        MAIL_AND_WIKI_RECORDS,
        [("Mail", DAY, 0.375), ("Wiki", DAY, None)],
    ),
    "sentiment_by_device_model": (
        TWO_RESPONDENT_RECORDS,
        [("Slim", DAY, 2.5), ("Tower", DAY, 1.0)],
    ),
    "sentiment_by_job_title": (TWO_RESPONDENT_RECORDS, [("Clerk", DAY, 2.0)]),
    "users_stream_job": (
        [
            user(
                number_of_days_since_last_seen=5,
                total_active_days=8,
                seen_on_windows=True,
            ),
            user(number_of_days_since_last_seen=6, total_active_days=99),
        ],
        [
            ("user_activity_by_department", "Sales", DAY, "total_active_users", 1.0),
            ("user_activity_by_department", "Sales", DAY, "avg_active_days", 8.0),
            ("user_os_usage_stats", "", DAY, "windows_count", 1.0),
            ("user_os_usage_stats", "", DAY, "mac_count", 0.0),
            ("user_os_usage_stats", "", DAY, "total_users", 2.0),
            ("user_os_usage_stats", "", DAY, "windows_usage_rate", 0.5),
            ("user_os_usage_stats", "", DAY, "mac_usage_rate", 0.0),
        ],
    ),
    "applications_stream_job": (
        MAIL_AND_WIKI_RECORDS[:2],
        [
            ("sum_crash_rate", "a1", DAY, "sum_crash_rate", 0.5),
            ("sum_crash_rate", "a2", DAY, "sum_crash_rate", 0.25),
            ("app_usage_stats", "Mail", DAY, "total_days_used", 5.0),
            ("app_crash_stats", "Mail", DAY, "avg_crash_rate", 0.375),
            ("heavy_apps", "Mail", DAY, "total_consumption", 90.0),
            ("risky_apps", "a1", DAY, "score_risk", 2.0),
        ],
    ),
    "stream_feed_health": (
        [device(), device(user_id=" "), on(9, device, arrived_at=at(10, 12.25))],
        [
            ("devices", datetime(2024, 1, 10, 11, 15), 2, 0, 1, 0),
            ("devices", datetime(2024, 1, 10, 11, 30), 3, 0, 1, 1),
            ("devices", datetime(2024, 1, 10, 11, 45), 3, 0, 1, 1),
            ("devices", datetime(2024, 1, 10, 12, 0), 3, 0, 1, 1),
            ("devices", datetime(2024, 1, 10, 12, 15), 1, 0, 0, 1),
        ],
    ),
    "stream_live_risk_alerts": (
        [
            *[device(is_encrypted=False, last_boot="2023-10-11 23:00:00")] * 2,
            device(is_encrypted=False, last_boot="2023-10-12 00:00:00"),
            MAIL_AND_WIKI_RECORDS[0],
        ],
        [
            ("device", 53, "d1", "u1", DAY, 2, "boot,unencrypted"),
            ("application", 59, "a1", "u1", DAY, 2, "cpu,crash"),
        ],
    ),
    "user_day_facts": (
        [
            *(user(), user(department="Legal")),
            *(device(cpu_usage=7), device(cpu_usage=9, is_encrypted=False)),
            *MAIL_AND_WIKI_RECORDS,
            on(11, response, score_sentiment=3),
        ],
        [
            ("u1", DAY, "Legal", 1, 3, 0, 9.0, None, 0.5, None, True),
            ("u1", january_date(11), None, 0, 0, 1, None, None, None, 3, False),
        ],
    ),
    "weekly_user_turnover": (
        [
            active(1, "a"),
            active(7, "b"),
            active(8, "a"),
            active(9, "b", idle=6),
            active(15, "b"),
        ],
        [
            (january_date(1), 2, 2, 0, 0, 0),
            (january_date(8), 1, 0, 1, 0, 1),
            (january_date(15), 1, 0, 0, 1, 1),
        ],
    ),
    "join_coverage": (
        [
            *TWO_RESPONDENT_RECORDS,
            application(),
            response(user_id="ghost"),
            response(record_date=None),
        ],
        [(DAY, 3, 1, 1, 1, 2, 2, 1, 3), (None, 1, 0, 1, 1, 1, 0, 0, 0)],
    ),
    "irritant_ranking": (
        [*TWO_RESPONDENT_RECORDS, device(), application(user_id="u2")],
        [
            ("model", "Tower", 1, 1, 1.0, 0.0, 1),
            ("model", "Slim", 2, 1, 0.5, None, 2),
            ("application", "Mail", 1, 0, 0.0, 1.0, 1),
        ],
    ),
    "risk_rule_backtest": (
        [
            *(
                on(day, factory)
                for day in (1, 2, 9)
                for factory in (user, device, application)
            ),
            *(overloaded(1), overloaded(2), on(9, response, score_sentiment=2)),
        ],
        [(2, 2, 1, 1, 1.0), (0, 1, 0, 0, None)],
    ),
    "satisfaction_cube": (
        [
            *(on(9, user, job_title="Clerk"), on(11, user, job_title="Lead")),
            *(response(score_sentiment=1), response(score_sentiment=5)),
            response(sentiment_id="s2", score_sentiment=2),
        ],
        [
            (4 * (department is None) + 2 * (job_title is None) + (month is None),)
            + (department, job_title, month, 2, 3.5, 0.5)
            for department in ("Sales", None)
            for job_title in ("Clerk", None)
            for month in (january_date(1), None)
        ],
    ),
    "satisfaction_trend": (
        [
            *(on(day, factory) for day in (1, 7, 8) for factory in (user, device)),
            on(7, device),
            *(
                on(day, response, score_sentiment=score)
                for day, score in [(1, 1), (7, 4), (8, 1)]
            ),
        ],
        [
            ("Sales", january_date(1), 1, 1.0, None),
            ("Sales", january_date(7), 3, 3.0, None),
            ("Sales", january_date(8), 3, 3.0, 1.0),
        ],
    ),
    "campaign_results": (
        [
            response(
                sentiment_id=sentiment_id,
                campaign_name="Pulse",
                score_sentiment=score,
                comment=comment,
            )
            for sentiment_id, score, comment in [
                (1, 3, "old"),
                (1, 1, " "),
                (2, 2, "slow"),
                (3, 9, None),
            ]
        ],
        [("Pulse", None, 3, 1, 3, 2, 4.0, 2.0, 1)],
    ),
    "negative_comment_terms": (
        [
            response(score_sentiment=2, comment="L'Écran, l'écran2"),
            response(sentiment_id="s2", score_sentiment=3, comment="écran fine"),
        ],
        [("l", 1, 1, 1.0), ("écran", 2, 1, 0.5)],
    ),
    "encryption_compliance": (
        [
            on(8, user),
            *(on(10, device, is_encrypted=True), on(9, device, is_encrypted=False)),
            *(device(device_id="d2"), on(7, device, is_encrypted=False)),
        ],
        [
            (january_date(8), "Sales", 2, 1, 0, 1, 0.5),
            (january_date(1), None, 1, 0, 1, 0, 0.0),
        ],
    ),
    "device_replacement_priority": (
        [
            *(overloaded(3, "twice"), overloaded(4, "twice"), overloaded(0, "twice")),
            *(
                overloaded(2, "once"),
                overloaded(2, "once"),
                overloaded(0, "only in December"),
            ),
            overloaded(1, "worst", is_encrypted=False),
        ],
        [
            ("worst", 3, 1, january_date(1), False, 1),
            ("twice", 2, 2, january_date(4), True, 2),
            ("once", 2, 1, january_date(2), False, 3),
        ],
    ),
    "disk_full_forecast": (
        [
            *(
                on(41 + day_offset, device, disk_usage=80 + 2 * day_offset)
                for day_offset in range(5)
            ),
            *(
                on(day, device, disk_usage=usage)
                for day, usage in [(15, 1), (46, 1), (45, 101)]
            ),
        ],
        [("d1", 5, 2.0, 90.0, 5.0)],
    ),
    "app_crash_anomalies": (
        [
            on(day, application, crash_rate=rate)
            for day, rate in enumerate([0.1, 0.1, 0.2, 0.3, 0.3, 0.6], 1)
        ],
        [("a1", january_date(6), 0.6, 5, 0.2, math.sqrt(0.04 / 4), 4.0)],
    ),
    "dormant_applications": (
        [
            application(last_seen="2024-01-15 23:59:59"),
            application(user_id="u2", last_seen="2024-01-16 00:00:00"),
            application(user_id="u2", name="Post"),
        ],
        [("a1", "Post", 2, 1, 0.5, datetime(2024, 1, 16))],
    ),
    "app_bundles": (
        [
            application(user_id=user_id, id=app_id)
            for user_id, app_ids in enumerate(["abc", "abc", "aab", "c"])
            for app_id in app_ids
        ],
        [(["a", "b"], 2, 3, 0.75)],
    ),
    "absent_user_assets": (
        [
            user(last_seen="2024-01-25 23:00:00"),
            user(id="u2", last_seen="2024-01-26 00:00:00"),
            *(
                device(is_encrypted=False),
                device(device_id="d2"),
                *MAIL_AND_WIKI_RECORDS,
            ),
        ],
        [("u1", "Sales", 21, 2, 1, 3)],
    ),
    "feed_arrival_delays": (
        [device(), device(), device(), on(8, device), device(record_date=None)],
        [("devices", 0, 3, 0.75), ("devices", 2, 1, 1.0)],
    ),
    "device_uptime_load": (
        [
            device(
                os="macOS", last_boot=f"2024-01-{day:02} 08:00:00", cpu_usage=cpu_usage
            )
            for day, cpu_usage in [(3, 50), (4, 90), (9, 10), (11, 99)]
        ],
        [("macOS", 7, 1, 50.0, None, 0.0), ("macOS", 1, 2, 50.0, None, 0.5)],
    ),
    "app_storage_footprint": (
        [
            *(application(database_usage=3), on(9, application, database_usage=50)),
            *(
                application(user_id="u2", database_usage=4),
                application(id="a2", database_usage=-1),
            ),
        ],
        [(None, None, 1, 2, 7.0, 4.0)],
    ),
    "risk_follow_up": (
        [
            *(
                overloaded(15, "stays"),
                overloaded(16, "stays"),
                overloaded(999, "stays"),
            ),
            *(overloaded(15, "mended"), on(16, device, device_id="mended")),
            *(overloaded(-14, "gone"), overloaded(-15, "too early")),
            *(on(16, user), on(16, application, crash_rate=0.5)),
        ],
        [
            ("device", "stays", 2, 2, 1, 2, "persisting"),
            ("device", "mended", 2, 0, 1, 0, "cleared"),
            ("device", "gone", 2, None, 1, 0, "unseen"),
            ("user", "u1", None, 3, 0, 1, "new"),
        ],
    ),
    "feed_repeat_audit": (
        [
            *[device(cpu_usage="1")] * 2,
            *(
                device(cpu_usage="1.0", year=1999),
                device(cpu_usage=2),
                device(user_id="u2"),
            ),
        ],
        [("devices", DAY, 5, 4, 3, 2, 1)],
    ),
    "app_pair_crashes": (
        [
            *(
                on(day, application, id="a", crash_rate=int(day < 3))
                for day in range(1, 8)
            ),
            *(
                on(day, application, id="b", crash_rate=int(day == 2))
                for day in range(1, 6)
            ),
            *(on(day, application, id="c") for day in range(4, 12)),
        ],
        [("a", "b", 5, 2, 1, 1, 2.5)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("examples")

    def run_query(name):
        data_folder = DataFolder(spark, root / name).deliver(*CASES[name][0])
        return collect_rows(QUERIES[name](spark, data_folder.path))

    return run_concurrently(request, run_query)


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), CASES[name][1])
