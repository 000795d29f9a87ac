"""Tests for model accuracy on holdout data, data leakage and degenerate training inputs."""

import itertools
import random
from datetime import date
from statistics import mean

import numpy as np
import pytest

from deskgauge.feeds import DEVICES, SENTIMENTS
from deskgauge.models import queries, segments
from deskgauge.models.comments import NO_TOPIC, weekly_topics
from deskgauge.models.training import ModelStore
from tests.records import (
    application,
    device,
    january_date,
    generate_dirty_records,
    response,
)
from tests.support import (
    assert_same_rows,
    get_data_dir,
    roc_area,
    fetch_sql_rows,
    collect_rows,
)

FEBRUARY_DAY = date(2024, 2, 3)
HOLDOUT_FILTER = "record_date BETWEEN '2024-02-01' AND '2024-02-14'"


@pytest.fixture(scope="module")
def shared():
    return get_data_dir("sf0.1")


def compute_holdout_auc(predictions_df, outcomes):
    """Check that exactly the expected keys were scored, and return ROC AUC for labelled rows."""
    scores = {row[:-1]: row[-1] for row in collect_rows(predictions_df)}
    assert set(scores) == {row[:-1] for row in outcomes}
    assert all(0 <= probability <= 1 for probability in scores.values())
    return roc_area(
        (row[-1], scores[row[:-1]]) for row in outcomes if row[-1] is not None
    )


def test_dissatisfaction_model_meets_holdout_auc_threshold(spark, shared, output):
    outcomes = fetch_sql_rows(
        shared,
        f"""-- uses: valid_devices, valid_sentiments
        SELECT user_id, record_date, min(score_sentiment) <= 2
        FROM valid_devices LEFT JOIN valid_sentiments USING (user_id, record_date)
        WHERE {HOLDOUT_FILTER} GROUP BY ALL""",
    )
    auc = compute_holdout_auc(
        queries.dissatisfaction_model(spark, shared, output), outcomes
    )
    assert auc >= 0.70
    saved_metrics = ModelStore(spark, output, "dissatisfaction_model").quality()
    assert saved_metrics["roc_area"] == pytest.approx(auc, abs=0.002)


def test_overload_model_meets_holdout_auc_threshold(spark, shared):
    outcomes = fetch_sql_rows(
        shared,
        f"""-- uses: valid_devices
        SELECT device_id, count(DISTINCT record_date) FILTER (record_date < '2024-02-01') AS days,
               bool_or(coalesce(cpu_usage > 85 OR ram_usage > 85, false)) FILTER ({HOLDOUT_FILTER})
        FROM valid_devices GROUP BY device_id HAVING days > 0""",
    )
    assert (
        compute_holdout_auc(queries.device_overload_model(spark, shared), outcomes)
        >= 0.68
    )


def test_comment_model_meets_holdout_auc_threshold(spark, shared):
    outcomes = fetch_sql_rows(
        shared,
        """-- uses: final_responses
        SELECT sentiment_id, score_sentiment, score_sentiment <= 2 FROM final_responses
        WHERE trim(comment, ' ') <> '' AND record_date IS NOT NULL
          AND (record_date >= '2024-02-01' OR score_sentiment IS NULL)""",
    )
    assert (
        compute_holdout_auc(queries.comment_score_model(spark, shared), outcomes)
        >= 0.80
    )


def test_crash_forecast_beats_global_mean_baseline(spark, shared):
    ground_truth = fetch_sql_rows(
        shared,
        f"""-- uses: valid_applications
        SELECT id, count(crash_rate) FILTER (record_date < '2024-02-01') AS history,
               sum(crash_rate) FILTER (record_date < '2024-02-01'),
               avg(crash_rate) FILTER ({HOLDOUT_FILTER})
        FROM valid_applications GROUP BY id HAVING history > 0""",
    )
    forecasts = {
        row.id: row for row in queries.app_crash_forecast(spark, shared).collect()
    }
    assert {app: row.history_rows for app, row in forecasts.items()} == {
        row[0]: row[1] for row in ground_truth
    }
    assert all(
        row.unstable == (row.forecast_crash_rate > 0.3) for row in forecasts.values()
    )
    global_mean = sum(row[2] for row in ground_truth) / sum(
        row[1] for row in ground_truth
    )
    actual = {app: rate for app, _, _, rate in ground_truth if rate is not None}
    mae = mean(
        abs(forecasts[app].forecast_crash_rate - rate) for app, rate in actual.items()
    )
    assert mae <= 0.6 * mean(abs(global_mean - rate) for rate in actual.values())


@pytest.mark.parametrize(
    "name, hidden",
    [
        ("dissatisfaction_model", SENTIMENTS),
        ("device_overload_model", None),
        ("app_crash_forecast", None),
    ],
)
def test_no_data_leakage_from_future_or_undated_rows(
    spark, messy, folder, name, hidden
):
    def is_allowed_input(record):
        day = record.fields["record_date"] or ""
        return "0001" < day < "2024-02-01" or hidden not in (None, record.feed)

    folder.deliver(*filter(is_allowed_input, generate_dirty_records()))
    query = getattr(queries, name)
    assert_same_rows(query(spark, folder.path), collect_rows(query(spark, messy.path)))


@pytest.mark.parametrize("score, expected", [(1, 1.0), (5, 0.0), (None, 0.5)])
def test_model_falls_back_to_prior_when_a_class_is_missing(
    spark, folder, score, expected
):
    folder.deliver(
        response(score_sentiment=score, comment="so so"),
        response(sentiment_id="later", record_date=FEBRUARY_DAY, comment="123 !"),
    )
    predictions = queries.comment_score_model(spark, folder.path).collect()
    assert {row.probability for row in predictions} == {expected}


def test_device_without_metrics_or_history_is_scored(spark, folder):
    folder.deliver(
        device(record_date=january_date(30)),
        device(record_date=FEBRUARY_DAY, model=None),
    )
    assert_same_rows(
        queries.device_overload_model(spark, folder.path), [("d1", 1, 0.5)]
    )
    assert_same_rows(
        queries.dissatisfaction_model(spark, folder.path), [("u1", FEBRUARY_DAY, 0.5)]
    )


def test_clustering_is_compact_deterministic_and_assigns_new_devices(
    spark, shared, folder, output
):
    rows = collect_rows(queries.device_usage_segments(spark, shared, output))
    points = np.array([row[1:4] for row in rows])
    labels = np.array([row[4] for row in rows])
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    cluster_residuals = points - centroids[labels]
    global_residuals = points - points.mean(axis=0)
    assert (cluster_residuals**2).sum() <= 0.4 * (global_residuals**2).sum()
    assert_same_rows(queries.device_usage_segments(spark, shared), rows)

    cpu, ram, disk = centroids[3]
    (new_df,) = folder.deliver(
        device(cpu_usage=cpu, ram_usage=ram, disk_usage=disk)
    ).clean(DEVICES)
    model = ModelStore(spark, output, "device_usage_segments").load()
    assert (
        segments.assign_segments(segments.mean_usage(new_df), model).first().segment
        == 3
    )


def test_devices_with_identical_usage_form_single_segment(spark, folder):
    usage = {"cpu_usage": 1, "ram_usage": 2, "disk_usage": 3}
    folder.deliver(
        device(**usage),
        device(device_id="twin", **usage),
        device(device_id="unmeasured"),
    )
    segments_df = queries.device_usage_segments(spark, folder.path).select(
        "device_id", "segment"
    )
    assert_same_rows(segments_df, [("d1", 0), ("twin", 0)])


def test_topic_model_recovers_known_topics_and_counts_all_negative_comments(
    spark, folder, output
):
    # Synthetic test data: two topics (one per week), negative comments with no tokens,
    # and positive comments.
    comments = [
        *[(1, 1, "The printer jams, thanks"), (1, 2, "PRINTER paper jams")] * 5,
        *[(8, 1, "the wifi drops, thanks"), (8, 2, "wifi signal drops")] * 4,
        *[(8, 1, "!!!")] * 2,
        *[(8, 5, "all good, thanks")] * 30,
    ]
    folder.deliver(
        *(
            response(
                sentiment_id=n,
                record_date=january_date(day),
                score_sentiment=score,
                comment=text,
            )
            for n, (day, score, text) in enumerate(comments)
        )
    )
    topic_rows = weekly_topics(
        *folder.clean(SENTIMENTS), ModelStore(spark, output, "topics"), 2
    ).collect()
    assert_same_rows(
        [
            (row.topic != NO_TOPIC and row.top_terms.split(", ")[1], *row[2:])
            for row in topic_rows
        ],
        [
            ("printer", january_date(1), 10, 1.0),
            ("wifi", january_date(8), 8, 0.8),
            (False, january_date(8), 2, 0.2),
        ],
    )


def test_topic_vocabulary_includes_rare_recurring_terms(spark, folder, output):
    # Synthetic test data: 6,561 terms that each occur in just two comments.
    words = ["x" + "".join(letters) for letters in itertools.product("abc", repeat=8)]
    comments = [
        " ".join(words[start : start + 27]) for start in range(0, len(words), 27)
    ] * 2
    folder.deliver(
        *(
            response(sentiment_id=n, score_sentiment=1, comment=text)
            for n, text in enumerate(comments)
        )
    )
    store = ModelStore(spark, output, "topics")
    topic_rows = weekly_topics(*folder.clean(SENTIMENTS), store, 2).collect()
    assert sum(row.comments for row in topic_rows if row.topic != NO_TOPIC) == len(
        comments
    )


def test_multivariate_outlier_is_flagged_as_anomaly(spark, folder):
    rng = random.Random(8)
    loads = [rng.uniform(10, 90) for _ in range(300)]
    folder.deliver(
        *(
            device(device_id=n, user_id=n, cpu_usage=load, ram_usage=rng.gauss(load, 2))
            for n, load in enumerate(loads)
        ),
        *(
            application(user_id=n, crash_rate=rng.random() / 10)
            for n in range(0, 300, 2)
        ),
        device(device_id="odd", cpu_usage=80, ram_usage=30),
        device(device_id="unmeasured"),
    )
    scores = {
        row.device_id: row
        for row in queries.device_anomaly_scores(spark, folder.path).collect()
    }
    assert len(scores) == 302
    assert [device_id for device_id, row in scores.items() if row.unusual] == ["odd"]
    assert scores["odd"].main_metric == "cpu_usage"
    assert (scores["unmeasured"].anomaly_score, scores["unmeasured"].main_metric) == (
        0,
        None,
    )
