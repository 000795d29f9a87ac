"""Tests for the pipeline from topics to the serving store, using files in place of servers."""

from datetime import timedelta
from pathlib import Path
from unittest.mock import MagicMock, call

import pytest
from pyspark.errors import StreamingQueryException

from deskgauge.feeds import DEVICES
from deskgauge.indicators import catalog
from deskgauge.sources.dataset import REPORT_DATE, stream_messages
from deskgauge.sources.keyed_table import TIME_TO_LIVE
from deskgauge.sources.serving import ConnectorStore, FileStore
from deskgauge.sources.topics import KafkaTopics
from deskgauge.streaming.deployment import run_deployment
from deskgauge.streaming.feed_jobs import run_feed_job
from deskgauge.streaming.runner import StreamJob, StreamRun
from tests.records import DAY, application, at, device, january_date, response, user
from tests.support import assert_same_rows, override_spark_conf, capture_started_queries


@pytest.fixture(autouse=True)
def one_state_partition(spark):
    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": "1"}):
        yield


def test_deployment_refreshes_ttl_of_updated_keys_and_removes_stale_rankings(
    spark, folder, output, tmp_path
):
    topics = MagicMock(stream=lambda feed: stream_messages(spark, folder.path, feed))
    store = FileStore(spark, str(tmp_path / "store"), {"risky_users": "people_at_risk"})

    def run_at(now):
        run_deployment(
            topics, StreamRun(output, serving=store, clock=lambda: now), REPORT_DATE
        )

    def make_app_usage(name, cpu):
        return application(
            user_id="other", name=name, cpu_consumption=cpu, ram_consumption=0
        )

    for user_id in ("idle device", "busy device", "new record"):
        folder.deliver(
            user(id=user_id),
            device(user_id=user_id, cpu_usage=99),
            application(user_id=user_id, crash_rate=0.9),
            response(user_id=user_id, score_sentiment=1),
        )
    folder.deliver(
        *(make_app_usage(name, 90 - rank) for rank, name in enumerate("ABCDEF"))
    )
    run_at(at(40))
    folder.deliver(
        device(user_id="idle device"),
        device(user_id="busy device", ram_usage=99),
        user(id="new record"),
        *(make_app_usage("A", 0), make_app_usage(None, 99)),
    )
    run_at(at(41))

    def read_unexpired(spec, column, now):
        return {row[column] for row in store.read(spec, now).collect()}

    first_expiry = at(40) + TIME_TO_LIVE
    assert (
        len(
            read_unexpired(
                catalog.RISKY_USERS, "user_id", first_expiry - timedelta(seconds=1)
            )
        )
        == 3
    )
    assert read_unexpired(catalog.RISKY_USERS, "user_id", first_expiry) == {
        "busy device",
        "new record",
    }
    users_with_context = read_unexpired(
        catalog.COMPLAINT_CONTEXT, "user_id", first_expiry
    )
    assert users_with_context == {"idle device", "busy device"}
    assert read_unexpired(catalog.HEAVY_APPLICATIONS, "name", at(41)) == set("BCDE")
    assert (tmp_path / "store" / "people_at_risk").exists()


def test_deployment_reads_each_topic_once_and_updates_state_once(
    spark, folder, output, monkeypatch
):
    for day in (1, 2):
        time_fields = {"record_date": january_date(day), "arrived_at": at(day)}
        complaint = response(**time_fields, score_sentiment=1)
        folder.deliver(
            user(**time_fields),
            device(**time_fields),
            application(**time_fields),
            complaint,
        )
    topics = MagicMock(stream=lambda feed: stream_messages(spark, folder.path, feed))
    started_queries = capture_started_queries(monkeypatch)
    run_deployment(topics, StreamRun(output, final=True), REPORT_DATE)

    def sum_state_metric(name, metric):
        return sum(
            batch.stateOperators[0][metric]
            for batch in started_queries[name].recentProgress
        )

    sources = [
        source
        for query in started_queries.values()
        for source in query.lastProgress.sources
    ]
    assert sum(folder.path in source.description for source in sources) == 4
    # The closed day has one aggregate row each for the user, the device and the response.
    assert sum_state_metric("cross_feed_closed_days", "numRowsRemoved") == 3
    # Two daily rows plus the user-level row; the heartbeat adds a daily, an undated and a padded row.
    assert sum_state_metric("cross_feed_user_days", "numRowsUpdated") == 6
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert not [*scratch_dir.glob("tallies-*"), *scratch_dir.glob("user-days-*")]


def test_deployment_and_feed_job_reject_each_others_checkpoints(spark, folder, output):
    topics = MagicMock(stream=lambda feed: stream_messages(spark, folder.path, feed))
    run_config = StreamRun(output)
    Path(run_config.checkpoint("devices_log")).mkdir(parents=True)
    with pytest.raises(FileExistsError, match="devices_log"):
        run_deployment(topics, run_config)
    Path(run_config.checkpoint("records_log")).mkdir()
    with pytest.raises(FileExistsError, match="records_log"):
        run_feed_job(topics.stream(DEVICES), DEVICES, run_config)


def test_live_job_drain_succeeds_only_if_all_stages_drain(spark, output):
    job = StreamJob(spark, StreamRun(output, interval="1 second"))
    stages = MagicMock()
    for stage in (stages.log, stages.gate):
        stage.isActive = True
        job.catch_up(stage)
    assert job.drain()
    assert stages.mock_calls == [
        call.log.processAllAvailable(),
        call.gate.processAllAvailable(),
    ]
    stages.log.isActive = False
    assert not job.drain()


def test_failed_store_write_fails_job_and_is_replayed_on_restart(
    spark, folder, output, tmp_path
):
    def run_job(store):
        messages_df = stream_messages(spark, folder.path, DEVICES)
        run_config = StreamRun(
            output, serving=store, compact_every=1, clock=lambda: at(40)
        )
        run_feed_job(messages_df, DEVICES, run_config, REPORT_DATE)

    folder.deliver(device(cpu_usage=10))
    with pytest.raises(StreamingQueryException, match="store is down"):
        run_job(MagicMock(upsert=MagicMock(side_effect=OSError("store is down"))))
    store = FileStore(spark, str(tmp_path / "store"))
    run_job(store)
    stored_df = store.read(catalog.MODEL_LOAD, at(40)).select(
        "model", "date", "avg_cpu_usage"
    )
    assert_same_rows(stored_df, [("Slim", DAY, 10.0)])


def test_connector_passes_options_through_and_overwrites_on_replace():
    overrides = {"ttl": "60", "spark.cassandra.connection.host": "db.test"}
    store = ConnectorStore.cassandra("desk", overrides, {"heavy_apps": "top_five"})
    for write, mode in [(store.upsert, "append"), (store.replace, "overwrite")]:
        mock_df = MagicMock()
        write(catalog.HEAVY_APPLICATIONS, mock_df, at(1))
        options = mock_df.write.format.return_value.options
        assert (
            options.call_args.kwargs.items()
            > (overrides | {"table": "top_five"}).items()
        )
        options.return_value.mode.assert_called_once_with(mode)
    defaults = ConnectorStore.cassandra("desk", {}, {}).writer_options(
        catalog.RISKY_USERS
    )
    assert (
        defaults.items()
        > {"keyspace": "desk", "table": "risky_users", "ttl": "864000"}.items()
    )


def test_kafka_options_pass_through_and_override_defaults():
    overrides = {
        "maxOffsetsPerTrigger": "9",
        "kafka.sasl.mechanism": "PLAIN",
        "failOnDataLoss": "true",
    }
    topics = KafkaTopics(MagicMock(), "broker.test:9092", overrides)
    expected = overrides | {"subscribe": "devices-topic", "startingOffsets": "earliest"}
    assert topics.reader_options(DEVICES).items() > expected.items()
    assert (
        topics.writer_options(DEVICES).items()
        > (overrides | {"topic": "devices-topic"}).items()
    )
