"""End-to-end CLI tests, from CSV files on disk to exported tables."""

from pathlib import Path

import pytest

from deskgauge.cli import main
from deskgauge.feeds import FEEDS
from deskgauge.indicators import catalog
from deskgauge.sources.keyed_table import KeyedTable
from deskgauge.streaming.jobs import STREAM_JOBS
from tests.records import DAY, application, at, device, response, user
from tests.support import assert_same_rows, list_data_files

# Synthetic test data.
DEVICE_EXPORT_CSV = """user_id,device_id,model,cpu_usage,ram_usage,record_date
u1,d1,"Slim, 13""\",90,95,2024-01-10
u2,d2,"Slim, 13""\",10,15,2024-01-10
"""
EXPECTED_MODEL_LOAD = [('Slim, 13"', DAY, 50.0, 55.0, None)]


def run(command):
    main(command.split())


@pytest.fixture
def exports(tmp_path):
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    for feed in FEEDS:
        (export_dir / f"{feed.name}.csv").write_text(",".join(feed.fields))
    (export_dir / "devices_2.csv").write_text(DEVICE_EXPORT_CSV)
    return export_dir


def test_stream_job_writes_tables_from_published_files(
    spark, exports, tmp_path, output
):
    run(f"publish --csv {exports} --feeds devices --topics {tmp_path}/topics")
    run(
        f"stream devices --topics {tmp_path}/topics --output {output} --as-of 2024-02-15 --to-end "
        f"--format orc --option path {tmp_path}/served/{{table}}"
    )
    assert_same_rows(
        spark.read.orc(f"{tmp_path}/served/avg_usage_by_model"), EXPECTED_MODEL_LOAD
    )
    assert_same_rows(
        KeyedTable(spark, output, catalog.MODEL_LOAD).rows(), EXPECTED_MODEL_LOAD
    )
    assert KeyedTable(spark, output, catalog.RISKY_DEVICES).rows().count() == 1


@pytest.mark.thorough
def test_refreshed_tables_can_be_exported_and_expired(spark, exports, tmp_path, output):
    run(f"refresh --csv {exports} --output {output} --as-of 2024-02-15")
    run(
        f"export --output {output} --format orc --option path {tmp_path}/served/{{table}}"
    )
    assert_same_rows(
        spark.read.orc(f"{tmp_path}/served/avg_usage_by_model"), EXPECTED_MODEL_LOAD
    )
    run(f"expire --output {output} --at 2999-01-01")
    assert KeyedTable(spark, output, catalog.MODEL_LOAD).rows().count() == 0


def test_stream_job_can_be_replayed_from_archive(spark, exports, tmp_path, output):
    run(f"publish --csv {exports} --feeds devices --topics {tmp_path}/topics")
    run(f"stream archive --topics {tmp_path}/topics --output {tmp_path}/vault --to-end")
    run(
        f"stream distinct-devices --archive {tmp_path}/vault --output {output} --to-end"
    )
    replayed_df = spark.read.parquet(f"{output}/distinct_devices").select("device_id")
    assert_same_rows(replayed_df, [("d1",), ("d2",)])


def test_files_can_be_ingested_as_raw_tables(spark, exports, output):
    run(f"ingest --csv {exports} --feeds devices --output {output}")
    assert_same_rows(
        spark.read.parquet(f"{output}/raw_devices").select("cpu_usage"),
        [("90",), ("10",)],
    )


def test_date_range_can_be_backfilled(spark, folder, output):
    folder.deliver(user(), device(), response(score_sentiment=2))
    run(
        f"backfill --data {folder.path} --output {output} --first 2024-01-09 --last 2024-01-11"
    )
    assert (
        spark.read.parquet(f"{output}/department_satisfaction")
        .first()
        .avg_sentiment_score
        == 2
    )


def test_monthly_load_and_incremental_merge(spark, folder, output):
    folder.deliver(
        application(year=2023), application(), application(arrived_at=at(11, 0))
    )
    run(f"load-month --data {folder.path} --output {output} --feeds applications")
    assert spark.read.parquet(f"{output}/monthly_applications").count() == 2
    run(
        f"merge --data {folder.path} --output {output} --since 2024-01-10 --until 2024-01-11"
    )
    assert (
        spark.read.parquet(f"{output}/daily_application_stats").first().row_count == 2
    )


@pytest.mark.parametrize(
    "period, rows", [("36", 1), ("35", 0), ("2024-01-10..2024-01-10", 1)]
)
def test_risk_query_accepts_custom_period(spark, folder, output, period, rows):
    folder.deliver(device(cpu_usage=99, ram_usage=99))
    path_args = f"--data {folder.path} --output {output}"
    run(f"query risky_devices {path_args} --as-of 2024-02-15 --period {period}")
    assert spark.read.parquet(f"{output}/results/risky_devices").count() == rows


def test_queries_can_be_listed_and_results_saved(spark, folder, output, capsys):
    run("list")
    assert "device_inventory" in capsys.readouterr().out
    folder.deliver(device())
    run(f"query device_inventory --data {folder.path} --output {output}")
    assert spark.read.parquet(f"{output}/results/device_inventory").count() == 1


@pytest.mark.thorough
@pytest.mark.parametrize("job", STREAM_JOBS)
def test_every_stream_job_can_be_launched(messy, tmp_path, output, job):
    run(f"publish --data {messy.path} --topics {tmp_path}/topics")
    run(
        f"stream {job} --topics {tmp_path}/topics --output {output} --as-of 2024-02-15 --to-end"
    )
    assert list_data_files(Path(output))
