"""Tests that batch jobs are idempotent and rewrite only the affected data."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from deskgauge.definitions import resolve_definition
from deskgauge.feeds import APPLICATIONS, DEVICES, FEEDS
from deskgauge.indicators import catalog
from deskgauge.plans import queries, repeats
from deskgauge.plans.backfill import BACKFILL_FEEDS, DepartmentScores
from deskgauge.plans.incremental import DailyApplicationStats
from deskgauge.plans.monthly_load import MonthlyLoad
from deskgauge.plans.repeats import audit_duplicates
from deskgauge.sources.dataset import read_records
from deskgauge.sources.keyed_table import KeyedTable
from tests.records import DAY, application, at, device, january_date, response, user
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    get_physical_plan,
    get_expected_table_rows,
    collect_rows,
)


def test_failed_refresh_raises_and_retry_writes_all_tables(
    spark, messy, output, monkeypatch
):
    original_replace = KeyedTable.replace

    def failing_replace(table, df):
        if table.spec is catalog.MODEL_LOAD:
            raise OSError("disk full")
        return original_replace(table, df)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(KeyedTable, "replace", failing_replace)
        queries.monthly_refresh(spark, messy.path, output)
    retry_df = queries.monthly_refresh(spark, messy.path, output)

    assert_matches_sql(retry_df, messy.path, resolve_definition("monthly_refresh"))
    assert {path.name for path in Path(output).glob("[!.]*")} == {
        *(spec.name for spec in catalog.ALL_TABLES),
        *(f"exported_{feed.name}" for feed in FEEDS),
    }
    assert KeyedTable(spark, output, catalog.MODEL_LOAD).rejects().count() > 0
    for spec in catalog.ALL_TABLES:
        if spec.prefer:
            assert_same_rows(
                KeyedTable(spark, output, spec).rows(),
                get_expected_table_rows(messy.path, spec),
            )


def test_validation_quarantines_raw_rows_and_overwrites_on_rerun(spark, folder, output):
    folder.deliver(device(), device(user_id=" ", cpu_usage="41,5"))
    queries.feed_validation(spark, folder.path, output)
    assert_same_rows(
        queries.feed_validation(spark, folder.path, output),
        [("devices", "kept", 1), ("devices", "missing_user", 1)],
    )
    quarantine_df = spark.read.parquet(f"{output}/quarantine_devices")
    assert_same_rows(
        quarantine_df.select("user_id", "cpu_usage", "reason"),
        [(" ", "41,5", "missing_user")],
    )
    assert list_data_files(Path(output, "clean_devices", "record_date=2024-01-10"))


def test_audit_writes_each_conflicting_record_for_review_once(spark, folder, output):
    folder.deliver(
        device(os="a"), device(os="a"), device(os=None), device(device_id="d2")
    )
    for _ in range(2):
        audit_duplicates(*folder.clean(DEVICES), DEVICES, output)
    review_df = spark.read.parquet(f"{output}/review_devices")
    assert review_df.columns == list(DEVICES.fields)
    assert_same_rows(review_df.select("device_id", "os"), [("d1", "a"), ("d1", None)])


def test_audit_uses_single_shuffle(folder, output, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    folder.deliver(device(os="a"), device(os="b"), device(device_id="d2"))
    audit_duplicates(*folder.clean(DEVICES), DEVICES, output)
    assert sum(plan.count("Exchange") for plan in plans) == 1


def test_audit_does_not_sort_hot_key_in_single_task(spark, folder, output, monkeypatch):
    sorted_ids = []
    original_audit = repeats._audit_by_sorting

    def spy_audit(df, *args):
        sorted_ids.extend(
            device_id for (device_id,) in collect_rows(df.select("device_id"))
        )
        return original_audit(df, *args)

    monkeypatch.setattr(repeats, "_audit_by_sorting", spy_audit)
    hot_key_records = (device(device_id="hot", os=n % 2) for n in range(12_000))
    folder.deliver(
        *hot_key_records, device(os="a"), device(os="b"), device(device_id="d2")
    )
    counts_df = audit_duplicates(*folder.clean(DEVICES), DEVICES, output)
    assert sorted(sorted_ids) == ["d1", "d1", "d2"]
    assert_same_rows(counts_df, [(DAY, 12_003, 12_003, 5, 3, 2)])
    assert_same_rows(
        spark.read.parquet(f"{output}/review_devices").select("device_id", "os"),
        [("hot", "0"), ("hot", "1"), ("d1", "a"), ("d1", "b")],
    )


@pytest.mark.parametrize("hot", [False, True])
def test_audit_compares_edge_case_values_exactly(
    spark, folder, output, monkeypatch, hot
):
    if hot:
        monkeypatch.setattr(repeats, "_MIN_HOT_ROWS", 0)
    # The blank and unparseable values are synthetic test data.
    folder.deliver(
        *[device(device_id="bare", model=None)] * 2,
        device(device_id="bare", model=None, cpu_usage="n/a"),
        *(device(device_id="text", os=os) for os in (None, "", "a", "A", "a ", None)),
        *(device(device_id="zero", cpu_usage=usage) for usage in ("-0.0", "0")),
        *(device(device_id="sign", cpu_usage=usage) for usage in ("-0.0", "1")),
        device(device_id="sign", record_date=january_date(11)),
        *(device(device_id=None), device(user_id=None), device(record_date=None)),
    )
    assert_same_rows(
        queries.feed_repeat_audit(spark, folder.path, output),
        [
            ("devices", DAY, 13, 12, 9, 4, 2),
            ("devices", january_date(11), 1, 1, 1, 1, 0),
        ],
    )
    review_df = spark.read.parquet(f"{output}/review_devices")
    assert_same_rows(
        review_df.select("device_id", "os", review_df.cpu_usage.cast("string")),
        [
            *(("text", os, None) for os in (None, "", "a", "A", "a ")),
            *(("sign", None, usage) for usage in ("0.0", "1.0")),
        ],
    )
    app_review_df = spark.read.parquet(f"{output}/review_applications")
    assert app_review_df.isEmpty() and app_review_df.columns == list(
        APPLICATIONS.fields
    )


def test_latest_month_load_preserves_older_partitions(spark, folder, output):
    def make_loader():
        records_df = read_records(spark, folder.path, DEVICES)
        return MonthlyLoad(records_df, DEVICES, output, date(2024, 2, 15))

    folder.deliver(
        device(year=2023, month=12), device(month=1), device(month=3), device(month=0)
    )
    make_loader().load_history()
    make_loader().load_latest()
    history_files = list_data_files(Path(output, "monthly_devices", "year=2023"))
    folder.deliver(device(year=2023, month=12), device(month="01"))
    make_loader().load_latest()
    assert_same_rows(
        make_loader().stored_months(), [(2023, 12, 1, False), (2024, 1, 2, True)]
    )
    assert (
        list_data_files(Path(output, "monthly_devices", "year=2023")) == history_files
    )


def test_incremental_merge_is_idempotent_and_rewrites_only_affected_partitions(
    spark, folder, output
):
    folder.deliver(
        application(record_date=january_date(1), crash_rate=0.5),
        application(record_date=january_date(2), crash_rate=0.25, total_active_days=1),
        application(record_date=january_date(2), name="Wiki"),
        application(record_date=january_date(2), crash_rate=0.75, arrived_at=at(40)),
        application(record_date=january_date(2), arrived_at=at(40)),
        application(record_date=january_date(3), arrived_at=at(40)),
    )
    (df,) = folder.clean(APPLICATIONS)
    stats = DailyApplicationStats(spark, output)
    stats.merge(df.filter(df.arrived_at < at(40)), increment=0)
    unaffected_partition = Path(
        output, "daily_application_stats", "record_date=2024-01-01"
    )
    files_before = list_data_files(unaffected_partition)
    for _ in range(2):
        stats.merge(df.filter(df.arrived_at == at(40)), increment=1)
    assert_same_rows(
        stats.read(since=1),
        [
            ("Mail", january_date(1), 1, None, 0.5, "kept"),
            ("Mail", january_date(2), 3, 1, 0.5, "updated"),
            ("Wiki", january_date(2), 1, None, None, "kept"),
            ("Mail", january_date(3), 1, None, None, "inserted"),
        ],
    )
    assert list_data_files(unaffected_partition) == files_before


def test_backfill_includes_late_rows_only_within_date_range(spark, folder, output):
    for day in (31, 32, 33, 34):
        on_time_fields = {"record_date": at(day).date(), "arrived_at": at(day)}
        late_fields = on_time_fields | {"arrived_at": at(35)}
        folder.deliver(
            user(**on_time_fields),
            user(**on_time_fields, department=None),
            device(**on_time_fields),
            response(**on_time_fields, score_sentiment=4),
            response(**late_fields, score_sentiment=2),
        )
    assert_same_rows(
        queries.kpi_backfill(spark, folder.path, output).drop("group"),
        [
            (january_date(31), 3.0, 4.0, True),
            (date(2024, 2, 1), 4.0, 4.0, False),
            (date(2024, 2, 2), 4.0, 4.0, False),
        ],
    )
    february_partition = Path(output, "department_satisfaction", "date=2024-02-01")
    files_before = list_data_files(february_partition)
    scores = DepartmentScores(spark, output)
    scores.backfill(
        dict(zip(BACKFILL_FEEDS, folder.clean(*BACKFILL_FEEDS))),
        january_date(1),
        january_date(31),
    )
    assert_same_rows(
        scores.read().select("avg_sentiment_score"), [(3.0,), (4.0,), (4.0,)]
    )
    assert scores.rejects().count() == 3
    assert list_data_files(february_partition) == files_before
