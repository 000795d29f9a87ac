"""Tests for keyed tables, plain tables and scratch storage."""

from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import explode, lit

from deskgauge.scratch import scratch_root
from deskgauge.sources import filesystem
from deskgauge.sources.keyed_table import TIME_TO_LIVE, KeyedTable, TableSpec
from deskgauge.sources.tables import Table
from tests.records import at, january_date
from tests.support import assert_same_rows, list_data_files

SCORES_SCHEMA = "name string, score int, note string"
LAST_WRITE_WINS_SPEC = TableSpec("scores", SCORES_SCHEMA, key=("name",))
HIGHEST_SCORE_SPEC = TableSpec(
    "scores", SCORES_SCHEMA, key=("name",), prefer=("-score", "note")
)
DAILY_SPEC = TableSpec("daily", "day date, score bigint", key=("day",))


def days(spark, score, *day_numbers):
    score_df = spark.range(score, score + 1, numPartitions=1).toDF("score")
    return score_df.withColumn("day", explode(lit([*map(january_date, day_numbers)])))


def make_batch_df(spark, *rows):
    return spark.createDataFrame(list(rows), SCORES_SCHEMA).coalesce(1)


def make_versioned_df(spark, *rows):
    return spark.createDataFrame(
        list(rows), f"{SCORES_SCHEMA}, written_at timestamp, write_seq bigint"
    )


def read_stored_rows(spark, output):
    paths = map(str, Path(output).glob("scores/*/status=stored/**/*.parquet"))
    return spark.read.schema("name string, score int").parquet(*paths)


def test_upsert_replaces_entire_row_and_is_idempotent(spark, output):
    table = KeyedTable(spark, output, LAST_WRITE_WINS_SPEC)
    assert table.rows().count() == 0
    table.upsert(make_batch_df(spark, ("a", 9, "old"), ("", 1, "blank")), 0)
    for _ in range(2):
        table.upsert(make_batch_df(spark, ("a", 2, None), (None, 3, "keyless")), 1)
    assert_same_rows(table.rows(), [("a", 2, None), ("", 1, "blank")])
    assert_same_rows(table.rejects(), [(None, 3, "keyless", 1)])


def test_prefer_columns_take_precedence_over_write_order(spark, output):
    table = KeyedTable(spark, output, HIGHEST_SCORE_SPEC)
    table.upsert(
        make_batch_df(spark, ("a", 3, None), ("a", 3, "z"), ("a", None, "a")), 0
    )
    table.compact()
    table.upsert(make_batch_df(spark, ("a", 2, "b")), 1)
    assert_same_rows(table.rows(), [("a", 3, "z")])


def test_ttl_uses_latest_write_and_compaction_purges_expired_rows(spark, output):
    table = KeyedTable(spark, output, LAST_WRITE_WINS_SPEC)
    now = at(20)
    ttl_cutoff = now - TIME_TO_LIVE
    table.apply(
        make_versioned_df(
            spark,
            ("renewed", 1, None, at(1), 9),
            ("renewed", 2, None, at(15), 1),
            ("renewed", 3, None, at(15), 2),
            ("just expired", 4, None, ttl_cutoff, 3),
            ("just alive", 5, None, ttl_cutoff + timedelta(microseconds=1), 4),
            (None, 6, None, at(1), 5),
        )
    )
    unexpired_rows = [("renewed", 3), ("just alive", 5)]
    assert_same_rows(table.read(alive_at=now).select("name", "score"), unexpired_rows)
    for _ in range(2):
        table.compact(expire_at=now)
        assert_same_rows(read_stored_rows(spark, output), unexpired_rows)
    table.compact(expire_at=at(99))
    assert read_stored_rows(spark, output).count() == 0
    assert table.rejects().count() == 1


def test_last_write_wins_despite_earlier_timestamp(spark, output):
    table = KeyedTable(spark, output, DAILY_SPEC)
    table.upsert(days(spark, 1, 1, 2), 7, written_at=at(20))
    version = table.upsert(days(spark, 2, 1), 0, written_at=at(19))
    assert_same_rows(table.rows(), [(january_date(1), 2), (january_date(2), 1)])
    assert_same_rows(table.changes(version), [(january_date(1), 2)])


def test_upsert_and_compaction_rewrite_only_affected_partitions(spark, output):
    table = KeyedTable(spark, output, DAILY_SPEC)
    table.upsert(days(spark, 1, 1, 2), 0)
    table.compact()
    files_before = list_data_files(Path(output))
    table.upsert(days(spark, 2, 2), 1)
    table.compact()
    files_after = list_data_files(Path(output))
    assert len(files_after) == 2
    assert [Path(path).parent.name for path in files_before & files_after] == [
        "part=2024-01-01"
    ]
    assert_same_rows(table.rows(), [(january_date(1), 1), (january_date(2), 2)])
    assert len(table.rows(["2024-01-02"]).inputFiles()) == 1


@pytest.mark.parametrize("step", ["write_text", "remove"])
def test_failed_compaction_does_not_lose_data(spark, output, monkeypatch, step):
    table = KeyedTable(spark, output, DAILY_SPEC)
    table.upsert(days(spark, 1, 1), 0)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(filesystem, step, Mock(side_effect=OSError))
        table.compact()
    assert_same_rows(table.rows(), [(january_date(1), 1)])
    assert len(table.unused_folders()) == 1


def test_previous_run_files_are_listed_as_unused_but_not_removed(spark, output):
    KeyedTable(spark, output, DAILY_SPEC).upsert(days(spark, 1, 1), 0)
    table = KeyedTable(spark, output, DAILY_SPEC)
    assert_same_rows(table.replace(days(spark, 2, 2)), [(january_date(2), 2)])
    assert table.unused_folders() == [f"{output}/daily/log"]


def test_replace_overwrites_table_and_preserves_sibling_files(spark, output):
    table = KeyedTable(spark, output, LAST_WRITE_WINS_SPEC)
    table.upsert(make_batch_df(spark, ("old", 1, None), (None, 1, None)), 7)
    sibling_file = Path(output, "notes.txt")
    sibling_file.write_text("keep")
    table.replace(make_batch_df(spark, ("new", 2, None)))
    assert_same_rows(table.rows(), [("new", 2, None)])
    assert table.rejects().count() == 0
    assert sibling_file.exists()


def test_refuses_to_overwrite_non_table_directory(spark, output):
    unrelated_file = Path(output, "scores", "status=stored", "_notes.txt")
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("keep")
    table = KeyedTable(spark, output, LAST_WRITE_WINS_SPEC)
    with pytest.raises(FileExistsError):
        table.replace(make_batch_df(spark, ("a", 1, None)))
    with pytest.raises(FileExistsError):
        table.compact()
    assert unrelated_file.exists()


def test_append_batch_is_idempotent(spark, output):
    log_table = Table(spark, output, "log")
    for batch_id in (0, 1, 1):
        log_table.append_batch(spark.range(batch_id, batch_id + 1), batch_id)
    assert_same_rows(log_table.read("id bigint"), [(0,), (1,)])


def test_replace_days_overwrites_or_clears_only_requested_partitions(spark, output):
    def make_daily_df(value, *day_numbers):
        return spark.range(value, value + 1).withColumn(
            "day", explode(lit([*map(january_date, day_numbers)]))
        )

    table = Table(spark, output, "daily", ("day",))
    table.replace(make_daily_df(0, 1, 2, 3))
    unaffected_files = list_data_files(Path(table.path, "day=2024-01-03"))
    table.replace_days(make_daily_df(1, 1, 3), [january_date(1), january_date(2)])
    assert_same_rows(
        table.read("id bigint, day date"), [(1, january_date(1)), (0, january_date(3))]
    )
    assert list_data_files(Path(table.path, "day=2024-01-03")) == unaffected_files


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=spark_context)

    assert (
        scratch_root(make_cluster_session({"spark.checkpoint.dir": "hdfs:///work"}))
        == "hdfs:///work"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(make_cluster_session({}))
