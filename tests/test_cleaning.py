"""Tests for parsing raw strings into typed values and validating records."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, explode, lit

from deskgauge.feeds import DEVICES, USERS
from deskgauge.functions.days import date_range, subtract_one_month
from deskgauge.functions.parsing import parse
from deskgauge.operators.cleaning import is_valid, rejection_reason
from deskgauge.sources.dataset import read_records
from tests.records import device, user
from tests.support import override_spark_conf, collect_rows

PARSEABLE_VALUES = {
    "int": {"7": 7, " +7 ": 7, "-3.7": -3, "3.": 3, "007": 7, "-2147483648": -(2**31)},
    "double": {
        "41.5": 41.5,
        " -1 ": -1.0,
        "1e2": 100.0,
        ".5": 0.5,
        "5.": 5.0,
        "+2.5E-1": 0.25,
    },
    "boolean": {
        "True": True,
        " yes ": True,
        "T": True,
        "1": True,
        "NO": False,
        "0": False,
    },
    "date": {"2024-02-29": date(2024, 2, 29), "0001-01-01": date(1, 1, 1)},
    # This timestamp falls in a DST gap in the session time zone.
    "timestamp": {"2023-03-12 02:30:00": datetime(2023, 3, 12, 2, 30)},
}
UNPARSEABLE_VALUES = {
    "int": ["1e2", "2147483648", ".5", "1,5", "\t7", "7\n", "٣", "3.7.1"],
    "double": [
        "NaN",
        "Infinity",
        "1e999",
        "9" * 400 + ".0",
        "1,5",
        "85%",
        "5d",
        "0x1p3",
        ".",
        "1\n",
    ],
    "boolean": ["oui", "2", "true\n", "tr"],
    "date": [
        "2023-02-29",
        "2024-1-5",
        "2024-01-05 10:00:00",
        " 2024-01-05",
        "0000-01-01",
        "2024",
    ],
    "timestamp": [
        "2024-01-05",
        "2024-01-05T10:00:00",
        "2024-01-05 10:00",
        "2024-01-05 10:00:00.5",
        "2024-01-05 24:00:00",
        "2024-01-05 23:59:60",
        "2024-02-30 10:00:00",
    ],
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("type_name", PARSEABLE_VALUES)
def test_parse_accepts_only_declared_format(spark, type_name, ansi):
    expected = PARSEABLE_VALUES[type_name] | dict.fromkeys(
        [*UNPARSEABLE_VALUES[type_name], "", " ", "n/a", None]
    )
    with override_spark_conf(spark, {"spark.sql.ansi.enabled": ansi}):
        raw_df = spark.range(1).select(explode(lit(list(expected))).alias("text"))
        assert (
            dict(collect_rows(raw_df.select("text", parse(col("text"), type_name))))
            == expected
        )


def test_rejection_reason_is_first_failed_rule(spark, folder):
    timestamp = "2024-01-01 00:00:00"
    folder.deliver(
        user(user_name="missing_id", id="  ", user_uid=None),
        user(user_name="missing_user", user_uid="", first_seen="n/a"),
        user(user_name="bad_timestamp", last_seen=None),
        user(user_name="bad_order", first_seen=timestamp, last_seen=timestamp),
        user(user_name=None, id="\t", record_date="n/a"),
    )
    validation_df = read_records(spark, folder.path, USERS).select(
        "user_name", rejection_reason(USERS), is_valid(USERS)
    )
    for expected, reason, valid in validation_df.collect():
        assert (reason, valid) == (expected, expected is None)


def test_cleaning_nulls_unparseable_values_and_preserves_rows_and_strings(folder):
    reading = device(
        device_id=" D1 ", cpu_usage="1,5", last_boot="n/a", record_date="2024-02-30"
    )
    (devices_df,) = folder.deliver(reading, reading).clean(DEVICES)
    result_df = devices_df.select("device_id", "cpu_usage", "last_boot", "record_date")
    assert collect_rows(result_df) == [(" D1 ", None, None, None)] * 2


def test_date_helpers_handle_month_and_year_boundaries():
    assert subtract_one_month(date(2024, 3, 31)) == date(2024, 2, 29)
    assert subtract_one_month(date(2024, 1, 15)) == date(2023, 12, 15)
    assert len(date_range(date(2023, 12, 31), date(2024, 3, 1))) == 62
