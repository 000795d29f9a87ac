"""Keyed tables holding the latest record received per device and day, or per user and day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from deskgauge.sources.keyed_table import KeyedTable, TableSpec

DEVICE_DAYS = TableSpec(
    "device_days",
    "device_id string, record_date date, user_id string, model string, cpu_usage double, "
    "ram_usage double, disk_usage double",
    key=("device_id", "record_date"),
)
USER_DAYS = TableSpec(
    "user_days",
    "id string, record_date date, department string, job_title string",
    key=("id", "record_date"),
)


def upsert_records(table: KeyedTable, records_df: DataFrame) -> None:
    """Upsert clean records by arrival time, breaking ties by the highest message offset."""
    table.apply(
        records_df.withColumnsRenamed(
            {"arrived_at": "written_at", "msg_offset": "write_seq"}
        )
    )


def split_by_arrival(records_df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split records into ``num_batches`` consecutive arrival-time ranges, oldest first."""
    arrival_micros = unix_micros("arrived_at")
    min_micros, max_micros = (
        records_df.agg(F.min(arrival_micros), F.max(arrival_micros)).fillna(0).first()
    )
    bounds = [
        timestamp_micros(
            lit(min_micros + (max_micros + 1 - min_micros) * i // num_batches)
        )
        for i in range(num_batches + 1)
    ]
    return [
        records_df.filter((col("arrived_at") >= start) & (col("arrived_at") < end))
        for start, end in zip(bounds, bounds[1:])
    ]
