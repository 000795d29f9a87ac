"""Builders for test input tables. All users, devices, comments and data errors are synthetic."""

import csv
import io
import itertools
import json
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from deskgauge.feeds import APPLICATIONS, DEVICES, FEEDS, SENTIMENTS, USERS, Feed
from deskgauge.sources.dataset import read_clean

DAY = date(2024, 1, 10)

_SEEN_TIMESTAMPS = {
    "first_seen": "2023-01-01 08:00:00",
    "last_seen": "2024-01-09 08:00:00",
}
_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_ENVELOPE_FIELDS = [("msg_offset", pa.int64()), ("arrived_at", _TIMESTAMP_TYPE)]


class Record(NamedTuple):
    """A raw feed record with its arrival timestamp."""

    feed: Feed
    arrived_at: datetime
    fields: dict[str, str | None]


def january_date(day: int) -> date:
    return date(2024, 1, day)


def at(day: int, hour: float = 12) -> datetime:
    """Return the UTC timestamp for a day and hour, where day 1 is 2024-01-01."""
    return datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(
        days=day - 1, hours=hour
    )


def user(**fields) -> Record:
    return _make_record(
        USERS,
        {"id": "u1", "user_uid": "uid", "department": "Sales", **_SEEN_TIMESTAMPS}
        | fields,
    )


def device(**fields) -> Record:
    return _make_record(
        DEVICES, {"device_id": "d1", "user_id": "u1", "model": "Slim"} | fields
    )


def application(**fields) -> Record:
    return _make_record(
        APPLICATIONS,
        {"id": "a1", "user_id": "u1", "name": "Mail", **_SEEN_TIMESTAMPS} | fields,
    )


def response(**fields) -> Record:
    return _make_record(SENTIMENTS, {"sentiment_id": "s1", "user_id": "u1"} | fields)


def _make_record(feed: Feed, values: dict) -> Record:
    values = {
        "record_date": DAY,
        "year": 2024,
        "month": 1,
        "arrived_at": at(DAY.day),
    } | values
    field_names = (*feed.fields, "year", "month")
    assert set(values) <= {*field_names, "arrived_at"}
    fields = {
        name: None if values.get(name) is None else str(values[name])
        for name in field_names
    }
    return Record(feed, values["arrived_at"], fields)


class DataFolder:
    """An append-only data directory storing each batch as feed rows, messages and CSV exports."""

    def __init__(self, spark: SparkSession, root: Path):
        self.path = str(root)
        self._spark = spark
        self._numbers = itertools.count(5, 3)
        self._store({feed: [] for feed in FEEDS})

    def deliver(self, *records: Record) -> "DataFolder":
        """Append records. Consecutive repeats of an object share an offset to simulate redelivery."""
        records_by_feed, previous, offset = {}, None, None
        for record in records:
            offset = offset if record is previous else next(self._numbers)
            records_by_feed.setdefault(record.feed, []).append((offset, record))
            previous = record
        self._store(records_by_feed)
        return self

    def clean(self, *feeds: Feed) -> list[DataFrame]:
        return read_clean(self._spark, self.path, *feeds)

    def _store(self, records_by_feed: dict[Feed, list[tuple[int, Record]]]) -> None:
        for feed, records in records_by_feed.items():
            field_names = [*feed.fields, "year", "month"]
            self._write(
                f"{feed.entity}_feed",
                [*_ENVELOPE_FIELDS, *((name, pa.string()) for name in field_names)],
                [
                    (offset, row.arrived_at, *row.fields.values())
                    for offset, row in records
                ],
            )
            self._write(
                f"{feed.entity}_topic",
                [*_ENVELOPE_FIELDS, ("payload", pa.binary())],
                [
                    (offset, row.arrived_at, json.dumps(row.fields).encode())
                    for offset, row in dict(records).items()
                ],
            )
            csv_buffer = io.StringIO()
            csv.writer(csv_buffer).writerows(
                [field_names, *(row.fields.values() for _, row in records)]
            )
            text_columns = [
                (name, pa.string()) for name in ("feed", "file_name", "content")
            ]
            self._write(
                "export_files",
                [
                    ("file_id", pa.int64()),
                    ("arrived_at", _TIMESTAMP_TYPE),
                    *text_columns,
                ],
                [
                    (
                        next(self._numbers),
                        at(1),
                        feed.name,
                        f"{feed.name}.csv",
                        csv_buffer.getvalue(),
                    )
                ],
            )

    def _write(self, table_name: str, columns: list[tuple], rows: list[tuple]) -> None:
        schema = pa.schema(columns)
        table_dir = Path(self.path, f"{table_name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        staging_path = table_dir / ".draft"
        row_dicts = [dict(zip(schema.names, row)) for row in rows]
        pq.write_table(pa.Table.from_pylist(row_dicts, schema), staging_path)
        staging_path.rename(table_dir / f"part-{next(self._numbers)}.parquet")


def generate_dirty_records(seed: int = 1) -> list[Record]:
    """Generate two months of records for a few users, sorted by arrival time.

    Data quality issues are far more frequent than in real feeds.
    """
    rng = random.Random(seed)

    def pick(*values):
        return rng.choice(values)

    def maybe_corrupt(value, *dirty_values):
        return pick(None, "", " ", *dirty_values) if rng.random() < 0.07 else value

    def random_percent():
        value = pick(80, 85, 85.25, 99, rng.randrange(400) / 4, rng.randrange(200) / 4)
        return maybe_corrupt(
            value, "NaN", "1,5", "85%", "-1", "104.5", " 9e1 ", "1e999", "-0.0", "5d"
        )

    def random_flag():
        return maybe_corrupt(pick("True", "False", "yes", " N ", "0"), "oui")

    def random_seen_timestamps(day):
        last_seen = f"{day - timedelta(days=pick(0, 0, 40))} 08:00:00"
        return {
            "first_seen": maybe_corrupt(
                "2023-03-12 02:30:00", last_seen, "2023-02-30 00:00:00"
            ),
            "last_seen": last_seen,
        }

    field_generators = {
        user: lambda day, user_id: {
            "id": user_id,
            "user_uid": maybe_corrupt("uid"),
            "full_name": maybe_corrupt(pick("Ana", "Zoé")),
            "department": maybe_corrupt(
                pick("Sales", "Sales", "Sales", "Légal"), "sales"
            ),
            "job_title": maybe_corrupt("Clerk", "Lead"),
            "total_active_days": maybe_corrupt(
                rng.randrange(900), "3.7", "1e2", "2147483647", "2147483648"
            ),
            "number_of_days_since_last_seen": maybe_corrupt(pick(5, 6, 9, 9), "-1"),
            "seen_on_windows": random_flag(),
            "seen_on_mac_os": random_flag(),
            **random_seen_timestamps(day),
        },
        device: lambda day, user_id: {
            "device_id": maybe_corrupt(
                pick(f"d{user_id}", f"d{user_id}", "loaner", f"spare{day.day % 9}"),
                "u1",
            ),
            "user_id": user_id,
            "hostname": maybe_corrupt("host"),
            "os": maybe_corrupt(pick("Windows", "macOS")),
            "model": maybe_corrupt(pick("Slim", "Slim", "Tower"), "Slim "),
            "cpu_usage": random_percent(),
            "ram_usage": random_percent(),
            "disk_usage": random_percent(),
            "last_boot": maybe_corrupt(
                pick(
                    "2023-11-16 23:59:59", "2023-11-17 00:00:00", "2023-10-10 01:00:00"
                )
            ),
            "is_encrypted": random_flag(),
        },
        application: lambda day, user_id: {
            "id": maybe_corrupt(pick("a1", "a1", "a2", "a3", "\uffee", "\U0001f642")),
            "user_id": user_id,
            "name": maybe_corrupt(
                pick("Mail", "Chat", "CAD", "Pay", "Wiki", "Écran", "mail")
            ),
            "description": maybe_corrupt('two\nlines, "quoted" \\'),
            "total_active_days": maybe_corrupt(rng.randrange(5), "+7", "2147483647"),
            "crash_rate": maybe_corrupt(
                pick(0.3, 0.5, rng.randrange(8) / 64, rng.randrange(8) / 64), "9"
            ),
            "cpu_consumption": random_percent(),
            "ram_consumption": random_percent(),
            **random_seen_timestamps(day),
        },
        response: lambda day, user_id: {
            "sentiment_id": maybe_corrupt(f"s{rng.randrange(400)}"),
            "user_id": user_id,
            "campaign_name": maybe_corrupt(pick("Pulse", "Winter")),
            "question": maybe_corrupt("All well?"),
            "score_sentiment": maybe_corrupt(rng.randrange(1, 6), "2.9", "-4", "n/a"),
            "comment": maybe_corrupt(
                pick("VPN slow, SLOW", "l'écran gèle 2x", "ΟΔΟΣ İyi", "fine")
            ),
        },
    }
    records = []
    for day_offset, (record_factory, generate_fields) in itertools.product(
        range(60), field_generators.items()
    ):
        day = date(2023, 12, 17) + timedelta(days=day_offset)
        for _ in range(
            pick(0, 4, 7, 7, 11) * (2 if record_factory is application else 1)
        ):
            user_id = maybe_corrupt(
                pick("u1", "u1", "u2", "u3", f"u{4 + day_offset // 9}"),
                "U1",
                "u1 ",
                "ghost",
            )
            record = record_factory(
                **generate_fields(day, user_id),
                record_date=maybe_corrupt(
                    day, "2024-02-30", "2024-1-5", "1970-01-01", "1500-06-01"
                ),
                year=maybe_corrupt(day.year, "2031", "2024.0", "2000000000"),
                month=maybe_corrupt(day.month, "13", "01"),
                arrived_at=at(
                    day_offset - 14 + pick(0, 0, 0, 0, 1, 2, 9), pick(0, 7.5, 12, 23.75)
                ),
            )
            records += [record] * pick(1, 1, 1, 1, 1, 1, 2)
    for record_factory, generate_fields in field_generators.items():
        records.append(
            record_factory(
                **generate_fields(DAY, "u1"), record_date=date.min, arrived_at=at(-14)
            )
        )
    records.append(device(record_date=date.max, arrived_at=at(2)))
    return sorted(records, key=lambda record: record.arrived_at)
