"""Audit a feed for duplicates and write conflicting records to a review table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    lag,
    last,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from deskgauge.feeds import Feed
from deskgauge.operators.cleaning import filter_dated_records
from deskgauge.operators.reshape import union_all
from deskgauge.scratch import stage
from deskgauge.session import get_shuffle_partitions
from deskgauge.sources.tables import Table

_COUNT_COLUMNS = (
    "row_count",
    "messages",
    "records",
    "natural_keys",
    "conflicting_keys",
)
_KEY_BUCKETS = 4096
_MIN_HOT_ROWS = 10_000


def audit_duplicates(records_df: DataFrame, feed: Feed, output: str) -> DataFrame:
    """Count clean rows, messages, distinct records, natural keys and conflicting keys per day.

    A key conflicts if its records differ in any typed field. The ``review_<feed>`` table is
    overwritten with those records. Duplicates share a key, so one shuffle by key covers all counts.
    Only hot keys that are too large for one task use a multi-stage aggregation instead.
    """
    key = ["record_date", *feed.natural_key]
    dated_df = filter_dated_records(records_df).select(*feed.fields, "msg_offset")
    bucket = pmod(xxhash64(*key), _KEY_BUCKETS)
    hot_buckets = _find_hot_buckets(dated_df, bucket)
    audits = [_audit_by_sorting(dated_df.filter(~bucket.isin(hot_buckets)), feed, key)]
    if hot_buckets:
        audits.append(
            _audit_by_aggregation(dated_df.filter(bucket.isin(hot_buckets)), feed, key)
        )

    counts_df, review_df = map(union_all, zip(*audits))
    Table(records_df.sparkSession, output, f"review_{feed.name}").replace(review_df)
    return counts_df.groupBy("record_date").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def _find_hot_buckets(rows: DataFrame, bucket: Column) -> list[int]:
    """Return the hash buckets that exceed the mean size by over a quarter of a shuffle partition.

    Buckets are counted instead of keys because their cardinality does not grow with the feed.
    """
    sizes = dict(rows.groupBy(bucket).count().collect())
    total = sum(sizes.values())
    skew_margin = max(
        total / get_shuffle_partitions(rows.sparkSession) / 4, _MIN_HOT_ROWS
    )
    return [
        bucket_id
        for bucket_id, size in sizes.items()
        if size > total / _KEY_BUCKETS + skew_margin
    ]


def _audit_by_sorting(
    rows: DataFrame, feed: Feed, key: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Return each row's contribution to the daily counts, and the conflicting records.

    Sorting makes duplicates adjacent, so a row is new if it differs from the previous row.
    """
    value_cols = [name for name in feed.fields if name not in key]
    ordered_window = Window.partitionBy(*key).orderBy("values", "msg_offset")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def differs_from_previous(name: str) -> Column:
        return ~col(name).eqNullSafe(lag(name).over(ordered_window))

    is_new_key = row_number().over(ordered_window) == 1
    is_new_record = differs_from_previous("values")
    has_conflict = first("values").over(full_window) != last("values").over(full_window)
    flagged_df = stage(
        rows.repartition(*key)
        .select(*key, struct(*value_cols).alias("values"), "msg_offset")
        .select(
            "record_date",
            lit(1).alias("row_count"),
            (is_new_record | differs_from_previous("msg_offset"))
            .cast("int")
            .alias("messages"),
            is_new_record.cast("int").alias("records"),
            is_new_key.cast("int").alias("natural_keys"),
            (is_new_key & has_conflict).cast("int").alias("conflicting_keys"),
            when(is_new_record & has_conflict, struct(*key, "values.*")).alias(
                "review"
            ),
        ),
        f"repeats-{feed.name}",
    )
    # -0.0 equals 0.0, so either could sort first. Adding zero normalizes both to 0.0.
    normalized_cols = [
        (col(name) + 0.0).alias(name) if type_name == "double" else name
        for name, type_name in feed.fields.items()
    ]
    review_df = (
        flagged_df.filter(col("review").isNotNull())
        .select("review.*")
        .select(*normalized_cols)
    )
    return flagged_df.select("record_date", *_COUNT_COLUMNS), review_df


def _audit_by_aggregation(
    rows: DataFrame, feed: Feed, key: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Return each key's contribution to the daily counts, and the conflicting records.

    Each aggregation builds on the previous one, so duplicates collapse early and a hot key is
    spread across many tasks.
    """
    distinct_df = stage(
        rows.groupBy(*feed.fields, "msg_offset")
        .count()
        .groupBy(*feed.fields)
        .agg(F.sum("count").alias("row_count"), count("*").alias("messages")),
        f"distinct-{feed.name}",
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("row_count", "messages")]
    keys_df = stage(
        distinct_df.groupBy(*key).agg(*sum_exprs, count("*").alias("records")),
        "natural-keys",
    )

    has_conflict = col("records") > 1
    review_df = distinct_df.join(keys_df.filter(has_conflict), key, "left_semi").select(
        *feed.fields
    )
    counts_df = keys_df.withColumns(
        {"natural_keys": lit(1), "conflicting_keys": has_conflict.cast("int")}
    )
    return counts_df.select("record_date", *_COUNT_COLUMNS), review_df
