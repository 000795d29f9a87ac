"""Application crash analysis: anomaly detection, co-occurrence and device model attribution."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    explode_outer,
    floor,
    least,
    lit,
    pmod,
    sequence,
    stddev_samp,
    try_divide,
    unix_date,
    when,
)

from deskgauge.feeds import USER_DAY
from deskgauge.functions.rules import is_crashing
from deskgauge.operators.cleaning import filter_dated_records
from deskgauge.operators.joins import lookup, spread_join
from deskgauge.operators.reshape import union_with_label
from deskgauge.scratch import materialize, stage

_MIN_STDDEV = 1e-9
_DAYS_PER_MASK = 64
_ALL_DAYS_MASK = -1
_SPAN_SPLIT_THRESHOLD = 64
_CHECKPOINT_INTERVAL = 5


def detect_crash_anomalies(
    applications: DataFrame,
    lookback_days: int = 14,
    min_days: int = 5,
    z_threshold: float = 3.0,
) -> DataFrame:
    """Detect spikes in each application's daily mean crash rate using a rolling z-score."""
    baseline_window = (
        Window.partitionBy("id")
        .orderBy(unix_date("date"))
        .rangeBetween(-lookback_days, -1)
    )
    rate = col("avg_crash_rate")
    return (
        filter_dated_records(applications)
        .groupBy("id", col("record_date").alias("date"))
        .agg(avg("crash_rate").alias("avg_crash_rate"))
        .filter(rate.isNotNull())
        .withColumns(
            {
                "baseline_days": count(rate).over(baseline_window),
                "baseline_mean": avg(rate).over(baseline_window),
                "baseline_sd": stddev_samp(rate).over(baseline_window),
            }
        )
        .filter((col("baseline_days") >= min_days) & (col("baseline_sd") > _MIN_STDDEV))
        .withColumn("z_score", try_divide(rate - col("baseline_mean"), "baseline_sd"))
        .filter(F.round("z_score", 6) > z_threshold)
    )


def compute_crash_cooccurrence(
    applications: DataFrame, min_shared_days: int = 5
) -> DataFrame:
    """Compute crash co-occurrence for application pairs used by the same user on the same days.

    ``lift`` exceeds 1 if both are unstable together more often than expected by chance. Usage days
    per user and application are packed into 64-day bitmasks before the first shuffle, so one joined
    row covers a whole span. Applications and pairs that cannot reach ``min_shared_days``, even
    counting their days in all other masks, are pruned before the pairs are shuffled.
    """
    day = unix_date("record_date")
    day_bit = _day_bit(day)
    usage_masks = stage(
        filter_dated_records(applications)
        .groupBy("user_id", floor(day / _DAYS_PER_MASK).alias("span"), "id")
        .agg(
            bit_or(day_bit).alias("present"),
            bit_or(when(is_crashing(), day_bit).otherwise(0)).alias("unstable"),
        ),
        "application-days",
    )
    frequent_apps = (
        usage_masks.groupBy("id")
        .agg(F.sum(bit_count("present")).alias("days"))
        .filter(col("days") >= min_shared_days)
    )
    usage_masks = materialize(
        lookup(_split_sparse_spans(usage_masks), frequent_apps, ["id"])
        .withColumn("elsewhere", col("days") - bit_count("present"))
        .withColumnRenamed("id", "app")
        .drop("days")
    )
    join_keys = ["user_id", "span", "part"]

    def with_suffix(suffix: str) -> DataFrame:
        renames = {
            name: f"{name}_{suffix}"
            for name in usage_masks.columns
            if name not in join_keys
        }
        return usage_masks.withColumnsRenamed(renames)

    def count_overlap_days(left_mask: str, right_mask: str) -> Column:
        return bit_count(col(left_mask).bitwiseAND(col(right_mask)))

    shared_days = count_overlap_days("present_a", "present_b")
    upper_bound = shared_days + least("elsewhere_a", "elsewhere_b")
    observed = col("both_unstable").cast("double") * col("shared_days")
    expected = col("a_unstable").cast("double") * col("b_unstable")
    return (
        spread_join(with_suffix("a"), with_suffix("b"), join_keys)
        .filter(
            (col("app_a") < col("app_b"))
            & (shared_days > 0)
            & (upper_bound >= min_shared_days)
        )
        .groupBy("app_a", "app_b")
        .agg(
            F.sum(shared_days).alias("shared_days"),
            F.sum(count_overlap_days("unstable_a", "present_b")).alias("a_unstable"),
            F.sum(count_overlap_days("present_a", "unstable_b")).alias("b_unstable"),
            F.sum(count_overlap_days("unstable_a", "unstable_b")).alias(
                "both_unstable"
            ),
        )
        .filter(col("shared_days") >= min_shared_days)
        .withColumn("lift", try_divide(observed, expected))
    )


def _day_bit(day: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), pmod(day, _DAYS_PER_MASK))


def _split_sparse_spans(usage_masks: DataFrame) -> DataFrame:
    """Split sparse spans by day and add the join key ``part``, a bitmask of the days a row covers.

    A row usually covers a whole span. If a user has many applications that rarely share a day, most
    pairs from the self-join would be discarded, so that user's span is split into single days.
    """
    span_keys = ["user_id", "span"]
    app_count = count("*")
    active_days = bit_count(bit_or("present"))
    apps_per_day = F.sum(bit_count("present")) / active_days
    span_pair_count = app_count**2
    daily_pair_count = active_days * apps_per_day**2
    is_sparse = (app_count > _SPAN_SPLIT_THRESHOLD) & (
        span_pair_count > daily_pair_count
    )
    sparse_spans = (
        usage_masks.groupBy(*span_keys).agg(is_sparse.alias("sparse")).filter("sparse")
    )

    day_offsets = when(col("sparse"), sequence(lit(0), lit(_DAYS_PER_MASK - 1)))
    part_mask = coalesce(_day_bit(col("day")), lit(_ALL_DAYS_MASK))
    masks = {name: col(name).bitwiseAND(part_mask) for name in ("present", "unstable")}
    return (
        lookup(usage_masks, stage(sparse_spans, "sparse-spans"), span_keys, "left")
        .withColumn("day", explode_outer(day_offsets))
        .withColumns({"part": part_mask, **masks})
        .filter(col("present") != 0)
        .drop("sparse", "day")
    )


def attribute_crashes(
    applications: DataFrame, devices: DataFrame, iterations: int = 10
) -> DataFrame:
    """Decompose crash rates into additive application and device model effects.

    Only user-days with a single device model are included. The two sets of effects are estimated by
    backfitting: each is fitted to the other's residuals in turn. This needs only a count and a sum
    per application and model, so the input is read once regardless of the number of iterations.
    """
    single_model_days = (
        devices.groupBy(*USER_DAY)
        .agg(F.min("model").alias("model"), F.max("model").alias("last_model"))
        .filter(col("model") == col("last_model"))
    )
    observations = applications.select(*USER_DAY, "id", "crash_rate").dropna()
    app_model_stats = stage(
        lookup(observations, single_model_days, USER_DAY)
        .groupBy(col("id").alias("application"), "model")
        .agg(count("*").alias("rows"), F.sum("crash_rate").alias("crash_sum")),
        "crash-cells",
    )
    app_window = Window.partitionBy("application")
    row_count = F.sum("rows")

    def sum_residuals(factor: str) -> Column:
        return F.sum(col("crash_sum") - col("rows") * col(f"{factor}_effect"))

    application_effect = sum_residuals("model").over(app_window) / row_count.over(
        app_window
    )
    model_effect = (sum_residuals("application") / row_count).alias("model_effect")
    fitted = app_model_stats.withColumn("model_effect", lit(0.0))
    for iteration in range(1, iterations + 1):
        effects = fitted.withColumn("application_effect", application_effect)
        if iteration % _CHECKPOINT_INTERVAL == 0:
            effects = materialize(effects)
        fitted = lookup(
            app_model_stats, effects.groupBy("model").agg(model_effect), ["model"]
        )

    def summarize_effects(factor: str, other_factor: str) -> DataFrame:
        return effects.groupBy(col(factor).alias("factor")).agg(
            row_count.alias("observations"),
            (F.sum("crash_sum") / row_count).alias("raw_mean"),
            (sum_residuals(other_factor) / row_count).alias("effect"),
        )

    summaries = {
        "application": summarize_effects("application", "model"),
        "model": summarize_effects("model", "application"),
    }
    return union_with_label("kind", summaries)
