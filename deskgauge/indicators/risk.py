"""Risk indicators for applications, devices and users.

Each score counts the flags set by a fixed rule. By default, ``period`` is the calendar month
before ``as_of``, or before the current date when ``as_of`` is None.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from deskgauge.feeds import USER_DAY
from deskgauge.functions import rules
from deskgauge.functions.days import resolve_as_of_date
from deskgauge.functions.periods import LAST_MONTH, Period
from deskgauge.operators.cleaning import with_user_id
from deskgauge.operators.reshape import repeat_rows

PERSON_COLUMNS = ("full_name", "department", "job_title")


def find_risky_applications(
    applications: DataFrame, as_of: date | None, period: Period = LAST_MONTH
) -> DataFrame:
    """Return application records at risk of saturation or instability. Supports streaming."""
    id_cols = [col("id").alias("app_id"), "name", "compagny", "description", "platform"]
    score = rules.risk_score(rules.application_flags())
    return filter_at_risk(filter_by_period(applications, as_of, period), id_cols, score)


def risky_devices(
    devices: DataFrame, as_of: date | None, period: Period = LAST_MONTH
) -> DataFrame:
    """Return readings that flag a device for replacement. Supports streaming.

    Uptime is measured up to ``as_of``, not the date of the reading.
    """
    score = rules.risk_score(rules.device_flags(resolve_as_of_date(as_of)))
    id_cols = ["device_id", "hostname", "os", "model"]
    return filter_at_risk(filter_by_period(devices, as_of, period), id_cols, score)


def risky_users(
    users: DataFrame,
    devices: DataFrame,
    applications: DataFrame,
    as_of: date | None,
    period: Period = LAST_MONTH,
) -> DataFrame:
    """Return each risky combination of user, device and application records per user and day.

    Device and application records contribute only their scores, so both feeds are pre-aggregated
    to a few counts per user and day before the join. The counts are expanded into rows at the end.
    """

    def count_by_user_day(
        df: DataFrame, count_col: str, *group_cols: Column | str
    ) -> DataFrame:
        grouped = filter_by_period(df, as_of, period).groupBy(*USER_DAY, *group_cols)
        return grouped.agg(count("*").alias(count_col))

    candidate_devices = devices.select("*", device_score()).filter(
        may_be_risky_device()
    )
    joined_counts = (
        count_by_user_day(with_user_id(users), "user_rows", *PERSON_COLUMNS)
        .join(
            count_by_user_day(candidate_devices, "device_rows", "device_score"),
            USER_DAY,
        )
        .join(
            count_by_user_day(applications, "application_rows", crash_score()), USER_DAY
        )
    )
    return repeat_rows(filter_risky_combinations(joined_counts), "copies")


def filter_risky_combinations(joined_counts: DataFrame) -> DataFrame:
    """Filter joined record counts to risky combinations, with their multiplicity in ``copies``."""
    copies = col("user_rows") * col("device_rows") * col("application_rows")
    score = col("device_score") + col("crash_score")
    return filter_at_risk(
        joined_counts, ["user_id", *PERSON_COLUMNS, copies.alias("copies")], score
    )


def device_score() -> Column:
    """Return a device reading's contribution to the user's risk score."""
    return rules.risk_score(rules.user_device_flags()).alias("device_score")


def crash_score() -> Column:
    """Return an application record's contribution to the user's risk score."""
    return rules.risk_score({"crash": rules.is_crashing()}).alias("crash_score")


def may_be_risky_device() -> Column:
    """Check whether ``device_score`` plus a crash flag would reach the risk threshold."""
    return col("device_score") + 1 >= rules.MIN_RISK_SCORE


def filter_by_period(
    df: DataFrame, as_of: date | None, period: Period = LAST_MONTH
) -> DataFrame:
    """Keep records whose ``record_date`` falls within ``period``."""
    return df.filter(col("record_date").between(*period.bounds(as_of)))


def filter_at_risk(
    df: DataFrame, id_cols: list[Column | str], score: Column
) -> DataFrame:
    """Select ``id_cols``, ``score_risk`` and ``date`` for rows that reach the risk threshold."""
    scored_df = df.select(
        *id_cols, score.alias("score_risk"), col("record_date").alias("date")
    )
    return scored_df.filter(col("score_risk") >= rules.MIN_RISK_SCORE)
