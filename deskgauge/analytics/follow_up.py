"""Period-over-period risk comparison for users, devices and applications."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from deskgauge.feeds import USER_DAY
from deskgauge.functions import rules
from deskgauge.functions.days import resolve_as_of_date
from deskgauge.functions.periods import Period
from deskgauge.indicators import risk
from deskgauge.operators.cleaning import with_user_id
from deskgauge.operators.reshape import union_with_label, union_all


def compare_risk_periods(
    users: DataFrame,
    devices: DataFrame,
    applications: DataFrame,
    earlier: Period,
    recent: Period,
    as_of: date | None,
) -> DataFrame:
    """Compare the max score and risky day count per period for each subject at risk in either.

    The status is ``persisting`` if at risk in both periods, ``new`` if only in the recent one,
    ``unseen`` if there is no recent score, and ``cleared`` otherwise. The periods may overlap, and
    duplicate rows do not affect the result.
    """
    day = col("record_date")
    in_period = {
        "earlier": day.between(*earlier.bounds(as_of)),
        "recent": day.between(*recent.bounds(as_of)),
    }

    def select_scores(df: DataFrame, id_col: str, score: Column) -> DataFrame:
        return df.select(col(id_col).alias("subject_id"), day, score.alias("score"))

    def is_risky(score_col: str) -> Column:
        return col(score_col) >= rules.MIN_RISK_SCORE

    scores_by_kind = {
        "user": select_scores(
            _score_user_days(users, devices, applications), "user_id", col("score")
        ),
        "device": select_scores(
            devices,
            "device_id",
            rules.risk_score(rules.device_flags(resolve_as_of_date(as_of))),
        ),
        "application": select_scores(
            applications, "id", rules.risk_score(rules.application_flags())
        ),
    }
    max_scores = [
        F.max(when(in_period[p], col("score"))).alias(f"{p}_score") for p in in_period
    ]
    risky_days = [
        count_if(in_period[p] & is_risky("score")).alias(f"{p}_days") for p in in_period
    ]
    status = (
        when(is_risky("earlier_score") & is_risky("recent_score"), "persisting")
        .when(is_risky("recent_score"), "new")
        .when(col("recent_score").isNull(), "unseen")
        .otherwise("cleared")
    )
    return (
        union_with_label("kind", scores_by_kind)
        .filter(in_period["earlier"] | in_period["recent"])
        .groupBy("kind", "subject_id", day)
        .agg(F.max("score").alias("score"))
        .groupBy("kind", "subject_id")
        .agg(*max_scores, *risky_days)
        .filter(is_risky("earlier_score") | is_risky("recent_score"))
        .withColumn("status", status)
    )


def _score_user_days(
    users: DataFrame, devices: DataFrame, applications: DataFrame
) -> DataFrame:
    """Return each user-day's max combined ``score``, or null unless it is in all three feeds."""
    partial_scores = union_all(
        [
            with_user_id(users).select(*USER_DAY, lit(0).alias("user_score")),
            devices.select(*USER_DAY, risk.device_score()),
            applications.select(*USER_DAY, risk.crash_score()),
        ]
    )
    score = F.max("user_score") + F.max("device_score") + F.max("crash_score")
    return partial_scores.groupBy(*USER_DAY).agg(score.alias("score"))
