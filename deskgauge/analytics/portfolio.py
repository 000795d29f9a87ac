"""Application portfolio analytics: dormant installations, storage usage and frequent itemsets."""

import math
from datetime import date, timedelta
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from deskgauge.functions.days import utc_midnight
from deskgauge.operators.joins import lookup
from deskgauge.operators.selection import latest_per_key
from deskgauge.scratch import materialize
from deskgauge.session import get_shuffle_partitions


def dormant_applications(
    applications: DataFrame, as_of: date, idle_days: int = 30
) -> DataFrame:
    """Count each application's installations and those unused for more than ``idle_days`` days."""
    idle_cutoff = utc_midnight(lit(as_of - timedelta(days=idle_days)))
    installations = applications.groupBy("id", "user_id").agg(
        F.max("last_seen").alias("last_used"),
        F.max(struct("msg_offset", "name")).alias("newest"),
    )
    total_count = count("*")
    dormant_count = count_if(col("last_used") < idle_cutoff)
    return installations.groupBy("id").agg(
        F.max("newest")["name"].alias("name"),
        total_count.alias("installations"),
        dormant_count.alias("dormant"),
        (dormant_count / total_count).alias("dormant_share"),
        F.max("last_used").alias("last_used"),
    )


def compute_storage_footprint(applications: DataFrame, as_of: date) -> DataFrame:
    """Aggregate application storage by vendor and storage policy, using records before ``as_of``.

    Each installation (an application-user pair) counts once, with its latest valid size.
    """
    order_by = ["record_date", "msg_offset"]
    group_keys = ["compagny", "storage_policy"]
    valid_df = applications.filter(
        (col("record_date") < as_of) & (col("database_usage") >= 0)
    )
    sizes = valid_df.select("id", "user_id", *order_by, *group_keys, "database_usage")
    return (
        latest_per_key(sizes, ["id", "user_id"], order_by)
        .groupBy(*group_keys)
        .agg(
            count_distinct("id").alias("applications"),
            count("*").alias("installations"),
            F.sum("database_usage").alias("total_mb"),
            F.max("database_usage").alias("largest_mb"),
        )
    )


def find_frequent_application_sets(
    applications: DataFrame,
    min_support: Fraction = Fraction(2, 100),
    min_users: int = 3,
) -> DataFrame:
    """Find frequent itemsets of two or more applications with FP-growth, one basket per user.

    Baskets include only individually frequent applications. This caps their size at the mean
    basket size divided by ``min_support``, even for a shared account with many applications.
    """
    installations = materialize(applications.select("user_id", "id").distinct())
    total_users = installations.select("user_id").distinct().count()
    min_count = max(min_users, math.ceil(total_users * min_support))
    frequent_apps = (
        installations.groupBy("id").count().filter(col("count") >= min_count)
    )
    baskets = (
        lookup(installations, frequent_apps, ["id"], "left")
        .groupBy("user_id")
        .agg(collect_list(when(col("count").isNotNull(), col("id"))).alias("items"))
    )
    # minSupport is a fraction. Subtract 0.5 so floating-point error cannot shift the threshold.
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / max(total_users, min_count),
        numPartitions=get_shuffle_partitions(applications.sparkSession),
    )
    return (
        fp_growth.fit(baskets)
        .freqItemsets.filter(size("items") >= 2)
        .select(
            sort_array("items").alias("app_ids"),
            size("items").alias("app_count"),
            col("freq").alias("user_count"),
            (col("freq") / total_users).alias("user_share"),
        )
    )
