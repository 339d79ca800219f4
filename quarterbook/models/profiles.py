"""Spending profiles: the distribution of expenses over account groups, stored as one row per group in use.

An account's *group* is its first three characters. Accounts of three characters or fewer are subtotals and,
like non-positive lines, have no *weight* in a profile. The sparse long format supports any number of groups;
distances are computed from dot products of shares, to which groups missing on either side contribute zero.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, substring, when

from quarterbook.core.keyed import skew_aware_join
from quarterbook.core.storage import materialize
from quarterbook.functions.money import ratio, sum_cents

ACCOUNT_GROUP_LENGTH = 3


def aggregate_spending(
    lines: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Sum the monetary `weight` per key and `group`; either may be null. Materialized so lines are scanned once."""
    group = when(
        length("account") > ACCOUNT_GROUP_LENGTH,
        substring("account", 1, ACCOUNT_GROUP_LENGTH),
    )
    weight = when(col("group").isNotNull() & (col("cents") > 0), col("cents"))
    weighted = lines.withColumn("group", group).withColumn("weight", weight)
    return materialize(
        weighted.groupBy(*keys, "group").agg(
            sum_cents("weight").alias("weight"), *extra_aggs
        )
    )


def shares(spending: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the weighted rows from `aggregate_spending`, with their key's `total` and their `share` of it."""
    weighted = spending.where(col("weight").isNotNull()).select(
        *keys, "group", "weight"
    )
    totals = weighted.groupBy(*keys).agg(F.sum("weight").alias("total"))
    return skew_aware_join(weighted, totals, keys).withColumn(
        "share", ratio("weight", "total")
    )


def squared_distance(
    left_squared_norm: Column, dot_product: Column, right_squared_norm: Column
) -> Column:
    """Compute the squared Euclidean distance between two profiles from their squared norms and dot product."""
    squared = left_squared_norm - 2 * dot_product + right_squared_norm
    return when(squared < 0, 0.0).otherwise(squared)
