"""Quarterly market analysis: operator rankings, concentration and percentiles.

Rows may be heavily skewed by quarter, state or modality, so all ordering goes through `SortedGroups`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, desc, when

from quarterbook.core.keyed import skew_aware_join
from quarterbook.core.ordering import SortedGroups, with_position
from quarterbook.functions.money import ratio
from quarterbook.operators.ledger import PERIOD_KEYS
from quarterbook.operators.trends import lag_by_quarters


def compute_quarterly_ranks(quarters: DataFrame) -> DataFrame:
    """Compute each operator's rank, market share and quarter-over-quarter rank change per calendar quarter.

    Ties share the minimum rank, as in SQL `RANK`.
    """
    amounts = quarters.select("operator_id", "quarter_index", "period_start", "amount")
    sorted_groups = SortedGroups.sort(
        amounts, ["quarter_index"], [desc("amount"), "operator_id"]
    )
    rank_keys = ["quarter_index", "amount"]
    ranks = (
        sorted_groups.with_position("position")
        .rows.groupBy(*rank_keys)
        .agg(F.min("position").alias("market_rank"))
    )
    market_totals = sorted_groups.rows.groupBy("quarter_index").agg(
        F.sum("amount").alias("market_total")
    )
    # There are at most 36,000 calendar quarters, which bounds the broadcast size.
    ranked = skew_aware_join(sorted_groups.rows, ranks, rank_keys, "inner").join(
        broadcast(market_totals), "quarter_index"
    )
    return ranked.select(
        "operator_id",
        "period_start",
        "amount",
        "market_rank",
        ratio("amount", "market_total").alias("market_share"),
        (lag_by_quarters(col("market_rank"), 1) - col("market_rank")).alias(
            "places_gained"
        ),
    )


def compute_market_concentration(serving: DataFrame) -> DataFrame:
    """Compute concentration per state and period over positive amounts: the Herfindahl index, the share of the top
    five operators, and the minimum number of operators that make up 80% of the total.
    """
    market_keys = ["state", *PERIOD_KEYS]
    amount = col("amount")
    total = col("total")
    positive_amounts = serving.where(amount > 0).select(
        *market_keys, "operator_id", amount
    )
    sorted_groups = (
        SortedGroups.sort(positive_amounts, market_keys, [amount.desc(), "operator_id"])
        .with_position("position")
        .with_running_sum("reached", amount)
        .with_group_sum("total", amount)
    )
    return sorted_groups.rows.groupBy(*market_keys).agg(
        count("*").alias("operators"),
        F.sum(amount).alias("total"),
        F.sum(F.pow(ratio(amount, total), 2)).alias("concentration"),
        ratio(F.sum(when(col("position") <= 5, amount)), F.sum(amount)).alias(
            "top_five_share"
        ),
        count_if((col("reached") - amount) * 100 < total * 80).alias(
            "operators_for_80"
        ),
    )


def compute_percentiles(
    serving: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 95)
) -> DataFrame:
    """Compute exact nearest-rank percentiles of the amounts per modality and period, without interpolation."""
    group_keys = ["modality", *PERIOD_KEYS]
    amounts = serving.select(*group_keys, "operator_id", "amount")
    ranked = with_position(
        amounts, group_keys, ["amount", "operator_id"], group_size="operators"
    )
    percentile_exprs = [
        F.min(
            when(col("position") * 100 >= col("operators") * percentile, col("amount"))
        ).alias(f"p{percentile}")
        for percentile in percentiles
    ]
    return ranked.groupBy(*group_keys, "operators").agg(*percentile_exprs)
