"""Three analytical reports on the star schema. An operator may have several facts in a quarter, and all are included."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    call_function,
    col,
    collate,
    desc,
    lit,
)

from quarterbook.core.keyed import keep_first, skew_aware_join
from quarterbook.core.ordering import top_n
from quarterbook.core.storage import materialize
from quarterbook.functions.money import divide_to_cents, exceeds_mean, zero_if_null
from quarterbook.operators.ledger import PERIOD_KEYS
from quarterbook.operators.warehouse import FACT_AMOUNT_TYPE

GROWTH_TYPE = "decimal(10,2)"


def find_fastest_growth(
    facts: DataFrame,
    dimension: DataFrame,
    start: tuple[int, str] = (2025, "1T"),
    end: tuple[int, str] = (2025, "3T"),
    count: int = 5,
) -> DataFrame:
    """Return the top `count` growth rates from a positive fact in `start` to a fact of the same operator in `end`.

    Candidates are pruned before the join. Growth increases with the end amount, so only an operator's `count` largest
    end amounts can qualify. Each ranks highest with the smallest start amounts, or with the largest if it is negative.
    """
    in_start, in_end = (
        (col("year") == year) & (col("quarter") == quarter)
        for year, quarter in (start, end)
    )
    start_amount = col("start_amount")
    end_amount = col("end_amount")
    years, quarters = zip(start, end)
    period_facts = facts.where(
        col("year").isin(*years) & col("quarter").isin(*quarters)
    )
    period_facts = materialize(
        period_facts.select("operator_id", *PERIOD_KEYS, "amount")
    )
    start_facts = (
        period_facts.where(in_start)
        .select("operator_id", col("amount").alias("start_amount"))
        .where(start_amount > 0)
    )
    end_facts = period_facts.where(in_end).select(
        "operator_id", col("amount").alias("end_amount")
    )

    def select_candidates(
        amounts: DataFrame, order: Column, is_negative_end: Column
    ) -> DataFrame:
        return keep_first(amounts, ["operator_id"], order, count=count).withColumn(
            "negative_end", is_negative_end
        )

    start_candidates = select_candidates(
        start_facts, start_amount.asc(), lit(False)
    ).union(select_candidates(start_facts, start_amount.desc(), lit(True)))
    pairs = select_candidates(end_facts, end_amount.desc(), end_amount < 0).join(
        start_candidates, ["operator_id", "negative_end"]
    )
    pairs_with_names = pairs.join(
        dimension.select("operator_id", "legal_name"), "operator_id"
    )

    order = [
        *map(desc, _exact_quotient(end_amount, start_amount)),
        "operator_id",
        start_amount,
        end_amount,
    ]
    growth_pct = (
        ((end_amount - start_amount) * 100 / start_amount)
        .try_cast(GROWTH_TYPE)
        .alias("growth_pct")
    )
    return top_n(pairs_with_names, order, count).select(
        "position", "operator_id", "legal_name", start_amount, end_amount, growth_pct
    )


def find_top_states(
    facts: DataFrame, dimension: DataFrame, count: int = 5
) -> DataFrame:
    """Return the states with the largest totals, with their active operator count and mean per operator."""
    operator_totals = facts.groupBy("operator_id").agg(F.sum("amount").alias("amount"))
    state_totals = (
        operator_totals.join(dimension, "operator_id")
        .groupBy("state")
        .agg(
            zero_if_null(F.sum("amount")).alias("total"),
            F.count("*").alias("operators"),
        )
    )
    mean = divide_to_cents("total", "operators").try_cast(FACT_AMOUNT_TYPE)
    return top_n(
        state_totals, [desc("total"), asc_nulls_first("state")], count
    ).withColumn("mean_per_operator", mean)


def find_above_market_operators(
    facts: DataFrame, dimension: DataFrame, min_occurrences: int = 2
) -> DataFrame:
    """Find the operators with at least `min_occurrences` facts above their quarter's mean.

    Results are sorted by that count, descending, and then by name, ignoring case and accents.
    """
    market_totals = facts.groupBy(*PERIOD_KEYS).agg(
        F.sum("amount").alias("market_total"), F.count("*").alias("market_facts")
    )
    # Facts have regular periods only, so the broadcast holds at most 36,000 narrow rows.
    facts_with_market = skew_aware_join(facts, broadcast(market_totals), PERIOD_KEYS)
    above_market = facts_with_market.where(
        exceeds_mean("amount", "market_total", "market_facts")
    )
    above_market_counts = above_market.groupBy("operator_id").agg(
        F.count("*").alias("times_above")
    )
    return (
        above_market_counts.where(col("times_above") >= min_occurrences)
        .join(dimension, "operator_id")
        .select("operator_id", "legal_name", "times_above")
        .orderBy(
            desc("times_above"), collate("legal_name", "UNICODE_CI_AI"), "operator_id"
        )
    )


def _exact_quotient(dividend: Column, divisor: Column) -> list[Column]:
    """Return a quotient's integer part and first 32 decimals, enough to distinguish any two ratios of 15-digit amounts."""
    parts = []
    for _ in range(3):
        parts.append(call_function("div", dividend, divisor))
        dividend = dividend % divisor * 10**16
    return parts
