"""Time series analysis of each operator's expenses.

The input is serving rows after `consolidation.filter_calendar_quarters`. An operator has at most one row per
calendar quarter, so window partitions stay small regardless of how many ledger lines the operator files.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    lead,
    regr_slope,
    row_number,
    when,
    year,
)

from quarterbook.core.keyed import keep_first, skew_aware_join
from quarterbook.functions.money import exceeds_mean, ratio
from quarterbook.functions.periods import QUARTERS, quarter_start


def compute_growth(quarterly_expenses: DataFrame) -> DataFrame:
    """Compute quarter-over-quarter and year-over-year growth, and the trailing four-quarter total."""
    trailing_year = operator_quarter_window().rangeBetween(-3, 0)

    def compute_growth_pct(offset: int) -> Column:
        prior_amount = lag_by_quarters(col("amount"), offset)
        return ratio(col("amount") - prior_amount, prior_amount) * 100

    return quarterly_expenses.select(
        "operator_id",
        "period_start",
        "amount",
        compute_growth_pct(1).alias("quarter_growth_pct"),
        compute_growth_pct(4).alias("year_growth_pct"),
        F.sum("amount").over(trailing_year).alias("trailing_total"),
        count("*").over(trailing_year).cast("int").alias("trailing_quarters"),
    )


def pivot_quarters(quarterly_expenses: DataFrame) -> DataFrame:
    """Pivot quarters into columns, one row per operator and year. A quarter without a filing is null, not 0."""
    quarter_columns = [
        F.sum(when(col("quarter") == label, col("amount"))).alias(f"q{label[0]}")
        for label in QUARTERS
    ]
    operator_years = quarterly_expenses.groupBy(
        "operator_id", year("period_start").alias("year"), "legal_name"
    )
    return operator_years.agg(*quarter_columns, F.sum("amount").alias("total"))


def find_filing_gaps(quarterly_expenses: DataFrame) -> DataFrame:
    """Find the ranges of consecutive missing quarters between an operator's filings."""
    quarter_index = col("quarter_index")
    missing_quarters = col("missing_quarters")
    return (
        quarterly_expenses.withColumn(
            "missing_quarters",
            lead(quarter_index).over(operator_quarter_window()) - quarter_index - 1,
        )
        .where(missing_quarters > 0)
        .select(
            "operator_id",
            quarter_start(quarter_index + 1).alias("gap_start"),
            quarter_start(quarter_index + missing_quarters).alias("gap_end"),
            missing_quarters,
        )
    )


def find_streaks_above_market(
    quarterly_expenses: DataFrame, min_quarters: int = 2
) -> DataFrame:
    """Find each operator's longest streak of consecutive quarters above the market mean. Ties go to the earliest."""
    market_totals = quarterly_expenses.groupBy("quarter_index").agg(
        F.sum("amount").alias("total"), count("*").alias("operators")
    )
    # There are at most 36,000 calendar quarters, which bounds the broadcast size.
    expenses_with_market = skew_aware_join(
        quarterly_expenses, broadcast(market_totals), ["quarter_index"]
    )
    above_market = expenses_with_market.where(
        exceeds_mean("amount", "total", "operators")
    )
    streaks = (
        above_market.withColumn(
            "streak",
            col("quarter_index") - row_number().over(operator_quarter_window()),
        )
        .groupBy("operator_id", "streak")
        .agg(
            count("*").cast("int").alias("quarters"),
            F.min("period_start").alias("first_start"),
            F.max("period_start").alias("last_start"),
        )
        .where(col("quarters") >= min_quarters)
    )
    return keep_first(
        streaks.drop("streak"), ["operator_id"], -col("quarters"), "first_start"
    )


def compute_linear_forecast(
    quarterly_expenses: DataFrame, min_quarters: int = 3
) -> DataFrame:
    """Fit a least-squares trend over calendar time per operator and forecast the quarter after its last filing."""
    next_quarter_index = F.max("quarter_index") + 1
    slope = regr_slope("amount", "quarter_index")
    mean = F.sum("amount").cast("double") / count("*")
    forecasts = quarterly_expenses.groupBy("operator_id").agg(
        count("*").cast("int").alias("quarters"),
        slope.alias("slope"),
        quarter_start(next_quarter_index).alias("next_start"),
        (mean + slope * (next_quarter_index - avg("quarter_index"))).alias("forecast"),
    )
    return forecasts.where(col("quarters") >= min_quarters)


def operator_quarter_window() -> WindowSpec:
    """Return a window partitioned by operator and ordered by calendar quarter."""
    return Window.partitionBy("operator_id").orderBy("quarter_index")


def lag_by_quarters(value: Column, offset: int) -> Column:
    """Return the operator's value exactly `offset` calendar quarters earlier, or null if that quarter is missing."""
    return F.max(value).over(operator_quarter_window().rangeBetween(-offset, -offset))
