"""Jobs that analyse published expenses by period, operator and account hierarchy."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.operators import accounts, market, trends
from quarterbook.operators.clipping import compute_clipped_means
from quarterbook.plans.datasets import Datasets

__all__ = [
    "quarterly_growth",
    "operator_year_matrix",
    "above_market_streaks",
    "market_rank_by_quarter",
    "market_concentration",
    "expense_percentiles",
    "clipped_market_mean",
    "expense_to_revenue",
    "account_rollup",
]


def quarterly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarter-on-quarter growth, year-on-year growth and a trailing-year total per operator and quarter."""
    return trends.compute_growth(Datasets(spark, data_dir).quarters)


def operator_year_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot expenses to one row per operator and year, with a column for each quarter."""
    return trends.pivot_quarters(Datasets(spark, data_dir).quarters)


def above_market_streaks(
    spark: SparkSession, data_dir: str, min_quarters: int = 2
) -> DataFrame:
    """Find each operator's longest streak of consecutive quarters with expenses above the market mean."""
    return trends.find_streaks_above_market(
        Datasets(spark, data_dir).quarters, min_quarters
    )


def market_rank_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank operators within each quarter, with market share and change in rank."""
    return market.compute_quarterly_ranks(Datasets(spark, data_dir).quarters)


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market concentration per state and period."""
    return market.compute_market_concentration(Datasets(spark, data_dir).serving)


def expense_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expense quartiles and p95 per modality and period, since a few large operators skew the mean."""
    return market.compute_percentiles(Datasets(spark, data_dir).serving)


def clipped_market_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each period's sigma-clipped mean, excluding values beyond three standard deviations."""
    return compute_clipped_means(Datasets(spark, data_dir).serving)


def expense_to_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expense-to-revenue ratio per operator and period."""
    datasets = Datasets(spark, data_dir)
    return accounts.compare_expenses_to_revenue(
        datasets["ledger_lines"], datasets.registry
    )


def account_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each period's expenses to the top three levels of the chart of accounts, excluding filed subtotals."""
    datasets = Datasets(spark, data_dir)
    return accounts.roll_up_accounts(
        accounts.build_account_tree(datasets.expense_lines), datasets.serving
    )
