"""Jobs that compute approximate aggregates over billions of ledger lines using compact, mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.operators import sketches
from quarterbook.plans.datasets import Datasets
from quarterbook.sinks.catalog import Catalog

__all__ = ["approx_operator_counts", "approx_amount_quantiles", "approx_frequent_keys"]


def approx_operator_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct operator count for each account group, per period and across all periods.

    Sketches are persisted in `serving/operator_sketches` so `combine_sketches` can merge any subset of periods.
    """
    table = Catalog(spark, output_dir)["serving/operator_sketches"]
    table.replace(
        sketches.build_operator_sketches(Datasets(spark, data_dir).expense_lines)
    )
    period_sketches = table.read()
    return sketches.estimate_distinct_operators(
        period_sketches.unionByName(sketches.combine_sketches(period_sketches))
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of expense line amounts per period, with a rank error of at most 0.1%."""
    return sketches.estimate_amount_quantiles(Datasets(spark, data_dir).expense_lines)


def approx_frequent_keys(
    spark: SparkSession, data_dir: str, one_in: int = 100
) -> DataFrame:
    """Find the ledger's hot keys: operators and accounts frequent enough to cause data skew."""
    return sketches.find_frequent_keys(
        Datasets(spark, data_dir)["ledger_lines"], one_in
    )
