"""Company summary statistics: total, mean and standard deviation of the detail rows per legal name and state."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    lit,
    product,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from quarterbook.core.keyed import skew_aware_join
from quarterbook.operators.ledger import FILING_KEYS, PERIOD_KEYS

COMPANY_KEYS = ("legal_name", "state")


def ranking_order() -> list[Column]:
    """Return the sort order for rankings: total descending, with ties broken by name and state."""
    return [desc("total"), *map(asc, COMPANY_KEYS)]


def company_moments(detail: DataFrame) -> DataFrame:
    """Compute each company's moments, which can be summarized directly or merged with those of later batches."""
    amount = col("amount").cast("double")
    return detail.groupBy(*COMPANY_KEYS).agg(
        count("*").alias("row_count"),
        F.sum("amount").alias("total"),
        F.min(amount).alias("lowest"),
        F.max(amount).alias("highest"),
        (var_pop(amount) * count("*")).alias("squared_deviations"),
    )


def merge_moments(existing_moments: DataFrame, new_moments: DataFrame) -> DataFrame:
    """Merge existing and new moments per company. `new_rows` is the row count from `new_moments`.

    Squared deviations are combined using the difference between the two means (Chan, Golub and LeVeque, 1979),
    which avoids the catastrophic cancellation of a naive sum of squares.
    """
    combined = existing_moments.withColumn("new_rows", lit(0)).unionByName(
        new_moments.withColumn("new_rows", col("row_count"))
    )
    between_group_term = (
        F.pow(F.max(_mean()) - F.min(_mean()), 2)
        * product("row_count")
        / F.sum("row_count")
    )
    return combined.groupBy(*COMPANY_KEYS).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("new_rows").alias("new_rows"),
        F.sum("total").alias("total"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
        (F.sum("squared_deviations") + between_group_term).alias("squared_deviations"),
    )


def with_statistics(moments: DataFrame) -> DataFrame:
    """Convert moments to `mean` and sample `stddev`, which is exactly 0 for equal amounts and for a single row."""
    has_variance = col("highest") > col("lowest")
    stddev = when(
        has_variance, sqrt(col("squared_deviations") / (col("row_count") - 1))
    ).otherwise(0.0)
    return moments.withColumns({"mean": _mean(), "stddev": stddev}).drop(
        "lowest", "highest", "squared_deviations"
    )


def summarize_companies(detail: DataFrame) -> DataFrame:
    """Return each company's `row_count`, `total`, `mean` and `stddev`. Operators that share name and state are merged."""
    return with_statistics(company_moments(detail))


def find_outlier_filings(detail: DataFrame, z_threshold: float = 2.0) -> DataFrame:
    """Find the detail rows more than `z_threshold` standard deviations from their company's mean."""
    detail_with_stats = skew_aware_join(
        detail,
        summarize_companies(detail).where(col("stddev") > 0),
        COMPANY_KEYS,
        "inner",
    )
    scored = detail_with_stats.withColumn(
        "z_score", try_divide(col("amount") - col("mean"), "stddev")
    )
    return scored.where(F.abs("z_score") > z_threshold).select(
        *FILING_KEYS, *PERIOD_KEYS, "amount", "mean", "stddev", "z_score"
    )


def _mean() -> Column:
    return col("total").cast("double") / col("row_count")
