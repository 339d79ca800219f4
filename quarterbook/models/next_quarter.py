"""Forecast a quarter's expenses from previous quarters, using one global model for all operators.

The model works in log space. Each of the last four quarters is projected forward by the market's median seasonal
changes. The median of the latest three is the baseline (`anchor`), which is robust to a single misparsed filing.
A linear regression predicts the outcome's offset from the baseline, using the offsets of the four lags as features.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    exp,
    get,
    greatest,
    least,
    lit,
    log,
    median,
    size,
    sort_array,
    transform,
    when,
)

from quarterbook.core.storage import materialize
from quarterbook.operators.trends import lag_by_quarters

LAGS = 4
# Offsets from the baseline are clipped to this magnitude so that misparsed filings don't distort the fit.
MAX_DISTANCE = 0.4


def predict_quarter(quarters: DataFrame, year: int, quarter: int) -> DataFrame:
    """Predict a quarter's expenses for each operator with a positive amount (`previous`) in the prior quarter.

    `actual` is the filed amount, or null. Data from the target quarter onward is excluded to prevent leakage.
    """
    target_index = year * 4 + quarter - 1
    quarter_index = col("quarter_index")
    amounts = materialize(
        quarters.where(col("amount") > 0).select("operator_id", quarter_index, "amount")
    )
    history = amounts.where(quarter_index < target_index).withColumn(
        "level", log("amount")
    )
    examples = materialize(_build_examples(history, _median_seasonal_changes(history)))

    latest = examples.where(quarter_index == target_index - 1)
    predicted = exp(
        col("anchor") + _fit_correction(examples.where(col("label").isNotNull()))
    )
    actuals = amounts.where(quarter_index == target_index).select(
        "operator_id", col("amount").alias("actual")
    )
    return latest.join(actuals, "operator_id", "left").select(
        "operator_id",
        col("amount").alias("previous"),
        "actual",
        predicted.alias("predicted"),
    )


def _median_seasonal_changes(history: DataFrame) -> list[float]:
    """Return the median quarter-over-quarter log change for each quarter of the year."""
    change = col("level") - lag_by_quarters(col("level"), 1)
    # Rounding to three decimals keeps cardinality low enough for an exact median at any scale.
    changes = history.select(
        (col("quarter_index") % 4).alias("season"), F.round(change, 3).alias("step")
    ).dropna()
    medians = dict(changes.groupBy("season").agg(median("step")).collect())
    return [medians.get(season, 0.0) for season in range(4)]


def _build_examples(history: DataFrame, seasonal_changes: list[float]) -> DataFrame:
    """Add the baseline (`anchor`), features (`distances`) and `label` for predicting each row's next quarter."""

    def seasonally_adjusted_lag(lag: int) -> Column:
        adjustments = [
            sum(seasonal_changes[(season + 1 - i) % 4] for i in range(lag + 1))
            for season in range(4)
        ]
        return lag_by_quarters(col("level"), lag) + get(
            lit(adjustments), col("quarter_index") % 4
        )

    def clipped_offset(level: Column) -> Column:
        return when(
            level.isNotNull(),
            greatest(least(level - col("anchor"), max_offset), -max_offset),
        )

    max_offset = lit(MAX_DISTANCE)
    recent_levels = sort_array(array_compact(F.slice("levels", 1, 3)))
    level_cols = {
        "levels": array(*map(seasonally_adjusted_lag, range(LAGS))),
        "outcome": lag_by_quarters(col("level"), -1),
    }
    return (
        history.withColumns(level_cols)
        .withColumn(
            "anchor",
            when(size(recent_levels) == 3, get(recent_levels, 1)).otherwise(
                get("levels", 0)
            ),
        )
        .withColumn(
            "distances",
            transform(
                "levels", lambda level: coalesce(clipped_offset(level), lit(0.0))
            ),
        )
        .withColumn("label", clipped_offset(col("outcome")))
        .drop("level", *level_cols)
    )


def _fit_correction(training: DataFrame) -> Column:
    """Fit the regression and return its correction to the baseline, or zero if there is no training data."""
    if training.isEmpty():
        return lit(0.0)
    regression = LinearRegression(solver="normal", regParam=1e-4)
    model = regression.fit(
        training.select("label", array_to_vector(col("distances")).alias("features"))
    )
    terms = (
        get("distances", lag) * float(weight)
        for lag, weight in enumerate(model.coefficients)
    )
    return sum(terms, lit(model.intercept))
