"""Anomaly scores for prioritising filings for audit.

Each score is a robust z-score, based on the median and the interquartile range, so the outliers it is meant to
detect don't distort it:

- `history_score`: the filing's size relative to the operator's median, adjusted for that quarter's market movement;
- `mix_score`: its distribution over account groups relative to the operator's average distribution;
- `peer_score`: its size relative to filings with the same modality and quarter.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    col,
    count,
    get,
    greatest,
    hypot,
    lit,
    nullifzero,
    percentile_approx,
    sqrt,
    struct,
)

from quarterbook.core.keyed import skew_aware_join
from quarterbook.core.storage import materialize, materialize_together
from quarterbook.functions.money import sum_cents
from quarterbook.functions.periods import quarter_index
from quarterbook.models.profiles import shares, aggregate_spending, squared_distance
from quarterbook.operators.consolidation import get_accepted_operators
from quarterbook.operators.ledger import FILING_KEYS, PERIOD_KEYS, aggregate_by_filing

SIGNALS = ("history", "mix", "peer")

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Floor on each signal's standard deviation, so tiny differences in a low-variance group don't score as outliers.
_MIN_DEVIATION = {"history": 0.05, "mix": 0.02, "peer": 0.5}


def score_filings(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute each filing's three scores, their Euclidean norm (`score`) and the top signal's name (`main_signal`)."""
    spending = aggregate_spending(
        lines, FILING_KEYS, sum_cents("cents").alias("amount")
    )
    sqrt_shares = materialize(
        shares(spending, FILING_KEYS).select(
            *FILING_KEYS, "group", sqrt("share").alias("root")
        )
    )
    # An operator's baseline mix is the mean of its filings' square-root shares. Sum here and divide by the count later.
    sums = sqrt_shares.groupBy("operator_id", "group").agg(F.sum("root").alias("sum"))
    products = skew_aware_join(sqrt_shares, sums, ["operator_id", "group"]).selectExpr(
        *FILING_KEYS, "root * sum AS product"
    )
    combined = spending.select(*FILING_KEYS, "amount").unionByName(
        products, allowMissingColumns=True
    )
    derived = {
        # Irregular periods have too few filings each, so they are grouped together under a null index.
        "quarter_index": quarter_index("year", "quarter"),
        # Like a log transform, but defined for zero and negative amounts.
        "size": asinh("amount"),
    }
    filings = materialize(
        aggregate_by_filing(
            combined, amount=F.sum("amount"), product=F.sum("product")
        ).withColumns(derived)
    )

    baselines = (
        filings.groupBy("operator_id")
        .agg(
            percentile_approx("size", 0.5).alias("usual_size"),
            nullifzero(count("product")).alias("profiles"),
        )
        .join(
            sums.groupBy("operator_id").agg(
                F.sum(col("sum") ** 2).alias("sum_squared")
            ),
            "operator_id",
            "left",
        )
        .join(
            get_accepted_operators(registry).select("operator_id", "modality"),
            "operator_id",
        )
    )
    num_profiles = col("profiles")
    signals = {
        "history": col("size") - col("usual_size"),
        "mix": sqrt(
            squared_distance(
                lit(1.0),
                col("product") / num_profiles,
                col("sum_squared") / num_profiles**2,
            )
        ),
        "peer": col("size"),
    }
    with_signals = materialize(
        skew_aware_join(filings, baselines, ["operator_id"], "inner").withColumns(
            signals
        )
    )

    market_keys = ["quarter_index"]
    peer_keys = ["quarter_index", "modality"]
    market_stats, peer_stats = materialize_together(
        _compute_quartiles(with_signals, market_keys, "history", "mix"),
        _compute_quartiles(with_signals, peer_keys, "peer"),
    )
    with_quartiles = skew_aware_join(
        skew_aware_join(with_signals, market_stats, market_keys), peer_stats, peer_keys
    )
    scored = with_quartiles.select(
        *FILING_KEYS,
        *PERIOD_KEYS,
        "amount",
        F.abs(_robust_z_score("history")).alias("history_score"),
        # An unusually stable or unknown mix is not an anomaly.
        greatest(_robust_z_score("mix"), lit(0.0)).alias("mix_score"),
        F.abs(_robust_z_score("peer")).alias("peer_score"),
    )
    score_structs = [
        struct(col(f"{name}_score").alias("score"), lit(name).alias("name"))
        for name in SIGNALS
    ]
    overall_score = hypot(hypot("history_score", "mix_score"), "peer_score")
    return scored.withColumns(
        {"score": overall_score, "main_signal": greatest(*score_structs)["name"]}
    )


def _compute_quartiles(
    df: DataFrame, group_keys: Sequence[str], *signals: str
) -> DataFrame:
    quartiles = (
        percentile_approx(name, [0.25, 0.5, 0.75]).alias(f"{name}_quartiles")
        for name in signals
    )
    return df.groupBy(*group_keys).agg(*quartiles)


def _robust_z_score(signal: str) -> Column:
    q1, median, q3 = (get(f"{signal}_quartiles", index) for index in range(3))
    return (col(signal) - median) / greatest(
        (q3 - q1) / _NORMAL_IQR, lit(_MIN_DEVIATION[signal])
    )
