"""Line-level ledger statistics, computed from sketches and partial aggregates to avoid shuffling the lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    substring,
)

from quarterbook.core.tuning import filter_without_pushdown
from quarterbook.functions.identifiers import clean_operator_id
from quarterbook.functions.money import from_cents
from quarterbook.functions.periods import period_label
from quarterbook.operators.ledger import PERIOD_KEYS

ALL_PERIODS = "all"

# 2^14 HyperLogLog registers give a standard error of 0.8% in at most 16 kB.
_HLL_LOG_REGISTERS = 14
# A KLL sketch of this size has a rank error within 0.02% at 99% confidence and uses about 400 kB.
_KLL_SIZE = 16_384


def build_operator_sketches(lines: DataFrame) -> DataFrame:
    """Return the line count and an HLL `sketch` of operator ids per three-character account group and period."""
    groups = filter_without_pushdown(lines, col("operator_id") != "").groupBy(
        substring("account", 1, 3).alias("account_group"),
        period_label("year", "quarter").alias("period_label"),
    )
    sketch = hll_sketch_agg("operator_id", _HLL_LOG_REGISTERS)
    return groups.agg(count("*").alias("expense_lines"), sketch.alias("sketch"))


def combine_sketches(sketches: DataFrame, label: str = ALL_PERIODS) -> DataFrame:
    """Merge the per-period sketches into one per account group, counting each operator once."""
    groups = sketches.groupBy("account_group", lit(label).alias("period_label"))
    return groups.agg(
        F.sum("expense_lines").alias("expense_lines"),
        hll_union_agg("sketch").alias("sketch"),
    )


def estimate_distinct_operators(sketches: DataFrame) -> DataFrame:
    """Replace each `sketch` with `operators`, its approximate distinct count."""
    return sketches.withColumn("operators", hll_sketch_estimate("sketch")).drop(
        "sketch"
    )


def estimate_amount_quantiles(
    lines: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate line amount percentiles per period. The sketch stores cents, so each estimate is an observed amount."""
    sketches = lines.groupBy(*PERIOD_KEYS).agg(
        count("*").alias("expense_lines"),
        kll_sketch_agg_bigint("cents", _KLL_SIZE).alias("sketch"),
    )
    quantiles = {
        f"p{percentile}": from_cents(
            kll_sketch_get_quantile_bigint("sketch", lit(percentile / 100))
        )
        for percentile in percentiles
    }
    return sketches.withColumns(quantiles).drop("sketch")


def find_frequent_keys(
    ledger: DataFrame, threshold_denominator: int = 100
) -> DataFrame:
    """Find the operators and accounts that appear in at least 1 / `threshold_denominator` of the ledger lines.

    Keys repeat so often that map-side aggregation already reduces the shuffle to a small fraction of the
    ledger, so exact counts are used.
    """
    keys = ledger.select(
        clean_operator_id("operator_id").alias("operator"),
        coalesce("account", lit("")).alias("account"),
    ).unpivot([], ["operator", "account"], "kind", "key_text")
    counts = keys.groupBy("kind", "key_text").agg(count("*").alias("line_count"))
    counts = counts.withColumn("all_lines", ledger.agg(count("*")).scalar())
    return counts.where(col("line_count") * threshold_denominator >= col("all_lines"))
