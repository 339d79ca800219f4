"""Iterative sigma clipping, for a market mean that is robust to very large and misparsed filings.

Clipping only removes values from the tails, so a period's remaining amounts are always contiguous in sort order.
Each pass over the data therefore reduces a period to one summary row: the individual amounts in both tails, plus
aggregate statistics for the middle. This row has bounded size and supports many exact clipping iterations.
Another pass is needed only when a clipping bound falls inside the aggregated middle.
"""

import math
from collections import deque
from collections.abc import Iterator
from decimal import Decimal
from fractions import Fraction
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    collect_list,
    least,
    lit,
    when,
)

from quarterbook.core.keyed import skew_aware_join
from quarterbook.core.ordering import with_position
from quarterbook.core.storage import materialize
from quarterbook.core.tasks import flat_map_rows
from quarterbook.operators.ledger import PERIOD_KEYS

END_ROWS = 50_000

# Squares would overflow Spark's decimals, so amounts are split at this power of ten and squared in parts.
_SPLIT_BASE = 10**13

# Each row holds either a period's final result or the bounds for its next pass.
_PROGRESS_SCHEMA = (
    "year string, quarter string, operators bigint, kept_operators bigint, rounds int, mean double, stddev double, "
    "lowest decimal(38,0), highest decimal(38,0)"
)


class _AmountBucket(NamedTuple):
    """Summary statistics for a contiguous range of sorted amounts, in cents."""

    lowest: int
    highest: int
    rows: int
    total: int
    squares: int


def compute_clipped_means(
    serving: DataFrame, deviations: int = 3, end_rows: int = END_ROWS
) -> DataFrame:
    """Compute each period's mean and standard deviation after iteratively dropping rows beyond `deviations` sigmas.

    `rounds` counts the iterations that dropped rows. A larger `end_rows` trades memory for fewer passes and never
    changes the result.
    """
    amounts = serving.select(
        *PERIOD_KEYS,
        "operator_id",
        (col("amount") * 100).cast("decimal(38,0)").alias("cents"),
    )
    ranked = with_position(
        amounts, PERIOD_KEYS, ["cents", "operator_id"], group_size="operators"
    )
    remaining = ranked.withColumns(
        {"rounds": lit(0), "first": lit(1), "last": col("operators")}
    )
    converged = []
    while True:
        progress = materialize(
            flat_map_rows(
                _summarize_periods(remaining, end_rows),
                partial(_clip_period, deviations),
                _PROGRESS_SCHEMA,
            )
        )
        converged.append(progress.where("lowest IS NULL"))
        bounds = progress.where("lowest IS NOT NULL").select(
            *PERIOD_KEYS, "rounds", "lowest", "highest"
        )
        if bounds.isEmpty():
            return reduce(DataFrame.union, converged).drop("lowest", "highest")
        inliers = skew_aware_join(ranked, bounds, PERIOD_KEYS, "inner").where(
            "cents BETWEEN lowest AND highest"
        )
        position_ranges = inliers.groupBy(*PERIOD_KEYS).agg(
            F.min("position").alias("first"), F.max("position").alias("last")
        )
        remaining = skew_aware_join(
            inliers, materialize(position_ranges), PERIOD_KEYS, "inner"
        )


def _summarize_periods(remaining: DataFrame, end_rows: int) -> DataFrame:
    """Return one row per period, with up to `2 * end_rows` tail amounts (`ends`) and the moments of its `middle`."""
    position = col("position")
    cents = col("cents")
    is_in_tail = least(position - col("first"), col("last") - position) < end_rows
    middle_cents = when(~is_in_tail, cents)
    high = call_function("div", middle_cents, lit(_SPLIT_BASE)).cast("decimal(19,0)")
    low = (middle_cents % _SPLIT_BASE).cast("decimal(19,0)")
    sums = (F.sum(term) for term in (middle_cents, high * high, high * low, low * low))
    return remaining.groupBy(*PERIOD_KEYS, "operators", "rounds").agg(
        collect_list(when(is_in_tail, cents)).alias("ends"),
        when(
            F.count(middle_cents) > 0,
            array(
                F.min(middle_cents), F.max(middle_cents), F.count(middle_cents), *sums
            ),
        ).alias("middle"),
    )


def _clip_period(
    deviations: int,
    year: str,
    quarter: str,
    operators: int,
    rounds: int,
    ends: list[Decimal],
    middle: list[Decimal] | None,
) -> Iterator[tuple]:
    """Sigma-clip one period in exact arithmetic until it converges or a bound falls inside the middle bucket."""
    buckets = deque(sorted(_iter_buckets(ends, middle)))
    _, _, count, total, sum_squares = map(sum, zip(*buckets))
    while True:
        variance = (sum_squares - Fraction(total**2, count)) / max(count - 1, 1)
        # Keep an amount if |amount * count - total| <= threshold.
        threshold = math.isqrt(math.floor(variance * (deviations * count) ** 2))
        lower_bound = -((threshold - total) // count)
        upper_bound = (total + threshold) // count
        if buckets[0].lowest >= lower_bound and buckets[-1].highest <= upper_bound:
            yield year, quarter, operators, count, rounds, total / (
                count * 100
            ), math.sqrt(variance) / 100, None, None
            return
        rounds += 1
        while buckets[0].highest < lower_bound or buckets[-1].lowest > upper_bound:
            dropped = (
                buckets.popleft() if buckets[0].highest < lower_bound else buckets.pop()
            )
            count = count - dropped.rows
            total = total - dropped.total
            sum_squares = sum_squares - dropped.squares
        if buckets[0].lowest < lower_bound or buckets[-1].highest > upper_bound:
            yield year, quarter, operators, None, rounds, None, None, lower_bound, upper_bound
            return


def _iter_buckets(
    ends: list[Decimal], middle: list[Decimal] | None
) -> Iterator[_AmountBucket]:
    for cents in map(int, ends):
        yield _AmountBucket(cents, cents, 1, cents, cents**2)
    if middle:
        *moments, high_high, high_low, low_low = map(int, middle)
        yield _AmountBucket(
            *moments,
            squares=high_high * _SPLIT_BASE**2 + 2 * high_low * _SPLIT_BASE + low_low,
        )
