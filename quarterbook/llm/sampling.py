"""Bounded-size sampling for model fitting."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, col

from quarterbook.core.keyed import keep_first, skew_aware_join
from quarterbook.core.storage import materialize


def sample_per_group(df: DataFrame, group_column: str, sample_size: int) -> DataFrame:
    """Return up to `sample_size` distinct rows per group, choosing those with the smallest `draw`.

    `draw` must be a 64-bit hash that is equal for duplicate rows. Rows are prefiltered with a hash cutoff derived
    from the group size, so only about twice `sample_size` rows per group are shuffled, regardless of how large the
    group is or how many tasks it spans.
    """
    group_sizes = materialize(
        df.groupBy(group_column).agg(approx_count_distinct("draw").alias("group_size"))
    )
    expected_rank = (col("draw") / 2.0**64 + 0.5) * col("group_size")
    candidates = (
        skew_aware_join(df, group_sizes, [group_column])
        .where(expected_rank <= 2 * sample_size + 30)
        .drop("group_size")
    )
    return keep_first(candidates.distinct(), [group_column], "draw", count=sample_size)
