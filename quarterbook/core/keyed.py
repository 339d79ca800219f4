"""Joins and deduplication on skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    *,
    one_to_one: bool = False,
) -> DataFrame:
    """Join `lookup_df` to `df` so that adaptive query execution (AQE) can split skewed partitions of `df`.

    AQE splits a skewed join only if both sides come directly from a shuffle, which is not true of a table just
    grouped by the join keys. Null-safe equality forces a separate shuffle. Consecutive lookups on the same keys
    would reuse that shuffle, so join their lookup tables to each other first.

    Spark may still broadcast `lookup_df` if it is below the broadcast threshold.

    Set `one_to_one` when both sides were just reduced to one row per key and no key is null. Skew is then impossible,
    so a shuffle hash join reuses the existing partitioning without sorting. `df` should be the narrower side.
    """
    if one_to_one:
        return df.hint("shuffle_hash").join(lookup_df, list(join_keys), how)
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def keep_first(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str, count: int = 1
) -> DataFrame:
    """Return the first `count` rows per key, sorted by `order_by` with nulls first.

    For limits up to 1,000, Spark applies the limit in each task before the shuffle, so hot keys don't cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).where(f"_place <= {count:d}").drop("_place")
    )


def keep_last(df: DataFrame, keys: Sequence[str], *order_by: Column | str) -> DataFrame:
    """Return the last row per key, sorted by `order_by` with nulls first."""
    return keep_first(df, keys, *map(desc, order_by))
