"""Shard rows along a Hilbert curve, so that a filter on any of several metadata columns skips most files.

Only DataFrame functions are used. Rows are range-sorted once, and no task holds a whole shard or a whole source.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    count,
    expr,
    floor,
    get,
    greatest,
    grouping_id,
    lit,
    sequence,
    struct,
    transform,
    when,
)

from quarterbook.core.ordering import SortedGroups
from quarterbook.core.storage import materialize
from quarterbook.functions.arrays import bucket_index

_INDEX_BITS = 63


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    num_shards: int,
    weight: Column | None = None,
    bits: int = 8,
) -> DataFrame:
    """Add each row's `curve_index`, zero-based `shard`, and consecutive zero-based `slot` within that shard.

    Each dimension, of any orderable type, is quantised into 2**`bits` buckets of roughly equal row count; nulls sort
    first. Shards are contiguous ranges of the curve whose row counts differ by at most one. If `weight` is given
    (at least 1; null counts as 1), each shard's weight instead differs from the mean by less than one row's weight.

    Rows in the same curve cell are ordered by `doc_id`. Duplicate rows each get a slot. Some shards are left empty
    if there are too few rows.
    """
    if num_shards < 1 or not 0 < bits * len(dimensions) <= _INDEX_BITS:
        raise ValueError(
            f"Need at least one shard, and 1 to {_INDEX_BITS} bits for all dimensions together."
        )
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    rows = docs.select(
        struct("*").alias("row"),
        (lit(1) if weight is None else greatest(weight, lit(1)))
        .cast("long")
        .alias("weight"),
        *(
            (col(dim) if isinstance(dim, str) else dim).alias(axis)
            for dim, axis in zip(dimensions, axes)
        ),
    )
    bounds = _compute_quantile_bounds(rows.select(axes), 1 << bits)
    buckets = [
        bucket_index(col(axis), lit(bounds[axis]), len(bounds[axis])) for axis in axes
    ]
    coordinates = [
        _scale_to_axis(bucket, len(bounds[axis]) + 1, bits)
        for bucket, axis in zip(buckets, axes)
    ]

    indexed = rows.withColumn("curve_index", hilbert_index(coordinates, bits)).drop(
        *axes
    )
    ranked = SortedGroups.sort(
        indexed, [], ["curve_index", "row.doc_id", "weight"]
    ).with_position("position")
    if weight is None:
        assigned = ranked.with_group_sum("total", col("weight")).rows.withColumn(
            "reached", col("position")
        )
    else:
        assigned = (
            ranked.with_group_sum("total", col("weight"))
            .with_running_sum("reached", col("weight"))
            .rows
        )
    assigned = assigned.withColumn(
        "shard",
        expr(f"int(cast(reached - weight AS decimal(20)) * {num_shards:d} DIV total)"),
    )

    shard_starts = materialize(
        assigned.groupBy("shard").agg(F.min("position").alias("first"))
    )
    row = (
        col("row")
        .withField("curve_index", col("curve_index"))
        .withField("shard", col("shard"))
    )
    row = row.withField("slot", col("position") - col("first"))
    return (
        assigned.join(broadcast(shard_starts), "shard")
        .select(row.alias("row"))
        .select("row.*")
    )


def write_shards(assigned: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write the result of `assign_shards` to a new directory, partitioned by shard.

    Each file holds a contiguous range of the curve, which keeps the min/max statistics in its Parquet footer tight.
    """
    sorted_rows = assigned.sortWithinPartitions("shard", "slot")
    sorted_rows.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)


def build_shard_manifest(assigned: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each shard's row count (`rows`) and per-column `min` and `max`, so readers can prune whole shards."""
    column_stats = (
        struct(F.min(name).alias("min"), F.max(name).alias("max")).alias(name)
        for name in columns
    )
    return assigned.groupBy("shard").agg(count("*").alias("rows"), *column_stats)


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Compute the Hilbert curve index of a cell whose coordinates have `bits` bits each (Skilling, 2004).

    Starting from the most significant, each bit yields one Gray-coded digit of the index, and reflects or rotates
    the lower bits to match the curve's orientation within that half.
    """

    def process_bit(state: Column, step: Column) -> Column:
        point, index = state["point"], state["index"]
        axis = step % len(coordinates)
        bit = get(
            lit([1 << shift for shift in reversed(range(bits)) for _ in coordinates]),
            step,
        ).cast("long")
        is_set = point[axis].bitwiseAND(bit) != 0
        flip_mask = when(is_set, bit - 1).otherwise(
            point[0].bitwiseXOR(point[axis]).bitwiseAND(bit - 1)
        )
        rotated = transform(
            point,
            lambda value, i: when(
                (i == 0) | ((i == axis) & ~is_set), value.bitwiseXOR(flip_mask)
            ).otherwise(value),
        )
        return struct(
            rotated.alias("point"),
            (index * 2 + (index + is_set.cast("long")) % 2).alias("index"),
        )

    initial_state = struct(
        array(*coordinates).cast("array<long>").alias("point"),
        lit(0).cast("long").alias("index"),
    )
    return aggregate(
        sequence(lit(0), lit(bits * len(coordinates) - 1)), initial_state, process_bit
    )["index"]


def _compute_quantile_bounds(df: DataFrame, num_buckets: int) -> dict[str, list]:
    """Return up to `num_buckets` - 1 exact quantile boundaries per column, each the first value of the next bucket."""
    axes = df.columns
    by_value = df.groupingSets([[axis] for axis in axes], *axes)
    counts = by_value.agg(grouping_id().alias("axis"), count("*").alias("n"))
    ranked = SortedGroups.sort(counts, ["axis"], axes).with_running_sum(
        "reached", col("n")
    )
    ranked = (
        ranked.with_group_sum("total", col("n"))
        .with_next("following", struct(*axes))
        .rows
    )
    is_bucket_end = expr(
        f"reached * {num_buckets} DIV total > (reached - n) * {num_buckets} DIV total AND reached < total"
    )
    bounds = sorted(
        ranked.where(is_bucket_end).select("reached", "following.*").collect(),
        key=lambda row: row.reached,
    )
    return {
        axis: [row[axis] for row in bounds if row[axis] is not None] for axis in axes
    }


def _scale_to_axis(bucket: Column, num_buckets: int, bits: int) -> Column:
    """Scale bucket indices to the full axis range, so a low-cardinality column is split as early as any other."""
    return floor(bucket * ((1 << bits) / num_buckets))
