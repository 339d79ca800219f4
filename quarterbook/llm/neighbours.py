"""Look up the next document by id with a single shuffle and no global window.

The ids are split into ranges of roughly equal size. Each range also gets a copy of the next range's first document,
wrapping around at the end, so every document's successor is available within its own range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    get,
    lead,
    lit,
    percentile_approx,
    pmod,
    split,
    when,
)

from quarterbook.functions.arrays import bucket_index

_RANGES_PER_PARTITION = 8


def partition_by_id_range(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Partition rows by id range for `circular_lead`, keeping `doc_id`, `text` and `extra_columns`.

    Rows with a null id are dropped. Call `drop_overlap_rows` afterwards to remove the copied boundary rows.
    """
    docs = docs.select("doc_id", "text", *extra_columns).where("doc_id IS NOT NULL")
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_ranges = num_partitions * _RANGES_PER_PARTITION
    quantiles = _literal_array([i / num_ranges for i in range(num_ranges)], "double")
    bounds = docs.agg(percentile_approx("doc_id", quantiles, 8 * num_ranges)).first()[
        0
    ] or [0]
    # Quantiles are computed as doubles, so the bounds may not be actual ids.
    min_id_per_range = (
        docs.withColumn("run", _range_index(bounds)).groupBy("run").agg(F.min("doc_id"))
    )
    start_ids = sorted(min_id for _, min_id in min_id_per_range.collect()) or [0]

    bucketed = docs.withColumn("run", _range_index(start_ids))
    start_ids_array = _literal_array(start_ids, "long")
    overlap_flags = when(
        col("doc_id") == get(start_ids_array, "run"), lit([False, True])
    ).otherwise(lit([False]))
    with_overlap = bucketed.withColumn("overlap", explode(overlap_flags))
    reassigned = with_overlap.withColumn(
        "run", pmod(col("run") - col("overlap").cast("int"), len(start_ids))
    )
    return reassigned.repartition(num_partitions, "run")


def circular_lead(value: Column) -> Column:
    """Return `value` from the next document by id, wrapping from last to first. Ties are ordered by `text`."""
    return lead(value).over(
        Window.partitionBy("run").orderBy("overlap", "doc_id", "text")
    )


def drop_overlap_rows(partitioned_docs: DataFrame) -> DataFrame:
    """Drop the overlap rows and helper columns added by `partition_by_id_range`."""
    return partitioned_docs.where("NOT overlap").drop("run", "overlap")


def _range_index(lower_bounds: Sequence[int]) -> Column:
    return (
        bucket_index(
            col("doc_id"), _literal_array(lower_bounds, "long"), len(lower_bounds)
        )
        - 1
    )


def _literal_array(values: Sequence[float], element_type: str) -> Column:
    """Build an array literal from one string, so any number of values is passed in a single JVM call."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{element_type}>")
