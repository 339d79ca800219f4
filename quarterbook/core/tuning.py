"""Performance tuning helpers for steps whose cost the optimizer can't estimate. None of them affect results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, when


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter like `where`, but prevent predicate pushdown.

    Spark pushes down a filter on a computed column by inlining the column's whole expression at every reference,
    then evaluates it on rows that an aggregation would have merged. Generators are not pushed down.
    """
    return df.withColumn("_kept", explode(when(condition, lit([True])))).drop("_kept")


def get_parallelism(spark: SparkSession) -> int:
    """Return the target parallelism. Dynamic allocation starts with few cores, so use shuffle partitions as a floor."""
    uses_dynamic_allocation = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true"
    )
    min_parallelism = (
        int(spark.conf.get("spark.sql.shuffle.partitions"))
        if uses_dynamic_allocation
        else 1
    )
    return max(spark.sparkContext.defaultParallelism, min_parallelism)


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by a unique key to use all cores, regardless of data size."""
    return df.repartition(get_parallelism(df.sparkSession), *keys)


def rebalance_for_write(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Rebalance for a partitioned write, so small partitions get one file and large ones are split across tasks."""
    return df.hint("rebalance", *partition_cols)


def repartition_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Apply `repartition_across_cores` only if the scan has too few partitions to use half of the cores."""
    return (
        repartition_across_cores(df, *keys)
        if 2 * df.rdd.getNumPartitions() < get_parallelism(df.sparkSession)
        else df
    )
