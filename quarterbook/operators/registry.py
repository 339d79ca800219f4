"""Deduplicate the operator registry to one row per operator and validate its tax ids."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    max_by,
    monotonically_increasing_id,
    struct,
    when,
)

from quarterbook.core.keyed import keep_first, keep_last
from quarterbook.core.tuning import filter_without_pushdown
from quarterbook.functions.identifiers import VALID, clean_operator_id, tax_id_verdict
from quarterbook.functions.text import digits_only
from quarterbook.sources.csv_files import REGISTRY_LAYOUT, read_records

ATTRIBUTE_COLUMNS = ("tax_id", "legal_name", "modality", "state")

_FILE_ORDER = ("source_file", "line_no")


def clean_ids(df: DataFrame) -> DataFrame:
    """Normalize the `operator_id` column."""
    return df.withColumn("operator_id", clean_operator_id("operator_id"))


def deduplicate_operators(
    registry_rows: DataFrame, order_by: Sequence[str] = ("row_no",)
) -> DataFrame:
    """Keep the first row per operator, even if a later one has a better tax id or fewer nulls."""
    return keep_first(clean_ids(registry_rows), ["operator_id"], *order_by)


def parse_registry_files(files: DataFrame) -> DataFrame:
    """Parse raw registry files, keeping each operator's first row by file path and line number."""
    return deduplicate_operators(read_records(files, REGISTRY_LAYOUT), _FILE_ORDER)


def with_row_no(registry: DataFrame) -> DataFrame:
    """Add a unique `row_no` to the output of `parse_registry_files`, increasing in file order but not consecutive."""
    return registry.orderBy(*_FILE_ORDER).withColumn(
        "row_no", monotonically_increasing_id()
    )


def with_tax_id_validation(df: DataFrame) -> DataFrame:
    """Add `tax_id_digits` and its validation result, `verdict`."""
    df = df.withColumn("tax_id_digits", digits_only("tax_id"))
    return df.withColumn("verdict", tax_id_verdict("tax_id_digits"))


def filter_valid_tax_ids(df: DataFrame) -> DataFrame:
    """Keep the rows whose `tax_id` is valid, adding `tax_id_digits`."""
    return filter_without_pushdown(
        with_tax_id_validation(df), col("verdict") == VALID
    ).drop("verdict")


def get_latest_corrections(changes: DataFrame) -> DataFrame:
    """Return each corrected operator's number of `changes` and latest values. Supports batch and streaming input."""
    is_delete = col("change_kind") == "delete"
    after_image = struct(
        col("change_id").alias("last_change_id"),
        is_delete.alias("deleted"),
        *(when(~is_delete, col(name)).alias(name) for name in ATTRIBUTE_COLUMNS),
    )
    return (
        clean_ids(changes)
        .where(col("change_kind").isin("upsert", "delete") & (col("operator_id") != ""))
        .dropDuplicates(["change_id"])
        .groupBy("operator_id")
        .agg(
            count("*").alias("changes"),
            max_by(after_image, struct("changed_at", "change_id")).alias("effect"),
        )
        .select("operator_id", "changes", "effect.*")
    )


def merge_corrections(states: DataFrame) -> DataFrame:
    """Deduplicate streaming output of `get_latest_corrections`, keeping each operator's row with the most `changes`."""
    return keep_last(states, ["operator_id"], "changes")
