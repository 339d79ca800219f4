"""Jobs for entity resolution and change history in the operator registry."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.operators import history, identity
from quarterbook.operators.registry import parse_registry_files
from quarterbook.plans.datasets import Datasets
from quarterbook.sinks.catalog import Catalog
from quarterbook.sources.csv_pieces import split_into_chunks

__all__ = [
    "shared_tax_ids",
    "similar_legal_names",
    "operator_groups",
    "resolve_successor_ids",
    "carry_over_expenses",
    "registry_snapshot_diff",
    "operator_attribute_history",
    "expenses_by_state_as_of",
]


def shared_tax_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tax ids with conflicting registry rows and select a canonical name for each."""
    return identity.find_tax_id_conflicts(Datasets(spark, data_dir)["registry_rows"])


def similar_legal_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible typos: pairs of registry names with an edit distance of one."""
    return identity.find_names_one_edit_apart(
        Datasets(spark, data_dir)["registry_rows"]
    )


def operator_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each operator's company group, linked transitively by shared tax ids, with its size and expenses."""
    datasets = Datasets(spark, data_dir)
    return identity.build_company_groups(datasets["registry_rows"], datasets.operators)


def resolve_successor_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each renumbered operator's current id and the expenses recorded under its former id."""
    datasets = Datasets(spark, data_dir)
    return identity.summarize_renumbered_operators(
        datasets["registry_changes"], datasets.operators
    )


def carry_over_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate published expenses by current operator id to preserve history across renumberings and mergers."""
    datasets = Datasets(spark, data_dir)
    return identity.aggregate_by_current_id(
        datasets.serving, datasets["registry_changes"]
    )


def registry_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the older registry snapshot in the raw files with the current registry table."""
    datasets = Datasets(spark, data_dir)
    return history.diff_snapshots(
        parse_registry_files(split_into_chunks(datasets["registry_files"])),
        datasets.registry,
    )


def operator_attribute_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 operator dimension with validity intervals and write it to `warehouse/operator_history`."""
    datasets = Datasets(spark, data_dir)
    table = Catalog(spark, output_dir)["warehouse/operator_history"]
    table.replace(
        history.build_attribute_history(datasets.registry, datasets["registry_changes"])
    )
    return table.read()


def expenses_by_state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quarterly expenses by each operator's point-in-time state, which may differ from the registry's."""
    datasets = Datasets(spark, data_dir)
    return history.compute_point_in_time_state_totals(
        datasets.quarters, datasets.registry, datasets["registry_changes"]
    )
