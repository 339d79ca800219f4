"""Load the star schema. Each load overwrites its table and quarantine table, so reruns do not duplicate rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from quarterbook.core.storage import materialize
from quarterbook.core.tuning import rebalance_for_write
from quarterbook.operators import warehouse
from quarterbook.sinks.catalog import Catalog
from quarterbook.sinks.exports import read_detail_export


class IntegrityError(RuntimeError):
    """Raised when the stored star schema violates a primary or foreign key constraint."""


def load_dimension(registry: DataFrame, catalog: Catalog) -> None:
    """Load the registry into the operator dimension, quarantining operators with an invalid or duplicate key."""
    validated_df = materialize(warehouse.validate_operators(registry))
    null_change_id = lit(None).cast("long").alias("last_change_id")
    _write_with_quarantine(
        "dim_operator",
        warehouse.build_dimension_rows(validated_df, null_change_id),
        warehouse.filter_rejected(validated_df),
        catalog,
    )


def load_facts(catalog: Catalog) -> None:
    """Validate the detail export against the dimension, load it partitioned by quarter, and quarantine invalid rows."""
    detail_df = read_detail_export(catalog.detail_export)
    dimension_df = catalog["warehouse/dim_operator"].read()
    validated_df = materialize(warehouse.validate_expenses(detail_df, dimension_df))
    # Assign IDs after the last shuffle; otherwise a retried task could assign them differently.
    facts_df = warehouse.build_fact_rows(
        rebalance_for_write(
            validated_df, *catalog["warehouse/fact_expense"].partition_by
        )
    )
    _write_with_quarantine(
        "fact_expense", facts_df, warehouse.filter_rejected(validated_df), catalog
    )


def load_summary(summary: DataFrame, catalog: Catalog) -> None:
    """Write the company summary, ranked within each state."""
    catalog["warehouse/agg_operator_state"].replace(
        warehouse.rank_within_state(summary)
    )


def merge_changes(changes: DataFrame, facts: DataFrame, catalog: Catalog) -> None:
    """Apply the full registry change log to the stored dimension, and quarantine rejected changes."""
    validated_df = materialize(warehouse.validate_changes(changes, facts))
    merged_df = warehouse.apply_changes(
        catalog["warehouse/dim_operator"].read(), validated_df
    )
    catalog.replace(
        {
            "warehouse/dim_operator": merged_df,
            "quarantine/registry_changes": warehouse.filter_rejected(validated_df),
        }
    )


def check_integrity(catalog: Catalog) -> None:
    """Raise `IntegrityError` unless operator IDs are unique and every fact references an existing operator."""
    dimension_df = catalog["warehouse/dim_operator"].read()
    facts_df = catalog["warehouse/fact_expense"].read()
    if violations := warehouse.find_integrity_violations(dimension_df, facts_df).take(
        5
    ):
        examples = ", ".join(
            f"{violation.rule} {violation.operator_id}" for violation in violations
        )
        raise IntegrityError(
            f"The warehouse under {catalog.root} is inconsistent, for example: {examples}."
        )


def _write_with_quarantine(
    table_name: str, valid_df: DataFrame, rejected_df: DataFrame, catalog: Catalog
) -> None:
    catalog.replace(
        {f"warehouse/{table_name}": valid_df, f"quarantine/{table_name}": rejected_df}
    )
