"""Reconcile each operator's expenses between the warehouse and the dashboard."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from quarterbook.core.keyed import skew_aware_join
from quarterbook.functions.money import zero_if_null
from quarterbook.operators import warehouse
from quarterbook.operators.consolidation import deduplicate_filings

TOTAL_COLUMNS = (
    "served_total",
    "discarded_total",
    "rejected_total",
    "moved_out",
    "moved_in",
    "warehouse_total",
)


def reconcile_operators(
    detail: DataFrame,
    registry: DataFrame,
    serving: DataFrame,
    dimension: DataFrame,
    facts: DataFrame,
) -> DataFrame:
    """Compute `TOTAL_COLUMNS` per operator: stored serving and warehouse totals, plus adjustments from detail rows.

    The warehouse includes filings that deduplication drops from the serving rows, excludes those rejected on load,
    and attributes all amounts under a shared tax id to one of the operators that share it.
    """
    owners = warehouse.filter_accepted(warehouse.validate_operators(registry)).select(
        "number", col("operator_id").alias("owner")
    )
    validated = _sum_amount_by(
        warehouse.validate_expenses(detail, dimension),
        "operator_id",
        "number",
        "reason",
    )
    reassigned = skew_aware_join(
        warehouse.filter_accepted(validated), owners, ["number"]
    ).where("owner IS DISTINCT FROM operator_id")
    warehouse_totals = skew_aware_join(
        _sum_amount_by(facts.withColumnRenamed("operator_id", "number"), "number"),
        owners,
        ["number"],
    )

    # A dimension key inserted by a correction has no registry row, so fall back to the key cast to a string.
    filer_id = col("operator_id")
    owner_id = coalesce("owner", col("number").cast("string"))
    amount = col("amount")
    entries = [
        _to_reconciliation_entries(serving, filer_id, "served_total", amount),
        _to_reconciliation_entries(detail, filer_id, "discarded_total", amount),
        _to_reconciliation_entries(
            deduplicate_filings(detail), filer_id, "discarded_total", -amount
        ),
        _to_reconciliation_entries(
            warehouse.filter_rejected(validated), filer_id, "rejected_total", amount
        ),
        _to_reconciliation_entries(reassigned, filer_id, "moved_out", amount),
        _to_reconciliation_entries(reassigned, owner_id, "moved_in", amount),
        _to_reconciliation_entries(
            warehouse_totals, owner_id, "warehouse_total", amount
        ),
    ]
    total_exprs = (
        zero_if_null(F.sum(when(col("total") == name, amount))).alias(name)
        for name in TOTAL_COLUMNS
    )
    return reduce(DataFrame.union, entries).groupBy("operator_id").agg(*total_exprs)


def find_unreconciled_operators(reconciled: DataFrame) -> DataFrame:
    """Return the operators whose stored totals do not reconcile, with the remaining `difference`."""
    expected_total_sql = (
        "served_total + discarded_total + moved_in - rejected_total - moved_out"
    )
    return reconciled.withColumn(
        "difference", expr(f"warehouse_total - ({expected_total_sql})")
    ).where("difference != 0")


def _sum_amount_by(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("amount").alias("amount"))


def _to_reconciliation_entries(
    df: DataFrame, operator_id: Column, total_name: str, amount: Column
) -> DataFrame:
    return df.select(
        operator_id.alias("operator_id"),
        lit(total_name).alias("total"),
        amount.alias("amount"),
    )
