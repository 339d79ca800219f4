"""Jobs that load, update, validate and query the star schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from quarterbook.core.concurrency import run_concurrently
from quarterbook.core.storage import materialize, materialize_together
from quarterbook.functions.money import TOTAL_TYPE, zero_if_null
from quarterbook.operators import warehouse_reports
from quarterbook.operators.consolidation import build_detail_rows, serving_rows
from quarterbook.operators.reconciliation import (
    reconcile_operators,
    find_unreconciled_operators,
)
from quarterbook.operators.summary import summarize_companies
from quarterbook.operators.warehouse import find_constraint_violations
from quarterbook.plans.datasets import Datasets
from quarterbook.sinks.catalog import Catalog
from quarterbook.sinks.exports import export_detail
from quarterbook.sinks.serving import publish_tables
from quarterbook.sinks.warehouse import (
    check_integrity,
    load_dimension,
    load_facts,
    load_summary,
    merge_changes,
)

__all__ = [
    "build_warehouse",
    "load_operator_dim",
    "load_expense_fact",
    "store_state_ranking",
    "upsert_operator_dim",
    "constraint_violations",
    "reconcile_warehouse",
    "top_growth",
    "state_distribution",
    "above_market",
]


def build_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all three warehouse tables, check key integrity, and return input, stored and rejected row counts."""
    datasets = Datasets(spark, data_dir)
    catalog = Catalog(spark, output_dir)
    detail = materialize(datasets.detail)
    summary = summarize_companies(detail)
    run_concurrently(
        spark,
        lambda: _load_star_schema(detail, datasets.registry, catalog),
        lambda: load_summary(summary, catalog),
    )
    check_integrity(catalog)

    def get_load_stats(
        table_name: str, input_df: DataFrame, total: Column, has_quarantine: bool = True
    ) -> DataFrame:
        rejected_count = (
            _count(catalog[f"quarantine/{table_name}"].read())
            if has_quarantine
            else lit(0)
        )
        stored_stats = (
            catalog[f"warehouse/{table_name}"]
            .read()
            .agg(F.count("*").alias("stored_rows"), total.alias("total"))
        )
        return stored_stats.select(
            lit(table_name).alias("table_name"),
            _count(input_df).alias("offered_rows"),
            "stored_rows",
            rejected_count.cast("long").alias("rejected_rows"),
            col("total").cast(TOTAL_TYPE),
        )

    return (
        get_load_stats("dim_operator", datasets.registry, lit(None))
        .union(get_load_stats("fact_expense", detail, zero_if_null(F.sum("amount"))))
        .union(
            get_load_stats(
                "agg_operator_state",
                summary,
                zero_if_null(F.sum("total")),
                has_quarantine=False,
            )
        )
    )


def load_operator_dim(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load `warehouse/dim_operator` from the registry, with numeric keys and unmasked tax ids, and return it."""
    catalog = Catalog(spark, output_dir)
    load_dimension(Datasets(spark, data_dir).registry, catalog)
    return catalog["warehouse/dim_operator"].read().drop("last_change_id")


def load_expense_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the detail export and the dimension, load `warehouse/fact_expense` from them, and return it."""
    datasets = Datasets(spark, data_dir)
    catalog = Catalog(spark, output_dir)
    _load_star_schema(datasets.detail, datasets.registry, catalog)
    return catalog["warehouse/fact_expense"].read()


def store_state_ranking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load `warehouse/agg_operator_state`, the company summary ranked within each state, and return it."""
    catalog = Catalog(spark, output_dir)
    load_summary(summarize_companies(Datasets(spark, data_dir).detail), catalog)
    return catalog["warehouse/agg_operator_state"].read()


def upsert_operator_dim(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge registry corrections into the dimension, loading it first if it is missing, and return it.

    Deletes of operators that have expenses are rejected, because they would orphan fact rows.
    """
    datasets = Datasets(spark, data_dir)
    catalog = Catalog(spark, output_dir)
    dim_table = catalog["warehouse/dim_operator"]
    fact_table = catalog["warehouse/fact_expense"]
    if not dim_table.current_folder():
        load_dimension(datasets.registry, catalog)
    merge_changes(
        datasets["registry_changes"],
        fact_table.read() if fact_table.current_folder() else datasets.facts,
        catalog,
    )
    return dim_table.read()


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every key, null, length and type constraint violation in the warehouse's input rows."""
    datasets = Datasets(spark, data_dir)
    return find_constraint_violations(datasets.registry, datasets.detail)


def reconcile_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile each operator's dashboard total with its warehouse total, loading either side if it is missing.

    Operators whose stored totals do not reconcile, e.g. after a missed load, go to `reports/unbalanced_operators`.
    """
    datasets = Datasets(spark, data_dir)
    catalog = Catalog(spark, output_dir)
    filings, registry = materialize_together(datasets.filings, datasets.registry)
    detail = materialize(build_detail_rows(filings, registry))
    serving_table = catalog["serving/expenses"]
    fact_table = catalog["warehouse/fact_expense"]
    if not serving_table.current_folder():
        publish_tables(serving_rows(filings, registry), catalog)
    if not fact_table.current_folder():
        _load_star_schema(detail, registry, catalog)

    stored_dfs = (
        serving_table.read(),
        catalog["warehouse/dim_operator"].read(),
        fact_table.read(),
    )
    reconciled = materialize(reconcile_operators(detail, registry, *stored_dfs))
    catalog["reports/unbalanced_operators"].replace(
        find_unreconciled_operators(reconciled)
    )
    return reconciled


def top_growth(
    spark: SparkSession,
    data_dir: str,
    start: tuple[int, str] = (2025, "1T"),
    end: tuple[int, str] = (2025, "3T"),
    count: int = 5,
) -> DataFrame:
    """Return the operators with the highest percentage growth in expenses between two quarters."""
    datasets = Datasets(spark, data_dir)
    return warehouse_reports.find_fastest_growth(
        datasets.facts, datasets.dimension, start, end, count
    )


def state_distribution(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the top states by total expenses, with the number of operators in each."""
    datasets = Datasets(spark, data_dir)
    return warehouse_reports.find_top_states(datasets.facts, datasets.dimension, count)


def above_market(spark: SparkSession, data_dir: str, min_times: int = 2) -> DataFrame:
    """Return operators that spent above the quarterly market mean at least `min_times` times, most frequent first."""
    datasets = Datasets(spark, data_dir)
    return warehouse_reports.find_above_market_operators(
        datasets.facts, datasets.dimension, min_times
    )


def _load_star_schema(detail: DataFrame, registry: DataFrame, catalog: Catalog) -> None:
    """Write the detail export and the dimension, then load the facts, which depend on both."""
    export_table = catalog.detail_export
    run_concurrently(
        catalog.spark,
        lambda: export_detail(detail, export_table),
        lambda: load_dimension(registry, catalog),
    )
    load_facts(catalog)


def _count(df: DataFrame) -> Column:
    return df.agg(F.count("*")).scalar()
