"""Jobs for each stage of cleaning the ledger table, joining it to the registry and publishing the result."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.core.ordering import SortedGroups
from quarterbook.core.storage import materialize
from quarterbook.operators.audit import compute_run_metrics
from quarterbook.operators.consolidation import enrich_filings
from quarterbook.operators.ledger import PERIOD_KEYS
from quarterbook.operators.registry import ATTRIBUTE_COLUMNS, with_tax_id_validation
from quarterbook.operators.summary import summarize_companies, ranking_order
from quarterbook.plans.datasets import Datasets
from quarterbook.sinks.catalog import Catalog
from quarterbook.sinks.exports import export_detail, export_summary, read_detail_export
from quarterbook.sinks.serving import publish_tables

__all__ = [
    "clean_expense_lines",
    "file_totals",
    "dedup_registry",
    "validate_tax_ids",
    "enrich_expenses",
    "consolidate_expenses",
    "detail_export",
    "operator_state_report",
    "publish_serving_tables",
    "run_audit",
]


def clean_expense_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expense lines from statement files with a normalized operator id, period labels and a decimal amount."""
    lines = Datasets(spark, data_dir).expense_lines
    return lines.select(
        "source_file", "line_no", "operator_id", *PERIOD_KEYS, "account", "amount"
    )


def file_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filings: total expenses per operator and statement file."""
    return Datasets(spark, data_dir).filings


def dedup_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the registry by normalized operator id, keeping the first row."""
    return Datasets(spark, data_dir).registry.select(
        "operator_id", "row_no", *ATTRIBUTE_COLUMNS
    )


def validate_tax_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registry row's tax id digits and validation result, including the reason for any failure."""
    return with_tax_id_validation(Datasets(spark, data_dir)["registry_rows"]).select(
        "row_no", "tax_id_digits", "verdict"
    )


def enrich_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all filings before validation, enriched with operator attributes or their defaults."""
    datasets = Datasets(spark, data_dir)
    return enrich_filings(datasets.filings, datasets.registry)


def consolidate_expenses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite `exports/detail` with the detail rows (filings with a valid tax id) and return them."""
    detail = materialize(Datasets(spark, data_dir).detail)
    export_detail(detail, Catalog(spark, output_dir).detail_export)
    return detail


def detail_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite `exports/detail` and return the rows read back from the exported CSV files."""
    export = Catalog(spark, output_dir).detail_export
    export_detail(Datasets(spark, data_dir).detail, export)
    return read_detail_export(export)


def operator_state_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank companies by total expenses, with variability statistics, and overwrite `exports/summary`."""
    ranking = SortedGroups.sort(
        summarize_companies(Datasets(spark, data_dir).detail), [], ranking_order()
    )
    export_summary(ranking.in_order(), Catalog(spark, output_dir).summary_export)
    return ranking.with_position("position").rows.drop("row_count")


def publish_serving_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one row per operator and period for the dashboard, and return the published table."""
    catalog = Catalog(spark, output_dir)
    publish_tables(Datasets(spark, data_dir).serving, catalog)
    return catalog["serving/expenses"].read()


def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return run metrics: the row count after each stage and the company with the largest total."""
    datasets = Datasets(spark, data_dir)
    return compute_run_metrics(datasets.filings, datasets.registry)
