"""The end-to-end quarterly pipeline, from raw files to exports and serving tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quarterbook.core.concurrency import run_concurrently
from quarterbook.core.storage import materialize
from quarterbook.operators import intake
from quarterbook.operators.consolidation import build_detail_rows, serving_rows
from quarterbook.operators.registry import parse_registry_files, with_row_no
from quarterbook.operators.summary import summarize_companies, ranking_order
from quarterbook.plans.collection import land_deliveries, update_landing_area
from quarterbook.sinks.catalog import Catalog
from quarterbook.sinks.exports import export_detail, export_summary
from quarterbook.sinks.ingest import aggregate_tree_statements
from quarterbook.sinks.serving import (
    publish_dashboard_views,
    publish_tables,
    read_dashboard_views,
)
from quarterbook.sources.csv_files import REGISTRY_LAYOUT, skipped_files
from quarterbook.sources.csv_pieces import read_tree_chunks
from quarterbook.sources.file_tree import FileTree

__all__ = ["quarterly_refresh", "expense_etl_from_files", "refresh_dashboard_answers"]


def quarterly_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Collect the latest quarters, process all landed files, and return the published serving rows.

    Every step is idempotent, so an interrupted run can be recovered by rerunning it. Statement files
    aggregated by an earlier run are not read again.
    """
    catalog = Catalog(spark, output_dir)
    update_landing_area(data_dir, catalog)
    return process_trees(catalog.landing_area, catalog.registry_area, catalog)


def expense_etl_from_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land and process the delivered files, skipping portal collection, and return the published serving rows."""
    catalog = Catalog(spark, output_dir)
    land_deliveries(data_dir, catalog)
    return process_trees(catalog.landing_area, catalog.registry_area, catalog)


def refresh_dashboard_answers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process the delivered files (run 1), run a full refresh (run 2), and return the dashboard views after each."""
    catalog = Catalog(spark, output_dir)
    snapshots = []
    for run_no, job in enumerate((expense_etl_from_files, quarterly_refresh), start=1):
        job(spark, data_dir, catalog.root)
        snapshots.append(
            read_dashboard_views(catalog)
            .sections()
            .select(lit(run_no).alias("run_no"), "*")
        )
    return DataFrame.union(*snapshots)


def process_trees(
    statement_files: FileTree, registry_files: FileTree, catalog: Catalog
) -> DataFrame:
    """Build exports, serving tables and dashboard views from the statement and registry file trees.

    Returns the published serving rows, which are unchanged if this run had nothing to publish.
    """
    filings, registry = run_concurrently(
        catalog.spark,
        lambda: _read_filings(statement_files, catalog),
        lambda: _read_registry(registry_files, catalog),
    )
    detail = build_detail_rows(filings, registry)
    run_concurrently(
        catalog.spark,
        lambda: export_detail(detail, catalog.detail_export),
        lambda: export_summary(
            summarize_companies(detail).orderBy(*ranking_order()),
            catalog.summary_export,
        ),
        lambda: _publish(serving_rows(filings, registry), catalog),
    )
    return catalog["serving/expenses"].read()


def _publish(serving_rows: DataFrame, catalog: Catalog) -> None:
    publish_tables(serving_rows, catalog)
    publish_dashboard_views(catalog)


def _read_filings(tree: FileTree, catalog: Catalog) -> DataFrame:
    listing = materialize(tree.files())
    aggregates = aggregate_tree_statements(tree, listing, catalog)
    outcomes = intake.get_file_outcomes(listing, aggregates)
    catalog.replace(
        {
            "clean/filings": intake.get_filing_totals(aggregates),
            "reports/file_intake": outcomes,
        }
    )
    return catalog["clean/filings"].read()


def _read_registry(tree: FileTree, catalog: Catalog) -> DataFrame:
    chunks = read_tree_chunks(tree, materialize(tree.files()))
    registry = with_row_no(parse_registry_files(chunks))
    skipped = skipped_files(chunks, REGISTRY_LAYOUT)
    catalog.replace(
        {"clean/registry": registry, "reports/skipped_registry_files": skipped}
    )
    return catalog["clean/registry"].read()
