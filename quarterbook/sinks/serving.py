"""Publish the serving tables that the dashboard reads."""

import logging

from pyspark.sql import DataFrame

from quarterbook.operators.answers import DashboardViews
from quarterbook.operators.consolidation import aggregate_by_operator
from quarterbook.operators.ledger import FILING_KEYS
from quarterbook.operators.replay import revalidate_quarantine, merge_released_filings
from quarterbook.sinks.catalog import Catalog

_DASHBOARD_VIEW_TABLES = ("serving/operators", "serving/companies", "serving/dashboard")

_log = logging.getLogger(__name__)


def publish_tables(serving_df: DataFrame, catalog: Catalog) -> None:
    """Replace the expense and history tables with the serving rows, unless the input is empty.

    Both are staged before either is committed, so a failed write raises and leaves both unchanged.
    """
    expenses_table = catalog["serving/expenses"]
    history_table = catalog["serving/expense_history"]
    # Sort by tax id so that point lookups can skip most of the table using Parquet statistics.
    staged_expenses_folder = expenses_table.stage(
        serving_df.sortWithinPartitions("tax_id")
    )
    staged_df = expenses_table.read_folders(staged_expenses_folder)
    if staged_df.isEmpty():
        _log.warning("No serving rows; the published tables stay as they are.")
        return
    staged_history_folder = history_table.stage(staged_df)
    expenses_table.commit(staged_expenses_folder)
    history_table.commit(staged_history_folder)


def publish_dashboard_views(catalog: Catalog) -> None:
    """Materialize the dashboard views from the published serving rows, unless they are already up to date."""
    if read_dashboard_views(catalog):
        return
    label = _get_serving_version_label(catalog)
    catalog["serving/operators"].replace(
        aggregate_by_operator(catalog["serving/expenses"].read()), label
    )
    views = DashboardViews.of(catalog["serving/operators"].read())
    catalog.replace(
        {"serving/companies": views.companies, "serving/dashboard": views.record}, label
    )


def read_dashboard_views(catalog: Catalog) -> DashboardViews | None:
    """Return the stored dashboard views if all are labelled with the current serving version, otherwise None."""
    tables = [catalog[name] for name in _DASHBOARD_VIEW_TABLES]
    label = _get_serving_version_label(catalog)
    are_current = all(table.current_label() == label for table in tables)
    return DashboardViews(*(table.read() for table in tables)) if are_current else None


def replay_quarantine(corrections: DataFrame, catalog: Catalog) -> None:
    """Revalidate quarantined filings against the corrections and move the released ones to the serving tables.

    Outcomes are written to `reports/replayed_expenses` first and drive both later steps, so a rerun recovers from a
    failure at any point. Filings stay released until a new validation replaces the quarantine, detected by its label.
    """
    quarantine_table = catalog["quarantine/expenses"]
    report_table = catalog["reports/replayed_expenses"]
    label = (
        quarantine_table.current_label()
        or f"replay-{quarantine_table.current_number()}"
    )
    previous_outcomes = (
        report_table.read()
        if report_table.current_label() == label
        else report_table.read_folders()
    )
    released_filings = previous_outcomes.where("outcome != 'held'")
    pending_filings = quarantine_table.read().join(
        released_filings, list(FILING_KEYS), "left_anti"
    )
    report_table.replace(
        released_filings.unionByName(
            revalidate_quarantine(pending_filings, corrections)
        ),
        label,
    )

    publish_tables(
        merge_released_filings(catalog["serving/expenses"].read(), report_table.read()),
        catalog,
    )
    held_filings = report_table.read().where("outcome = 'held'")
    quarantine_table.replace(
        quarantine_table.read().join(held_filings, list(FILING_KEYS), "left_semi"),
        label,
    )
    if catalog["serving/companies"].current_folder():
        publish_dashboard_views(catalog)


def _get_serving_version_label(catalog: Catalog) -> str:
    return f"serving-{catalog['serving/expenses'].current_number()}"
