"""Data quality jobs that report records repaired, dropped or double-counted by cleaning, and flag suspect filings."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.core.storage import materialize
from quarterbook.operators import accounts, audit, repairs, trends
from quarterbook.operators.consolidation import serving_rows
from quarterbook.operators.registry import get_latest_corrections
from quarterbook.operators.summary import find_outlier_filings
from quarterbook.plans.datasets import Datasets
from quarterbook.sinks.catalog import Catalog
from quarterbook.sinks.serving import publish_tables, replay_quarantine

__all__ = [
    "rejected_expenses",
    "replay_rejected_expenses",
    "discarded_filings",
    "period_reconciliation",
    "ledger_file_profile",
    "date_folder_agreement",
    "leaf_expense_totals",
    "subtotal_mismatches",
    "filing_gaps",
    "expense_outliers",
    "misread_amounts",
    "misread_operator_ids",
    "misread_periods",
]


def rejected_expenses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """The filings that fail tax-id validation, with the reason, as stored in `quarantine/expenses`."""
    datasets = Datasets(spark, data_dir)
    quarantine = Catalog(spark, output_dir)["quarantine/expenses"]
    quarantine.replace(
        audit.find_rejected_filings(datasets.filings, datasets["registry_rows"])
    )
    return quarantine.read()


def replay_rejected_expenses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish quarantined filings whose tax id has been corrected and report each filing's replay outcome.

    The ledger is read only if the output directory has no quarantine table yet. Serving tables are then built too.
    """
    datasets = Datasets(spark, data_dir)
    catalog = Catalog(spark, output_dir)
    if not catalog["quarantine/expenses"].current_folder():
        filings = materialize(datasets.filings)
        publish_tables(serving_rows(filings, datasets.registry), catalog)
        catalog["quarantine/expenses"].replace(
            audit.find_rejected_filings(filings, datasets["registry_rows"])
        )
    replay_quarantine(get_latest_corrections(datasets["registry_changes"]), catalog)
    return catalog["reports/replayed_expenses"].read()


def discarded_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid filings dropped from the dashboard by deduplication, with the resulting difference in amount."""
    datasets = Datasets(spark, data_dir)
    return audit.find_discarded_filings(datasets.filings, datasets.registry)


def period_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each period's raw expenses with the sum of rejected, discarded and published amounts, to the cent."""
    datasets = Datasets(spark, data_dir)
    return audit.reconcile_periods(datasets["ledger_lines"], datasets.registry)


def ledger_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing ids, missing accounts, irregular amounts and duplicate lines in each file."""
    return audit.profile_files(Datasets(spark, data_dir)["ledger_lines"])


def date_folder_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate folder names by counting how many dates in each file fall within its folder's quarter."""
    return audit.compare_dates_with_folders(Datasets(spark, data_dir)["ledger_lines"])


def leaf_expense_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each filing's amount into leaf accounts and the subtotals that double-count them."""
    return accounts.split_leaves_from_subtotals(
        accounts.build_account_tree(Datasets(spark, data_dir).expense_lines)
    )


def subtotal_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find filed subtotals that differ from the sum of their subaccounts."""
    return accounts.find_mismatched_subtotals(
        accounts.build_account_tree(Datasets(spark, data_dir).expense_lines)
    )


def filing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing quarters between each operator's consecutive filings."""
    return trends.find_filing_gaps(Datasets(spark, data_dir).quarters)


def expense_outliers(
    spark: SparkSession, data_dir: str, deviations: float = 2.0
) -> DataFrame:
    """Find filings that are outliers relative to their company's mean, e.g. due to a misparsed decimal separator."""
    return find_outlier_filings(Datasets(spark, data_dir).detail, deviations)


def misread_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find filings inflated by parsing a decimal point as a thousands separator, with the size of the error."""
    return repairs.find_decimal_point_errors(Datasets(spark, data_dir).expense_lines)


def misread_operator_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find expenses dropped as unregistered solely due to id formatting, and the operators they belong to."""
    datasets = Datasets(spark, data_dir)
    return repairs.find_recoverable_ids(datasets["ledger_lines"], datasets.registry)


def misread_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files not assigned to their quarter solely due to their location or name, with their expenses."""
    return repairs.find_recoverable_periods(Datasets(spark, data_dir)["ledger_lines"])
