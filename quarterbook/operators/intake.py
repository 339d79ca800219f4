"""Ingest landed files into filings and report each file's outcome."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, when

from quarterbook.functions.identifiers import clean_operator_id
from quarterbook.functions.money import amount_in_cents, sum_cents, zero_if_null
from quarterbook.functions.periods import (
    in_period_folder,
    is_csv,
    is_period_file,
    parent_folder,
    period_start,
)
from quarterbook.functions.text import first_matching_condition
from quarterbook.operators.ledger import (
    FILING_KEYS,
    PERIOD_KEYS,
    is_expense,
    with_period,
)
from quarterbook.sources.csv_files import LEDGER_LAYOUT, scan_records


def filter_period_files(files: DataFrame) -> DataFrame:
    """Keep the statement files: CSV files directly inside a period folder."""
    return files.where(is_period_file("source_file"))


def describe_period_files(files: DataFrame) -> DataFrame:
    """Return each statement file's `folder`, period labels and, for calendar quarters, `period_start`."""
    return with_period(filter_period_files(files)).select(
        "source_file",
        parent_folder("source_file").alias("folder"),
        "quarter",
        "year",
        period_start("year", "quarter").alias("period_start"),
    )


def aggregate_statements(files: DataFrame) -> DataFrame:
    """Aggregate statement files in a single scan to one row per filing, plus one for the rest of each file.

    Both `get_filing_totals` and `get_file_outcomes` are derived from this small result.
    """
    is_record = col("line_no").isNotNull()
    is_expense_record = is_record & is_expense()
    cleaned_columns = {
        "operator_id": when(is_expense_record, clean_operator_id("operator_id")),
        "cents": when(is_expense_record, amount_in_cents("amount_raw")),
    }
    return (
        scan_records(filter_period_files(files), LEDGER_LAYOUT)
        .withColumns(cleaned_columns)
        .groupBy(*FILING_KEYS, "problem")
        .agg(
            count_if(is_record).alias("records"),
            zero_if_null(sum_cents("cents")).alias("amount"),
        )
    )


def get_filing_totals(statement_totals: DataFrame) -> DataFrame:
    """Return each filing's number of `expense_lines` and their total `amount`."""
    filings = with_period(statement_totals.where(col("operator_id").isNotNull()))
    return filings.select(
        *FILING_KEYS, *PERIOD_KEYS, col("records").alias("expense_lines"), "amount"
    )


def get_file_outcomes(listing: DataFrame, statement_totals: DataFrame) -> DataFrame:
    """Return each listed file's record counts and `outcome`: 'used' or the reason it was skipped."""
    path = col("source_file")
    record_counts = statement_totals.groupBy("source_file", "problem").agg(
        F.sum("records").alias("records"),
        F.sum(when(col("operator_id").isNotNull(), col("records"))).alias(
            "expense_records"
        ),
    )
    skip_reason = first_matching_condition(
        {"not_csv": ~is_csv(path), "no_period_folder": ~in_period_folder(path)}
    )
    content_checks = {
        "no_records": col("records") == 0,
        "no_expenses": col("expense_records") == 0,
    }
    outcome = coalesce(
        skip_reason,
        "problem",
        first_matching_condition(content_checks, otherwise="used"),
    )
    files = (
        listing.select(path)
        .where(~path.endswith("/"))
        .join(record_counts, "source_file", "left")
        .fillna(0)
    )
    return files.select(
        "source_file", outcome.alias("outcome"), "records", "expense_records"
    )
