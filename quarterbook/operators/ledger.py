"""Clean raw ledger lines and aggregate them into *filings*: one operator's expense total in one statement file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from quarterbook.functions.identifiers import clean_operator_id
from quarterbook.functions.money import amount_in_cents, from_cents, sum_cents
from quarterbook.functions.periods import is_period_file, quarter_label, year_label

# Account code prefixes in the chart of accounts.
REVENUE_PREFIX = "3"
EXPENSE_PREFIX = "4"

FILING_KEYS = ("source_file", "operator_id")
PERIOD_KEYS = ("year", "quarter")


def is_expense() -> Column:
    """Return whether a line's untrimmed account starts with the expense prefix."""
    return col("account").startswith(EXPENSE_PREFIX)


def with_period(df: DataFrame) -> DataFrame:
    """Add `year` and `quarter` labels derived from `source_file`."""
    return df.withColumns(
        {"year": year_label("source_file"), "quarter": quarter_label("source_file")}
    )


def clean_lines(ledger: DataFrame) -> DataFrame:
    """Return period file lines for all accounts, with cleaned `operator_id`, period labels, `cents` and `amount`.

    Unparseable amounts default to 0. Zero and negative amounts are valid entries and are kept.
    """
    cleaned_columns = {
        "operator_id": clean_operator_id("operator_id"),
        "cents": coalesce(amount_in_cents("amount_raw"), lit(0)),
    }
    lines = ledger.where(is_period_file("source_file")).withColumns(cleaned_columns)
    return with_period(lines).withColumn("amount", from_cents("cents"))


def expense_lines(ledger: DataFrame, prefix: str = EXPENSE_PREFIX) -> DataFrame:
    """Return the cleaned lines whose account starts with `prefix`."""
    return clean_lines(ledger.where(col("account").startswith(prefix)))


def aggregate_by_filing(lines: DataFrame, **measures: Column) -> DataFrame:
    """Aggregate cleaned lines by file and operator. Period labels are derived per filing, not per line."""
    filings = lines.groupBy(*FILING_KEYS).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    return with_period(filings).select(*FILING_KEYS, *PERIOD_KEYS, *measures)


def file_totals(lines: DataFrame) -> DataFrame:
    """Sum `amount` per filing. Files are never merged, and duplicate lines and subtotals are all included."""
    return aggregate_by_filing(lines, amount=sum_cents("cents"))
