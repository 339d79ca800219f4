"""Track filings by arrival time for incremental ingestion."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from quarterbook.core.keyed import keep_last, skew_aware_join
from quarterbook.operators.consolidation import OPERATOR_PERIOD_KEYS
from quarterbook.operators.ledger import expense_lines, file_totals


def get_file_arrivals(ledger: DataFrame) -> DataFrame:
    """Return the arrival times of each file's first line (`first_line_at`) and last line (`landed_at`)."""
    arrival_times = F.min("landed_at").alias("first_line_at"), F.max("landed_at").alias(
        "landed_at"
    )
    return ledger.groupBy("source_file").agg(*arrival_times)


def is_in_arrival_window(files: DataFrame, since: str = "landed_at") -> Column:
    """Check whether a row's `landed_at` is in the files' arrival window. Matches no rows if `files` is empty.

    The bounds are collected eagerly, so they are pushed down as literals and Parquet skips row groups outside them.
    """
    bounds = files.agg(
        unix_micros(F.min(since)), unix_micros(F.max("landed_at"))
    ).first()
    return col("landed_at").between(
        *(timestamp_micros(lit(bound).cast("long")) for bound in bounds)
    )


def get_landed_filings(ledger: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return the filings, with `landed_at`, for a subset of the files from `get_file_arrivals`."""
    lines = ledger.where(is_in_arrival_window(arrivals, since="first_line_at"))
    return skew_aware_join(
        file_totals(expense_lines(lines)),
        arrivals.drop("first_line_at"),
        ["source_file"],
        "inner",
    )


def get_latest_filings(filings: DataFrame) -> DataFrame:
    """Return the latest filing by `landed_at` per operator and period, breaking ties by the greatest file path."""
    filings = filings.select(
        *OPERATOR_PERIOD_KEYS, "landed_at", "source_file", "amount"
    )
    return keep_last(filings, OPERATOR_PERIOD_KEYS, "landed_at", "source_file")


def upsert_filings(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert `get_latest_filings` output into `stored`, setting changed rows' `outcome` to 'inserted' or 'updated'.

    Only a strictly newer filing replaces a row, so the upsert is idempotent.
    """
    filing = struct("landed_at", "source_file", "amount")
    old, new = col("old"), col("new")
    joined = stored.select(*OPERATOR_PERIOD_KEYS, filing.alias("old"), "outcome").join(
        incoming.select(*OPERATOR_PERIOD_KEYS, filing.alias("new")),
        list(OPERATOR_PERIOD_KEYS),
        "full",
    )
    outcome = (
        when(old.isNull(), "inserted")
        .when(new > old, "updated")
        .otherwise(col("outcome"))
    )
    merged = joined.select(
        *OPERATOR_PERIOD_KEYS,
        greatest(old, new).alias("newest"),
        outcome.alias("outcome")
    )
    return merged.select(*OPERATOR_PERIOD_KEYS, "newest.*", "outcome")
