"""Jobs that inspect and parse raw source files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from quarterbook.functions.periods import is_csv
from quarterbook.operators import intake
from quarterbook.sinks.catalog import Catalog
from quarterbook.sources.csv_files import (
    LEDGER_LAYOUT,
    REGISTRY_LAYOUT,
    read_records,
    skipped_files,
    with_dialect,
)
from quarterbook.sources.csv_pieces import split_into_chunks
from quarterbook.sources.inputs import read_input

__all__ = [
    "scan_period_files",
    "detect_csv_dialects",
    "read_ledger_files",
    "read_registry_files",
    "file_intake_report",
]


def scan_period_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List landed statement files with the period parsed from each folder name, without opening the files."""
    return intake.describe_period_files(read_input(spark, data_dir, "landed_files"))


def detect_csv_dialects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each landed CSV file's separator, encoding and header, returning nulls if no known dialect matches."""
    files = read_input(spark, data_dir, "landed_files").where(is_csv("source_file"))
    header = array_join("header", "|").alias("header")
    return with_dialect(files).select("source_file", "separator", "encoding", header)


def read_ledger_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the raw operator id, account and amount of every record in the statement files.

    Unreadable files are listed in `reports/skipped_statement_files`.
    """
    files = intake.filter_period_files(read_input(spark, data_dir, "landed_files"))
    Catalog(spark, output_dir)["reports/skipped_statement_files"].replace(
        skipped_files(files, LEDGER_LAYOUT)
    )
    return read_records(split_into_chunks(files), LEDGER_LAYOUT)


def read_registry_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the raw id and attributes of every record in the registry files.

    Unreadable files are listed in `reports/skipped_registry_files`.
    """
    files = read_input(spark, data_dir, "registry_files")
    Catalog(spark, output_dir)["reports/skipped_registry_files"].replace(
        skipped_files(files, REGISTRY_LAYOUT)
    )
    return read_records(split_into_chunks(files), REGISTRY_LAYOUT)


def file_intake_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ingestion outcome of each landed file so that none is silently dropped."""
    files = read_input(spark, data_dir, "landed_files")
    return intake.get_file_outcomes(
        files, intake.aggregate_statements(split_into_chunks(files))
    )
