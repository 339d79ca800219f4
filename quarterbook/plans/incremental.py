"""Jobs that update persisted tables incrementally.

Each job has two phases: a backfill of files that landed before a cutoff, run once per output directory,
and an idempotent update that loads any unprocessed files. Each file is processed only once, so it must be
complete by then. Use the streaming jobs for files whose lines arrive over time.
"""

from collections.abc import Iterator
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from quarterbook.core.storage import materialize
from quarterbook.functions.money import zero_if_null
from quarterbook.operators.arrivals import (
    get_file_arrivals,
    get_landed_filings,
    get_latest_filings,
    upsert_filings,
)
from quarterbook.operators.consolidation import build_detail_rows
from quarterbook.operators.summary import (
    company_moments,
    merge_moments,
    with_statistics,
)
from quarterbook.plans.datasets import Datasets
from quarterbook.sinks.catalog import Catalog
from quarterbook.sinks.ingest import ingest_files
from quarterbook.sinks.journal import FileJournal
from quarterbook.sources.inputs import list_input_parts, read_parts

__all__ = [
    "resume_file_ingest",
    "merge_restated_filings",
    "incremental_summary_refresh",
]

FILE_CUTOFF = datetime(2025, 1, 1, tzinfo=UTC)
LEDGER_CUTOFF = datetime(2025, 7, 1, tzinfo=UTC)


def resume_file_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = FILE_CUTOFF,
) -> DataFrame:
    """Take the statement files not yet finished into `ingest/file_sums`; return each file's run and total."""
    files = Datasets(spark, data_dir)["landed_files"]
    catalog = Catalog(spark, output_dir)
    if not catalog.finished_files.portions():
        ingest_files(files.where(col("landed_at") < cutoff), catalog)
    ingest_files(files, catalog)

    ingested = catalog.finished_files.read().join(
        catalog.file_sums.read(), "source_file", "left"
    )
    return ingested.groupBy("source_file", "run_no").agg(
        count("operator_id").alias("operators"),
        zero_if_null(F.sum("amount")).alias("total"),
    )


def merge_restated_filings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = LEDGER_CUTOFF,
) -> DataFrame:
    """Upsert filings into `serving/latest_filings` and return the table. Restatements replace earlier filings.

    `outcome` is 'kept' for rows unchanged since the backfill, and 'updated' or 'inserted' otherwise.
    """
    catalog = Catalog(spark, output_dir)
    table = catalog.latest_filings
    for detail, commit_label, is_backfill in _iter_pending_updates(
        spark, data_dir, catalog.merged_files, cutoff
    ):
        if is_backfill:
            table.merge(
                get_latest_filings(detail).withColumn("outcome", lit("kept")),
                DataFrame.unionByName,
                commit_label,
            )
        else:
            table.merge(get_latest_filings(detail), upsert_filings, commit_label)
    return table.read().drop("landed_at")


def incremental_summary_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = LEDGER_CUTOFF,
) -> DataFrame:
    """Merge unprocessed files into the persisted company summary and return it.

    `new_rows` counts the rows added by the latest update and is zero after the backfill.
    """
    catalog = Catalog(spark, output_dir)
    table = catalog["serving/company_moments"]
    for detail, commit_label, is_backfill in _iter_pending_updates(
        spark, data_dir, catalog.summarized_files, cutoff
    ):
        if is_backfill:
            table.replace(
                company_moments(detail).withColumn("new_rows", lit(0)), commit_label
            )
        else:
            table.replace(
                merge_moments(table.read(), company_moments(detail)), commit_label
            )
    return with_statistics(table.read())


def _iter_pending_updates(
    spark: SparkSession, data_dir: str, journal: FileJournal, cutoff: datetime
) -> Iterator[tuple[DataFrame, str, bool]]:
    """Yield the backfill if it has not run yet, then an update for any unprocessed files.

    Each item is (detail, commit_label, is_backfill). The caller must commit the rows under that label before
    advancing the iterator. Ledger Parquet files fully processed by an earlier run are not opened.
    """
    pending_parts = materialize(
        journal.unfinished(list_input_parts(spark, data_dir, "ledger_lines"))
    )
    if journal.updates() and pending_parts.isEmpty():
        return
    ledger = read_parts(pending_parts, "ledger_lines")
    registry = Datasets(spark, data_dir).registry
    arrivals = materialize(get_file_arrivals(ledger))

    def prepare_update(
        files: DataFrame, is_backfill: bool
    ) -> tuple[DataFrame, str, bool]:
        return (
            build_detail_rows(get_landed_filings(ledger, files), registry),
            journal.note(files),
            is_backfill,
        )

    if not journal.updates():
        yield prepare_update(
            arrivals.where(col("landed_at") < cutoff), is_backfill=True
        )
    pending_files = materialize(
        arrivals.join(journal.taken(), "source_file", "left_anti")
    )
    if not pending_files.isEmpty():
        yield prepare_update(pending_files, is_backfill=False)
    journal.finish(pending_parts)
