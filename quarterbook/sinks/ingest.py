"""Incremental ingestion that aggregates each landed file into stored tables exactly once across runs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from quarterbook import __version__
from quarterbook.core.keyed import skew_aware_join
from quarterbook.core.storage import materialize
from quarterbook.operators.arrivals import is_in_arrival_window
from quarterbook.operators.intake import (
    get_file_outcomes,
    get_filing_totals,
    filter_period_files,
    aggregate_statements,
)
from quarterbook.sinks.catalog import Catalog
from quarterbook.sources.csv_pieces import split_into_chunks, read_tree_chunks
from quarterbook.sources.file_tree import FileTree


def aggregate_tree_statements(
    tree: FileTree, listing: DataFrame, catalog: Catalog
) -> DataFrame:
    """Return `aggregate_statements` for the listed files, using the `statement_tally` table as a cache.

    Only files that are new or have a different size or modification time are read and aggregated, so the cost of a
    run scales with the new data, not the full history. Aggregates of modified or deleted files remain stored but
    are filtered out. A different library release may apply different rules, so it reprocesses all files.
    """
    cache_table = catalog.statement_tally
    cache_keys = ["source_file", "size_bytes", "modified_ns", "release"]
    statements = filter_period_files(listing).withColumn("release", lit(__version__))
    is_first_run = not cache_table.live_folders()
    # Every cached file has a row with a null `operator_id`.
    uncached_files = statements.join(
        cache_table.read().where(col("operator_id").isNull()), cache_keys, "left_anti"
    )
    if is_first_run or not uncached_files.isEmpty():
        new_aggregates = skew_aware_join(
            aggregate_statements(read_tree_chunks(tree, uncached_files)),
            statements.select(cache_keys),
            ["source_file"],
        )
        cache_table.upsert(new_aggregates, f"release-{__version__}")
    return (
        cache_table.read()
        if is_first_run
        else cache_table.read().join(statements, cache_keys, "left_semi")
    )


def ingest_files(files: DataFrame, catalog: Catalog) -> int | None:
    """Ingest the unprocessed statement files in `files` and return the run number.

    The first run always commits, to initialize the tables. Later runs return None if there are no new files.
    """
    new_files = materialize(
        _find_unprocessed_files(files.select("source_file", "landed_at"), catalog)
    )
    if catalog.finished_files.portions() and new_files.isEmpty():
        return None
    return _commit_run(
        new_files,
        split_into_chunks(files.where(is_in_arrival_window(new_files))).join(
            new_files, "source_file", "left_semi"
        ),
        catalog,
    )


def ingest_tree(tree: FileTree, catalog: Catalog) -> int | None:
    """Like `ingest_files`, but for a file tree. Already processed files are listed but never opened."""
    new_files = materialize(_find_unprocessed_files(tree.files(), catalog))
    if catalog.finished_files.portions() and new_files.isEmpty():
        return None
    return _commit_run(new_files, read_tree_chunks(tree, new_files), catalog)


def _find_unprocessed_files(listing: DataFrame, catalog: Catalog) -> DataFrame:
    return filter_period_files(listing).join(
        catalog.finished_files.read(), "source_file", "left_anti"
    )


def _commit_run(listing: DataFrame, chunks: DataFrame, catalog: Catalog) -> int:
    """Append the filing totals, then mark the files as processed.

    If the job fails between the two writes, the next run reuses the run number and replaces these totals.
    """
    run_no = len(catalog.finished_files.portions()) + 1
    label = f"run-{run_no}"
    aggregates = materialize(aggregate_statements(chunks))
    catalog.file_sums.append(get_filing_totals(aggregates), label)
    catalog.finished_files.append(
        get_file_outcomes(listing, aggregates).withColumn("run_no", lit(run_no)), label
    )
    return run_no
