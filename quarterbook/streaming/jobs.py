"""Streaming jobs that process all available input, stop, and return the output table.

Rerunning with the same `output_dir` resumes from the checkpoint. `files_per_batch` limits the micro-batch size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from quarterbook.core.storage import materialize
from quarterbook.plans.datasets import Datasets
from quarterbook.sinks.catalog import Catalog
from quarterbook.sources.inputs import stream_input
from quarterbook.streaming import feeds

__all__ = [
    "stream_landed_files",
    "stream_serving_table",
    "stream_state_totals",
    "stream_landing_monitor",
    "stream_registry_changes",
]


def stream_landed_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Compute the totals of each incoming statement file exactly once."""
    catalog = Catalog(spark, output_dir)
    _run_available_now(
        feeds.file_sums(
            stream_input(spark, data_dir, "landed_files", files_per_batch), catalog
        )
    )
    return catalog.live_file_sums.read()


def stream_serving_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update the serving table from incoming ledger lines. The result matches the batch output."""
    catalog = Catalog(spark, output_dir)
    lines = stream_input(spark, data_dir, "ledger_lines", files_per_batch)
    _run_available_now(
        feeds.serving_table(
            lines, _load_registry(spark, data_dir, files_per_batch), catalog
        )
    )
    return catalog.live_expenses.read()


def stream_state_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally aggregate expenses by state and period from incoming ledger lines."""
    catalog = Catalog(spark, output_dir)
    lines = stream_input(spark, data_dir, "ledger_lines", files_per_batch)
    _run_available_now(
        feeds.state_totals(
            lines, _load_registry(spark, data_dir, files_per_batch), catalog
        )
    )
    return catalog["live/state_totals"].read()


def stream_landing_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track daily ingestion metrics for ledger lines: volume, lateness and malformed row counts."""
    catalog = Catalog(spark, output_dir)
    _run_available_now(
        feeds.stream_landing_counts(
            stream_input(spark, data_dir, "ledger_lines", files_per_batch), catalog
        )
    )
    return catalog["live/landing_counts"].read()


def stream_registry_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the current state of each changed operator, handling out-of-order change events."""
    catalog = Catalog(spark, output_dir)
    _run_available_now(
        feeds.changed_operators(
            stream_input(spark, data_dir, "registry_changes", files_per_batch), catalog
        )
    )
    return catalog.changed_operators.read()


def _load_registry(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    """Load the registry, materializing it if multiple micro-batches may run to avoid deduplicating it in each one."""
    registry = Datasets(spark, data_dir).registry
    return materialize(registry) if files_per_batch else registry


def _run_available_now(writer: DataStreamWriter) -> None:
    writer.trigger(availableNow=True).start().awaitTermination()
