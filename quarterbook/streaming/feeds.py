"""Streaming queries, returned as writers that are ready to start with a trigger of the caller's choice:

    feeds.serving_table(lines, registry, catalog).trigger(processingTime="5 minutes").start()

Each micro-batch makes a single commit to a single table, labelled with the batch ID. This makes writes idempotent:
a batch that Spark replays after a restart is skipped if its label has already been committed.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, datediff
from pyspark.sql.streaming import DataStreamWriter

from quarterbook.functions.money import amount_in_cents, sum_cents
from quarterbook.functions.periods import quarter_index, quarter_start, utc_date
from quarterbook.operators.consolidation import build_detail_rows, serving_rows
from quarterbook.operators.intake import (
    get_filing_totals,
    filter_period_files,
    aggregate_statements,
)
from quarterbook.operators.ledger import (
    FILING_KEYS,
    PERIOD_KEYS,
    expense_lines,
    file_totals,
    aggregate_by_filing,
    with_period,
)
from quarterbook.operators.registry import get_latest_corrections
from quarterbook.sinks.catalog import Catalog
from quarterbook.sinks.tables import Table
from quarterbook.sources.csv_pieces import split_into_chunks


def file_sums(files: DataFrame, catalog: Catalog) -> DataStreamWriter:
    """Append the filings of every new statement file to `live/file_sums`. A file is whole, so no state is kept."""
    table = catalog.live_file_sums

    def append_batch(batch_df: DataFrame, label: str) -> None:
        table.upsert(
            get_filing_totals(aggregate_statements(split_into_chunks(batch_df))), label
        )

    return _build_idempotent_writer(files, table, append_batch)


def serving_table(
    lines: DataFrame, registry: DataFrame, catalog: Catalog
) -> DataStreamWriter:
    """Upsert new ledger lines into the serving rows in `live/expenses`.

    The table is the only state, and a batch writes one row for each operator and period that it has lines of.
    """
    table = catalog.live_expenses

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        table.upsert(serving_rows(file_totals(batch_df), registry), label)

    return _build_idempotent_writer(_select_expenses(lines), table, upsert_batch)


def state_totals(
    lines: DataFrame, registry: DataFrame, catalog: Catalog
) -> DataStreamWriter:
    """Add new ledger lines to the totals per state and period in `live/state_totals`.

    Each batch is summed per filing before it meets the registry. A stream-static join would have to shuffle
    single lines by operator, hot ones included.
    """
    table = catalog["live/state_totals"]

    def update_totals(batch_df: DataFrame, label: str) -> None:
        filings_df = aggregate_by_filing(
            batch_df, expense_lines=count("*"), total=sum_cents("cents")
        )
        combined_df = table.read().union(
            build_detail_rows(filings_df, registry).select(table.columns)
        )
        sum_exprs = (F.sum(name).alias(name) for name in ("expense_lines", "total"))
        table.replace(combined_df.groupBy("state", *PERIOD_KEYS).agg(*sum_exprs), label)

    return _build_idempotent_writer(_select_expenses(lines), table, update_totals)


def stream_landing_counts(lines: DataFrame, catalog: Catalog) -> DataStreamWriter:
    """Count ledger lines per UTC day of arrival and period into `live/landing_counts`.

    Spark's state store holds the counts: one row per day and period, however many lines there are.
    """
    table = catalog["live/landing_counts"]
    is_invalid_amount = amount_in_cents("amount_raw").isNull()
    quarter_end = quarter_start(quarter_index("year", "quarter") + 1) - 1
    counts_df = (
        with_period(filter_period_files(lines))
        .groupBy(utc_date("landed_at").alias("landing_day"), *PERIOD_KEYS)
        .agg(
            count("*").alias("line_count"),
            count_if(is_invalid_amount).alias("unreadable_amounts"),
        )
        .withColumn("days_after_quarter", datediff("landing_day", quarter_end))
    )
    return _build_idempotent_writer(counts_df, table, table.replace).outputMode(
        "complete"
    )


def changed_operators(changes: DataFrame, catalog: Catalog) -> DataStreamWriter:
    """Upsert the latest attributes of every corrected operator into `live/changed_operators`.

    Spark's state store remembers each change id, since a copy may come at any time, and each operator's last
    change. A deleted operator keeps its row, so an older upsert that comes late can't bring it back.
    """
    table = catalog.changed_operators
    return _build_idempotent_writer(
        get_latest_corrections(changes), table, table.upsert
    ).outputMode("update")


def _select_expenses(lines: DataFrame) -> DataFrame:
    """Filter to expense lines and prune columns on the stream, since `foreachBatch` prevents pushdown to the scan."""
    return expense_lines(lines).select(*FILING_KEYS, "cents")


def _build_idempotent_writer(
    stream: DataFrame, table: Table, write_batch: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Build a `foreachBatch` writer that skips batches already committed to the table.

    The checkpoint is stored in the table's folder, because the commit labels depend on its batch IDs.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if table.has_applied(label):
            # Force evaluation, since Spark commits a batch's state only if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, label)

    return stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{table.path}/checkpoint"
    )
