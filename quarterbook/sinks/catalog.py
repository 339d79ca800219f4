"""Paths and schemas of the tables stored under an output folder."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quarterbook.core.concurrency import run_concurrently
from quarterbook.core.storage import new_shared_folder
from quarterbook.operators.consolidation import merge_serving_rows
from quarterbook.operators.registry import merge_corrections
from quarterbook.sinks.exports import (
    CSV_OPTIONS,
    DETAIL_EXPORT_SCHEMA,
    SUMMARY_EXPORT_SCHEMA,
)
from quarterbook.sinks.journal import FileJournal
from quarterbook.sinks.tables import (
    AppendTable,
    PeriodTable,
    SnapshotTable,
    Table,
    UpsertTable,
)
from quarterbook.sources.file_tree import FileTree
from quarterbook.sources.inputs import INPUT_PARTS_SCHEMA

_PERIOD_SCHEMA = "year string, quarter string"
_ATTRIBUTES_SCHEMA = "tax_id string, legal_name string, modality string, state string"
_TARGET_OUTCOMES_SCHEMA = "root_url string, period string, landing_folder string, archive_url string, outcome string"

SERVING_SCHEMA = (
    f"operator_id string, {_PERIOD_SCHEMA}, period_label string, amount decimal(38,2), tax_id string, "
    "tax_id_digits string, legal_name string, modality string, state string, source_file string"
)
FILE_SUMS_SCHEMA = f"source_file string, operator_id string, {_PERIOD_SCHEMA}, expense_lines bigint, amount decimal(38,2)"
STATEMENT_TALLY_SCHEMA = (
    "source_file string, size_bytes bigint, modified_ns bigint, release string, operator_id string, problem string, "
    "records bigint, amount decimal(38,2)"
)
CHANGED_OPERATORS_SCHEMA = f"operator_id string, changes bigint, last_change_id bigint, deleted boolean, {_ATTRIBUTES_SCHEMA}"
FINISHED_FILES_SCHEMA = "source_file string, run_no int, outcome string"
LATEST_FILINGS_SCHEMA = f"operator_id string, {_PERIOD_SCHEMA}, source_file string, amount decimal(38,2), outcome string, landed_at timestamp"

# Tables that are fully replaced on each write.
SNAPSHOT_SCHEMAS = {
    "clean/filings": f"source_file string, operator_id string, {_PERIOD_SCHEMA}, amount decimal(38,2)",
    "clean/registry": f"operator_id string, row_no bigint, {_ATTRIBUTES_SCHEMA}",
    "serving/expenses": SERVING_SCHEMA,
    "serving/expense_history": SERVING_SCHEMA,
    "serving/operators": f"operator_id string, {_ATTRIBUTES_SCHEMA}, periods bigint, amount decimal(38,2)",
    "serving/companies": (
        "ordering string, position bigint, tax_id string, operator_id string, legal_name string, modality string, "
        "state string, total decimal(38,2), match_count bigint"
    ),
    "serving/dashboard": (
        "total decimal(38,2), mean double, "
        "top_operators array<struct<name: string, tax_id: string, total: decimal(38,2)>>, "
        "top_states array<struct<name: string, total: decimal(38,2)>>"
    ),
    "serving/expense_cube": (
        "grouped_by string, state string, modality string, period_label string, row_count bigint, "
        "companies bigint, total decimal(38,2), mean double"
    ),
    "serving/company_moments": (
        "legal_name string, state string, row_count bigint, new_rows bigint, total decimal(38,2), "
        "lowest double, highest double, squared_deviations double"
    ),
    "serving/operator_sketches": "account_group string, period_label string, expense_lines bigint, sketch binary",
    "warehouse/dim_operator": f"operator_id int, {_ATTRIBUTES_SCHEMA}, last_change_id bigint",
    "warehouse/fact_expense": (
        "expense_id bigint, operator_id int, year int, quarter string, period_start date, amount decimal(15,2)"
    ),
    "warehouse/agg_operator_state": (
        "agg_id bigint, legal_name string, state string, total decimal(18,2), mean decimal(18,2), "
        "stddev decimal(18,2), state_rank bigint"
    ),
    "warehouse/operator_history": (
        "operator_id string, version_no int, legal_name string, modality string, state string, "
        "valid_from timestamp, valid_to timestamp"
    ),
    "quarantine/expenses": (
        f"source_file string, operator_id string, {_PERIOD_SCHEMA}, amount decimal(38,2), tax_id string, "
        "reason string, hidden_valid boolean"
    ),
    "quarantine/dim_operator": f"operator_id string, row_no bigint, {_ATTRIBUTES_SCHEMA}, reason string",
    "quarantine/fact_expense": f"tax_id string, legal_name string, {_PERIOD_SCHEMA}, amount decimal(38,2), reason string",
    "quarantine/registry_changes": (
        "change_id bigint, changed_at timestamp, change_kind string, operator_id string, reason string"
    ),
    "reports/targets_without_archive": "root_url string, period string, url string",
    "reports/collection": _TARGET_OUTCOMES_SCHEMA,
    "reports/recollection": _TARGET_OUTCOMES_SCHEMA,
    "reports/restated_expenses": (
        f"root_url string, period string, operator_id string, {_PERIOD_SCHEMA}, change string, "
        "old_amount decimal(38,2), new_amount decimal(38,2)"
    ),
    "reports/replayed_expenses": (
        f"source_file string, operator_id string, {_PERIOD_SCHEMA}, amount decimal(38,2), outcome string, {_ATTRIBUTES_SCHEMA}"
    ),
    "reports/unbalanced_operators": (
        "operator_id string, served_total decimal(38,2), warehouse_total decimal(38,2), difference decimal(38,2)"
    ),
    "reports/archive_members": (
        "url string, member string, outcome string, size_bytes bigint, sha256 string, folder string"
    ),
    "reports/file_intake": "source_file string, outcome string, records bigint, expense_records bigint",
    "reports/skipped_statement_files": "source_file string, reason string",
    "reports/skipped_registry_files": "source_file string, reason string",
    "reports/invalid_requests": "request_id bigint, reason string",
    "live/state_totals": f"state string, {_PERIOD_SCHEMA}, expense_lines bigint, total decimal(38,2)",
    "live/landing_counts": (
        f"landing_day date, {_PERIOD_SCHEMA}, line_count bigint, unreadable_amounts bigint, days_after_quarter int"
    ),
}

# Snapshot tables that are partitioned on disk to allow partition pruning.
PARTITION_COLUMNS = {"warehouse/fact_expense": ("year", "quarter")}


class Catalog:
    """The tables, exports and landing areas stored under one output folder.

    `output_dir` defaults to a new folder under `spark.checkpoint.dir`, so the run starts with no existing data.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.root = root = str(output_dir or new_shared_folder(spark)).rstrip("/")

        self.landing_area = FileTree(spark, f"{root}/landing/statements")
        self.registry_area = FileTree(spark, f"{root}/landing/registry")
        self.unpacked_archives = FileTree(spark, f"{root}/landing/archives")

        csv_kwargs = {"file_format": "csv", "options": CSV_OPTIONS}
        self.detail_export = SnapshotTable(
            spark, f"{root}/exports/detail", DETAIL_EXPORT_SCHEMA, **csv_kwargs
        )
        self.summary_export = SnapshotTable(
            spark, f"{root}/exports/summary", SUMMARY_EXPORT_SCHEMA, **csv_kwargs
        )

        self.file_sums = AppendTable(
            spark, f"{root}/ingest/file_sums", FILE_SUMS_SCHEMA
        )
        self.finished_files = AppendTable(
            spark, f"{root}/ingest/finished_files", FINISHED_FILES_SCHEMA
        )
        self.statement_tally = UpsertTable(
            spark,
            f"{root}/ingest/statement_tally",
            STATEMENT_TALLY_SCHEMA,
            fold=_identity_merge,
        )
        self.live_file_sums = UpsertTable(
            spark, f"{root}/live/file_sums", FILE_SUMS_SCHEMA, fold=_identity_merge
        )

        self.latest_filings = PeriodTable(
            spark, f"{root}/serving/latest_filings", LATEST_FILINGS_SCHEMA
        )
        self.live_expenses = UpsertTable(
            spark, f"{root}/live/expenses", SERVING_SCHEMA, fold=merge_serving_rows
        )
        self.changed_operators = UpsertTable(
            spark,
            f"{root}/live/changed_operators",
            CHANGED_OPERATORS_SCHEMA,
            fold=merge_corrections,
        )

        self.merged_files = self._journal("merged_files", self.latest_filings)
        self.summarized_files = self._journal(
            "summarized_files", self["serving/company_moments"]
        )

    def __getitem__(self, name: str) -> SnapshotTable:
        """Return the snapshot table registered as `name` in `SNAPSHOT_SCHEMAS`."""
        return SnapshotTable(
            self.spark,
            f"{self.root}/{name}",
            SNAPSHOT_SCHEMAS[name],
            PARTITION_COLUMNS.get(name, ()),
        )

    def replace(
        self, dfs_by_table: Mapping[str, DataFrame], label: str | None = None
    ) -> None:
        """Replace several snapshot tables concurrently. Each table is committed independently."""
        run_concurrently(
            self.spark,
            *(
                partial(self[name].replace, df, label)
                for name, df in dfs_by_table.items()
            ),
        )

    def superseded(self) -> list[str]:
        """Return the version folders, across all tables, that readers and jobs no longer need."""
        tables = [
            *map(self.__getitem__, SNAPSHOT_SCHEMAS),
            *(attr for attr in vars(self).values() if isinstance(attr, Table)),
        ]
        return sorted(folder for table in tables for folder in table.superseded())

    def _journal(self, name: str, table: Table) -> FileJournal:
        entries_table = AppendTable(
            self.spark, f"{self.root}/ingest/{name}", "source_file string"
        )
        return FileJournal(
            table,
            entries_table,
            AppendTable(
                self.spark, f"{self.root}/ingest/{name}_parts", INPUT_PARTS_SCHEMA
            ),
        )


def _identity_merge(rows: DataFrame) -> DataFrame:
    """Return the rows unchanged. Used as the merge function for tables where every write has only new keys."""
    return rows
