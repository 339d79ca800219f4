"""Shared job inputs, exposed as lazy DataFrames."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from quarterbook.operators import consolidation, ledger, warehouse
from quarterbook.operators.answers import DashboardViews
from quarterbook.operators.registry import deduplicate_operators
from quarterbook.sinks.catalog import Catalog
from quarterbook.sinks.serving import read_dashboard_views
from quarterbook.sources.inputs import has_input, read_input


class Datasets:
    """Lazy access to the datasets available from a job's `data_dir`.

    If the directory contains the `ledger_lines` table, all datasets are derived from the input tables. Otherwise it
    is treated as the output directory of earlier jobs, and their persisted tables are read instead. This lets
    analyses run after a refresh without rescanning the raw ledger lines.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir
        self._catalog = Catalog(spark, data_dir)

    def __getitem__(self, name: str) -> DataFrame:
        """Read an input table by name."""
        return read_input(self._spark, self._data_dir, name)

    @cached_property
    def registry(self) -> DataFrame:
        """The registry, deduplicated to one row per operator."""
        return self._stored_or(
            "clean/registry", lambda: deduplicate_operators(self["registry_rows"])
        )

    @cached_property
    def expense_lines(self) -> DataFrame:
        """Cleaned ledger lines for expense accounts."""
        return ledger.expense_lines(self["ledger_lines"])

    @cached_property
    def filings(self) -> DataFrame:
        """Total expenses per file and operator."""
        return self._stored_or(
            "clean/filings", lambda: ledger.file_totals(self.expense_lines)
        )

    @cached_property
    def detail(self) -> DataFrame:
        """Filings from operators with a valid tax id."""
        return consolidation.build_detail_rows(self.filings, self.registry)

    @cached_property
    def serving(self) -> DataFrame:
        """One detail row per operator and period."""
        return self._stored_or(
            "serving/expenses",
            lambda: consolidation.serving_rows(self.filings, self.registry),
        )

    @cached_property
    def operators(self) -> DataFrame:
        """Serving rows aggregated by operator."""
        if self._is_stored("serving/expenses"):
            return consolidation.aggregate_by_operator(self.serving)
        return consolidation.compute_operator_totals(self.filings, self.registry)

    @cached_property
    def answers(self) -> DashboardViews | None:
        """Precomputed dashboard views for the current serving rows; None if missing, stale or reading raw inputs."""
        return None if self._has_ledger else read_dashboard_views(self._catalog)

    @cached_property
    def quarters(self) -> DataFrame:
        """Serving rows whose period is a calendar quarter."""
        return consolidation.filter_calendar_quarters(self.serving)

    @cached_property
    def dimension(self) -> DataFrame:
        """The warehouse's operator dimension table."""
        return self._stored_or(
            "warehouse/dim_operator",
            lambda: warehouse.build_dimension_rows(
                warehouse.validate_operators(self.registry)
            ),
        )

    @cached_property
    def facts(self) -> DataFrame:
        """The warehouse's expense fact table."""
        return self._stored_or(
            "warehouse/fact_expense",
            lambda: warehouse.build_fact_rows(
                warehouse.validate_expenses(self.detail, self.dimension)
            ),
        )

    @cached_property
    def _has_ledger(self) -> bool:
        return has_input(self._spark, self._data_dir, "ledger_lines")

    def _is_stored(self, name: str) -> bool:
        return not self._has_ledger and self._catalog[name].current_folder() is not None

    def _stored_or(self, name: str, derive: Callable[[], DataFrame]) -> DataFrame:
        return self._catalog[name].read() if self._is_stored(name) else derive()
