"""Dashboard views, precomputed once per publication so that each request is a simple lookup."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from quarterbook.operators import dashboard


@dataclass(frozen=True)
class DashboardViews:
    """Data for the list, detail and statistics views, aggregated across all periods.

    `operators` holds the serving rows summed per operator, and `record` is the output of `build_dashboard_record`.
    `companies` holds each tax id's totals for every `ordering`, with its `position` and the `match_count`. It also
    has a sentinel row at position 0 with only the count, which is returned for requests past the last page.
    """

    operators: DataFrame
    companies: DataFrame
    record: DataFrame

    @classmethod
    def of(cls, operators: DataFrame) -> Self:
        """Build the views from `operators`, which should already be materialized."""
        totals = dashboard.aggregate_by_tax_id(operators)
        sentinel_row = totals.agg(
            lit(0).alias("position"), count("*").alias("match_count")
        )
        companies = dashboard.build_sorted_listings(totals).unionByName(
            sentinel_row, allowMissingColumns=True
        )
        return cls(operators, companies, dashboard.build_dashboard_record(operators))

    def list_operators(
        self,
        page_no: int = 1,
        page_size: int = dashboard.DEFAULT_PAGE_SIZE,
        term: str | None = None,
        search_field: str = dashboard.DEFAULT_SEARCH_FIELD,
        sort_order: str | None = None,
    ) -> DataFrame:
        """Return the same result as `dashboard.list_operators`. Only searches aggregate at request time."""
        if term:
            return dashboard.list_operators(
                self.operators, page_no, page_size, term, search_field, sort_order
            )
        ordering, offset = dashboard.resolve_pagination(
            page_no, page_size, search_field, sort_order
        )
        page_filter = f"ordering = '{ordering}' AND position > {offset:d} AND position <= {offset + page_size:d}"
        page = self.companies.where(
            f"({page_filter}) OR (position = 0 AND match_count <= {offset:d})"
        )
        return (
            page.selectExpr(*dashboard.PAGE_COLUMNS)
            .orderBy("position")
            .limit(page_size)
        )

    def operator_detail(self, tax_id: str) -> DataFrame:
        """Return the same result as `dashboard.operator_detail`."""
        company = self.companies.where(
            (col("ordering") == dashboard.ORDER_BY_NAME) & (col("tax_id") == tax_id)
        )
        return company.drop("ordering", "position", "match_count")

    def sections(self) -> DataFrame:
        """Union `flatten_dashboard_record` rows with the company 'list' by name, adding `match_count` to each row."""
        by_name = self.companies.where(
            col("ordering") == dashboard.ORDER_BY_NAME
        ).withColumnRenamed("legal_name", "name")
        list_section = by_name.withColumn("section", lit("list"))
        all_sections = dashboard.flatten_dashboard_record(self.record).unionByName(
            list_section, allowMissingColumns=True
        )
        match_count = (
            self.companies.where("position = 0")
            .select("match_count")
            .scalar()
            .alias("match_count")
        )
        display_cols = (
            "name",
            "tax_id",
            "operator_id",
            "modality",
            "state",
            "total",
            "mean",
        )
        return all_sections.select("section", "position", *display_cols, match_count)
