"""Jobs that precompute dashboard views and build responses to logged API requests in batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quarterbook.core.concurrency import run_concurrently
from quarterbook.core.storage import materialize
from quarterbook.operators import dashboard, requests
from quarterbook.plans.datasets import Datasets
from quarterbook.sinks.catalog import Catalog

__all__ = [
    "dashboard_stats",
    "expense_cube",
    "operator_totals",
    "operator_histories",
    "list_operators",
    "operator_list_pages",
    "search_operators_by_text",
    "search_operators_by_tax_id",
    "count_search_matches",
    "answer_list_requests",
    "invalid_list_requests",
    "answer_detail_requests",
    "answer_history_requests",
]

# Default searches, used when the caller provides none.
TEXT_SEARCHES = (
    ("razao", "saúde"),
    ("razao", "vida%ltda"),
    ("geral", "sa_de"),
    ("uf", "sp"),
    ("registro", "15"),
)
TAX_ID_TERMS = ("/8001-", "4.9", "1_3")


def dashboard_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write key metrics and both top-five lists to `serving/dashboard` as one nested record; return it flattened."""
    table = Catalog(spark, output_dir)["serving/dashboard"]
    table.replace(
        dashboard.build_dashboard_record(
            materialize(Datasets(spark, data_dir).operators)
        )
    )
    return dashboard.flatten_dashboard_record(table.read())


def expense_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a cube of totals and company counts by state, modality and period in `serving/expense_cube`."""
    table = Catalog(spark, output_dir)["serving/expense_cube"]
    table.replace(dashboard.cube(Datasets(spark, data_dir).serving))
    return table.read()


def operator_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company detail view: attributes and total expenses across all periods for each tax id."""
    return dashboard.aggregate_by_tax_id(Datasets(spark, data_dir).operators)


def operator_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company history view: expenses per tax id and period."""
    return dashboard.build_tax_id_histories(Datasets(spark, data_dir).serving)


def list_operators(
    spark: SparkSession,
    data_dir: str,
    page_no: int = 1,
    page_size: int = dashboard.DEFAULT_PAGE_SIZE,
    term: str | None = None,
    search_field: str = dashboard.DEFAULT_SEARCH_FIELD,
    sort_order: str | None = None,
) -> DataFrame:
    """Return one page of the filtered and sorted operator list, with the total match count.

    Defaults to the dashboard's initial page. Uses precomputed views when `data_dir` is the output of a refresh.
    """
    datasets = Datasets(spark, data_dir)
    request = (page_no, page_size, term, search_field, sort_order)
    if datasets.answers:
        return datasets.answers.list_operators(*request)
    return dashboard.list_operators(materialize(datasets.operators), *request)


def operator_list_pages(
    spark: SparkSession, data_dir: str, page_size: int = dashboard.DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Precompute operator list pages by name and by ascending and descending total, so pagination is a lookup."""
    return dashboard.build_list_pages(operator_totals(spark, data_dir), page_size)


def search_operators_by_text(
    spark: SparkSession,
    data_dir: str,
    searches: Sequence[tuple[str, str]] = TEXT_SEARCHES,
) -> DataFrame:
    """Return the companies matching each (search_field, term) pair, with the total of their matching rows."""
    return dashboard.run_searches(Datasets(spark, data_dir).operators, searches)


def search_operators_by_tax_id(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = TAX_ID_TERMS
) -> DataFrame:
    """Return the companies whose tax id contains each term, ignoring tax id punctuation in both values."""
    return search_operators_by_text(
        spark, data_dir, [("cnpj", term) for term in terms]
    ).drop("search_field")


def count_search_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and matching companies for each logged search, including searches with no matches."""
    datasets = Datasets(spark, data_dir)
    return requests.count_matches(
        requests.parse_list_requests(datasets["api_requests"]), datasets.operators
    )


def answer_list_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """The page that each logged list request asks for. Invalid requests go to `reports/invalid_requests`."""
    datasets = Datasets(spark, data_dir)
    report = Catalog(spark, output_dir)["reports/invalid_requests"]
    list_requests = materialize(requests.parse_list_requests(datasets["api_requests"]))
    responses, _ = run_concurrently(
        spark,
        lambda: requests.build_list_responses(list_requests, datasets.operators),
        lambda: report.replace(requests.filter_invalid_requests(list_requests)),
    )
    return responses


def invalid_list_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged list requests that fail validation, each with its first invalid parameter."""
    return requests.filter_invalid_requests(
        requests.parse_list_requests(Datasets(spark, data_dir)["api_requests"])
    )


def answer_detail_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company for each logged detail request, or a not-found response if the tax id is unknown."""
    datasets = Datasets(spark, data_dir)
    return requests.build_detail_responses(datasets["api_requests"], datasets.operators)


def answer_history_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods and amounts for each logged history request, numbered in chronological order."""
    datasets = Datasets(spark, data_dir)
    return requests.build_history_responses(datasets["api_requests"], datasets.serving)
