"""Dashboard queries over the serving rows: lists, searches, details, histories and KPIs.

The dashboard identifies a company by its raw tax id, including formatting. Operators that share a tax id are summed
and shown with the attributes of the smallest operator id. Queries that need no periods can also run on
*operators*, the much smaller output of `consolidation.aggregate_by_operator`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    desc,
    explode,
    grouping,
    inline,
    lit,
    posexplode,
    posexplode_outer,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from quarterbook.core.ordering import SortedGroups, top_n, with_position
from quarterbook.functions.money import ratio, zero_if_null
from quarterbook.functions.patterns import (
    SEARCH_FIELDS,
    comparable,
    matcher,
    matches,
    search_pattern,
)
from quarterbook.operators.ledger import PERIOD_KEYS

DEFAULT_PAGE_SIZE = 10
MAX_PAGE_SIZE = 100
DEFAULT_SEARCH_FIELD = "razao"

# Lists are sorted by name unless the request specifies a sort order, which applies to the total.
ORDER_BY_NAME = "name"
SORT_ORDERS = ("asc", "desc")

LIST_COLUMNS = ("tax_id", "operator_id", "legal_name", "state", "total")
PAGE_COLUMNS = ("position", *LIST_COLUMNS, "match_count")
# Ascending sort keys. Wide decimals are slow to compare, so sort on a double and break ties with the decimal.
SORT_KEYS = ("name_key", "rough_total_key", "total_key")
LIST_ORDER = (*SORT_KEYS, "tax_id")
CUBE_DIMENSIONS = ("state", "modality", "period_label")

# Offsets below this threshold use a per-task top-N; larger offsets number the rows with a full sort.
_SHALLOW_POSITIONS = 100_000


def aggregate_by_tax_id(df: DataFrame, *group_columns: str) -> DataFrame:
    """Return the `total` amount and display attributes, grouped by `group_columns` and tax id."""
    display_columns = [
        name
        for name in ("operator_id", "legal_name", "modality", "state")
        if name in df.columns
    ]
    totals = df.groupBy(*group_columns, "tax_id").agg(
        F.min(struct(display_columns)).alias("shown"), F.sum("amount").alias("total")
    )
    return totals.select(*group_columns, "tax_id", "shown.*", "total")


def with_sort_keys(totals: DataFrame, ordering: Column) -> DataFrame:
    """Add the `SORT_KEYS` to the output of `aggregate_by_tax_id`, for an ordering of 'name', 'asc' or 'desc'."""
    total_key = when(ordering == "asc", col("total")).when(
        ordering == "desc", -col("total")
    )
    keys = (
        when(ordering == ORDER_BY_NAME, col("legal_name")),
        total_key.cast("double"),
        total_key,
    )
    return totals.withColumns(dict(zip(SORT_KEYS, keys)))


def matches_search(
    term: str | None, search_field: str = DEFAULT_SEARCH_FIELD
) -> Column:
    """Build a search predicate for serving rows. A missing or empty term matches every row."""
    column_name = _resolve_search_column(search_field)
    if not term:
        return lit(True)
    return matches(
        comparable(col(column_name), lit(column_name)),
        matcher(search_pattern(lit(term), lit(column_name))),
    )


def run_searches(
    operators: DataFrame, searches: Sequence[tuple[str, str]]
) -> DataFrame:
    """Run a small batch of (search_field, term) searches in one pass. Rows are matched before aggregation."""
    match_exprs = [
        when(
            matches_search(term, field),
            struct(lit(field).alias("search_field"), lit(term).alias("term")),
        )
        for field, term in dict.fromkeys(searches)
    ]
    hits = operators.select("*", inline(array_compact(array(match_exprs))))
    return aggregate_by_tax_id(hits, "search_field", "term").select(
        "search_field", "term", *LIST_COLUMNS
    )


def resolve_pagination(
    page_no: int, page_size: int, search_field: str, sort_order: str | None
) -> tuple[str, int]:
    """Validate a list request's parameters and return its ordering and row offset."""
    _resolve_search_column(search_field)
    if page_no < 1 or not 1 <= page_size <= MAX_PAGE_SIZE:
        raise ValueError(
            f"page_no must be at least 1 and page_size from 1 to {MAX_PAGE_SIZE}."
        )
    if sort_order not in (None, *SORT_ORDERS):
        raise ValueError(
            f"sort_order must be 'asc', 'desc' or None, not {sort_order!r}."
        )
    return sort_order or ORDER_BY_NAME, (page_no - 1) * page_size


def list_operators(
    serving: DataFrame,
    page_no: int = 1,
    page_size: int = DEFAULT_PAGE_SIZE,
    term: str | None = None,
    search_field: str = DEFAULT_SEARCH_FIELD,
    sort_order: str | None = None,
) -> DataFrame:
    """Return one sorted page of the operator list, with the `match_count` of tax ids across all pages.

    An empty page is one row with position 0 and only that count. The input is scanned twice and should be materialized.
    """
    ordering, offset = resolve_pagination(page_no, page_size, search_field, sort_order)
    hits = with_sort_keys(
        aggregate_by_tax_id(serving.where(matches_search(term, search_field))),
        lit(ordering),
    )
    last_position = offset + page_size
    ranked = (
        top_n(hits, LIST_ORDER, last_position)
        if offset < _SHALLOW_POSITIONS
        else with_position(hits, [], LIST_ORDER)
    )
    page = ranked.where(col("position").between(offset + 1, last_position)).select(
        "position", *LIST_COLUMNS
    )
    page_with_count = hits.agg(F.count("*").alias("match_count")).withColumn(
        "page", _collect_ranking(page)
    )
    page_rows = page_with_count.select(
        posexplode_outer("page").alias("index", "company"), "match_count"
    )
    position = zeroifnull(col("index").cast("long") + offset + 1)
    return page_rows.select(position.alias("position"), "company.*", "match_count")


def build_sorted_listings(totals: DataFrame) -> DataFrame:
    """Rank the output of `aggregate_by_tax_id` under all three `ordering`s, adding `position` and `match_count`."""
    exploded = totals.withColumn(
        "ordering", explode(lit([ORDER_BY_NAME, *SORT_ORDERS]))
    )
    sorted_groups = SortedGroups.sort(
        with_sort_keys(exploded, col("ordering")),
        ["ordering"],
        LIST_ORDER,
        drop=SORT_KEYS,
    )
    return (
        sorted_groups.with_position("position")
        .with_group_sum("match_count", lit(1))
        .rows
    )


def build_list_pages(
    totals: DataFrame, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Paginate the unfiltered output of `aggregate_by_tax_id` under each of the three orderings."""
    page_no = ceil(col("position") / page_size).alias("page_no")
    return build_sorted_listings(totals.select(*LIST_COLUMNS)).select(
        "ordering", "position", page_no, *PAGE_COLUMNS[1:]
    )


def operator_detail(serving: DataFrame, tax_id: str) -> DataFrame:
    """Return the attributes and total for a tax id, or no rows unless it matches the registry value exactly."""
    return aggregate_by_tax_id(serving.where(col("tax_id") == tax_id))


def build_tax_id_histories(serving: DataFrame) -> DataFrame:
    """Sum amounts by tax id and period, adding a chronological `position` and casting the year to an integer."""
    period_totals = serving.groupBy("tax_id", *PERIOD_KEYS, "period_label").agg(
        F.sum("amount").alias("amount")
    )
    position = row_number().over(Window.partitionBy("tax_id").orderBy(*PERIOD_KEYS))
    year = when(col("year").rlike(r"\A[0-9]{1,9}\z"), col("year").cast("int"))
    return period_totals.select(
        "tax_id",
        position.alias("position"),
        year.alias("year"),
        "quarter",
        "period_label",
        "amount",
    )


def operator_history(serving: DataFrame, tax_id: str) -> DataFrame:
    """Return the amount per period for one tax id, oldest first."""
    history = build_tax_id_histories(serving.where(col("tax_id") == tax_id))
    return history.orderBy("position").drop("tax_id", "position")


def compute_global_kpis(operators: DataFrame) -> DataFrame:
    """Return one row with the grand `total` and the `mean` per operator and period; both are 0 for empty input."""
    total = zero_if_null(F.sum("amount"))
    mean = coalesce(ratio(total, F.sum("periods")), lit(0.0))
    return operators.agg(total.alias("total"), mean.alias("mean"))


def top_operators(operators: DataFrame, count: int = 5) -> DataFrame:
    """Return the top `count` tax ids by total."""
    ranked = top_n(aggregate_by_tax_id(operators), [desc("total"), "tax_id"], count)
    return ranked.select("position", col("legal_name").alias("name"), "tax_id", "total")


def top_states(operators: DataFrame, count: int = 5) -> DataFrame:
    """Return the top `count` states by total."""
    totals = operators.groupBy(col("state").alias("name")).agg(
        F.sum("amount").alias("total")
    )
    return top_n(totals, [desc("total"), "name"], count)


def build_dashboard_record(operators: DataFrame, count: int = 5) -> DataFrame:
    """Build one nested row from materialized operators: `total`, `mean`, and ranked `top_operators` and `top_states`."""
    rankings = {
        "top_operators": top_operators(operators, count),
        "top_states": top_states(operators, count),
    }
    return compute_global_kpis(operators).withColumns(
        {name: _collect_ranking(ranking) for name, ranking in rankings.items()}
    )


def flatten_dashboard_record(record: DataFrame) -> DataFrame:
    """Flatten the output of `build_dashboard_record` into the sections 'overall', 'operator' and 'state'."""
    sections = record.select(
        lit("overall").alias("section"), lit(1).alias("position"), "total", "mean"
    )
    for section, array_column in (
        ("operator", "top_operators"),
        ("state", "top_states"),
    ):
        exploded = record.select(posexplode(array_column).alias("index", "entry"))
        section_rows = exploded.select(
            lit(section).alias("section"),
            (col("index") + 1).alias("position"),
            "entry.*",
        )
        sections = sections.unionByName(section_rows, allowMissingColumns=True)
    return sections.select("section", "position", "name", "tax_id", "total", "mean")


def cube(serving: DataFrame) -> DataFrame:
    """Build a cube of totals and company counts over state, modality and period. '*' marks a rolled-up dimension."""
    grouped_by = concat_ws(
        ",", *(when(grouping(name) == 0, name) for name in CUBE_DIMENSIONS)
    )
    cells = serving.cube(*CUBE_DIMENSIONS).agg(
        grouped_by.alias("grouped_by"),
        F.count("*").alias("row_count"),
        count_distinct("tax_id").alias("companies"),
        F.sum("amount").alias("total"),
    )
    mean = (col("total").cast("double") / col("row_count")).alias("mean")
    return cells.fillna("*").select(
        "grouped_by", *CUBE_DIMENSIONS, "row_count", "companies", "total", mean
    )


def _resolve_search_column(search_field: str) -> str:
    if search_field not in SEARCH_FIELDS:
        raise ValueError(
            f"search_field must be one of {', '.join(SEARCH_FIELDS)}, not {search_field!r}."
        )
    return SEARCH_FIELDS[search_field]


def _collect_ranking(ranking: DataFrame) -> Column:
    """Collect a small `top_n` result into a single array sorted by position."""
    sorted_entries = sort_array(collect_list(struct(*ranking.columns)))
    return ranking.agg(
        transform(sorted_entries, lambda entry: entry.dropFields("position"))
    ).scalar()
