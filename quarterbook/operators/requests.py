"""Batch-process a log of dashboard requests, using joins instead of one query per request."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode_outer,
    least,
    lit,
    log1p,
    row_number,
    sequence,
    signum,
    struct,
    substring,
    when,
    zeroifnull,
)

from quarterbook.core.keyed import skew_aware_join
from quarterbook.core.ordering import SortedGroups
from quarterbook.core.storage import materialize, materialize_together
from quarterbook.functions.patterns import search_pattern, searched_column
from quarterbook.functions.text import first_matching_condition
from quarterbook.operators import dashboard
from quarterbook.operators.search import (
    SEARCH_KEYS,
    build_anchored_searches,
    find_matching_operators,
    build_searchable_operators,
)

_LISTING_KEYS = ("search_id", "ordering")
_HIT_COLUMNS = ("operator_id", "tax_id", "legal_name", "state", "total")

# Spark applies a per-key limit of up to 1,000 rows within each task before the shuffle. Deeper listings are range-sorted.
_WINDOW_DEPTH = 1000


def parse_list_requests(request_log: DataFrame) -> DataFrame:
    """Deduplicate list requests and fill in defaults. `reason` names a request's first invalid parameter."""
    defaults = {
        "page_no": 1,
        "page_size": dashboard.DEFAULT_PAGE_SIZE,
        "search_field": dashboard.DEFAULT_SEARCH_FIELD,
        "term": "",
    }
    rejection_rules = {
        "page_no": col("page_no") < 1,
        "page_size": ~col("page_size").between(1, dashboard.MAX_PAGE_SIZE),
        "search_field": col("column_name").isNull(),
        "sort_order": ~col("sort_order").isin(*dashboard.SORT_ORDERS),
    }
    derived_columns = {
        "pattern": search_pattern("term", "column_name"),
        "ordering": coalesce("sort_order", lit(dashboard.ORDER_BY_NAME)),
        "reason": first_matching_condition(rejection_rules),
    }
    requests = _deduplicate_requests(
        request_log, "list", *defaults, "sort_order"
    ).fillna(defaults)
    return requests.withColumn(
        "column_name", searched_column("search_field")
    ).withColumns(derived_columns)


def filter_invalid_requests(requests: DataFrame) -> DataFrame:
    """Return the id and rejection `reason` of each invalid request from `parse_list_requests`."""
    return requests.where(col("reason").isNotNull()).select("request_id", "reason")


def build_list_responses(requests: DataFrame, operators: DataFrame) -> DataFrame:
    """Return the page for each valid request from `parse_list_requests`, one row per hit, with its `match_count`.

    An empty page is one row with position 0. Each distinct search is run and counted once, and each *listing*
    (a search plus a sort order) is ranked only up to its last requested row. Out-of-range pages need no ranking.
    Hits are counted in coarse range *buckets* of each sort key, so a listing's cutoff is known before sorting.
    """
    requests = requests.where(col("reason").isNull())
    searchable, searches = materialize_together(
        build_searchable_operators(operators), build_anchored_searches(requests)
    )
    hits = materialize(
        dashboard.aggregate_by_tax_id(
            find_matching_operators(searchable, searches), "search_id"
        )
    )
    bucket_counts = materialize(_count_hits_per_bucket(hits))
    match_counts = (
        bucket_counts.where(col("initials").isNotNull())
        .groupBy("search_id")
        .agg(F.sum("hits").alias("match_count"))
    )
    requests_with_counts = skew_aware_join(
        requests,
        searches.select(*SEARCH_KEYS, "search_id").join(match_counts, "search_id"),
        SEARCH_KEYS,
    )

    page_end = col("page_no").cast("long") * col("page_size")
    page_start = page_end - col("page_size") + 1
    match_count = zeroifnull("match_count")
    depth = when(page_start <= match_count, least(page_end, match_count))
    page_ranges = requests_with_counts.withColumns(
        {"first": page_start, "depth": depth, "match_count": match_count}
    )
    page_ranges = materialize(
        page_ranges.select(
            "request_id", *_LISTING_KEYS, "first", "depth", "match_count"
        )
    )

    page_positions = page_ranges.withColumn(
        "position", explode_outer(sequence("first", "depth"))
    ).fillna({"position": 0})
    listings = (
        page_ranges.dropna().groupBy(*_LISTING_KEYS).agg(F.max("depth").alias("depth"))
    )
    ranked = _rank_hits(hits, _with_last_bucket(listings, bucket_counts))
    return skew_aware_join(page_positions, ranked, [*_LISTING_KEYS, "position"]).select(
        "request_id", "position", *_HIT_COLUMNS, "match_count"
    )


def count_matches(requests: DataFrame, operators: DataFrame) -> DataFrame:
    """Count the valid requests from `parse_list_requests` and the matching tax ids for each distinct search."""
    requests = requests.where(col("reason").isNull())
    searchable, searches = materialize_together(
        build_searchable_operators(operators), build_anchored_searches(requests)
    )
    match_counts = (
        find_matching_operators(searchable, searches)
        .groupBy("search_id")
        .agg(count_distinct("tax_id").alias("found"))
    )
    request_counts = requests.groupBy("search_field", "term", *SEARCH_KEYS).agg(
        count("*").alias("requests")
    )
    search_stats = skew_aware_join(
        request_counts, searches.join(match_counts, "search_id"), SEARCH_KEYS
    )
    return search_stats.select(
        "search_field", "term", "requests", zeroifnull("found").alias("match_count")
    )


def build_detail_responses(request_log: DataFrame, operators: DataFrame) -> DataFrame:
    """Return one row per detail request, with `found` false and null attributes for an unknown tax id."""
    responses = skew_aware_join(
        _deduplicate_requests(request_log, "detail", "tax_id"),
        dashboard.aggregate_by_tax_id(operators),
        ["tax_id"],
    )
    found = col("operator_id").isNotNull().alias("found")
    return responses.select(
        "request_id",
        "tax_id",
        found,
        "operator_id",
        "legal_name",
        "modality",
        "state",
        "total",
    )


def build_history_responses(request_log: DataFrame, serving: DataFrame) -> DataFrame:
    """Return one row per history request and period. An unknown tax id produces no rows."""
    requests = _deduplicate_requests(request_log, "history", "tax_id")
    return skew_aware_join(
        requests, dashboard.build_tax_id_histories(serving), ["tax_id"], "inner"
    ).drop("tax_id")


def _with_sort_buckets(hits: DataFrame) -> DataFrame:
    """Add order-preserving bucket keys: `initials` for the name and `magnitude` for the total."""
    name = coalesce("legal_name", lit(""))
    total = col("total").cast("double")
    magnitude = (signum(total) * log1p(F.abs(total))).cast("int")
    return hits.withColumns({"initials": substring(name, 1, 2), "magnitude": magnitude})


def _bucket_sort_key() -> Column:
    """Return the bucket for the row's `ordering` as an ascending sort key."""
    ordering = col("ordering")
    magnitude = col("magnitude")
    by_name = when(ordering == dashboard.ORDER_BY_NAME, col("initials"))
    by_total = when(ordering == "asc", magnitude).when(ordering == "desc", -magnitude)
    return struct(by_name.alias("by_name"), by_total.alias("by_total"))


def _count_hits_per_bucket(hits: DataFrame) -> DataFrame:
    """Count each search's `hits` by `initials` and, in separate rows, by `magnitude`."""
    grouping_sets = [("search_id", "initials"), ("search_id", "magnitude")]
    return (
        _with_sort_buckets(hits)
        .groupingSets(grouping_sets, "search_id", "initials", "magnitude")
        .agg(count("*").alias("hits"))
    )


def _with_last_bucket(listings: DataFrame, bucket_counts: DataFrame) -> DataFrame:
    """Add `last_band`, each listing's cutoff bucket, which contains the hit at position `depth`."""
    is_by_name = col("ordering") == dashboard.ORDER_BY_NAME
    depth = col("depth")
    listing_buckets = bucket_counts.join(listings, "search_id").where(
        is_by_name == col("initials").isNotNull()
    )
    cumulative_counts = listing_buckets.withColumn(
        "end",
        F.sum("hits").over(
            Window.partitionBy(*_LISTING_KEYS).orderBy(_bucket_sort_key())
        ),
    )
    is_last_bucket = depth.between(col("end") - col("hits") + 1, col("end"))
    return cumulative_counts.where(is_last_bucket).select(
        *_LISTING_KEYS, "depth", _bucket_sort_key().alias("last_band")
    )


def _rank_hits(hits: DataFrame, listings: DataFrame) -> DataFrame:
    """Return each listing's top `depth` hits with their `position`. Buckets after `last_band` are pruned before sorting."""
    depth = col("depth")
    listings = materialize(listings)
    shallow_listings = listings.where(depth <= _WINDOW_DEPTH)
    deep_listings = listings.where(depth > _WINDOW_DEPTH)

    def get_candidate_hits(target_listings: DataFrame) -> DataFrame:
        candidates = skew_aware_join(
            _with_sort_buckets(hits), target_listings, ["search_id"], "inner"
        ).where(_bucket_sort_key() <= col("last_band"))
        return dashboard.with_sort_keys(
            candidates.select(*_LISTING_KEYS, "depth", *_HIT_COLUMNS), col("ordering")
        )

    position = row_number().over(
        Window.partitionBy(*_LISTING_KEYS).orderBy(*dashboard.LIST_ORDER)
    )
    ranked = (
        get_candidate_hits(shallow_listings)
        .withColumn("position", position)
        .where(col("position") <= _WINDOW_DEPTH)
    )
    if not deep_listings.isEmpty():
        sorted_hits = SortedGroups.sort(
            get_candidate_hits(deep_listings), _LISTING_KEYS, dashboard.LIST_ORDER
        )
        ranked = ranked.unionByName(sorted_hits.with_position("position").rows)
    return ranked.where(col("position") <= depth).select(
        *_LISTING_KEYS, "position", *_HIT_COLUMNS
    )


def _deduplicate_requests(
    request_log: DataFrame, route: str, *parameters: str
) -> DataFrame:
    """Return the distinct requests for a route. Duplicates in the log are identical in every column."""
    return (
        request_log.where(col("route") == route)
        .select("request_id", *parameters)
        .distinct()
    )
