"""Operators that avoid all-pairs comparisons return the same results as brute-force implementations."""

import re
from decimal import Decimal
from fractions import Fraction
from itertools import combinations
from random import Random
from statistics import mean, variance

import pytest

from quarterbook.core.ordering import SortedGroups
from quarterbook.operators.clipping import compute_clipped_means
from quarterbook.operators.identity import find_names_one_edit_apart
from quarterbook.operators.search import (
    build_anchored_searches,
    find_matching_operators,
    build_searchable_operators,
)
from quarterbook.operators.summary import summarize_companies, find_outlier_filings
from quarterbook.operators.warehouse_reports import (
    find_above_market_operators,
    find_fastest_growth,
)
from quarterbook.plans import dashboard, warehouse
from tests.support.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.support.tables import make_ledger_rows, registry, tax_id, write_inputs

FACT_SCHEMA = "operator_id int, year int, quarter string, amount decimal(15,2)"


def dimension(spark, *names):
    return spark.createDataFrame(enumerate(names), "operator_id int, legal_name string")


def build_name_searches(spark, patterns):
    requests = [
        (request_id, "legal_name", pattern)
        for request_id, pattern in enumerate(patterns)
    ]
    return build_anchored_searches(
        spark.createDataFrame(
            requests, "request_id long, column_name string, pattern string"
        )
    )


def is_one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    return any(
        longer[:index] + longer[index + 1 :] == shorter for index in range(len(longer))
    )


def test_similar_names_match_brute_force(spark, like_a_cluster):
    rng = Random(6)
    names = ["".join(rng.choices("abÉ😀 ", k=rng.randrange(5))) for _ in range(150)]
    for length in (63, 64, 65, 128, 200):
        base = "".join(rng.choices("AB", k=length))
        for index in (0, 62, 63, 64, length - 1, length):
            head, tail = base[:index], base[index:]
            names += [
                base,
                head + tail[1:],
                f"{head}😀{tail}",
                f"{head}É{tail[1:]}",
                head + tail[1::-1] + tail[2:],
            ]
    first_rows = {
        name.strip(" ").upper(): row_no
        for row_no, name in reversed(list(enumerate(names)))
    }
    pairs = combinations(sorted(filter(None, first_rows)), 2)
    expected = [
        (a, b, first_rows[a], first_rows[b])
        for a, b in pairs
        if is_one_edit_apart(a, b)
    ]
    names_df = spark.createDataFrame(
        enumerate([*names, None]), "row_no long, legal_name string"
    )
    assert_same_rows(find_names_one_edit_apart(names_df), expected)


def test_anchored_search_matches_regex_search(spark, like_a_cluster):
    rng = Random(12)
    names = [
        "".join(rng.choices("abABé😀 %\\", k=rng.randrange(14))) for _ in range(200)
    ]
    patterns = {
        "".join(rng.choices("aaabbbé😀 \\%_", k=rng.randrange(7))) for _ in range(200)
    }
    patterns = sorted(patterns | {name[1:].lower() for name in names[:50]})
    expected = [
        (search_id, str(operator_id))
        for search_id, pattern in enumerate(patterns)
        for operator_id, name in enumerate(names)
        if re.search(
            re.escape(pattern).replace("%", ".*").replace("_", "."), name.lower()
        )
    ]
    operators_df = spark.createDataFrame(
        [(str(operator_id), "", name, "", 0) for operator_id, name in enumerate(names)],
        "operator_id string, tax_id string, legal_name string, state string, amount int",
    )
    matches_df = find_matching_operators(
        build_searchable_operators(operators_df), build_name_searches(spark, patterns)
    )
    assert_same_rows(matches_df.select("search_id", "operator_id"), expected)


def test_searches_are_not_anchored_on_shared_ngrams(spark):
    anchors_df = build_name_searches(
        spark, [f"cooperativa medica {n}%ltda" for n in range(100, 400)]
    ).select("gram")
    assert anchors_df.distinct().count() == 300


@pytest.mark.parametrize(
    "ends",
    [range(-30, 30), range(-30, 1), range(-30, 0)],
    ids=["any", "no gains", "negative"],
)
def test_growth_ranking_with_multiple_facts_per_operator(spark, ends):
    rng = Random(9)
    start_facts = [
        (n % 3, 2025, "1T", Decimal(rng.randrange(-2, 40))) for n in range(60)
    ]
    end_facts = [(n % 3, 2025, "3T", Decimal(rng.choice(ends))) for n in range(60)]
    pairs = [
        (s[0], s[3], e[3])
        for s in start_facts
        for e in end_facts
        if s[0] == e[0] and s[3] > 0
    ]
    pairs.sort(key=lambda pair: (-Fraction(pair[2]) / Fraction(pair[1]), pair))
    result_df = find_fastest_growth(
        spark.createDataFrame(start_facts + end_facts, FACT_SCHEMA),
        dimension(spark, "A", "B", None),
    )
    assert (
        collect_rows(
            result_df.orderBy("position").select(
                "operator_id", "start_amount", "end_amount"
            )
        )
        == pairs[:5]
    )


def test_growth_ranking_is_exact_and_percentage_is_null_on_overflow(spark):
    max_amount = Decimal("9999999999999.99")
    cent = Decimal("0.01")
    pairs = [
        (max_amount - cent, max_amount),
        (max_amount - 2 * cent, max_amount - cent),
        (cent, max_amount),
        (200, 200 - cent),
    ]
    facts = [
        (n, 2025, quarter, Decimal(a))
        for n, pair in enumerate(pairs)
        for quarter, a in zip(("1T", "3T"), pair)
    ]
    result_df = find_fastest_growth(
        spark.createDataFrame(facts, FACT_SCHEMA), dimension(spark, *"ABCD")
    )
    assert collect_rows(result_df.select("operator_id", "growth_pct")) == [
        (2, None),
        (1, 0),
        (0, 0),
        (3, -cent),
    ]


def test_above_market_sort_is_case_and_accent_insensitive(spark):
    names = ["low", "Zeta", "beta", "Álfa", "CASA", "zulu"]
    facts = [
        (n, 2025, quarter, Decimal(10 if n else 0))
        for n in range(6)
        for quarter in ("1T", "2T")
    ]
    facts += [(5, 2025, "1T", Decimal(10))]
    result_df = find_above_market_operators(
        spark.createDataFrame(facts, FACT_SCHEMA), dimension(spark, *names)
    )
    assert [row.legal_name for row in result_df.collect()] == [
        "zulu",
        "Álfa",
        "beta",
        "CASA",
        "Zeta",
    ]


@pytest.mark.parametrize(
    "name", ["constraint_violations", "build_warehouse", "state_distribution"]
)
def test_warehouse_jobs_handle_amount_overflow(spark, tmp_path, name):
    lines = [("1T2025/a.csv", "1", "4", "9" * 16)] * 3 + [
        ("extra/a.csv", "99999999999", "4", "1e13")
    ]
    lines += [(f"{quarter}T2025/a.csv", "2", "4", "9" * 13) for quarter in (1, 2)]
    operators = registry(
        *(
            (key, tax_id(n), key, None, key)
            for n, key in enumerate(["1", "2", "99999999999"])
        )
    )
    input_dir = write_inputs(
        tmp_path, ledger_lines=make_ledger_rows(*lines), registry_rows=operators
    )
    assert_matches_sql(getattr(warehouse, name)(spark, input_dir), name, input_dir)


def test_equal_amounts_have_zero_stddev_regardless_of_partitioning(
    spark, like_a_cluster
):
    detail_df = spark.range(0, 700, 1, 7).selectExpr(
        "string(id) AS source_file",
        "string(id % 30) AS legal_name",
        "CAST(1234567.89 + id % 30 * 0.07 AS decimal(38,2)) AS amount",
        *(f"'x' AS {name}" for name in ("operator_id", "year", "quarter", "state")),
    )
    assert {row.stddev for row in summarize_companies(detail_df).collect()} == {0.0}
    assert find_outlier_filings(detail_df).isEmpty()


@pytest.mark.parametrize("end_rows", [0, 6, 1000])
def test_sigma_clipping_matches_brute_force(spark, end_rows):
    rng = Random(7)
    periods = {
        "skewed": [round(rng.lognormvariate(8, 1.2)) for _ in range(200)],
        "both sides": [
            round(rng.gauss(0, 100) * rng.choice([1] * 9 + [30])) for _ in range(150)
        ],
        "many equal": [500] * 100 + [90_000] * 8,
        "on the limit": [0] * 17 + [-300, 300],
        "single": [12],
    }
    expected = []
    for label, cents in periods.items():
        values, iterations = [Fraction(value, 100) for value in cents], 0
        while True:
            sample_mean, sample_var = mean(values), (
                variance(values) if len(values) > 1 else 0
            )
            inliers = [
                value
                for value in values
                if (value - sample_mean) ** 2 <= 9 * sample_var
            ]
            if inliers == values:
                break
            values, iterations = inliers, iterations + 1
        expected.append(
            (
                "2025",
                label,
                len(cents),
                len(values),
                iterations,
                float(sample_mean),
                float(sample_var) ** 0.5,
            )
        )
    rows = [
        ("2025", label, str(n), Decimal(c) / 100)
        for label, cents in periods.items()
        for n, c in enumerate(cents)
    ]
    serving_df = spark.createDataFrame(
        rows, "year string, quarter string, operator_id string, amount decimal(38,2)"
    )
    assert_same_rows(compute_clipped_means(serving_df, end_rows=end_rows), expected)


@pytest.mark.parametrize(("deepest_page", "range_sorted"), [(10, []), (11, [1100])])
def test_only_listings_with_deep_pagination_are_range_sorted(
    spark, tmp_path, monkeypatch, deepest_page, range_sorted
):
    request_params = [
        (1, 10, None),
        (3, 10, "asc"),
        (deepest_page, 100, "desc"),
        (10**6, 100, None),
    ]
    input_dir = write_inputs(
        tmp_path,
        ledger_lines=make_ledger_rows(
            *(("1T2025/a.csv", str(n), "41", str(n % 97)) for n in range(1100))
        ),
        registry_rows=registry(
            *((str(n), tax_id(n), f"NAME {n % 500}") for n in range(1100))
        ),
        api_requests=[
            {
                "request_id": n,
                "route": "list",
                "page_no": page_no,
                "page_size": size,
                "sort_order": order,
            }
            for n, (page_no, size, order) in enumerate(request_params)
        ],
    )
    sorted_row_counts = []
    original_sort = SortedGroups.sort

    def spy_sort(df, *args):
        sorted_row_counts.append(df.count())
        return original_sort(df, *args)

    monkeypatch.setattr(SortedGroups, "sort", spy_sort)
    assert_matches_sql(
        dashboard.answer_list_requests(spark, input_dir),
        "answer_list_requests",
        input_dir,
    )
    assert sorted_row_counts == range_sorted
