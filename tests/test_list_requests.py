"""List responses for a synthetic request log: edge-case requests and the number of scans Spark performs."""

from decimal import Decimal
from itertools import product

from quarterbook.core.storage import materialize
from quarterbook.operators.requests import build_list_responses, parse_list_requests
from quarterbook.operators.search import build_anchored_searches
from quarterbook.plans.dashboard import answer_list_requests
from quarterbook.sinks.catalog import Catalog
from quarterbook.sources.inputs import read_input
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.plans import executed_stages, executed_steps
from tests.support.tables import make_ledger_rows, registry, tax_id, write_inputs

FILE = "1T2025/a.csv"


def make_request_log(*request_params):
    return [
        {"request_id": n, "route": "list", **params}
        for n, params in enumerate(request_params)
    ]


def test_request_log_is_scanned_once(run_on_odd_rows):
    _, steps = run_on_odd_rows("answer_list_requests")
    assert (
        sum(
            step.startswith("Scan parquet") and "api_requests" in step for step in steps
        )
        == 1
    )


def test_anchor_selection_scans_materialized_requests_once(spark):
    requests = [(1, "legal_name", "alfa"), (2, "legal_name", "alfa"), (3, "state", "")]
    requests_df = materialize(
        spark.createDataFrame(
            requests, "request_id long, column_name string, pattern string"
        )
    )
    with executed_stages(spark) as stages:
        searches = build_anchored_searches(requests_df).collect()
    assert {(search.search_id, search.gram) for search in searches} == {
        (1, "alfa"),
        (3, ""),
    }
    assert sum(stage.inputRecords() for stage in stages) == len(requests)


def test_handles_null_duplicate_and_invalid_requests(spark, tmp_path):
    requests = make_request_log(
        {},
        {"term": ""},
        {"term": "alfa"},
        {"page_no": 0},
        {"search_field": "nome"},
        {"sort_order": ""},
    )
    input_dir = write_inputs(
        tmp_path / "input",
        ledger_lines=make_ledger_rows((FILE, "1", "41", "5"), (FILE, None, "41", None)),
        registry_rows=registry(
            ("1", tax_id(1), "ALFA"), ("1", tax_id(2), "BETA"), (None, tax_id(3))
        ),
        api_requests=[*requests, *requests, {"request_id": 9}],
    )
    output_dir = str(tmp_path / "output")
    assert_matches_sql(
        answer_list_requests(spark, input_dir, output_dir),
        "answer_list_requests",
        input_dir,
    )
    invalid_df = Catalog(spark, output_dir)["reports/invalid_requests"].read()
    assert_same_rows(
        invalid_df, [(3, "page_no"), (4, "search_field"), (5, "sort_order")]
    )


def test_listings_up_to_1000_rows_share_one_scan(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path,
        ledger_lines=make_ledger_rows(
            *((FILE, str(n), "41", str(n * n)) for n in range(300))
        ),
        registry_rows=registry(*((str(n), tax_id(n), f"{n} SA") for n in range(300))),
        api_requests=make_request_log(
            {},
            {"page_no": 5, "sort_order": "asc"},
            {"page_no": 25, "sort_order": "desc"},
        ),
    )
    responses_df = answer_list_requests(spark, input_dir)
    with executed_steps(spark) as steps:
        arrow_table = responses_df.toArrow()
    assert_matches_sql(arrow_table, "answer_list_requests", input_dir)
    assert (
        sum(step.startswith("Scan parquet") and "legal_name" in step for step in steps)
        == 1
    )


def test_pagination_is_correct_at_any_cutoff_within_a_sort_bucket(
    spark, tmp_path, like_a_cluster
):
    names = [None, "", "A", "AB", "AB", "ABC", "Ab", "B", "É", "😀", "😀😀a", "😀😀"]
    amounts = [
        "0",
        "-0.01",
        "0.01",
        None,
        "-900",
        "-1000",
        "7",
        "7",
        "7.01",
        "1e30",
        "-1e30",
        "20",
    ]
    companies = [
        (str(n), f"{n:02}", names[n], "S" * 12, a and Decimal(a))
        for n, a in enumerate(amounts)
    ]
    schema = "operator_id string, tax_id string, legal_name string, state string, amount decimal(38,2)"
    sort_keys = {
        None: lambda company: (company[2] is not None, company[2] or ""),
        "asc": lambda company: (company[4] is not None, company[4] or 0),
        "desc": lambda company: (company[4] is not None, -(company[4] or 0)),
    }
    # Each page uses a distinct search term, so its listing ends exactly at that page.
    pages = list(product(sort_keys, range(1, 13)))
    request_params = [
        dict(term="s" * n, search_field="uf", sort_order=order, page_no=n, page_size=1)
        for order, n in pages
    ]
    requests_df = parse_list_requests(
        read_input(
            spark,
            write_inputs(tmp_path, api_requests=make_request_log(*request_params)),
            "api_requests",
        )
    )
    responses_df = build_list_responses(
        requests_df, spark.createDataFrame(companies, schema)
    )
    expected = [
        (i, n, sorted(companies, key=sort_keys[order])[n - 1][0], 12)
        for i, (order, n) in enumerate(pages)
    ]
    assert_same_rows(
        responses_df.select("request_id", "position", "operator_id", "match_count"),
        expected,
    )
