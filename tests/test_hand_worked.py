"""Small synthetic inputs with hand-computed results, to catch bugs shared by a job and its reference SQL."""

from datetime import UTC, datetime
from decimal import Decimal

import pytest

from quarterbook.jobs import JOBS
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.tables import (
    make_change_row,
    make_ledger_rows,
    registry,
    tax_id,
    write_inputs,
)

FILE = "1T2025/a.csv"
OPERATORS = registry(
    ("1", tax_id(1), "ALFA", "Cooperativa", "SP"),
    ("2", tax_id(2), "BETA", "Seguradora", "SP"),
    ("3", tax_id(3), "GAMA", "Cooperativa", "RJ"),
)
SINGLE_QUARTER_LEDGER = make_ledger_rows(
    (FILE, "1", "41", "75"), (FILE, "2", "41", "25"), (FILE, "3", "41", "40")
)


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name, **tables):
        input_dir = write_inputs(
            tmp_path / name, **{"registry_rows": OPERATORS, **tables}
        )
        result_df = JOBS[name](spark, input_dir)
        assert_matches_sql(result_df, name, input_dir)
        return result_df

    return run_job


def test_single_dot_is_flagged_as_misread_unless_thousands_separator(run):
    misread = {
        "1234.56": (123456, "1234.56"),
        "1234.567": (1234567, "1234.57"),
        "1234.5678": (12345678, "1234.57"),
    }
    misread |= {"0.125": (125, "0.13"), "1.5e3": (15000, "1500"), " -.5": (-5, "-0.5")}
    raw_amounts = [
        *misread,
        "1.234",
        "-123.456",
        "1.234,56",
        "1.234.567",
        "12,5",
        "v1.2",
    ]
    lines = make_ledger_rows(
        *((FILE, str(n), "41", raw) for n, raw in enumerate(raw_amounts))
    )
    result_df = run("misread_amounts", ledger_lines=lines).select(
        "operator_id", "amount", "likely_amount"
    )
    assert_same_rows(
        result_df,
        [
            (str(n), parsed, Decimal(intended))
            for n, (parsed, intended) in enumerate(misread.values())
        ],
    )


def test_operator_id_is_recovered_only_if_match_is_unambiguous(run):
    operators = registry(
        *(
            (key,)
            for key in (
                "005711",
                "571100",
                "057115",
                "000123",
                "123000",
                "000456",
                "789000",
            )
        )
    )
    raw_ids = [
        "5711.00",
        "5711.0",
        "5711",
        "5.711",
        "5711.5",
        "123.000",
        "456.000",
        "789.000",
        "571.100.0",
        "005711",
    ]
    lines = make_ledger_rows(*((FILE, raw, "41", "1") for raw in raw_ids))
    result_df = run("misread_operator_ids", ledger_lines=lines, registry_rows=operators)
    expected = [(raw, "005711") for raw in raw_ids[:4]]
    expected += [("456.000", "000456"), ("789.000", "789000"), ("571.100.0", "571100")]
    assert_same_rows(
        result_df.select("raw_operator_id", "likely_operator_id"), expected
    )


def test_logged_list_requests(run):
    request_params = [
        {"sort_order": "asc", "page_size": 2, "page_no": 2},
        {"term": "a_a"},
        {"page_no": 2},
        {"term": "zeta"},
    ]
    request_log = [
        {"request_id": n, "route": "list", **params}
        for n, params in enumerate(request_params)
    ]
    responses_df = run(
        "answer_list_requests",
        ledger_lines=SINGLE_QUARTER_LEDGER,
        api_requests=request_log * 2,
    )
    expected = [(0, 3, "ALFA", 3), (1, 1, "GAMA", 1), (2, 0, None, 3), (3, 0, None, 0)]
    assert_same_rows(
        responses_df.select("request_id", "position", "legal_name", "match_count"),
        expected,
    )


def test_expense_cube(run):
    cube_df = run("expense_cube", ledger_lines=SINGLE_QUARTER_LEDGER).where(
        "period_label = '*'"
    )
    expected = [
        ("*", "*", 3, 140),
        ("SP", "*", 2, 100),
        ("RJ", "*", 1, 40),
        ("*", "Cooperativa", 2, 115),
    ]
    expected += [("*", "Seguradora", 1, 25), ("SP", "Seguradora", 1, 25)]
    expected += [("SP", "Cooperativa", 1, 75), ("RJ", "Cooperativa", 1, 40)]
    assert_same_rows(
        cube_df.select("state", "modality", "companies", "total"), expected
    )


def test_subtotals_are_reconciled_with_leaf_accounts_and_excluded_from_rollup(run):
    accounts = [
        ("4", "60"),
        ("41", "31"),
        ("4.1.1.1", "10"),
        ("4121", "20"),
        ("42", "30"),
    ]
    lines = make_ledger_rows(
        *((FILE, "1", *account) for account in accounts), (FILE, "2", "41", "5")
    )
    assert_same_rows(
        run("subtotal_mismatches", ledger_lines=lines), [(FILE, "1", "41", 31, 30, 1)]
    )
    rollup_df = run("account_rollup", ledger_lines=lines).drop("year", "quarter")
    assert_same_rows(
        rollup_df,
        [("4", 65, 2), ("41", 35, 2), ("411", 10, 1), ("412", 20, 1), ("42", 30, 1)],
    )


def test_market_concentration(run):
    result_df = run("market_concentration", ledger_lines=SINGLE_QUARTER_LEDGER).drop(
        "year", "quarter"
    )
    assert_same_rows(
        result_df, [("SP", 2, 100, 0.625, 1.0, 2), ("RJ", 1, 40, 1.0, 1.0, 1)]
    )


def test_expenses_carry_over_through_chained_renumberings(run):
    changes = [
        make_change_row(1, "renumber", "1", new_operator_id="9"),
        make_change_row(2, "renumber", "9", new_operator_id="3"),
    ]
    result_df = run(
        "carry_over_expenses",
        ledger_lines=SINGLE_QUARTER_LEDGER,
        registry_changes=changes,
    )
    assert_same_rows(
        result_df.drop("year", "quarter"), [("2", 25, 0, 0), ("3", 115, 1, 75)]
    )


def test_operator_state_is_resolved_as_of_quarter_start(run):
    april = datetime(2025, 4, 1)
    may = datetime(2025, 5, 1)
    relocations = [
        ("1", "ALFA", "RJ", april),
        ("1", "ALFA", "RJ", may),
        ("3", "GAMA", "MG", may),
    ]
    changes = [
        make_change_row(
            n,
            "upsert",
            operator_id,
            changed_at.replace(tzinfo=UTC),
            legal_name=name,
            modality="Cooperativa",
            state=state,
        )
        for n, (operator_id, name, state, changed_at) in enumerate(relocations)
    ]
    history_df = run("operator_attribute_history", registry_changes=changes).drop(
        "legal_name", "modality"
    )
    versions = [
        ("1", 1, "SP", None, april),
        ("1", 2, "RJ", april, None),
        ("2", 1, "SP", None, None),
    ]
    assert_same_rows(
        history_df, [*versions, ("3", 1, "RJ", None, may), ("3", 2, "MG", may, None)]
    )

    lines = [line | {"source_file": "2T2025/a.csv"} for line in SINGLE_QUARTER_LEDGER]
    by_state_df = run(
        "expenses_by_state_as_of", ledger_lines=lines, registry_changes=changes
    )
    assert_same_rows(
        by_state_df, [(april.date(), "SP", 1, 25, 0), (april.date(), "RJ", 2, 115, 1)]
    )
