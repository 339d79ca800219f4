"""Tests for the account tree jobs on synthetic filings, covering edge cases and shuffle volume."""

import pytest

from quarterbook.jobs import JOBS
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.plans import executed_stages
from tests.support.tables import make_ledger_rows, registry, tax_id, write_inputs

FILE = "1T2025/a.csv"
MAX_CENTS = 9_999_999_999_999_999


def operators(*ids):
    return registry(*((operator_id, tax_id(n)) for n, operator_id in enumerate(ids)))


def get_rollup_stages(spark, data_dir):
    with executed_stages(spark) as stages:
        rollup = JOBS["account_rollup"](spark, data_dir).toArrow()
    assert_matches_sql(rollup, "account_rollup", data_dir)
    return stages


@pytest.fixture(scope="module")
def odd_filings(tmp_path_factory):
    nested_accounts = [
        ("4", "1"),
        ("41", "2"),
        ("41", "2"),
        ("4111", "3"),
        ("4111", "3"),
        ("41111", "10"),
        ("4.1.1.1.1", "10"),
    ]
    lines = [
        (FILE, "1", *line)
        for line in (*nested_accounts, ("4112", "5"), ("42", None), (None, "7"))
    ]
    lines += [
        (FILE, "2", "4111", "100"),
        (FILE, "2", "411", "90"),
        (FILE, "2", "43", "8"),
        (FILE, "2", "4391", "x"),
    ]
    lines += [(FILE, None, "4", "1000"), (None, "1", "44", "1"), (FILE, "9", "45", "1")]
    lines += [
        ("1T2025/b.csv", "1", "46", "1"),
        *[("2T2025/a.csv", "1", "4", str(MAX_CENTS))] * 20,
    ]
    folder = tmp_path_factory.mktemp("filings")
    return write_inputs(
        folder,
        ledger_lines=make_ledger_rows(*lines),
        registry_rows=operators("1", "2", None, "1"),
    )


def test_rollup_handles_nulls_duplicates_and_nested_subtotals(
    spark, odd_filings, like_a_cluster
):
    q1_rows = [
        ("4", 1125, 3),
        ("41", 125, 2),
        ("411", 125, 2),
        ("42", 0, 1),
        ("43", 0, 1),
        ("439", 0, 1),
    ]
    expected = [*(("1T", *row) for row in q1_rows), ("2T", "4", 20 * MAX_CENTS, 1)]
    assert_same_rows(JOBS["account_rollup"](spark, odd_filings).drop("year"), expected)


@pytest.mark.parametrize("name", ["leaf_expense_totals", "subtotal_mismatches"])
def test_audits_handle_nulls_duplicates_and_nested_subtotals(
    spark, odd_filings, like_a_cluster, name
):
    assert_matches_sql(JOBS[name](spark, odd_filings), name, odd_filings)


def test_rollup_does_not_shuffle_lines_once_per_level(spark, tmp_path):
    ids = [str(n) for n in range(200)]
    lines = make_ledger_rows(
        *(
            (FILE, operator_id, f"4{group}1101", "1")
            for operator_id in ids
            for group in range(10)
        )
    )
    stages = get_rollup_stages(
        spark, write_inputs(tmp_path, ledger_lines=lines, registry_rows=operators(*ids))
    )
    assert max(stage.shuffleWriteRecords() for stage in stages) <= len(lines)


def test_large_filing_is_pre_aggregated_before_shuffle(spark, tmp_path):
    lines = make_ledger_rows(*((FILE, "1", f"4{n % 5}1101", "1") for n in range(5000)))
    stages = get_rollup_stages(
        spark, write_inputs(tmp_path, ledger_lines=lines, registry_rows=operators("1"))
    )
    assert max(stage.shuffleWriteRecords() for stage in stages) < 100
