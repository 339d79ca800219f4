"""Checks on every physical plan the jobs execute, including plans for intermediate writes."""

import re

import pytest

from quarterbook.jobs import JOBS
from tests.support.plans import executed_steps

# Jobs that run Python on the executors, for file handling or for one step of an iterative algorithm.
JOBS_USING_PYTHON = {
    *(
        "quarterly_refresh",
        "expense_etl_from_files",
        "expand_archives",
        "collect_recent_filings",
        "collection_report",
    ),
    *(
        "refresh_dashboard_answers",
        "recollect_restated_quarters",
        "operator_groups",
        "clipped_market_mean",
    ),
}
# Jobs that scan amounts twice: for a backfill and an update over different files, or at two grains.
JOBS_READING_AMOUNTS_TWICE = {
    "merge_restated_filings",
    "incremental_summary_refresh",
    "account_rollup",
}


@pytest.mark.parametrize("name", JOBS)
def test_plans_avoid_unscalable_operations(run_on_odd_rows, name):
    _, steps = run_on_odd_rows(name)
    node_types = {step.split()[0] for step in steps}
    ledger_scans = [
        step
        for step in steps
        if step.startswith("Scan parquet") and "ledger_lines" in step
    ]

    assert "Scan" in node_types
    assert not node_types & {
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
        "ArrowEvalPython",
    }
    assert any(
        "Arrow" in node_type or "Pandas" in node_type for node_type in node_types
    ) == (name in JOBS_USING_PYTHON)
    assert not any("description" in scan for scan in ledger_scans)
    assert sum("amount_raw" in scan for scan in ledger_scans) <= (
        2 if name in JOBS_READING_AMOUNTS_TWICE else 1
    )


@pytest.mark.parametrize("name", sorted(JOBS.keys() - {"top_growth"}))
def test_ledger_filters_do_not_recompute_cleaning_expressions(run_on_odd_rows, name):
    """Only a filter on a few quarters is selective enough to justify computing period labels first."""
    _, steps = run_on_odd_rows(name)
    line_filters = [
        step
        for step in steps
        if step.startswith("Filter") and "StartsWith(account" in step
    ]
    assert not any("RLIKE" in step or "upper(" in step for step in line_filters)


def test_fact_ids_are_assigned_after_last_shuffle(run_on_odd_rows):
    _, steps = run_on_odd_rows("load_expense_fact")
    assert any("AS expense_id" in step for step in steps)
    assert not any(
        step.startswith("Exchange") and "expense_id" in step for step in steps
    )


def test_file_totals_use_predicate_pushdown_and_one_shuffle(run_on_odd_rows):
    _, steps = run_on_odd_rows("file_totals")
    (scan,) = [
        step
        for step in steps
        if step.startswith("Scan parquet") and "ledger_lines" in step
    ]
    assert re.search(r"PushedFilters:.*StringStartsWith\(account,4\)", scan)
    assert sum(step.startswith("Exchange") for step in steps) == 1


def test_incremental_refresh_scans_only_time_range_of_new_files(run_on_odd_rows):
    _, steps = run_on_odd_rows("incremental_summary_refresh")
    scans = [
        step
        for step in steps
        if step.startswith("Scan parquet") and "amount_raw" in step
    ]
    assert len(scans) == 2
    assert all("GreaterThanOrEqual(landed_at" in scan for scan in scans)


def test_quarter_filter_prunes_fact_partitions(spark, odd_dir):
    facts_df = JOBS["load_expense_fact"](spark, odd_dir)
    with executed_steps(spark) as steps:
        facts_df.where("year = 2025 AND quarter = '1T'").collect()
    assert any(re.search(r"PartitionFilters:.*2025.*1T", step) for step in steps)


def test_warehouse_load_scans_csv_export_once(run_on_odd_rows):
    _, steps = run_on_odd_rows("load_expense_fact")
    assert sum(step.startswith("Scan csv") for step in steps) == 1


def test_summary_is_range_sorted_once(run_on_odd_rows):
    _, steps = run_on_odd_rows("operator_state_report")
    assert (
        sum(
            step.startswith("Exchange") and "rangepartitioning" in step
            for step in steps
        )
        == 1
    )
