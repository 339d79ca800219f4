"""Operator search on synthetic data: edge-case IDs and names, and the number of shuffles by operator."""

import re

from quarterbook.plans.dashboard import search_operators_by_text
from tests.support.compare import assert_same_rows
from tests.support.tables import make_ledger_rows, registry, tax_id, write_inputs


def test_totals_and_registry_are_each_shuffled_by_operator_once(run_on_odd_rows):
    _, steps = run_on_odd_rows("search_operators_by_text")
    operator_shuffles = [
        step
        for step in steps
        if re.search(r"hashpartitioning\((coalesce\()?operator_id#", step)
    ]
    assert sum("quarter#" not in step for step in operator_shuffles) == 2


def test_handles_null_and_duplicate_ids_names_and_amounts(
    spark, tmp_path, like_a_cluster
):
    lines = [
        ("1T2025/a.csv", operator_id, "41", "5")
        for operator_id in ("1", "1", "1.0", "2", "3", "9", None, "x")
    ]
    lines += [
        ("1T2025/b.csv", "1", "41", "100"),
        ("2T2025/a.csv", "1", "41", None),
        (None, "1", "41", "1000"),
    ]
    operators = [
        ("1", tax_id(1), "ALFA"),
        ("1", tax_id(7), "ALFA 2"),
        ("2", tax_id(1), "BETA"),
        ("3", None, "GAMA"),
    ]
    operators += [(None, tax_id(4), None), ("5", tax_id(5), "DELTA")]
    input_dir = write_inputs(
        tmp_path,
        ledger_lines=make_ledger_rows(*lines),
        registry_rows=registry(*operators),
    )
    matches_df = search_operators_by_text(
        spark, input_dir, [("razao", "a"), ("razao", "beta")]
    )
    expected = [
        ("a", "1", "ALFA", 20),
        ("a", "", "DESCONHECIDA", 10),
        ("beta", "2", "BETA", 5),
    ]
    assert_same_rows(
        matches_df.select("term", "operator_id", "legal_name", "total"), expected
    )
