"""Tests for restated archives, tax ID corrections, dashboard view freshness and warehouse reconciliation."""

import pytest

from quarterbook.operators import dashboard
from quarterbook.plans import collection, consolidation, quality, refresh, warehouse
from quarterbook.plans.dashboard import list_operators
from quarterbook.sinks.serving import publish_dashboard_views, read_dashboard_views
from quarterbook.sources.file_tree import FileTree
from tests.support.compare import assert_same_rows, get_file_mtimes, collect_rows
from tests.support.plans import executed_steps
from tests.support.tables import (
    append_rows,
    make_change_row,
    make_download_row,
    files,
    make_ledger_rows,
    make_page_row,
    registry,
    tax_id,
    write_inputs,
    make_zip,
)

ROOT = "https://portal.example.org/balancos/"
FOLDER = "portal.example.org/balancos/"


def make_statement_csv(**amounts):
    return "REG_ANS;CONTA;VALOR\n" + "".join(
        f"{name[1:]};41;{amount}\n" for name, amount in amounts.items()
    )


@pytest.fixture
def restated(tmp_path):
    """Write inputs where Q1 is restated, Q2 is unchanged, Q3 has a corrupt archive and Q4 is new."""
    archives = {
        1: make_zip([("new.csv", make_statement_csv(n1=10, n2=25, n4=0))]),
        2: make_zip([("old.csv", make_statement_csv(n1=10, n2=20, n3=30))]),
        3: b"not an archive",
        4: make_zip([("new.csv", make_statement_csv(n1=4))]),
    }
    return write_inputs(
        tmp_path / "input",
        listing_pages=[
            make_page_row(ROOT, "2024/"),
            make_page_row(f"{ROOT}2024/", *(f"{n}T2024.zip" for n in archives)),
        ],
        zip_downloads=[
            make_download_row(f"{ROOT}2024/{n}T2024.zip", archive)
            for n, archive in archives.items()
        ],
        landed_files=files(
            {
                f"{FOLDER}{n}T2024/old.csv": make_statement_csv(n1=10, n2=20, n3=30)
                for n in (1, 2, 3)
            }
        ),
        registry_files=files(
            {"all.csv": f"REGISTRO_ANS;CNPJ;RAZAO\n2;{tax_id(2)};BETA\n"}
        ),
    )


def list_landed_paths(tree: FileTree):
    return sorted(
        row.source_file.removeprefix(FOLDER) for row in tree.files().collect()
    )


def test_restated_folder_overwrite_is_complete_and_idempotent(
    spark, restated, catalog, stop_at_commit
):
    with stop_at_commit("restated_expenses", after=True):
        collection.recollect_restated_quarters(spark, restated, catalog.root)
    assert list_landed_paths(catalog.landing_area) == [
        f"{n}T2024/old.csv" for n in (1, 2, 3)
    ]

    mtimes_per_run = []
    for q1_outcome in ("replaced", "unchanged"):
        changes_df = collection.recollect_restated_quarters(
            spark, restated, catalog.root
        )
        assert_same_rows(
            changes_df.select(
                "operator_id", "quarter", "change", "old_amount", "new_amount"
            ),
            [
                ("2", "1T", "changed", 20, 25),
                ("3", "1T", "removed", 30, None),
                ("4", "1T", "added", None, 0),
            ],
        )
        outcomes_df = (
            catalog["reports/recollection"].read().orderBy("period").select("outcome")
        )
        assert collect_rows(outcomes_df) == [
            (q1_outcome,),
            ("unchanged",),
            ("corrupt",),
        ]
        mtimes_per_run.append(get_file_mtimes(catalog.landing_area.path))
    assert mtimes_per_run[0] == mtimes_per_run[1]

    append_rows(
        restated,
        "landed_files",
        files({f"{FOLDER}1T2024/z.csv": make_statement_csv(n2=99)}),
    )
    serving_df = refresh.expense_etl_from_files(spark, restated, catalog.root)
    assert_same_rows(
        serving_df.select("quarter", "amount"), [("1T", 25), ("2T", 20), ("3T", 20)]
    )
    assert list_landed_paths(catalog.landing_area)[:3] == [
        "1T2024/new.csv",
        "1T2024/z.csv",
        "2T2024/old.csv",
    ]


@pytest.fixture
def tables(tmp_path):
    """Write inputs where operators 01 and 2 share a tax ID, 3 has an invalid one, and 4 and 5 are unregistered."""
    lines = [
        ("1T2025/a.csv", "01", 100),
        ("1T2025/b.csv", "01", 20),
        ("extra/a.csv", "01", 3),
    ]
    lines += [("1T2025/a.csv", "2", 50)]
    lines += [
        ("1T2025/a.CSV", "3", 7),
        ("1T2025/b.csv", "3", 8),
        ("1T2025/a.csv", "4", 9),
        ("1T2025/a.csv", "5", 1),
    ]
    return write_inputs(
        tmp_path / "input",
        ledger_lines=make_ledger_rows(
            *((path, operator, "41", str(amount)) for path, operator, amount in lines)
        ),
        registry_rows=registry(
            ("2", tax_id(1, masked=True), "BETA"),
            ("01", tax_id(1), "ALFA"),
            ("3", "bad", "GAMA"),
        ),
    )


@pytest.mark.parametrize(
    "table", ["replayed_expenses", "serving/expenses", "quarantine/expenses"]
)
def test_interrupted_replay_recovers_without_data_loss_or_duplicates(
    spark, tables, tmp_path, catalog, stop_at_commit, table
):
    assert {
        row.outcome
        for row in quality.replay_rejected_expenses(
            spark, tables, catalog.root
        ).collect()
    } == {"held"}
    existing_rows = collect_rows(catalog["serving/expenses"].read())

    corrections = [
        make_change_row(1, "upsert", "3", tax_id=tax_id(3)),
        make_change_row(2, "upsert", "5", tax_id="1"),
    ]
    corrections += [
        make_change_row(3, "upsert", "4", tax_id=tax_id(4)),
        make_change_row(4, "delete", "4"),
    ]
    corrections_only_dir = tmp_path / "corrections"
    append_rows(corrections_only_dir, "registry_changes", corrections)
    with stop_at_commit(table, after=True):
        quality.replay_rejected_expenses(spark, str(corrections_only_dir), catalog.root)
    replayed_df = quality.replay_rejected_expenses(
        spark, str(corrections_only_dir), catalog.root
    )

    expected_outcomes = [(7, "discarded"), (8, "published"), (9, "held"), (1, "held")]
    assert_same_rows(replayed_df.select("amount", "outcome"), expected_outcomes)
    assert_same_rows(
        catalog["quarantine/expenses"].read().select("operator_id"), [("4",), ("5",)]
    )
    inserted_row = (
        "3",
        "2025",
        "1T",
        "1T/2025",
        8,
        tax_id(3),
        tax_id(3),
        "DESCONHECIDA",
        "ND",
        "BR",
        "1T2025/b.csv",
    )
    for name in ("serving/expenses", "serving/expense_history"):
        assert_same_rows(catalog[name].read(), [*existing_rows, inserted_row])


def test_reconciliation_explains_differences_and_reports_missing_fact(
    spark, tables, catalog
):
    expected = [("01", 103, 20, 3, 0, 50, 170), ("2", 50, 0, 0, 50, 0, 0)]
    assert_same_rows(
        warehouse.reconcile_warehouse(spark, tables, catalog.root), expected
    )
    assert catalog["reports/unbalanced_operators"].read().isEmpty()

    fact_table = catalog["warehouse/fact_expense"]
    fact_table.replace(fact_table.read().where("amount != 20"))
    warehouse.reconcile_warehouse(spark, tables, catalog.root)
    assert collect_rows(catalog["reports/unbalanced_operators"].read()) == [
        ("01", 103, 150, -20)
    ]


def test_dashboard_views_match_live_queries_and_are_never_stale(
    spark, odd_dir, tables, catalog, stop_at_commit
):
    serving_df = consolidation.publish_serving_tables(spark, odd_dir, catalog.root)
    with stop_at_commit("serving/companies"):
        publish_dashboard_views(catalog)
    assert read_dashboard_views(catalog) is None
    publish_dashboard_views(catalog)
    views = read_dashboard_views(catalog)

    for params in [
        {},
        {"page_no": 2, "page_size": 3, "sort_order": "desc"},
        {"page_no": 900},
        {"term": "a"},
    ]:
        assert collect_rows(views.list_operators(**params)) == collect_rows(
            dashboard.list_operators(serving_df, **params)
        )
    sample_tax_id = serving_df.first().tax_id
    assert collect_rows(views.operator_detail(sample_tax_id)) == collect_rows(
        dashboard.operator_detail(serving_df, sample_tax_id)
    )

    with executed_steps(spark) as steps:
        (empty_page_row,) = list_operators(spark, catalog.root, page_no=900).collect()
    assert (empty_page_row.position, empty_page_row.match_count) == (
        0,
        serving_df.select("tax_id").distinct().count(),
    )
    assert not any(
        step.startswith("Exchange") or "Aggregate" in step.split()[0] for step in steps
    )

    consolidation.publish_serving_tables(spark, tables, catalog.root)
    assert read_dashboard_views(catalog) is None
