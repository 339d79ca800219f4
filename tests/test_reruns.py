"""Jobs that persist output are idempotent, recover from a failure at any commit, and handle empty input."""

import os
from dataclasses import replace
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import lit

from quarterbook.core.storage import materialize
from quarterbook.operators.arrivals import upsert_filings
from quarterbook.plans import consolidation, incremental, refresh, warehouse
from quarterbook.sinks.exports import export_detail, read_detail_export
from quarterbook.sinks.ingest import ingest_tree, aggregate_tree_statements
from quarterbook.sinks.warehouse import IntegrityError, check_integrity
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    read_export_lines,
    get_file_mtimes,
    collect_rows,
    run_sql,
)
from tests.support.tables import (
    append_rows,
    files,
    make_ledger_rows,
    registry,
    tax_id,
    write_inputs,
)

EARLY, LATE, LATER = (datetime(year, 8, 1, tzinfo=UTC) for year in (2024, 2025, 2026))
OPERATORS = registry(
    ("1", tax_id(1), "ALFA", "Cooperativa", "SP"), ("2", tax_id(2), "BETA", None, "RJ")
)


def make_statement_csv(amount):
    return f"REG_ANS;CONTA;VALOR\n1;41;{amount}\n"


def test_uncommitted_write_is_not_visible(spark, catalog, stop_at_commit):
    table = catalog["reports/invalid_requests"]
    table.replace(spark.createDataFrame([(1, "old")], table.schema))
    with stop_at_commit("invalid_requests"):
        table.replace(spark.createDataFrame([(2, "new")], table.schema), "second")
    assert collect_rows(table.read()) == [(1, "old")]
    assert not table.has_applied("second")
    table.replace(table.read().withColumn("reason", lit("derived")), "second")
    assert collect_rows(table.read()) == [(1, "derived")]
    assert table.has_applied("second")


def test_rejects_path_traversal_in_label(catalog):
    table = catalog["reports/invalid_requests"]
    with pytest.raises(ValueError):
        table.replace(table.read(), "../elsewhere")


def test_detail_export_round_trips_arbitrary_text(spark, catalog):
    rng = Random(1)

    def random_text():
        return "".join(
            rng.choices(
                ' ;""\\\n\r\t#\',é😀a\x00\N{BYTE ORDER MARK}', k=rng.randrange(5)
            )
        )

    rows = [
        (
            random_text(),
            random_text(),
            random_text(),
            random_text(),
            Decimal(rng.randint(-(10**24), 10**24)) / 100,
        )
        for _ in range(3000)
    ]
    schema = "tax_id string, legal_name string, quarter string, year string, amount decimal(38,2)"
    export_detail(spark.createDataFrame(rows, schema), catalog.detail_export)
    assert_same_rows(read_detail_export(catalog.detail_export), rows)


def test_summary_export_is_sorted_by_rank_across_part_files(
    spark, sample_dir, catalog, like_a_cluster
):
    report_df = consolidation.operator_state_report(spark, sample_dir, catalog.root)
    totals = [
        Decimal(line.split(";")[-3].replace(",", "."))
        for line in read_export_lines(catalog.summary_export)[1:]
    ]
    assert totals == [row.total for row in report_df.orderBy("position").collect()]
    assert len(catalog.summary_export.read().inputFiles()) > 1


def test_empty_input_keeps_summary_and_serving_tables_but_clears_detail(
    spark, odd_dir, empty_dir, catalog
):
    jobs = (
        consolidation.consolidate_expenses,
        consolidation.operator_state_report,
        consolidation.publish_serving_tables,
    )
    preserved_tables = [
        catalog.summary_export,
        catalog["serving/expenses"],
        catalog["serving/expense_history"],
    ]
    for job in jobs:
        job(spark, odd_dir, catalog.root)
    folders_before = [table.current_folder() for table in preserved_tables]
    for job in jobs:
        job(spark, empty_dir, catalog.root)
    assert all(folders_before)
    assert [table.current_folder() for table in preserved_tables] == folders_before
    assert read_export_lines(catalog.detail_export) == [
        "CNPJ;RazaoSocial;Trimestre;Ano;ValorDespesas"
    ]


def test_failed_write_raises_and_publishes_neither_table(spark, odd_dir, catalog):
    blocked_path = Path(catalog["serving/expense_history"].path)
    blocked_path.parent.mkdir(parents=True)
    blocked_path.write_text("a file where the table's folder should be")
    with pytest.raises(Exception, match="expense_history"):
        consolidation.publish_serving_tables(spark, odd_dir, catalog.root)
    assert catalog["serving/expenses"].current_folder() is None


def test_interrupted_refresh_recovers_on_rerun(spark, odd_dir, catalog, stop_at_commit):
    with stop_at_commit("serving/expense_history"):
        refresh.quarterly_refresh(spark, odd_dir, catalog.root)
    exported_rows = collect_rows(read_detail_export(catalog.detail_export))
    expected = collect_rows(refresh.quarterly_refresh(spark, odd_dir))
    assert_same_rows(refresh.quarterly_refresh(spark, odd_dir, catalog.root), expected)
    assert_same_rows(catalog["serving/expense_history"].read(), expected)
    assert_same_rows(read_detail_export(catalog.detail_export), exported_rows)
    assert {"used", "not_csv", "unreadable"} < {
        row.outcome for row in catalog["reports/file_intake"].read().collect()
    }


def test_refresh_reads_only_new_and_changed_files(
    spark, tmp_path, catalog, monkeypatch
):
    registry_files = files(
        {"all.csv": f"REGISTRO_ANS;CNPJ;RAZAO\n1;{tax_id(1)};ALFA\n"}
    )
    landed_files = files(
        {f"{quarter}T2024/a.csv": make_statement_csv(quarter) for quarter in (1, 2, 3)},
        LATE,
    )
    data_dir = write_inputs(
        tmp_path / "input", landed_files=landed_files, registry_files=registry_files
    )
    refresh.expense_etl_from_files(spark, data_dir, catalog.root)

    # Preserve the first file's size and mtime, so its new amount appears only if the file is reprocessed.
    same_mtime_file, corrected_file, file_to_delete = sorted(
        Path(catalog.landing_area.path).rglob("a.csv")
    )
    mtime_ns = same_mtime_file.stat().st_mtime_ns
    same_mtime_file.write_text(make_statement_csv(9))
    os.utime(same_mtime_file, ns=(mtime_ns, mtime_ns))
    corrected_file.write_text(make_statement_csv(7))
    append_rows(
        data_dir,
        "landed_files",
        files({"4T2024/backdated.csv": make_statement_csv(4)}, EARLY),
    )
    serving_df = refresh.expense_etl_from_files(spark, data_dir, catalog.root)
    assert_same_rows(
        serving_df.select("quarter", "amount"),
        [("1T", 1), ("2T", 7), ("3T", 3), ("4T", 4)],
    )

    def run_refresh():
        return refresh.process_trees(
            catalog.landing_area, catalog.registry_area, catalog
        ).select("quarter", "amount")

    file_to_delete.unlink()
    assert_same_rows(run_refresh(), [("1T", 1), ("2T", 7), ("4T", 4)])
    monkeypatch.setattr("quarterbook.sinks.ingest.__version__", "next")
    assert_same_rows(run_refresh(), [("1T", 9), ("2T", 7), ("4T", 4)])


def test_statement_aggregates_are_written_incrementally_and_survive_compaction(
    spark, catalog, stop_at_commit
):
    tree = catalog.landing_area
    table = replace(catalog.statement_tally, most_parts=2)
    catalog.statement_tally = table

    def write_landing_file(name, content):
        path = Path(tree.path) / "1T2024" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(content)

    def aggregate_amounts():
        aggregated_df = aggregate_tree_statements(
            tree, materialize(tree.files()), catalog
        )
        return sorted(
            row.amount
            for row in aggregated_df.where("operator_id IS NOT NULL").collect()
        )

    for name, content in {
        "a.csv": make_statement_csv(1),
        "b.csv": make_statement_csv(2),
        "empty.csv": "",
        "junk.csv": "x",
    }.items():
        write_landing_file(name, content)
    assert aggregate_amounts() == [1, 2]
    mtimes_before = get_file_mtimes(table.path)
    assert aggregate_amounts() == [1, 2]
    assert get_file_mtimes(table.path) == mtimes_before

    write_landing_file("c.csv", make_statement_csv(3))
    with stop_at_commit("statement_tally"):
        aggregate_amounts()
    assert aggregate_amounts() == [1, 2, 3]
    assert {
        row.source_file for row in table.read_folders(table.live_folders()[0]).collect()
    } == {"1T2024/c.csv"}

    write_landing_file("a.csv", make_statement_csv(10))
    assert aggregate_amounts() == [2, 3, 10]
    assert len(table.live_folders()) == 1


def test_warehouse_build_is_idempotent(spark, odd_dir, catalog, stop_at_commit):
    with stop_at_commit("warehouse/fact_expense", after=True):
        warehouse.build_warehouse(spark, odd_dir, catalog.root)
    assert_matches_sql(
        warehouse.build_warehouse(spark, odd_dir, catalog.root),
        "build_warehouse",
        odd_dir,
    )
    reasons = {
        row.reason for row in catalog["quarantine/dim_operator"].read().collect()
    }
    assert reasons == {"bad_key", "duplicate_key"}
    expected_violations = [
        (rules[0],)
        for rules in run_sql("offered_expenses", odd_dir)["rules"].to_pylist()
        if rules
    ]
    assert_same_rows(
        catalog["quarantine/fact_expense"].read().select("reason"), expected_violations
    )

    dim_table = catalog["warehouse/dim_operator"]
    valid_df = dim_table.read()
    for rule, invalid_df in {
        "duplicate_key": valid_df.union(valid_df),
        "no_operator": valid_df.limit(1),
    }.items():
        dim_table.replace(invalid_df)
        with pytest.raises(IntegrityError, match=rule):
            check_integrity(catalog)


def test_dimension_upsert_is_idempotent_and_does_not_rewrite_facts(
    spark, odd_dir, catalog
):
    warehouse.load_expense_fact(spark, odd_dir, catalog.root)
    fact_mtimes = get_file_mtimes(catalog["warehouse/fact_expense"].path)
    for _ in range(2):
        assert_matches_sql(
            warehouse.upsert_operator_dim(spark, odd_dir, catalog.root),
            "upsert_operator_dim",
            odd_dir,
        )
    quarantined_df = catalog["quarantine/registry_changes"].read()
    assert {row.reason for row in quarantined_df.collect()} == {
        "bad_key",
        "has_expenses",
    }
    assert get_file_mtimes(catalog["warehouse/fact_expense"].path) == fact_mtimes
    check_integrity(catalog)


@pytest.mark.parametrize("table", ["ingest/file_sums", "ingest/finished_files"])
def test_interrupted_ingest_resumes_without_data_loss_or_duplicates(
    spark, tmp_path, catalog, stop_at_commit, table
):
    data_dir = write_inputs(
        tmp_path,
        landed_files=files(
            {"1T2024/a.csv": make_statement_csv(1), "1T2024/bad.csv": ""}, EARLY
        ),
    )
    incremental.resume_file_ingest(spark, data_dir, catalog.root)
    append_rows(
        data_dir,
        "landed_files",
        files({"1T2024/late.csv": make_statement_csv(20)}, LATE),
    )
    with stop_at_commit(table):
        incremental.resume_file_ingest(spark, data_dir, catalog.root)
    append_rows(
        data_dir,
        "landed_files",
        files({"2T2025/backdated.csv": make_statement_csv(300)}, EARLY),
    )

    expected = [("1T2024/a.csv", 1, 1, 1), ("1T2024/bad.csv", 1, 0, 0)]
    expected += [("1T2024/late.csv", 2, 1, 20), ("2T2025/backdated.csv", 2, 1, 300)]
    assert_same_rows(
        incremental.resume_file_ingest(spark, data_dir, catalog.root), expected
    )
    mtimes_before = get_file_mtimes(catalog.root)
    assert_same_rows(
        incremental.resume_file_ingest(spark, data_dir, catalog.root), expected
    )
    assert get_file_mtimes(catalog.root) == mtimes_before


def test_ingest_tree_skips_processed_files(catalog):
    folder = Path(catalog.landing_area.path, "1T2025")
    folder.mkdir(parents=True)
    (folder / "a.csv").write_text(make_statement_csv(1))
    assert ingest_tree(catalog.landing_area, catalog) == 1
    (folder / "a.csv").write_text(make_statement_csv(999))
    (folder / "b.csv").write_text(make_statement_csv(2))
    assert [ingest_tree(catalog.landing_area, catalog) for _ in range(2)] == [2, None]
    sums_df = catalog.file_sums.read().select("source_file", "amount")
    assert_same_rows(sums_df, [("1T2025/a.csv", 1), ("1T2025/b.csv", 2)])


def test_merge_rewrites_only_partitions_with_newer_filings(
    spark, tmp_path, catalog, stop_at_commit
):
    initial_lines = [
        (f"{folder}/a.csv", "1", "41", "10")
        for folder in ("1T2024", "2T2024", "extra", "2024_1T")
    ]
    data_dir = write_inputs(
        tmp_path,
        ledger_lines=make_ledger_rows(*initial_lines, landed_at=EARLY),
        registry_rows=OPERATORS,
    )
    incremental.merge_restated_filings(spark, data_dir, catalog.root)
    folders_before = catalog.latest_filings.period_folders()

    restated_lines = [
        ("2T2024/b.csv", "1", "41", "10"),
        ("2T2024/b.csv", "2", "41", "7"),
        ("extra/b.csv", "1", "41", "5"),
    ]
    append_rows(
        data_dir, "ledger_lines", make_ledger_rows(*restated_lines, landed_at=LATE)
    )
    with stop_at_commit("latest_filings"):
        incremental.merge_restated_filings(spark, data_dir, catalog.root)
    assert catalog.latest_filings.period_folders() == folders_before
    folders_per_run = []
    for _ in range(2):
        merged_df = incremental.merge_restated_filings(spark, data_dir, catalog.root)
        assert_matches_sql(merged_df, "merge_restated_filings", data_dir)
        folders_per_run.append(catalog.latest_filings.period_folders())
    assert folders_per_run[0] == folders_per_run[1]
    assert len(folders_before.items() & folders_per_run[0].items()) == 2
    assert catalog.superseded() == [f"{catalog.latest_filings.path}/00000002-update-2"]

    table = catalog.latest_filings
    for period, folder in folders_per_run[0].items():
        assert (
            table.period_folders({period})
            == table.period_folders({period, "2030-1T"})
            == {period: folder}
        )
    table.merge(table.read().drop("outcome"), upsert_filings, "update-3")
    assert_matches_sql(
        table.read().drop("landed_at"), "merge_restated_filings", data_dir
    )
    assert len(catalog.superseded()) == 3


@pytest.mark.parametrize("after", [False, True])
def test_summary_refresh_applies_each_new_file_exactly_once(
    spark, tmp_path, catalog, stop_at_commit, after
):
    old_rows = make_ledger_rows(
        ("1T2024/a.csv", "1", "41", "10"),
        ("2T2024/a.csv", "1", "41", "30"),
        landed_at=EARLY,
    )
    new_rows = make_ledger_rows(
        ("1T2024/b.csv", "1", "41", "50"),
        ("1T2024/b.csv", "2", "41", "5"),
        landed_at=LATE,
    )
    data_dir = write_inputs(
        tmp_path / "all", ledger_lines=old_rows, registry_rows=OPERATORS
    )
    backfilled_df = incremental.incremental_summary_refresh(
        spark, data_dir, catalog.root
    )
    assert_matches_sql(backfilled_df, "incremental_summary_refresh", data_dir)

    incremental_dir = write_inputs(
        tmp_path / "new", ledger_lines=new_rows, registry_rows=OPERATORS
    )
    with stop_at_commit("company_moments", after):
        incremental.incremental_summary_refresh(spark, incremental_dir, catalog.root)
    updated_df = incremental.incremental_summary_refresh(
        spark, incremental_dir, catalog.root
    )
    assert_same_rows(
        updated_df,
        [("ALFA", "SP", 3, 1, 90, 30.0, 20.0), ("BETA", "RJ", 1, 1, 5, 5.0, 0.0)],
    )

    append_rows(
        data_dir,
        "ledger_lines",
        new_rows + make_ledger_rows(("3T2025/a.csv", "2", "41", "5"), landed_at=LATER),
    )
    updated_df = incremental.incremental_summary_refresh(spark, data_dir, catalog.root)
    assert_same_rows(
        updated_df,
        [("ALFA", "SP", 3, 0, 90, 30.0, 20.0), ("BETA", "RJ", 2, 1, 10, 5.0, 0.0)],
    )


@pytest.mark.parametrize(
    "job", [incremental.merge_restated_filings, incremental.incremental_summary_refresh]
)
def test_incremental_update_skips_processed_ledger_part_files(
    spark, tmp_path, catalog, job
):
    old_rows = make_ledger_rows(("1T2024/a.csv", "1", "41", "10"), landed_at=EARLY)
    new_rows = make_ledger_rows(("1T2024/b.csv", "1", "41", "5"), landed_at=EARLY)
    new_rows += make_ledger_rows(
        ("1T2024/b.csv", "2", "41", "7"), landed_at=LATE, first_line=2
    )
    data_dir = write_inputs(
        tmp_path / "input", ledger_lines=old_rows, registry_rows=OPERATORS
    )
    job(spark, data_dir, catalog.root)

    # Corrupt the processed part file while preserving its size and mtime.
    (part_file,) = Path(data_dir, "ledger_lines.parquet").iterdir()
    original_stat = part_file.stat()
    part_file.write_bytes(bytes(original_stat.st_size))
    os.utime(part_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    append_rows(data_dir, "ledger_lines", new_rows)
    full_data_dir = write_inputs(
        tmp_path / "whole", ledger_lines=old_rows + new_rows, registry_rows=OPERATORS
    )
    assert_matches_sql(job(spark, data_dir, catalog.root), job.__name__, full_data_dir)
