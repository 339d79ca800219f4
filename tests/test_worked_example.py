"""End-to-end tests on four synthetic operators and four files, with hand-calculated expected values."""

import json
from decimal import Decimal
from pathlib import Path

import pytest

from quarterbook.cli import main
from quarterbook.jobs import JOBS
from quarterbook.operators import dashboard
from quarterbook.plans import consolidation, warehouse
from quarterbook.sinks.catalog import Catalog
from tests.support import brute_force
from tests.support.compare import assert_same_rows, read_export_lines, collect_rows
from tests.support.tables import make_ledger_rows, registry, write_inputs

REGISTRY = """Registro_ANS;CNPJ;Razao_Social;Modalidade;UF
100001;11222333000181;ALFA SAÚDE;Cooperativa;SP
100001;11222333000181;ALFA ANTIGA;Cooperativa;SP
100002;11.444.777/0001-61;BETA VIDA;Seguradora;RJ
100003;11222333000182;GAMA;Seguradora;MG
100004;12345678000195;;;
""".encode()
STATEMENTS = {
    "1T2025/a.csv": (
        b"REG_ANS;CD_CONTA_CONTABIL;VL_SALDO_FINAL\n100001;411;1.100,00\n100001.0;412;-100,00\n100001;311;9.999,00\n"
        b"100002;411;200,00\n100003;411;50,00\n100004;411;ND\n999999;411;70,00\n"
    ),
    "2T2025/a.csv": (
        "valor;descrição;conta;cd_operadora\n2.000,00;internação;411;100001\n300,00;consulta;411;100002\n"
    ).encode("latin-1"),
    "2T2025/b.csv": b"REG_ANS;CD_CONTA;SALDO\n100001;411;500,00\n",
    "3T2025/a.CSV": b'REG_ANS,CD_CONTA,SALDO\n100001,411,"1.500,00"\n100002,411,"100,00"\n100004,411,"20,00"\n',
}


def write_files_as_tables(folder, statements=STATEMENTS, registry_file=REGISTRY):
    lines = [
        (path, *fields)
        for path, _, *fields in brute_force.extract_ledger_records(statements)
    ]
    operators = (
        brute_force.extract_records(registry_file, brute_force.REGISTRY_COLUMNS) or []
    )
    return write_inputs(
        folder,
        ledger_lines=make_ledger_rows(*lines),
        registry_rows=registry(*operators),
    )


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return write_files_as_tables(tmp_path_factory.mktemp("tables"))


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    """Process the raw files from plain directories through the CLI and return the output catalog."""
    folder = tmp_path_factory.mktemp("example") / "with space"
    for path, content in {
        "registry/all.csv": REGISTRY,
        **{f"in/{path}": payload for path, payload in STATEMENTS.items()},
    }.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)
    main(["process", *(str(folder / name) for name in ("in", "registry", "out"))])
    return Catalog(spark, str(folder / "out"))


@pytest.fixture(scope="module")
def serving(published):
    return published["serving/expenses"].read()


@pytest.fixture
def ask(published, capsys):
    def run_command(command, *args):
        capsys.readouterr()
        main([command, published.root, *args])
        return json.loads(capsys.readouterr().out)

    return run_command


def names(page_df):
    return [row.legal_name for row in page_df.collect()]


def test_summary_export(published):
    assert read_export_lines(published.summary_export) == [
        "RazaoSocial;UF;Total_Despesas;Media_Trimestral;Desvio_Padrao",
        "ALFA SAÚDE;SP;5000,00;1250,00;645,50",
        "BETA VIDA;RJ;600,00;200,00;100,00",
        "DESCONHECIDA;BR;20,00;10,00;14,14",
    ]


def test_detail_export(published):
    header, *lines = read_export_lines(published.detail_export)
    assert header == "CNPJ;RazaoSocial;Trimestre;Ano;ValorDespesas"
    assert len(lines) == 9
    assert {
        "11.444.777/0001-61;BETA VIDA;2T;2025;300.00",
        "12345678000195;DESCONHECIDA;1T;2025;0.00",
    } < set(lines)


def test_serving_tables_have_identical_rows(published, serving):
    assert serving.count() == 8
    assert_same_rows(published["serving/expense_history"].read(), collect_rows(serving))


def test_stats_exclude_second_filing_for_same_quarter(ask):
    stats = ask("stats")
    assert (stats["total"], stats["mean"]) == ("5120.00", 640.0)
    assert [entry["name"] for entry in stats["top_operators"]] == [
        "ALFA SAÚDE",
        "BETA VIDA",
        "DESCONHECIDA",
    ]
    assert [tuple(entry.values()) for entry in stats["top_states"]] == [
        ("SP", "4500.00"),
        ("RJ", "600.00"),
        ("BR", "20.00"),
    ]


def test_out_of_range_page_still_returns_total_count(ask):
    second_page, out_of_range_page = (
        ask("list", "--page-size", "2", "--page-no", page_no)
        for page_no in ("2", "2000000000")
    )
    assert [row["legal_name"] for row in second_page["data"]] == ["DESCONHECIDA"]
    assert out_of_range_page == {
        "data": [],
        "meta": {"page": 2_000_000_000, "limit": 2, "total": 3, "sort": None},
    }


def test_list_operators_sort_order(serving):
    assert names(dashboard.list_operators(serving, sort_order="asc")) == [
        "DESCONHECIDA",
        "BETA VIDA",
        "ALFA SAÚDE",
    ]
    assert names(dashboard.list_operators(serving, 2, 1, sort_order="desc")) == [
        "BETA VIDA"
    ]


def test_deep_pagination_matches_shallow_pagination(serving, monkeypatch):
    shallow_rows = dashboard.list_operators(serving, 1, 2, sort_order="asc").collect()
    monkeypatch.setattr(dashboard, "_SHALLOW_POSITIONS", 0)
    assert (
        dashboard.list_operators(serving, 1, 2, sort_order="asc").collect()
        == shallow_rows
    )


@pytest.mark.parametrize(
    "bad",
    [
        {"page_no": 0},
        {"page_size": 0},
        {"page_size": 101},
        {"search_field": "nome"},
        {"sort_order": "name"},
    ],
)
def test_list_operators_rejects_invalid_parameters(serving, bad):
    with pytest.raises(ValueError):
        dashboard.list_operators(serving, **bad)


def test_history(ask):
    history = [
        (row["year"], row["period_label"], row["amount"])
        for row in ask("history", "11222333000181")
    ]
    assert history == [
        (2025, "1T/2025", "1000.00"),
        (2025, "2T/2025", "2000.00"),
        (2025, "3T/2025", "1500.00"),
    ]
    assert ask("history", "unknown") == []


def test_detail_requires_exact_tax_id_but_search_ignores_formatting(ask, serving):
    assert ask("detail", "11.444.777/0001-61")["modality"] == "Seguradora"
    with pytest.raises(SystemExit, match="No operator"):
        ask("detail", "11444777000161")
    assert names(
        dashboard.list_operators(serving, term="11444777000161", search_field="cnpj")
    ) == ["BETA VIDA"]


def test_analytics_and_warehouse_jobs_run_from_persisted_outputs(
    spark, tables, published
):
    assert_same_rows(
        warehouse.build_warehouse(spark, published.root, published.root),
        collect_rows(warehouse.build_warehouse(spark, tables)),
    )
    source_layers = {
        "run_audit": "clean",
        "quarterly_growth": "serving",
        "operator_totals": "serving",
    }
    for job_name, layer in (source_layers | {"above_market": "warehouse"}).items():
        result_df = JOBS[job_name](spark, published.root)
        assert all(f"/out/{layer}/" in path for path in result_df.inputFiles())
        assert_same_rows(result_df, collect_rows(JOBS[job_name](spark, tables)))


def test_run_audit_metrics(spark, tables):
    assert collect_rows(consolidation.run_audit(spark, tables)) == [
        (4, 11, 9, 8, 1, "ALFA SAÚDE", 5000)
    ]


def test_growth_excludes_zero_baseline(spark, tables):
    assert collect_rows(warehouse.top_growth(spark, tables)) == [
        (1, 100001, "ALFA SAÚDE", 1000, 1500, 50),
        (2, 100002, "BETA VIDA", 200, 100, -50),
    ]


def test_growth_joins_fact_rows_instead_of_quarterly_totals(spark, tmp_path):
    moved_statements = {
        path.replace("2T2025/b", "1T2025/b"): content
        for path, content in STATEMENTS.items()
    }
    growth_df = warehouse.top_growth(
        spark, write_files_as_tables(tmp_path, moved_statements)
    )
    assert [row.growth_pct for row in growth_df.collect()] == [200, 50, -50]


def test_warehouse_keeps_missing_state_null(spark, tables):
    expected = [(1, "SP", 5000, 1, 5000), (2, "RJ", 600, 1, 600), (3, None, 20, 1, 20)]
    assert collect_rows(warehouse.state_distribution(spark, tables)) == expected


def test_above_market(spark, tables):
    assert collect_rows(warehouse.above_market(spark, tables)) == [
        (100001, "ALFA SAÚDE", 3)
    ]


def test_constraint_violations(spark, tables):
    violations_df = warehouse.constraint_violations(spark, tables)
    assert collect_rows(violations_df) == [
        ("dim_operator", "null_legal_name", "", "100004")
    ]


def test_empty_registry_yields_no_valid_expenses(spark, tmp_path):
    data_dir = write_files_as_tables(tmp_path, registry_file=b"")
    enriched_rows = collect_rows(consolidation.enrich_expenses(spark, data_dir))
    assert len(enriched_rows) == 11
    assert {row[-4:] for row in enriched_rows} == {("N/A",) * 4}
    assert consolidation.consolidate_expenses(spark, data_dir).isEmpty()


def test_infers_quarter_of_misplaced_files_from_folder_names(spark, tmp_path):
    expected = [
        ("2025_3T/a.csv", "irregular_period", "2025", "3T"),
        ("x/2024/2t/a.csv", "irregular_period", "2024", "2T"),
        ("2025/4T2024/dados/a.csv", "no_period_folder", "2024", "4T"),
        ("1T2023/2T2023/3T2023.txt", "not_csv", "2023", "2T"),
    ]
    paths = [path for path, *_ in expected] + [
        "1T2025/a.csv",
        "5T2025/a.csv",
        "11T2025/a.csv",
        "x/1T2025.csv",
    ]
    data_dir = write_inputs(
        tmp_path,
        ledger_lines=make_ledger_rows(
            *((path, "1", "41", "2,50") for path in paths * 2)
        ),
    )
    assert_same_rows(
        JOBS["misread_periods"](spark, data_dir), [(*row, 2, 5) for row in expected]
    )


def test_cli_runs_job(spark, tables, tmp_path):
    main(["run", "file_totals", tables, "--save", str(tmp_path / "result")])
    assert sum(
        row.amount for row in spark.read.parquet(str(tmp_path / "result")).collect()
    ) == Decimal(5740)
    main(["run", "build_warehouse", tables, "--output-dir", str(tmp_path / "out")])
    assert Path(
        tmp_path, "out/warehouse/fact_expense/00000001/year=2025/quarter=2T"
    ).is_dir()
    with pytest.raises(SystemExit, match="needs --output-dir"):
        main(["run", "build_warehouse", tables])


def test_cli_sets_job_parameters(spark, tables, tmp_path):
    def run_job(job_name, *args):
        main(["run", job_name, tables, "--save", str(tmp_path / job_name), *args])
        return spark.read.parquet(str(tmp_path / job_name))

    growth_df = run_job("top_growth", "--set", "count=1", "--set", "end=2025,'2T'")
    assert collect_rows(growth_df) == [(1, 100001, "ALFA SAÚDE", 1000, 2000, 100)]
    matches_df = run_job(
        "list_operators", "--set", "term=100002", "--set", "search_field=registro"
    )
    assert [row.legal_name for row in matches_df.collect()] == ["BETA VIDA"]
    merged_df = run_job(
        "merge_restated_filings",
        "--set",
        "cutoff=2020-01-01T00:00Z",
        "--output-dir",
        str(tmp_path / "out"),
    )
    assert {row.outcome for row in merged_df.collect()} == {"inserted"}
    for setting, expected_error in {
        "size=1": "no parameter 'size'",
        "count=many": "no value for count",
    }.items():
        with pytest.raises(SystemExit, match=expected_error):
            run_job("top_growth", "--set", setting)


def test_cli_lists_all_jobs(capsys):
    main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
