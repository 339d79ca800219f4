"""Compare jobs that read raw files and archives against a pure Python reference implementation."""

from datetime import UTC, datetime
from decimal import Decimal

from quarterbook.operators.discovery import (
    find_latest_periods,
    with_archive_url,
    with_landing_folder,
)
from quarterbook.plans import collection, incremental, intake, refresh
from quarterbook.plans.registry import registry_snapshot_diff
from quarterbook.streaming.jobs import stream_landed_files
from tests.support import brute_force
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    run_sql,
)
from tests.support.tables import make_ledger_rows, read_rows, registry, write_inputs


def read_file_payloads(data_dir, table="landed_files"):
    rows = read_rows(data_dir, table)
    return {
        row["source_file"]: row["payload"] or b""
        for row in rows
        if not row["source_file"].endswith("/")
    }


def get_pending_targets(data_dir):
    """Yield each pending target with its archive URL and members, using None where either is missing."""
    archive_urls = {
        (root, period): url
        for root, period, url in collect_rows(run_sql("resolve_archives", data_dir))
    }
    members_by_url = {
        row["url"]: brute_force.unpack(row)
        for row in read_rows(data_dir, "zip_downloads")
    }
    for root, period, _, folder in collect_rows(run_sql("pending_periods", data_dir)):
        url = archive_urls.get((root, period))
        yield root, period, folder, url, members_by_url.get(url)


def get_expected_collected_files(data_dir):
    return {
        folder + name: payload
        for _, _, folder, _, members in get_pending_targets(data_dir)
        for name, payload in (members or {}).items()
        if isinstance(payload, bytes)
    }


def write_files_as_tables(folder, statements, registry_files):
    """Parse the files and write their records as input tables for the SQL definitions."""
    lines = [
        (path, *fields)
        for path, _, *fields in brute_force.extract_ledger_records(statements)
    ]
    operators = [
        row[2:]
        for row in brute_force.extract_numbered_records(
            registry_files, brute_force.REGISTRY_COLUMNS
        )
    ]
    return write_inputs(
        folder,
        ledger_lines=make_ledger_rows(*lines),
        registry_rows=registry(*operators),
    )


def test_detects_csv_dialects(spark, data_dir):
    parsed_files = {
        path: brute_force.parse_csv(payload)
        for path, payload in read_file_payloads(data_dir).items()
    }
    expected = [
        (
            (path, parsed[0], parsed[1], "|".join(parsed[2]))
            if parsed
            else (path, None, None, None)
        )
        for path, parsed in parsed_files.items()
        if path.endswith((".csv", ".CSV"))
    ]
    assert_same_rows(intake.detect_csv_dialects(spark, data_dir), expected)


def test_reads_ledger_records_and_reports_skipped_files(spark, data_dir, catalog):
    statements = read_file_payloads(data_dir)
    assert_same_rows(
        intake.read_ledger_files(spark, data_dir, catalog.root),
        brute_force.extract_ledger_records(statements),
    )
    outcomes = [
        (path, brute_force.compute_file_outcome(path, payload)[0])
        for path, payload in statements.items()
    ]
    skipped = [
        (path, outcome)
        for path, outcome in outcomes
        if outcome in ("unreadable", "missing_column")
    ]
    assert skipped
    assert_same_rows(catalog["reports/skipped_statement_files"].read(), skipped)


def test_reads_registry_records(spark, data_dir):
    expected = brute_force.extract_numbered_records(
        read_file_payloads(data_dir, "registry_files"), brute_force.REGISTRY_COLUMNS
    )
    assert_same_rows(intake.read_registry_files(spark, data_dir), expected)


def test_intake_report(spark, data_dir):
    expected = [
        (path, *brute_force.compute_file_outcome(path, payload))
        for path, payload in read_file_payloads(data_dir).items()
    ]
    assert_same_rows(intake.file_intake_report(spark, data_dir), expected)


def test_extracts_archive_members(spark, data_dir):
    expected = [
        (
            (row["url"], name, "ok", *brute_force.size_and_digest(payload))
            if isinstance(payload, bytes)
            else (row["url"], name, payload, None, None)
        )
        for row in read_rows(data_dir, "zip_downloads")
        for name, payload in brute_force.unpack(row).items()
    ]
    assert_same_rows(collection.expand_archives(spark, data_dir), expected)


def test_landing_area_after_collection(spark, data_dir):
    new_files = get_expected_collected_files(data_dir)
    landed_files = read_file_payloads(data_dir) | new_files
    assert new_files
    expected = [
        (path, *brute_force.size_and_digest(payload), path in new_files)
        for path, payload in landed_files.items()
    ]
    assert_same_rows(collection.collect_recent_filings(spark, data_dir), expected)


def test_collection_report(spark, data_dir):
    def get_outcome(url, members):
        if members is None:
            return "not_downloaded" if url else "no_archive"
        return (
            "collected"
            if any(isinstance(payload, bytes) for payload in members.values())
            else members.get("", "empty")
        )

    expected = [
        (*target, url, get_outcome(url, members))
        for *target, url, members in get_pending_targets(data_dir)
    ]
    assert_same_rows(collection.collection_report(spark, data_dir), expected)


def test_expense_etl_from_files(spark, data_dir, tmp_path):
    tables_dir = write_files_as_tables(
        tmp_path,
        read_file_payloads(data_dir),
        read_file_payloads(data_dir, "registry_files"),
    )
    published_df = refresh.expense_etl_from_files(spark, data_dir)
    assert not published_df.isEmpty()
    assert_matches_sql(published_df, "publish_serving_tables", tables_dir)


def test_quarterly_refresh_end_to_end(spark, data_dir, tmp_path):
    tables_dir = write_files_as_tables(
        tmp_path,
        read_file_payloads(data_dir) | get_expected_collected_files(data_dir),
        read_file_payloads(data_dir, "registry_files"),
    )
    assert_matches_sql(
        refresh.quarterly_refresh(spark, data_dir), "publish_serving_tables", tables_dir
    )


def test_resumes_file_ingest(spark, data_dir):
    filing_totals = brute_force.compute_filing_totals(read_file_payloads(data_dir))
    expected = []
    for row in read_rows(data_dir, "landed_files"):
        if brute_force.period(row["source_file"]):
            amounts = [
                filing[-1]
                for filing in filing_totals
                if filing[0] == row["source_file"]
            ]
            run_no = 1 if row["landed_at"] < datetime(2025, 1, 1, tzinfo=UTC) else 2
            expected.append(
                (row["source_file"], run_no, len(amounts), sum(amounts, Decimal(0)))
            )
    assert_same_rows(incremental.resume_file_ingest(spark, data_dir), expected)


def test_streaming_filing_totals(spark, data_dir):
    assert_same_rows(
        stream_landed_files(spark, data_dir),
        brute_force.compute_filing_totals(read_file_payloads(data_dir)),
    )


def test_registry_snapshot_diff(spark, data_dir):
    columns = ("tax_id", "legal_name", "modality", "state")

    def index_by_operator(rows):
        first_records = {
            brute_force.operator_id(raw_id): (brute_force.extract_digits(tax_id), *rest)
            for raw_id, tax_id, *rest in reversed(rows)
        }
        return {
            operator: attributes
            for operator, attributes in first_records.items()
            if operator
        }

    file_rows = brute_force.extract_numbered_records(
        read_file_payloads(data_dir, "registry_files"), brute_force.REGISTRY_COLUMNS
    )
    table_rows = sorted(
        read_rows(data_dir, "registry_rows"), key=lambda row: row["row_no"]
    )
    old = index_by_operator([row[2:] for row in file_rows])
    new = index_by_operator(
        [[row[name] for name in ("operator_id", *columns)] for row in table_rows]
    )
    expected = [
        (operator, "added", None, None, new[operator][1])
        for operator in new.keys() - old.keys()
    ]
    expected += [
        (operator, "removed", None, old[operator][1], None)
        for operator in old.keys() - new.keys()
    ]
    for operator in old.keys() & new.keys():
        if changed_columns := [
            name
            for name, before, after in zip(columns, old[operator], new[operator])
            if before != after
        ]:
            expected.append(
                (
                    operator,
                    "changed",
                    ",".join(changed_columns),
                    old[operator][1],
                    new[operator][1],
                )
            )
    assert_same_rows(registry_snapshot_diff(spark, data_dir), expected)


def test_dashboard_views_after_each_refresh(spark, data_dir, tmp_path):
    expected = []
    for run_no, landed_files in enumerate(
        [
            read_file_payloads(data_dir),
            read_file_payloads(data_dir) | get_expected_collected_files(data_dir),
        ],
        1,
    ):
        tables_dir = write_files_as_tables(
            tmp_path / str(run_no),
            landed_files,
            read_file_payloads(data_dir, "registry_files"),
        )
        companies = sorted(
            collect_rows(run_sql("operator_totals", tables_dir)),
            key=lambda row: (row[2], row[0]),
        )
        for *leading_fields, total, mean in collect_rows(
            run_sql("dashboard_stats", tables_dir)
        ):
            expected.append(
                (run_no, *leading_fields, None, None, None, total, mean, len(companies))
            )
        for position, (tax_id, operator, name, *rest) in enumerate(companies, 1):
            expected.append(
                (
                    run_no,
                    "list",
                    position,
                    name,
                    tax_id,
                    operator,
                    *rest,
                    None,
                    len(companies),
                )
            )
    assert_same_rows(refresh.refresh_dashboard_answers(spark, data_dir), expected)


def test_recollects_restated_quarters(spark, data_dir):
    def get_deduplicated_totals(statements):
        filing_totals = sorted(
            brute_force.compute_filing_totals(statements),
            key=lambda row: (row[0].endswith(".CSV"), row[0]),
        )
        return {row[1:4]: row[-1] for row in reversed(filing_totals)}

    links_df = collection.extract_links(spark, data_dir)
    targets = with_landing_folder(
        with_archive_url(find_latest_periods(links_df, 10**6), links_df)
    ).collect()
    members_by_url = {
        row["url"]: brute_force.unpack(row)
        for row in read_rows(data_dir, "zip_downloads")
    }
    landed_files = read_file_payloads(data_dir)
    paths = [row["source_file"] for row in read_rows(data_dir, "landed_files")]
    expected = []
    for target in targets:
        folder, members = target.landing_folder, members_by_url.get(
            target.archive_url, {}
        )
        archive_files = {
            folder + name: payload
            for name, payload in members.items()
            if isinstance(payload, bytes)
        }
        if archive_files and any(
            path.startswith(folder) and path != folder for path in paths
        ):
            old = get_deduplicated_totals(
                {
                    path: payload
                    for path, payload in landed_files.items()
                    if path.startswith(folder)
                }
            )
            new = get_deduplicated_totals(archive_files)
            for key in dict(old.items() ^ new.items()):
                change_type = (
                    "added"
                    if key not in old
                    else "changed" if key in new else "removed"
                )
                expected.append(
                    (
                        target.root_url,
                        target.period,
                        *key,
                        change_type,
                        old.get(key),
                        new.get(key),
                    )
                )
    assert_same_rows(collection.recollect_restated_quarters(spark, data_dir), expected)
