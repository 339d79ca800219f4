"""Directory trees, archives and chunked reads of large files. The corrupt files are synthetic test data."""

from pathlib import Path
from random import Random

import pytest

from quarterbook.core.storage import materialize
from quarterbook.plans import collection, refresh
from quarterbook.sinks.landing import land_files
from quarterbook.sources.csv_files import LEDGER_LAYOUT, read_records, skipped_files
from quarterbook.sources.csv_pieces import split_into_chunks, read_tree_chunks
from quarterbook.sources.file_tree import FileTree
from quarterbook.sources.tree_access import RESERVED_PREFIX
from tests.support import brute_force
from tests.support.compare import assert_same_rows, get_file_mtimes, collect_rows
from tests.support.odd_tables import random_statement_file
from tests.support.plans import executed_steps
from tests.support.tables import (
    append_rows,
    make_download_row,
    files,
    make_page_row,
    tax_id,
    write_inputs,
    make_zip,
)

HEADER = "REG_ANS;CONTA;VALOR\n"
ROOT = "https://portal.example.org/balancos/"
FOLDER = "portal.example.org/balancos/"

# Names that are invalid on file systems, collide with each other, or resemble internal marker files.
EDGE_CASE_NAMES = ["é" * 130 + ".txt", "deep/" * 1000 + "x", "nul\x00", "d", "d/b"]
EDGE_CASE_NAMES += [".quarterbook-started", f"{RESERVED_PREFIX}started"]
MEMBER_NAMES = [name for name in EDGE_CASE_NAMES if "\x00" not in name]


def make_files_df(spark, contents):
    return spark.createDataFrame(
        files(contents), "source_file string, landed_at timestamp, payload binary"
    )


def parse_ledger_records(spark, content):
    records_df = read_records(make_files_df(spark, {"f": content}), LEDGER_LAYOUT)
    return collect_rows(records_df.orderBy("line_no").select(*LEDGER_LAYOUT))


def list_visible_files(tree):
    return {path for path in get_file_mtimes(tree.path) if RESERVED_PREFIX not in path}


@pytest.mark.parametrize(
    ("body", "expected"),
    [
        ('"1;2";"a ""b""";"x\r\ny"\r\n', [("1;2", 'a "b"', "x\r\ny")]),
        ('1;5" pipe;2\n3;a"b;4', [("1", '5" pipe', "2"), ("3", 'a"b', "4")]),
        ('"1" ;4;2', [("1 ", "4", "2")]),
        (
            "\n\r\n1\n\n 1 ;4;2;extra\n \n",
            [("1", None, None), (" 1 ", "4", "2"), (" ", None, None)],
        ),
        (
            'NA;"null";\n"";na; NA\n""\n',
            [(None, None, None), (None, "na", " NA"), (None, None, None)],
        ),
        ("1\r2;4;\x00\n", [("1\r2", "4", "\x00")]),
        ('1;"' + 'x""\n' * 200_000 + '";2', [("1", 'x"\n' * 200_000, "2")]),
    ],
    ids=[
        "quoted",
        "stray quotes",
        "text after a quote",
        "ragged",
        "missing",
        "control characters",
        "huge cell",
    ],
)
def test_parses_csv_edge_cases(spark, body, expected):
    assert parse_ledger_records(spark, HEADER + body) == expected


def test_reader_tolerates_random_bytes(spark):
    rng = Random(2)
    contents = {
        str(n): HEADER.encode() + bytes(rng.choices(b'";,\n\r4\xff\x00a', k=300))
        for n in range(200)
    }
    assert (
        read_records(make_files_df(spark, contents), LEDGER_LAYOUT)
        .select("source_file")
        .distinct()
        .count()
        == 200
    )


@pytest.fixture(scope="module")
def awkward_files(spark):
    rng = Random(64)
    contents = {f"{n}.csv": random_statement_file(rng) for n in range(60)} | {
        "late accent.csv": (HEADER + "é;4;1\n").encode()
        + b"1;4;2\n" * 100
        + b"\xe9;4;3",
        "long cell.csv": HEADER + '1;"' + "2;4;5\n" * 200 + '";3\n' + "7;8;9\n" * 50,
        "all cells break.csv": HEADER + '"\n";"a\n""\n";"\n;\n"\n' * 100,
        "stray quotes.csv": HEADER + '1;5" pipe;2\n"3\n";4;5\n' * 100,
        "never closed.csv": HEADER + '1;"4;2\n' + "3;4;5\n" * 200,
        "blank.csv": "\n" * 600,
        "null.csv": None,
    }
    return make_files_df(spark, contents)


def read_records_in_file_order(chunks_df):
    return collect_rows(
        read_records(chunks_df, LEDGER_LAYOUT)
        .orderBy("source_file", "line_no")
        .drop("line_no")
    )


def get_max_chunk_size(chunks_df):
    return max(
        len(chunk.payload or b"")
        for chunk in chunks_df.collect()
        if chunk.source_file != "long cell.csv"
    )


@pytest.mark.parametrize("piece_bytes", [64, 257])
def test_chunked_tree_read_matches_whole_file_read(
    spark, tmp_path, awkward_files, piece_bytes
):
    tree = FileTree(spark, str(tmp_path))
    tree.write(awkward_files)
    chunks_df = materialize(
        read_tree_chunks(tree, materialize(tree.files()), piece_bytes)
    )
    assert read_records_in_file_order(chunks_df) == read_records_in_file_order(
        awkward_files
    )
    assert_same_rows(
        skipped_files(chunks_df, LEDGER_LAYOUT),
        collect_rows(skipped_files(awkward_files, LEDGER_LAYOUT)),
    )
    assert get_max_chunk_size(chunks_df) < piece_bytes + 1000


@pytest.mark.parametrize("piece_records", [2, 7])
def test_chunked_table_read_preserves_records_and_line_numbers(
    awkward_files, piece_records
):
    chunks_df = split_into_chunks(
        awkward_files, piece_bytes=100, piece_records=piece_records
    )
    for reader in (read_records, skipped_files):
        assert_same_rows(
            reader(chunks_df, LEDGER_LAYOUT),
            collect_rows(reader(awkward_files, LEDGER_LAYOUT)),
        )
    assert get_max_chunk_size(chunks_df) < 400 * piece_records


def test_paths_round_trip_without_escaping_tree_root(spark, tmp_path):
    paths = [
        "../up.csv",
        "/abs.csv",
        "a//b",
        "a/./b",
        "a/%/b",
        "a/%../b",
        "_x",
        ".y",
        "a:b [1]*?.gz",
        "1/2/3/4/5/é",
    ]
    paths += ["", "a", "a/.", *EDGE_CASE_NAMES]
    tree = FileTree(spark, str(tmp_path / "tree"))
    assert tree.write(
        make_files_df(spark, {path: path for path in paths} | {"empty/": None})
    ) == len(paths)
    assert_same_rows(
        tree.checksums(),
        [(path, *brute_force.size_and_digest(path.encode())) for path in paths],
    )
    assert [path.name for path in tmp_path.iterdir()] == ["tree"]


def test_landing_overwrites_only_empty_files(spark, tmp_path):
    tree = FileTree(spark, str(tmp_path))
    land_files(make_files_df(spark, {"full": "old", "empty": "", "null": None}), tree)
    mtimes_before = get_file_mtimes(tmp_path)
    land_files(
        make_files_df(spark, {"full": "new", "empty": "new", "null": None}),
        tree,
        replace_empty=True,
    )
    assert dict(get_file_mtimes(tmp_path).items() - mtimes_before.items()).keys() == {
        "empty"
    }
    assert [(tmp_path / name).read_text() for name in ("full", "empty", "null")] == [
        "old",
        "new",
        "",
    ]


def test_extracts_only_safe_members_of_valid_archives(spark, tmp_path, catalog):
    members = [
        ("a.csv", "first"),
        ("d/", ""),
        ("d/e/b.txt", "inner"),
        ("../x", "up"),
        ("/y", "top"),
        ("a.csv", "last"),
    ]
    downloads = [
        make_download_row("good", make_zip(members)),
        make_download_row(
            "wrong checksum", make_zip(members).replace(b"first", b"f1rst")
        ),
        make_download_row("cut off", make_zip(members)[:-30]),
        make_download_row("late damage", make_zip(members).replace(b"last", b"l4st")),
        make_download_row("refused", make_zip(members), http_status=403),
        make_download_row("no answer", None, http_status=None),
        make_download_row("empty", make_zip([])),
    ]
    result_df = collection.expand_archives(
        spark, write_inputs(tmp_path, zip_downloads=downloads), catalog.root
    )
    assert_same_rows(
        result_df.select("url", "member", "outcome", "size_bytes"),
        [
            *[("good", "a.csv", "ok", 4), ("good", "d/e/b.txt", "ok", 5)],
            *[("good", name, "unsafe", None) for name in ("../x", "/y")],
            *[
                (url, "", "corrupt", None)
                for url in ("wrong checksum", "cut off", "late damage")
            ],
            *[(url, "", "failed", None) for url in ("refused", "no answer")],
        ],
    )
    folder = brute_force.size_and_digest(b"good")[1]
    assert list_visible_files(catalog.unpacked_archives) == {
        f"{folder}/a.csv",
        f"{folder}/d/e/b.txt",
    }
    assert Path(catalog.unpacked_archives.path, folder, "a.csv").read_text() == "last"
    assert all(
        path.startswith(folder)
        for path in get_file_mtimes(catalog.unpacked_archives.path)
    )


def test_extracts_archive_members_with_edge_case_names(spark, tmp_path, catalog):
    input_dir = write_inputs(
        tmp_path,
        zip_downloads=[
            make_download_row("odd", make_zip((name, name) for name in MEMBER_NAMES))
        ],
    )
    expected = [
        (name, *brute_force.size_and_digest(name.encode())) for name in MEMBER_NAMES
    ]
    members_df = collection.expand_archives(spark, input_dir, catalog.root)
    assert_same_rows(
        members_df.where("outcome = 'ok'").drop("url", "outcome"), expected
    )
    folder = brute_force.size_and_digest(b"odd")[1]
    assert_same_rows(
        catalog.unpacked_archives.checksums(),
        [(f"{folder}/{name}", *rest) for name, *rest in expected],
    )


@pytest.fixture
def portal(tmp_path):
    return write_inputs(
        tmp_path / "input",
        listing_pages=[
            make_page_row(
                ROOT, "?C=N;O=D", "Parent Directory", "2024/", "2025/", "docs/"
            ),
            make_page_row(f"{ROOT}2025/", "1T2025.zip", "2T2025.zip", "2T2025/"),
            make_page_row(f"{ROOT}2024/", "3T2024.zip", "4T2024.zip"),
            make_page_row(f"{ROOT}2025/2T2025/", "notes.pdf", "b.zip", "a.zip"),
        ],
        zip_downloads=[
            make_download_row(
                f"{ROOT}{name}", make_zip([("x.csv", name), ("dados/y.csv", name)])
            )
            for name in (
                "2025/2T2025/b.zip",
                "2025/2T2025/a.zip",
                "2025/1T2025.zip",
                "2024/4T2024.zip",
            )
        ],
        landed_files=files({f"{FOLDER}1T2025/old.csv": "", f"{FOLDER}4T2024/": None}),
        registry_files=files({"registro/all.csv": "registry"}),
    )


def test_folder_takes_precedence_over_zip_and_resolves_to_first_archive(spark, portal):
    periods_df = collection.latest_periods(spark, portal).select(
        "pick_no", "period", "is_zip"
    )
    assert_same_rows(
        periods_df, [(1, "2T2025", False), (2, "1T2025", True), (3, "4T2024", True)]
    )
    assert (ROOT, "2T2025", f"{ROOT}2025/2T2025/b.zip") in collect_rows(
        collection.resolve_archives(spark, portal)
    )


def test_folder_without_archive_is_reported(spark, tmp_path, catalog):
    pages = [
        make_page_row(ROOT, "2025/"),
        make_page_row(f"{ROOT}2025/", "1T2025/"),
        make_page_row(f"{ROOT}2025/1T2025/", "A.ZIP"),
    ]
    assert collection.resolve_archives(
        spark, write_inputs(tmp_path, listing_pages=pages), catalog.root
    ).isEmpty()
    assert collect_rows(catalog["reports/targets_without_archive"].read()) == [
        (ROOT, "1T2025", f"{ROOT}2025/1T2025/")
    ]


def test_empty_file_counts_as_landed_but_empty_folder_does_not(spark, portal):
    assert_same_rows(
        collection.pending_periods(spark, portal).select("period"),
        [("2T2025",), ("4T2024",)],
    )


def test_collection_is_idempotent(spark, portal, catalog):
    first_run_rows = collect_rows(
        collection.collect_recent_filings(spark, portal, catalog.root)
    )
    extracted_paths = {
        f"{FOLDER}{period}/{name}"
        for period in ("2T2025", "4T2024")
        for name in ("x.csv", "dados/y.csv")
    }
    assert list_visible_files(catalog.landing_area) == {
        f"{FOLDER}1T2025/old.csv",
        *extracted_paths,
    }
    assert list_visible_files(catalog.registry_area) == {"registro/all.csv"}

    mtimes_before = get_file_mtimes(f"{catalog.root}/landing")
    assert_same_rows(
        collection.collect_recent_filings(spark, portal, catalog.root), first_run_rows
    )
    assert get_file_mtimes(f"{catalog.root}/landing") == mtimes_before


def test_collection_tolerates_invalid_file_names(spark, tmp_path, catalog):
    other_root = "https://other.example.org/balancos/"
    overlong_name = f"3T2025{'x' * 300}.zip"
    members = {
        overlong_name: "a.csv",
        "2T2025.zip": "deep/" * 1000 + "a.csv",
        "1T2025.zip": "a.csv",
    }
    input_dir = write_inputs(
        tmp_path,
        listing_pages=[
            *(make_page_row(root, "2025/") for root in (ROOT, other_root)),
            make_page_row(f"{ROOT}2025/", *members),
            make_page_row(f"{other_root}2025/", "2T2025\x00.zip", "nota_2025.txt"),
        ],
        zip_downloads=[
            make_download_row(f"{ROOT}2025/{href}", make_zip([(name, "1")]))
            for href, name in members.items()
        ],
        landed_files=files(
            {
                "other.example.org/balancos/nota_2025.txt": "a file where a period's folder would be"
            }
        ),
    )
    outcomes_df = (
        collection.collection_report(spark, input_dir, catalog.root)
        .orderBy("root_url", "period")
        .select("outcome")
    )
    assert collect_rows(outcomes_df) == [
        ("not_downloaded",),
        ("no_archive",),
        *[("collected",)] * 3,
    ]


def test_partially_extracted_period_is_hidden_and_retried(spark, portal, catalog):
    access = catalog.landing_area.access()
    with pytest.raises(KeyboardInterrupt), access.filling(
        f"{FOLDER}2T2025/"
    ) as location:
        access.place(access.draft([b"half"]), "dados/y.csv", location)
        raise KeyboardInterrupt
    assert catalog.landing_area.files().isEmpty()
    clean_run_rows = collect_rows(collection.collect_recent_filings(spark, portal))
    assert_same_rows(
        collection.collect_recent_filings(spark, portal, catalog.root), clean_run_rows
    )


def test_refresh_loads_all_quarters_despite_edge_case_names(spark, tmp_path, catalog):
    def make_archive(amount):
        return make_zip(
            [
                *((name, "") for name in MEMBER_NAMES),
                ("a.csv", f"{HEADER}1;41;{amount}"),
            ]
        )

    landed_contents = {f"{FOLDER}1T2025/{name}": "" for name in EDGE_CASE_NAMES} | {
        f"{FOLDER}{n}T2025": "" for n in (1, 2)
    }
    input_dir = write_inputs(
        tmp_path,
        listing_pages=[
            make_page_row(ROOT, "2025/"),
            make_page_row(f"{ROOT}2025/", "2T2025.zip", "3T2025.zip"),
        ],
        zip_downloads=[
            make_download_row(f"{ROOT}2025/{quarter}T2025.zip", make_archive(quarter))
            for quarter in (2, 3)
        ],
        landed_files=files(
            landed_contents | {f"{FOLDER}1T2025/{'é' * 200}.csv": f"{HEADER}1;41;1"}
        ),
        registry_files=files(
            {"all.csv": f"REGISTRO_ANS;CNPJ;RAZAO\n1;{tax_id(1)};ALFA\n"}
        ),
    )
    serving_df = refresh.quarterly_refresh(spark, input_dir, catalog.root)
    assert_same_rows(
        serving_df.select("quarter", "amount"), [("1T", 1), ("2T", 2), ("3T", 3)]
    )
    skipped_df = catalog["reports/file_intake"].read().where("outcome = 'not_csv'")
    assert skipped_df.count() == len(landed_contents) + 2 * len(MEMBER_NAMES)


def test_storage_errors_propagate(spark, portal, catalog):
    archives_path = Path(catalog.unpacked_archives.path)
    archives_path.parent.mkdir(parents=True)
    archives_path.write_text("a file where the tree should be")
    with pytest.raises(Exception, match="landing/archives"):
        collection.expand_archives(spark, portal, catalog.root)


def test_collection_rerun_passes_only_missing_payloads_to_writer(
    spark, portal, catalog, monkeypatch
):
    collection.update_landing_area(portal, catalog)
    append_rows(portal, "landed_files", files({f"{FOLDER}1T2025/new.csv": "new"}))
    submitted_files = []
    original_write = FileTree.write

    def spy_write(tree, files_df):
        submitted_files.extend(
            collect_rows(files_df.where("payload IS NOT NULL").select("source_file"))
        )
        return original_write(tree, files_df)

    monkeypatch.setattr(FileTree, "write", spy_write)
    with executed_steps(spark) as steps:
        collection.update_landing_area(portal, catalog)
    assert submitted_files == [(f"{FOLDER}1T2025/new.csv",)]
    assert not any("EvalPython" in step.split()[0] for step in steps)


def test_large_files_are_chunked_and_small_files_stay_in_separate_partitions(spark):
    files_df = spark.range(0, 300, 1, 300).selectExpr(
        "string(id) AS source_file",
        f"binary('{HEADER}' || repeat('1;4;2\\n', if(id = 0, 50, 1))) AS payload",
    )
    chunks_df = split_into_chunks(
        files_df, piece_bytes=100, piece_records=10
    ).selectExpr("source_file", "spark_partition_id()")
    chunk_partitions = collect_rows(chunks_df)
    assert sum(path == "0" for path, _ in chunk_partitions) == 6
    assert (
        len({partition_id for path, partition_id in chunk_partitions if path != "0"})
        == 299
    )
