"""Random input tables constrained only by their data contracts. All values, including malformed ones, are synthetic."""

import csv
import io
from datetime import UTC, datetime
from random import Random

from tests.support.tables import (
    make_download_row,
    files,
    make_ledger_rows,
    make_page_row,
    registry,
    tax_id,
    make_zip,
)

IDS = [f"{1000 + 15 * n}" for n in range(40)]
EDGE_CASE_IDS = [
    None,
    "",
    "s/n",
    "0",
    "00",
    "01015",
    "1030.0",
    " 1045 ",
    "106-0",
    "1.075",
    "99999999999",
    "٣٤",
]
TAX_IDS = [
    tax_id(n * 4913, masked) for n in range(30) for masked in (False, False, True)
]
EDGE_CASE_TAX_IDS = [
    *(None, "", "N/A", "191", "0" * 14, "11222333000182"),
    *(tax_id(1)[:-1] + "x", tax_id(2) + "7", f" {tax_id(3)}", f"#{tax_id(4)}"),
]
NAMES = [
    *(
        f"{first} {second}"
        for first in ("ALFA", "Alfa", "BETA", "ÁLFA")
        for second in ("SAÚDE", "Saúde", "VIDA LTDA")
    ),
    *(
        None,
        "",
        " ",
        " ALFA SAÚDE ",
        'A;B "C"',
        "100%",
        "A_B",
        "A\\B",
        "A\nB",
        "A\r\nB",
        "A😀B",
        "AB",
        "A",
        "x" * 300,
    ),
]
MODALITIES = [
    None,
    "",
    "ND",
    "Cooperativa",
    "Cooperativa",
    "Seguradora",
    "*",
    "m" * 101,
]
STATES = [None, "", "SP", "SP", "SP", "sp", "RJ", "BR", "SP "]
FOLDERS = [f"{quarter}T{year}" for year in (2024, 2025) for quarter in (1, 2, 3, 4)]
EDGE_CASE_FOLDERS = [
    "3t2025",
    "2025_1T",
    "5T2025",
    "1T0999",
    "1T1000",
    "1T02025",
    "extra",
    "1T2025/dados",
    "2T2025Tx",
    "T",
]
FILE_NAMES = ["a.csv", "a.csv", "B.CSV", "é ç.csv", "_c.csv", "d.Csv", "e.txt"]
ACCOUNTS = [
    *("4", "41", "411", "4111", "41111", "4.1.2", "412 ", "4211", "43", "4x"),
    *("311", "3", " 411", "0411", "", None),
]
AMOUNTS = [
    *(None, "", "ND", "0", "-0,004", "0,005", "1e2", "(5,00)", " 7,5\t", "12.34"),
    *["100,00", "-100,00", "50,00"] * 3,
]
TIMESTAMPS = [
    datetime(2024, 4, 1, tzinfo=UTC),
    datetime(2024, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC),
    datetime(2025, 1, 1, tzinfo=UTC),
    datetime(2025, 4, 1, 0, 0, 0, 1, tzinfo=UTC),
    datetime(2025, 6, 30, 23, tzinfo=UTC),
    datetime(2025, 7, 1, tzinfo=UTC),
    datetime(2025, 11, 5, 1, tzinfo=UTC),
]
DATES = [
    None,
    "",
    "2025-03-31",
    "2025/04/01",
    "29/02/2024",
    "29/02/2025",
    "2025-01/01",
    "0999-01-01",
    "2025-01-01\n",
]
SEARCH_TERMS = [
    *(
        None,
        "",
        "%",
        "_",
        "___",
        "_%_",
        "\\",
        "a_b",
        "a%b",
        "alfa",
        "ALFA SAÚDE",
        "saúde",
        "álfa",
        "vida%ltda",
    ),
    *(
        "x" * 299,
        "x" * 301,
        "sp",
        "s",
        "./-",
        "8001-",
        "1_0",
        "15",
        "1015",
        "(",
        '"c"',
        "😀",
        tax_id(4913, masked=True),
    ),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    base_urls = [
        "https://a.example.org/balancos/",
        "https://b.example.org/balancos/",
        "http://c.example.org/balancos/",
    ]
    pages, downloads = _random_portal_responses(rng, base_urls)
    return {
        "ledger_lines": _random_ledger_lines(rng),
        "registry_rows": registry(
            *(
                (_random_operator_id(rng), *_random_operator_attributes(rng))
                for _ in range(110)
            )
        ),
        "registry_changes": _shuffle_with_duplicates(
            rng, [_random_registry_change(rng, n) for n in range(200)]
        ),
        "api_requests": _shuffle_with_duplicates(
            rng, [_random_request(rng, n) for n in range(400)]
        ),
        "landed_files": _random_landed_files(rng, base_urls),
        "registry_files": files(
            {f"registro/{n}.csv": _random_registry_file(rng) for n in range(8)}
            | {"empty.csv": b""}
        ),
        "listing_pages": pages,
        "zip_downloads": downloads,
    }


def _random_operator_id(rng: Random) -> str | None:
    return rng.choice(EDGE_CASE_IDS if rng.random() < 0.25 else IDS)


def _random_operator_attributes(rng: Random) -> tuple:
    raw_tax_id = rng.choice(EDGE_CASE_TAX_IDS if rng.random() < 0.25 else TAX_IDS)
    return raw_tax_id, rng.choice(NAMES), rng.choice(MODALITIES), rng.choice(STATES)


def _random_ledger_entry(rng: Random) -> tuple:
    valid_amount = f"{rng.lognormvariate(5, 2.5):.2f}".replace(".", ",")
    return (
        _random_operator_id(rng),
        rng.choice(ACCOUNTS),
        rng.choice(AMOUNTS) if rng.random() < 0.6 else valid_amount,
    )


def _path(rng: Random) -> str:
    return f"{rng.choice(EDGE_CASE_FOLDERS if rng.random() < 0.25 else FOLDERS)}/{rng.choice(FILE_NAMES)}"


def _random_ledger_lines(rng: Random) -> list[dict]:
    paths = ["contas.csv", *(f"store/{_path(rng)}" for _ in range(60))]
    landed_at_by_path = {path: rng.choice(TIMESTAMPS) for path in paths}
    hot_key_lines = [
        ("store/1T2025/a.csv", IDS[0], *_random_ledger_entry(rng)[1:])
        for _ in range(1000)
    ]
    malformed_id_lines = [
        ("store/2T2024/a.csv", f"00{valid_id[0]}.{valid_id[1:]}", "411", "1,00")
        for valid_id in IDS[:12]
    ]
    malformed_id_lines += [
        ("store/2T2024/a.csv", f"000{valid_id}.0", "411", "1,00")
        for valid_id in IDS[:12]
    ]
    rows = make_ledger_rows(
        *hot_key_lines,
        *malformed_id_lines,
        *((rng.choice(paths), *_random_ledger_entry(rng)) for _ in range(2000)),
    )
    for row in rows:
        row["date_raw"] = rng.choice(DATES)
        row["landed_at"] = (
            rng.choice(TIMESTAMPS)
            if rng.random() < 0.01
            else landed_at_by_path.get(row["source_file"], TIMESTAMPS[0])
        )
    return rows


def _random_registry_change(rng: Random, change_id: int) -> dict:
    return {
        "change_id": change_id,
        "changed_at": rng.choice(TIMESTAMPS),
        "change_kind": rng.choice(
            ["upsert", "upsert", "upsert", "delete", "renumber", "UPSERT", None]
        ),
        "operator_id": IDS[0] if change_id % 3 == 0 else _random_operator_id(rng),
        "new_operator_id": _random_operator_id(rng),
        **dict(
            zip(
                ("tax_id", "legal_name", "modality", "state"),
                _random_operator_attributes(Random(rng.randrange(4))),
            )
        ),
    }


def _random_request(rng: Random, request_id: int) -> dict:
    return {
        "request_id": request_id,
        "requested_at": TIMESTAMPS[0],
        "route": rng.choice(["list"] * 8 + ["detail", "history", "stats", None]),
        "page_no": rng.choice([None, 1, 1, 1, 2, 2, 3, 0, 2_147_483_647]),
        "page_size": rng.choice([None, None, 1, 3, 3, 7, 100, 101, -1]),
        "term": rng.choice(SEARCH_TERMS),
        "search_field": rng.choice(
            [None, "razao", "razao", "geral", "cnpj", "cnpj", "uf", "registro", "RAZAO"]
        ),
        "sort_order": rng.choice(
            [None, None, None, "asc", "asc", "desc", "desc", "name"]
        ),
        "tax_id": _random_operator_attributes(rng)[0],
    }


def _shuffle_with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=40)
    return rng.sample(rows, len(rows))


def _random_csv_bytes(rng: Random, header: list[str], records: list[tuple]) -> bytes:
    column_order = rng.sample(range(len(header)), len(header))
    buffer = io.StringIO()
    writer = csv.writer(
        buffer,
        delimiter=rng.choice(";;;;,,\t"),
        lineterminator=rng.choice(["\n", "\r\n"]),
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    writer.writerows(
        [[]] * rng.randrange(2) + [[header[index] for index in column_order]]
    )
    for record in records:
        cells = [record[index] for index in column_order]
        writer.writerow(
            rng.choice(
                [cells] * 9 + [cells[:-2], [*cells, "extra"], [], ["NA", "nan", "N/A"]]
            )
        )
    return buffer.getvalue().encode(
        rng.choice(["utf-8", "utf-8", "utf-8-sig", "latin-1"]), "replace"
    )


def random_statement_file(rng: Random) -> bytes:
    header = [
        rng.choice(["REG_ANS", " cd_operadora "]),
        rng.choice(["CD_CONTA_CONTABIL", "Conta"]),
        rng.choice(["VL_SALDO_FINAL", "valor", "SALDO", "VL_SALDO_INICIAL"]),
        rng.choice(["descrição", "DESCRICAO", "CD_CONTA"]),
    ]
    row_count = rng.choice([0, 1, 20, 30, 40])
    return _random_csv_bytes(
        rng,
        header,
        [(*_random_ledger_entry(rng), rng.choice(NAMES)) for _ in range(row_count)],
    )


def _random_registry_file(rng: Random) -> bytes:
    header = [
        "Registro_ANS",
        "nr_cnpj",
        rng.choice(["Razao_Social", "NM_RAZAO", "RAZAO", "RAZÃO"]),
        rng.choice(["Modalidade", "TIPO"]),
        rng.choice(["UF", " sg_uf", "UF_SEDE"]),
    ]
    return _random_csv_bytes(
        rng,
        header,
        [
            (_random_operator_id(rng), *_random_operator_attributes(rng))
            for _ in range(25)
        ],
    )


def _random_landed_files(rng: Random, base_urls: list[str]) -> list[dict]:
    portals = [base_url.removeprefix("https://") for base_url in base_urls]
    contents = {
        f"old.example.org/{_path(rng)}": random_statement_file(rng) for _ in range(60)
    }
    contents |= {
        f"{portals[0]}4T2025/": None,
        f"{portals[0]}3T2025/dados/": None,
        f"{portals[1]}4T2025/empty.csv": b"",
        f"{portals[1]}3T2025x/a.csv": random_statement_file(rng),
        f"{portals[2]}3T2025/null.csv": None,
        "loose.csv": random_statement_file(rng),
        "../1T2025/outside.csv": random_statement_file(rng),
    }
    return [row | {"landed_at": rng.choice(TIMESTAMPS)} for row in files(contents)]


def _random_portal_responses(
    rng: Random, base_urls: list[str]
) -> tuple[list[dict], list[dict]]:
    pages, downloads = [], []
    for base_url in [
        *base_urls,
        *(f"https://p{n}.example.org/balancos/" for n in range(8)),
    ]:
        pages.append(
            make_page_row(
                base_url, "?C=N;O=D", "2024/", "2025/", "2025", "2026/", "docs/"
            )
        )
        for year in (2024, 2025):
            quarter_links = [
                f"{quarter}T{year}{suffix}"
                for quarter in (2, 3, 4)
                for suffix in rng.sample([".zip", "/"], 2)
            ]
            entries = [
                *rng.sample(quarter_links, 4),
                rng.choice([f"1t{year}.ZIP", f"nota_{year}.txt", "leiame.pdf"]),
            ]
            pages.append(
                make_page_row(
                    f"{base_url}{year}/",
                    *entries,
                    http_status=rng.choice([200] * 8 + [500, None]),
                )
            )
            for entry in entries:
                url = f"{base_url}{year}/{entry}"
                if entry.endswith("/"):
                    pages.append(
                        make_page_row(
                            url,
                            *rng.choice(
                                [["n.pdf", "b.zip", "a.zip"]] * 3 + [["B.ZIP"]]
                            ),
                        )
                    )
                    url += "b.zip"
                if rng.random() < 0.9:
                    downloads.append(
                        make_download_row(
                            url, _random_archive(rng), rng.choice([200] * 9 + [404])
                        )
                    )
    return pages, downloads


def _random_archive(rng: Random) -> bytes | None:
    names = rng.choices(
        ["a.csv", "B.CSV", "é.csv", "dados/", "dados/x.csv", "../up.csv", "/abs.csv"],
        k=4,
    )
    valid_zip = make_zip(
        (name, b"" if name.endswith("/") else random_statement_file(rng))
        for name in names
    )
    return rng.choice(
        [valid_zip] * 8
        + [valid_zip[: len(valid_zip) // 2], make_zip([]), b"<html>", None]
    )
