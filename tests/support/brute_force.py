"""Pure-Python, row-by-row reference implementation of raw file and archive parsing, used to verify the Spark jobs."""

import csv
import hashlib
import io
import re
import zipfile
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

LEDGER_COLUMNS = [
    "REG_ANS|CD_OPERADORA|REGISTRO_OPERADORA",
    "CD_CONTA|CD_CONTA_CONTABIL|CONTA",
    "VL_SALDO_FINAL|VALOR|SALDO",
]
REGISTRY_COLUMNS = [
    "REGISTRO_OPERADORA|REGISTRO_ANS|CD_OPERADORA",
    ".*CNPJ.*",
    ".*RAZAO.*",
    ".*MODALIDADE.*",
    "UF|SG_UF",
]
MISSING = {"", "NA", "N/A", "NULL", "null", "NaN", "nan"}


def extract_digits(text: str | None) -> str | None:
    return text and "".join(
        character for character in text if character in "0123456789"
    )


def operator_id(raw: str | None) -> str:
    return extract_digits((raw or "").partition(".")[0])


def amount(raw: str | None) -> Decimal | None:
    text = (raw or "").replace(".", "").replace(",", ".").strip(" \t\n\r\f\v")
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return None
    if Decimal(text).copy_abs() >= Decimal("9999999999999999.995"):
        return None
    return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)


def period(path: str) -> tuple[str, str] | None:
    """Parse the year and quarter labels from a statement file's path."""
    *folders, file_name = path.split("/")
    if (
        not folders
        or "T" not in folders[-1].upper()
        or not file_name.endswith((".csv", ".CSV"))
    ):
        return None
    parts = folders[-1].upper().split("T")
    return parts[1], parts[0] + "T"


def parse_csv(
    payload: bytes | None,
) -> tuple[str, str, list[str], list[list[str]]] | None:
    """Return a CSV file's delimiter, encoding, header and records, or None if it cannot be parsed."""
    for delimiter, encoding in ((";", "UTF-8"), (";", "ISO-8859-1"), (",", "UTF-8")):
        try:
            text = (payload or b"").decode(encoding).removeprefix("\N{BYTE ORDER MARK}")
        except UnicodeDecodeError:
            continue
        rows = [
            row
            for row in csv.reader(io.StringIO(text, newline=""), delimiter=delimiter)
            if row
        ]
        if rows and len(rows[0]) > 1:
            return (
                delimiter,
                encoding,
                [cell.strip().upper() for cell in rows[0]],
                rows[1:],
            )
    return None


def extract_records(
    payload: bytes | None, column_patterns: list[str]
) -> list[tuple] | None:
    """Return the requested columns of each record, or None if parsing fails or any of the first three is missing."""
    if not (parsed := parse_csv(payload)):
        return None
    *_, header, rows = parsed
    indices = [
        next((n for n, name in enumerate(header) if re.fullmatch(pattern, name)), None)
        for pattern in column_patterns
    ]
    if None in indices[:3]:
        return None
    non_null_cells = [
        {index: cell for index, cell in enumerate(row) if cell not in MISSING}
        for row in rows
    ]
    return [tuple(cells.get(index) for index in indices) for cells in non_null_cells]


def extract_numbered_records(
    contents: dict[str, bytes | None], column_patterns: list[str]
) -> list[tuple]:
    return [
        (path, line_no, *record)
        for path in sorted(contents)
        for line_no, record in enumerate(
            extract_records(contents[path], column_patterns) or [], 1
        )
    ]


def extract_ledger_records(contents: dict[str, bytes | None]) -> list[tuple]:
    return extract_numbered_records(
        {path: body for path, body in contents.items() if period(path)}, LEDGER_COLUMNS
    )


def compute_filing_totals(contents: dict[str, bytes | None]) -> list[tuple]:
    """Return expense totals per filing as (source_file, operator_id, year, quarter, expense_lines, amount)."""
    amounts = defaultdict(list)
    for path, _, raw_id, account, raw_amount in extract_ledger_records(contents):
        if (account or "").startswith("4"):
            amounts[path, operator_id(raw_id)].append(amount(raw_amount) or Decimal(0))
    return [
        (path, operator, *period(path), len(values), sum(values))
        for (path, operator), values in amounts.items()
    ]


def compute_file_outcome(path: str, payload: bytes | None) -> tuple[str, int, int]:
    """Return a file's ingestion outcome, record count and expense record count."""
    if not path.endswith((".csv", ".CSV")):
        return "not_csv", 0, 0
    if not period(path):
        return "no_period_folder", 0, 0
    if not parse_csv(payload):
        return "unreadable", 0, 0
    if (records := extract_records(payload, LEDGER_COLUMNS)) is None:
        return "missing_column", 0, 0
    expense_count = sum((account or "").startswith("4") for _, account, _ in records)
    return (
        "used" if expense_count else "no_expenses" if records else "no_records",
        len(records),
        expense_count,
    )


def unpack(download: dict) -> dict[str, bytes | str]:
    """Map each archive member to its content, or its outcome if rejected. Failed or corrupt archives use the key ''."""
    if download["http_status"] != 200 or download["payload"] is None:
        return {"": "failed"}
    try:
        with zipfile.ZipFile(io.BytesIO(download["payload"])) as archive:
            members = {
                entry.filename: archive.read(entry)
                for entry in archive.infolist()
                if not entry.is_dir()
            }
    except Exception:
        return {"": "corrupt"}
    return {
        name: "unsafe" if re.search(r"^/|(^|/)\.\.(/|$)", name) else body
        for name, body in members.items()
    }


def size_and_digest(content: bytes) -> tuple[int, str]:
    return len(content), hashlib.sha256(content).hexdigest()
