"""Helpers for building input tables from Python rows. All companies, IDs and tax IDs in the tests are synthetic."""

import io
import uuid
import warnings
import zipfile
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from quarterbook.sources.inputs import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}

DEFAULT_TIMESTAMP = datetime(2025, 3, 1, tzinfo=UTC)


def write_inputs(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to the folder. Omitted tables are empty and omitted columns are null."""
    for table_name in SCHEMAS:
        append_rows(folder, table_name, tables.get(table_name, []))
    return str(folder)


def append_rows(folder: Path | str, table_name: str, rows: list[dict]) -> None:
    """Append rows to an input table as a new Parquet file."""
    columns = (column.split() for column in SCHEMAS[table_name].split(", "))
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    table_folder = Path(folder) / f"{table_name}.parquet"
    table_folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, schema), table_folder / f"{uuid.uuid4().hex}.parquet"
    )


def read_rows(folder: Path | str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def make_ledger_rows(
    *lines: tuple, landed_at: datetime = DEFAULT_TIMESTAMP, first_line: int = 1
) -> list[dict]:
    """Build ledger rows from (source_file, operator_id, account, amount_raw) tuples."""
    columns = ("source_file", "operator_id", "account", "amount_raw")
    return [
        dict(zip(columns, line), line_no=n, landed_at=landed_at)
        for n, line in enumerate(lines, first_line)
    ]


def registry(*rows: tuple) -> list[dict]:
    """Build registry rows, numbered in file order, from (operator_id, tax_id, legal_name, modality, state) tuples."""
    columns = ("operator_id", "tax_id", "legal_name", "modality", "state")
    return [dict(zip(columns, row), row_no=n) for n, row in enumerate(rows, 1)]


def make_change_row(
    change_id: int,
    kind: str,
    operator_id: str,
    changed_at: datetime = DEFAULT_TIMESTAMP,
    **values: str,
) -> dict:
    return {
        "change_id": change_id,
        "changed_at": changed_at,
        "change_kind": kind,
        "operator_id": operator_id,
        **values,
    }


def files(
    contents: dict[str, bytes | str | None], landed_at: datetime = DEFAULT_TIMESTAMP
) -> list[dict]:
    return [
        {
            "source_file": path,
            "landed_at": landed_at,
            "payload": body.encode() if isinstance(body, str) else body,
        }
        for path, body in contents.items()
    ]


def make_page_row(url: str, *hrefs: str, http_status: int | None = 200) -> dict:
    html = "".join(f'<a href="{href}">{href}</a>' for href in hrefs)
    return {
        "url": url,
        "fetched_at": DEFAULT_TIMESTAMP,
        "http_status": http_status,
        "html": html,
    }


def make_download_row(
    url: str, payload: bytes | None, http_status: int | None = 200
) -> dict:
    return {
        "url": url,
        "fetched_at": DEFAULT_TIMESTAMP,
        "http_status": http_status,
        "payload": payload,
    }


def make_zip(members: Iterable[tuple[str, bytes | str]]) -> bytes:
    """Build an uncompressed ZIP archive. Duplicate member names are allowed."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w"
    ) as archive:
        for name, content in members:
            archive.writestr(zipfile.ZipInfo(name), content)
    return buffer.getvalue()


def tax_id(number: int, masked: bool = False) -> str:
    """Return a valid tax ID that is unique to the given number."""
    digits = append_check_digits(f"{10_000_000 + number}8001")
    return (
        f"{digits[:2]}.{digits[2:5]}.{digits[5:8]}/{digits[8:12]}-{digits[12:]}"
        if masked
        else digits
    )


def append_check_digits(digits: str) -> str:
    """Append two mod-11 check digits to a 12-digit base. Weights cycle from 2 to 9, starting from the right."""
    while len(digits) < 14:
        remainder = (
            sum(
                int(digit) * (2 + index % 8)
                for index, digit in enumerate(reversed(digits))
            )
            % 11
        )
        digits += str(11 - remainder if remainder >= 2 else 0)
    return digits
