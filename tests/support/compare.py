"""Helpers for comparing results row by row, ignoring row order."""

from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from quarterbook.sinks.tables import SnapshotTable
from quarterbook.sources.inputs import SCHEMAS
from quarterbook.sql_files import build_duckdb_sql


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, with timestamps as naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(column.to_pylist() for column in table.columns))
    return [
        tuple(
            cell.replace(tzinfo=None) if isinstance(cell, datetime) else cell
            for cell in row
        )
        for row in rows
    ]


def read_export_lines(export: SnapshotTable) -> list[str]:
    """Return the header shared by all part files, followed by their records in file order."""
    parts = [
        part.read_text("utf-8").splitlines()
        for part in sorted(Path(export.current_folder()).glob("part-*"))
    ]
    (header,) = {part[0] for part in parts}
    return [header, *(line for part in parts for line in part[1:])]


def get_file_mtimes(folder: Path | str) -> dict[str, int]:
    """Map the relative path of every file under the folder to its modification time."""
    file_paths = (path for path in Path(folder).rglob("*") if path.is_file())
    return {
        str(path.relative_to(folder)): path.stat().st_mtime_ns for path in file_paths
    }


def run_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run the named SQL file against the input tables in DuckDB."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.register(table, pq.read_table(f"{data_dir}/{table}.parquet"))
        return conn.sql(build_duckdb_sql(query_name)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert rows match in any order: floats within 1e-9 relative or 1e-7 absolute tolerance, other values exactly."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        approx_row = tuple(
            pytest.approx(cell, rel=1e-9, abs=1e-7) if isinstance(cell, float) else cell
            for cell in expected_row
        )
        assert actual_row == approx_row, f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(
    result: DataFrame | pa.Table, query_name: str, data_dir: str
) -> None:
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(query_name, data_dir)
    assert _column_signatures(actual) == _column_signatures(expected)
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def _column_signatures(table: pa.Table) -> list[str]:
    return [
        f"{field.name} {field.type}".replace(", tz=UTC", "") for field in table.schema
    ]


def _sort_key(row: tuple) -> list:
    return [
        (False, 0) if cell is None or isinstance(cell, float) else (True, cell)
        for cell in row
    ]
