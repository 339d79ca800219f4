"""CSV parsing expressions that take the separator as a column rather than a reader option.

Spark's CSV reader takes one separator, encoding and column order per scan, and lists its files up front.
These expressions let one scan read any mix of dialects. A quote is special only at the start of a cell,
and an unclosed quote is treated as literal text, so malformed input never fails a job.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    substring,
    upper,
    when,
)

from quarterbook.functions.columns import column_function
from quarterbook.functions.text import replace_literal

# Candidate separators, in detection order.
SEPARATORS = (";", ",")
# Cell values treated as null.
MISSING_VALUES = ("", "NA", "N/A", "NULL", "null", "NaN", "nan")

# '{0}' is the separator placeholder. Possessive quantifiers keep matching linear and avoid stack overflows.
QUOTED = r'"(?:[^"]+|"")*+"'
CELL = rf"(?>(?:{QUOTED})?[^{{0}}\n]*)"
RECORD = rf'(?:[^"\r\n]+|(?<![^{{0}}\n]){QUOTED}|"|\r(?!\n))++'
EMPTY_LINES = r"(?:\r?\n)*+"
MULTIPLE_COLUMNS = rf"\A{EMPTY_LINES}{CELL}{{0}}"


def has_multiple_columns(text: Column, separator: str) -> Column:
    """Return whether the first record has more than one cell."""
    return text.rlike(MULTIPLE_COLUMNS.format(separator))


@column_function
def first_record(text: Column, separator: Column) -> Column:
    """Return the first record, skipping leading empty lines."""
    return call_function(
        "regexp_extract", text, _pattern_for_separator(RECORD, separator), lit(0)
    )


@column_function
def split_records(text: Column, separator: Column) -> Column:
    """Split text into an array of records on unquoted LF or CRLF, skipping empty lines."""
    return regexp_extract_all(text, _pattern_for_separator(RECORD, separator), 0)


def split_record_chunks(text: Column, separator: Column, chunk_size: int) -> Column:
    """Split text into an array of chunks of `chunk_size` records. The last chunk may be smaller."""
    return regexp_extract_all(
        text,
        _pattern_for_separator(
            f"(?:{EMPTY_LINES}{RECORD}){{{{1,{chunk_size}}}}}+", separator
        ),
        0,
    )


@column_function
def split_cells(record: Column, separator: Column) -> Column:
    """Split a record into an array of cells, preserving their quotes."""
    quote_aware_cells = regexp_extract_all(
        concat(record, separator),
        _pattern_for_separator(f"({CELL}){{0}}", separator),
        1,
    )
    return when(record.contains('"'), quote_aware_cells).otherwise(
        split(record, separator)
    )


def unquote(cell: Column) -> Column:
    """Strip a cell's enclosing quotes and unescape doubled quotes. Text after the closing quote is preserved."""
    inner = when(cell.endswith('"'), substring(cell, 2, length(cell) - 2))
    unquoted = inner.otherwise(regexp_replace(cell, r'\A"((?:[^"]+|"")*+)"', "$1"))
    return when(cell.startswith('"'), replace_literal(unquoted, '""', '"')).otherwise(
        cell
    )


@column_function
def cell_value(cell: Column) -> Column:
    """Return the unquoted, untrimmed cell value, or null if it is in `MISSING_VALUES`."""
    null_markers = [*MISSING_VALUES, *(f'"{value}"' for value in MISSING_VALUES)]
    return when(~cell.isin(null_markers), unquote(cell))


def header_name(cell: Column) -> Column:
    """Unquote, trim and uppercase a header cell, preserving accents."""
    return upper(regexp_replace(unquote(cell), r"(?U)\A\s++|(?<!\s)\s++\z", ""))


def _pattern_for_separator(template: str, separator: Column) -> Column:
    return coalesce(
        *(
            when(separator == candidate, template.format(candidate))
            for candidate in SEPARATORS
        )
    )
