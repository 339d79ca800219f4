"""Read statement and registry files in a single scan, regardless of dialect, header spelling or column order.

The input is a batch or streaming DataFrame of whole files (`source_file`, `payload`), or chunks from `csv_pieces`.
"""

import codecs
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    col,
    decode,
    get,
    inline,
    is_valid_utf8,
    lit,
    posexplode_outer,
    struct,
    substr,
    transform,
    when,
)

from quarterbook.core.tuning import filter_without_pushdown
from quarterbook.functions import csv_text
from quarterbook.functions.text import first_matching_condition


@dataclass(frozen=True)
class HeaderMatcher:
    """Rule that identifies a column by its trimmed, upper-cased header. The leftmost match is used."""

    names: tuple[str, ...] = ()
    containing: str | None = None
    required: bool = True

    def matches(self, name: Column) -> Column:
        return (
            name.contains(self.containing)
            if self.containing
            else name.isin(*self.names)
        )


Layout = Mapping[str, HeaderMatcher]

# Known header variants for each column in the regulator's files.
LEDGER_LAYOUT = {
    "operator_id": HeaderMatcher(("REG_ANS", "CD_OPERADORA", "REGISTRO_OPERADORA")),
    "account": HeaderMatcher(("CD_CONTA", "CD_CONTA_CONTABIL", "CONTA")),
    "amount_raw": HeaderMatcher(("VL_SALDO_FINAL", "VALOR", "SALDO")),
}
REGISTRY_LAYOUT = {
    "operator_id": HeaderMatcher(
        ("REGISTRO_OPERADORA", "REGISTRO_ANS", "CD_OPERADORA")
    ),
    "tax_id": HeaderMatcher(containing="CNPJ"),
    "legal_name": HeaderMatcher(containing="RAZAO"),
    "modality": HeaderMatcher(containing="MODALIDADE", required=False),
    "state": HeaderMatcher(("UF", "SG_UF"), required=False),
}


def with_dialect(files: DataFrame) -> DataFrame:
    """Add each file's `separator`, `encoding`, `header` (an array) and decoded `text`.

    Dialects are tried in order: ';' in UTF-8, ';' in Latin-1, then ',' in UTF-8. The first that decodes the whole
    file and yields more than one header cell is used. If none matches, separator, encoding and header are null.
    """
    payload, text, is_utf8, separator = (
        col(name) for name in ("payload", "text", "is_utf8", "separator")
    )
    if "piece_start" not in files.columns:
        files = files.withColumns(
            {"piece_start": lit(0), "is_utf8": lit(None).cast("boolean")}
        )
    without_bom = when(
        payload.startswith(lit(codecs.BOM_UTF8)), substr(payload, lit(4))
    ).otherwise(payload)
    separator_conditions = {
        ";": csv_text.has_multiple_columns(text, ";"),
        ",": is_utf8 & csv_text.has_multiple_columns(text, ","),
    }
    header_cells = csv_text.split_cells(
        csv_text.first_record(text, separator), separator
    )
    return (
        files.withColumn(
            "is_utf8", coalesce(is_utf8, is_valid_utf8(payload.cast("string")))
        )
        .withColumn(
            "text",
            when(is_utf8, without_bom.cast("string")).otherwise(
                decode(payload, "ISO-8859-1")
            ),
        )
        .withColumn("separator", first_matching_condition(separator_conditions))
        .withColumn(
            "encoding",
            when(separator.isNotNull(), when(is_utf8, "UTF-8").otherwise("ISO-8859-1")),
        )
        .withColumn("header", transform(header_cells, csv_text.header_name))
    )


def skipped_files(files: DataFrame, layout: Layout) -> DataFrame:
    """Return the files that cannot be parsed into records, with the `reason`: 'unreadable' or 'missing_column'."""
    resolved_df = _locate_columns(files, layout).where(col("piece_start") == 0)
    return filter_without_pushdown(resolved_df, col("problem").isNotNull()).select(
        "source_file", col("problem").alias("reason")
    )


def read_records(files: DataFrame, layout: Layout) -> DataFrame:
    """Return one row per record, with `source_file`, a 1-based `line_no` and the layout's columns.

    All cells are read as strings. Missing cells are null, and extra cells are dropped.
    """
    return scan_records(files, layout).where(col("line_no").isNotNull()).drop("problem")


def scan_records(files: DataFrame, layout: Layout) -> DataFrame:
    """Return the rows of `read_records`, plus one status row per chunk with its `problem` and a null `line_no`.

    This lets a single scan produce both the data and the skipped-file report.
    """
    records = csv_text.split_records(
        when(col("problem").isNull(), col("text")), "separator"
    )
    selected_cells = struct(
        *(get("cells", col(f"positions.{name}") - 1).alias(name) for name in layout)
    )
    return (
        _locate_columns(files, layout)
        .select("*", posexplode_outer(records).alias("index", "record"))
        .withColumn(
            "line_no",
            when(col("index") > 0, col("piece_start").cast("long") + col("index")),
        )
        .withColumn("cells", csv_text.split_cells("record", "separator"))
        # Emit the cells through a generator so that downstream filters do not split the record again.
        .select("source_file", "problem", "line_no", inline(array(selected_cells)))
        .withColumns({name: csv_text.cell_value(name) for name in layout})
    )


def _locate_columns(files: DataFrame, layout: Layout) -> DataFrame:
    """Add `positions` (each column's 1-based header index, or 0 if missing) and the file's `problem`."""
    positions = [
        array_position(transform("header", matcher.matches), True)
        .cast("int")
        .alias(name)
        for name, matcher in layout.items()
    ]
    required_positions = [
        col(f"positions.{name}") for name, matcher in layout.items() if matcher.required
    ]
    problem_conditions = {
        "unreadable": col("separator").isNull(),
        "missing_column": array_min(array(required_positions)) == 0,
    }
    resolved_df = with_dialect(files).withColumn("positions", struct(*positions))
    return resolved_df.withColumn(
        "problem", first_matching_condition(problem_conditions)
    )
