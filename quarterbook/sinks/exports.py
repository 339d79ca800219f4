"""Detail and summary CSV exports for end users and the warehouse load."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from quarterbook.functions.money import TOTAL_TYPE, divide_to_cents
from quarterbook.functions.text import replace_literal
from quarterbook.sinks.tables import SnapshotTable

# The headers that consumers of the exports expect, in file order.
DETAIL_EXPORT_SCHEMA = "CNPJ string, RazaoSocial string, Trimestre string, Ano string, ValorDespesas decimal(38,2)"
SUMMARY_EXPORT_SCHEMA = "RazaoSocial string, UF string, Total_Despesas string, Media_Trimestral string, Desvio_Padrao string"

# These options round-trip any text, including quotes, delimiters, line breaks and surrounding whitespace.
CSV_OPTIONS = {
    "sep": ";",
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}

_DETAIL_COLUMNS = ("tax_id", "legal_name", "quarter", "year", "amount")


def export_detail(detail: DataFrame, export_table: SnapshotTable) -> None:
    """Replace the detail export, writing amounts with a decimal point. Empty input writes only the header."""
    export_table.replace(detail.select(*_DETAIL_COLUMNS).toDF(*export_table.columns))


def read_detail_export(export_table: SnapshotTable) -> DataFrame:
    """Read the detail export by column position. It has no nulls, so empty fields are read as empty strings."""
    return export_table.read().toDF(*_DETAIL_COLUMNS).fillna("")


def export_summary(sorted_summary: DataFrame, export_table: SnapshotTable) -> None:
    """Replace the summary export, preserving sort order across part files. Empty input keeps the previous export."""
    measures = (col("total"), divide_to_cents("total", "row_count"), col("stddev"))
    formatted_df = sorted_summary.select(
        "legal_name", "state", *map(_format_decimal_comma, measures)
    )
    staged_folder = export_table.stage(formatted_df.toDF(*export_table.columns))
    if not export_table.read_folders(staged_folder).isEmpty():
        export_table.commit(staged_folder)


def _format_decimal_comma(number: Column) -> Column:
    return replace_literal(number.cast(TOTAL_TYPE).cast("string"), ".", ",")
