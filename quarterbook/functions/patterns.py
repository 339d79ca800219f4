"""Wildcard search over the operator list.

A term matches anywhere in a string. '%' matches zero or more characters and '_' exactly one; everything else,
including the backslash, is literal. Case is ignored for A-Z only, so 'saúde' matches 'Saúde' but not 'SAÚDE'.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    element_at,
    lit,
    regexp_like,
    regexp_replace,
    size,
    split,
    struct,
    translate,
    when,
)

from quarterbook.functions.columns import column_function
from quarterbook.functions.text import replace_literal

# Maps each search field sent by the dashboard to the column it searches.
SEARCH_FIELDS = {
    "razao": "legal_name",
    "cnpj": "tax_id",
    "uf": "state",
    "registro": "operator_id",
    "geral": "legal_name",
}
# Formatting characters that are ignored when searching by tax ID.
TAX_ID_MASK = "./-"


@column_function
def searched_column(search_field: Column) -> Column:
    """Return the column name for a search field, or null if the field is unknown."""
    return coalesce(
        *(
            when(search_field == field, column)
            for field, column in SEARCH_FIELDS.items()
        )
    )


@column_function
def comparable(text: Column, column_name: Column) -> Column:
    """Normalize text for searching: lowercase A-Z and, for the `tax_id` column, strip formatting characters."""
    unformatted = when(
        column_name == "tax_id", translate(text, TAX_ID_MASK, "")
    ).otherwise(text)
    return translate(unformatted, ascii_uppercase, ascii_lowercase)


@column_function
def search_pattern(term: Column, column_name: Column) -> Column:
    """Normalize a term to a canonical pattern, so equivalent terms are searched only once."""
    pattern = comparable(coalesce(term, lit("")), column_name)
    return btrim(regexp_replace(pattern, "%+", "%"), lit("%"))


@column_function
def literal_parts(pattern: Column) -> Column:
    """Split a pattern on its wildcards, keeping empty parts. A matching string contains every part."""
    return split(pattern, "[%_]+")


@column_function
def matcher(pattern: Column) -> Column:
    """Build a reusable struct from a `search_pattern`: its first and last literals, and a regex if it has wildcards."""
    escaped = replace_literal(
        regexp_replace(pattern, r"[\p{Punct}&&[^%_]]", r"\\$0"), "_", "."
    )
    # LIKE backtracks over every '%', so a malicious term can run for hours (ReDoS). Atomic groups prevent this.
    regex = concat(
        lit(r"(?s)\A(?>.*?"), replace_literal(escaped, "%", ")(?>.*?"), lit(")")
    )
    parts = literal_parts(pattern)
    outer_literals = element_at(parts, 1).alias("first"), element_at(parts, -1).alias(
        "last"
    )
    return struct(*outer_literals, when(size(parts) > 1, regex).alias("regex"))


@column_function
def matches(text: Column, prepared: Column) -> Column:
    """Check `comparable` text against a `matcher` struct. Substring checks reject most rows before the regex runs."""
    regex = prepared["regex"]
    wildcard_match = text.contains(prepared["last"]) & regexp_like(text, regex)
    return text.contains(prepared["first"]) & (regex.isNull() | wildcard_match)
