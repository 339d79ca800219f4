"""Operator id normalization and tax id validation."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, substring_index, when

from quarterbook.functions.columns import column_function
from quarterbook.functions.text import has_only_digits, strip_non_digits

TAX_ID_LENGTH = 14
VALID = "valid"

# Modulo-11 weights of the two check digits of a Brazilian company tax id (CNPJ).
FIRST_CHECK_WEIGHTS = (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
SECOND_CHECK_WEIGHTS = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)


@column_function
def clean_operator_id(raw: Column) -> Column:
    """Extract the digits before the first '.', so '123456.0' and '12345-6' both become '123456'.

    Leading zeros are preserved and null becomes ''. Most ids are already clean and skip normalization.
    """
    normalized = strip_non_digits(substring_index(raw, ".", 1))
    return coalesce(when(has_only_digits(raw), raw).otherwise(normalized), lit(""))


@column_function
def operator_number(operator_id: Column) -> Column:
    """Cast a cleaned id to the warehouse's 32-bit key. Returns null if it is empty or overflows."""
    return operator_id.try_cast("int")


def tax_id_verdict(digits_column: str) -> Column:
    """Validate the tax id in `digits_column`, returning 'missing', 'length', 'same_digits', 'check_digit' or 'valid'."""
    digits_sql = f"`{digits_column}`"
    first_check_sql, second_check_sql = (
        _check_digit_sql(digits_sql, weights)
        for weights in (FIRST_CHECK_WEIGHTS, SECOND_CHECK_WEIGHTS)
    )
    return expr(f"""CASE
            WHEN {digits_sql} IS NULL THEN 'missing'
            WHEN length({digits_sql}) <> {TAX_ID_LENGTH} THEN 'length'
            WHEN {digits_sql} = repeat(left({digits_sql}, 1), {TAX_ID_LENGTH}) THEN 'same_digits'
            WHEN right({digits_sql}, 2) <> concat({first_check_sql}, {second_check_sql}) THEN 'check_digit'
            ELSE '{VALID}'
        END""")


def _check_digit_sql(digits_sql: str, weights: Sequence[int]) -> str:
    """Build the SQL expression for the check digit of the first `len(weights)` digits."""
    terms = (
        f"{weight} * (ascii(substr({digits_sql}, {position}, 1)) - 48)"
        for position, weight in enumerate(weights, 1)
    )
    # Multiplying the sum by 10 gives its complement modulo 11; a complement of 10 maps to 0.
    return f"CAST(({' + '.join(terms)}) * 10 % 11 % 10 AS string)"
