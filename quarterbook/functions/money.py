"""Parsing and exact arithmetic for monetary amounts in Brazilian number format.

Line items store amounts as 64-bit integer cents, which Spark sums much faster than decimals.
Totals are decimals, so results are independent of row order.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    length,
    lit,
    regexp_substr,
    when,
)

from quarterbook.functions.columns import column_function
from quarterbook.functions.text import replace_literal

LINE_AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(38,2)"

_CENT = Decimal("0.01")
_MILLION = 1_000_000
_MAX_INTEGER_DIGITS = 16

_STANDARD_AMOUNT_PATTERN = r"\A-?[0-9.]{1,16}+,[0-9]{2}\z"
_NUMBER_PATTERN = (
    r"\A\s*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\s*+\z"
)


@column_function
def amount_in_cents(raw: Column) -> Column:
    """Parse a string such as '1.234,56' into cents, rounding half away from zero. Return null if it is invalid.

    Every '.' is a thousands separator, so '1234.56' is 123,456.00. A sign, an exponent and surrounding whitespace
    are accepted. Currency symbols, parentheses, words and more than 16 integer digits are not.
    """
    ungrouped = replace_literal(raw, ".")
    normalized = replace_literal(ungrouped, ",", ".")
    exponent = regexp_substr(normalized, lit("(?<=[eE])[+-]?[0-9]+")).cast("double")
    # An extreme exponent always gives 0 or an overflow. Skip the decimal cast, which would hang or fail on it.
    is_extreme = F.abs(exponent) > length(normalized) + _MAX_INTEGER_DIGITS
    extreme_cents = when((exponent < 0) | ~normalized.rlike(r"\A[^eE]*[1-9]"), 0)
    fallback_cents = when(is_extreme, extreme_cents).otherwise(
        (normalized.try_cast(LINE_AMOUNT_TYPE) * 100).cast("long")
    )
    standard_cents = replace_literal(ungrouped, ",").cast("long")
    return when(raw.rlike(_STANDARD_AMOUNT_PATTERN), standard_cents).when(
        normalized.rlike(_NUMBER_PATTERN), fallback_cents
    )


@column_function
def from_cents(cents: Column) -> Column:
    """Convert a line item's cents to a decimal amount."""
    return (cents.cast("decimal(18,0)") * lit(_CENT)).cast(LINE_AMOUNT_TYPE)


@column_function
def sum_cents(cents: Column) -> Column:
    """Sum cents into an exact decimal total. Return null if there are no non-null values.

    Values are summed in three six-digit chunks, so the 64-bit sums support 9e12 rows per group without overflow.
    """
    chunks = (
        call_function("div", cents, lit(scale)) % _MILLION
        for scale in (_MILLION**2, _MILLION, 1)
    )
    high, middle, low = (F.sum(chunk).cast("decimal(19,0)") for chunk in chunks)
    return (((high * _MILLION + middle) * _MILLION + low) * lit(_CENT)).cast(TOTAL_TYPE)


@column_function
def zero_if_null(amount: Column) -> Column:
    """Replace a null amount with 0 and cast to `TOTAL_TYPE`."""
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)


@column_function
def divide_to_cents(total: Column, count: Column) -> Column:
    """Return `total / count` rounded once to cents, half away from zero.

    Plain decimal division rounds to six places first, and that double rounding can put a mean off by one cent.
    """
    numerator = (F.abs(total) * 200).cast("decimal(38,0)") + count
    cents = ((numerator - numerator % (count * 2)) / (count * 2)).cast("decimal(35,0)")
    return (when(total < 0, -cents).otherwise(cents) * lit(_CENT)).cast(TOTAL_TYPE)


@column_function
def ratio(part: Column, base: Column) -> Column:
    """Return `part / base` as a double, or null if `base` is not positive."""
    return when(base > 0, part.cast("double") / base.cast("double"))


@column_function
def exceeds_mean(amount: Column, total: Column, count: Column) -> Column:
    """Check whether `amount` is strictly greater than `total / count`, without rounding the mean."""
    return (amount * 100).cast("decimal(38,0)") * count > (total * 100).cast(
        "decimal(38,0)"
    )
