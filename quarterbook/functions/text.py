"""Column expression helpers shared by the cleaning rules."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    lit,
    regexp_replace,
    replace,
    when,
)

from quarterbook.functions.columns import column_function


def replace_literal(text: Column, old: str, new: str = "") -> Column:
    """Replace every occurrence of the literal `old` with `new`."""
    return replace(text, lit(old), lit(new))


def has_only_digits(text: Column) -> Column:
    """Check whether the text contains only 0-9. One anchored match is cheaper than searching for non-digits."""
    return text.rlike(r"\A[0-9]*+\z")


def strip_non_digits(text: Column) -> Column:
    return regexp_replace(text, "[^0-9]+", "")


@column_function
def digits_only(text: Column) -> Column:
    """Remove all characters except 0-9. Nulls are preserved, and digit-only values skip the regex replacement."""
    return when(has_only_digits(text), text).otherwise(strip_non_digits(text))


def first_matching_condition(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the name of the first true condition, or `otherwise` if there is none."""
    return coalesce(
        *(when(condition, name) for name, condition in conditions.items()),
        lit(otherwise)
    )


def all_matching_conditions(conditions: Mapping[str, Column]) -> Column:
    """Return the names of all true conditions as an array, in input order."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )
