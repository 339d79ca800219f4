"""Data quality reports on detectable errors from the cleaning rules and the amounts they affect.

The published figures still follow the cleaning rules. These reports identify which filers to ask for a correction.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    lit,
    ltrim,
    regexp_extract,
    regexp_replace,
    upper,
    when,
)

from quarterbook.core.keyed import skew_aware_join
from quarterbook.core.tuning import filter_without_pushdown
from quarterbook.functions.identifiers import clean_operator_id
from quarterbook.functions.money import amount_in_cents, sum_cents, zero_if_null
from quarterbook.functions.periods import (
    in_period_folder,
    is_csv,
    is_regular,
    quarter_label,
    year_label,
)
from quarterbook.functions.text import (
    digits_only,
    first_matching_condition,
    replace_literal,
)
from quarterbook.operators.ledger import expense_lines, is_expense, aggregate_by_filing

# A single dot in a number is a decimal point unless it is in a valid thousands separator position.
_DECIMAL_POINT_PATTERN = r"\A\s*+[+-]?+(?![1-9][0-9]{0,2}\.[0-9]{3}\s*+\z)[0-9]*+\.[0-9]++(?:[eE][+-]?[0-9]++)?\s*+\z"
# Match an id whose dots, if any, are all valid thousands separators, and the '.0' suffix added by decimal formatting.
_WHOLE_NUMBER_PATTERN = (
    r"\A(?:[^.]*+|[^0-9.]*+[0-9]{1,3}(?:\.[0-9]{3})++(?:[^0-9.][^.]*+)?)\z"
)
_ZERO_FRACTION_PATTERN = r"\.0++\s*+\z"
# Captures the last quarter named in a path's folders, such as '3T2025', '2025_3T' or '2025/3T'.
_QUARTER, _YEAR = "[1-4][Tt]", "[1-9][0-9]{3}"
_LAST_PERIOD_PATTERN = rf"(?s)\A.*(?<![0-9])({_QUARTER}[-_ /]?{_YEAR}|{_YEAR}[-_ /]?{_QUARTER})(?![0-9])[^/]*+/"


def find_decimal_point_errors(lines: DataFrame) -> DataFrame:
    """Find filings with expense amounts such as '1234.56', '0.125' or '1.5e3', which are parsed far too large.

    `likely_amount` is the filing's amount with those dots parsed as decimal points. '1.234' is not flagged.
    """
    raw_amount = col("amount_raw")
    is_misparsed = col("misread")
    corrected_cents = when(
        is_misparsed, amount_in_cents(replace_literal(raw_amount, ".", ","))
    ).otherwise(col("cents"))
    filings = aggregate_by_filing(
        lines.withColumn(
            "misread", raw_amount.rlike(_DECIMAL_POINT_PATTERN)
        ).withColumn("meant", corrected_cents),
        misread_lines=count_if(is_misparsed),
        amount=sum_cents("cents"),
        likely_amount=zero_if_null(sum_cents("meant")),
    )
    return filings.where(col("misread_lines") > 0)


def find_recoverable_periods(ledger: DataFrame) -> DataFrame:
    """Find files whose expenses are not assigned to a calendar quarter even though their folder path names one.

    The `reason` is 'not_csv' or 'no_period_folder' for a skipped file, and 'irregular_period' for a file
    published under a nonstandard period label.
    """
    error_conditions = {
        "not_csv": ~is_csv("source_file"),
        "no_period_folder": ~in_period_folder("source_file"),
        "irregular_period": ~is_regular(
            year_label("source_file"), quarter_label("source_file")
        ),
    }
    amount = zero_if_null(sum_cents("cents"))
    files = (
        ledger.where(is_expense())
        .withColumn("cents", amount_in_cents("amount_raw"))
        .groupBy("source_file")
        .agg(count("*").alias("expense_lines"), amount.alias("amount"))
        .withColumn("reason", first_matching_condition(error_conditions))
        .withColumn("mention", regexp_extract("source_file", _LAST_PERIOD_PATTERN, 1))
    )
    return filter_without_pushdown(
        files, col("reason").isNotNull() & (col("mention") != "")
    ).select(
        "source_file",
        "reason",
        regexp_extract("mention", _YEAR, 0).alias("likely_year"),
        upper(regexp_extract("mention", _QUARTER, 0)).alias("likely_quarter"),
        "expense_lines",
        "amount",
    )


def find_recoverable_ids(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Find raw operator ids that are not in the registry after cleaning but match exactly one operator numerically.

    Spreadsheets drop leading zeros ('5711.0' for '005711') and add thousands separators ('123.456', which cleaning
    truncates to '123'). Both preserve the id's numeric value. '123.000' is ambiguous, so it is reported only if
    exactly one operator has the number 123 or 123000.
    """
    raw_id = col("raw_operator_id")
    raw_id_totals = (
        expense_lines(ledger.withColumn("raw_operator_id", col("operator_id")))
        .groupBy(raw_id)
        .agg(count("*").alias("expense_lines"), sum_cents("cents").alias("amount"))
        .withColumn("operator_id", clean_operator_id(raw_id))
    )
    candidate_ids = (
        skew_aware_join(raw_id_totals, registry, ["operator_id"], "left_anti")
        .withColumn(
            "reading",
            explode(
                array_distinct(
                    array(raw_id, regexp_replace(raw_id, _ZERO_FRACTION_PATTERN, ""))
                )
            ),
        )
        .where(col("reading").rlike(_WHOLE_NUMBER_PATTERN))
        .withColumn("value", ltrim(digits_only("reading"), lit("0")))
    )
    operator_lookup = (
        registry.groupBy(ltrim("operator_id", lit("0")).alias("value"))
        .agg(F.min("operator_id").alias("holder"), count("*").alias("holders"))
        .where(col("value") != "")
    )
    grouped_matches = skew_aware_join(
        candidate_ids, operator_lookup, ["value"], "inner"
    ).groupBy(raw_id_totals.columns)
    unique_matches = grouped_matches.agg(
        F.min("holder").alias("likely_operator_id"), F.sum("holders").alias("holders")
    ).where("holders = 1")
    return unique_matches.select(
        raw_id, "operator_id", "likely_operator_id", "expense_lines", "amount"
    )
