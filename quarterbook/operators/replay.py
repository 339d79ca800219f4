"""Reprocess quarantined filings after the registry has been corrected."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quarterbook.core.keyed import skew_aware_join
from quarterbook.functions.periods import period_label
from quarterbook.functions.text import digits_only, first_matching_condition
from quarterbook.operators.consolidation import (
    OPERATOR_PERIOD_KEYS,
    get_accepted_operators,
    deduplicate_filings,
)


def revalidate_quarantine(quarantined: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return each quarantined filing with its `outcome` and, unless 'held', its operator's corrected attributes.

    A filing is released if the operator's latest correction has a valid tax id. For each operator and period, the
    released filing from the first file is 'published' and the duplicates are 'discarded'.
    """
    filings = quarantined.select("source_file", *OPERATOR_PERIOD_KEYS, "amount")
    first_files = deduplicate_filings(filings).select(
        *OPERATOR_PERIOD_KEYS, col("source_file").alias("first_file")
    )
    corrected = skew_aware_join(
        skew_aware_join(filings, first_files, OPERATOR_PERIOD_KEYS),
        get_accepted_operators(corrections),
        ["operator_id"],
    )
    outcome_conditions = {
        "held": col("tax_id").isNull(),
        "published": col("source_file") == col("first_file"),
    }
    revalidated = corrected.withColumn(
        "outcome", first_matching_condition(outcome_conditions, otherwise="discarded")
    )
    return revalidated.drop("first_file", "tax_id_digits")


def merge_released_filings(serving: DataFrame, revalidated: DataFrame) -> DataFrame:
    """Append published filings to the serving rows, skipping operator and period keys that already exist."""
    new_filings = revalidated.where(col("outcome") == "published").join(
        serving, list(OPERATOR_PERIOD_KEYS), "left_anti"
    )
    derived_columns = {
        "period_label": period_label("year", "quarter"),
        "tax_id_digits": digits_only("tax_id"),
    }
    return serving.union(
        new_filings.withColumns(derived_columns).select(serving.columns)
    )
