"""Detect restatements by comparing a quarter's landed data with the current contents of its archive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quarterbook.core.keyed import keep_first, skew_aware_join
from quarterbook.functions.periods import file_precedence
from quarterbook.functions.text import first_matching_condition
from quarterbook.operators.consolidation import OPERATOR_PERIOD_KEYS
from quarterbook.operators.discovery import TARGET_KEYS, explode_parent_folders


def filter_files_in_folders(files: DataFrame, folders: DataFrame) -> DataFrame:
    """Return the files under any of the given folders, at any depth."""
    return _match_parent_folders(files, folders).drop("folder").distinct()


def find_changed_folders(
    existing_files: DataFrame, incoming_files: DataFrame
) -> DataFrame:
    """Return each incoming `folder` whose paths or `sha256` checksums differ from the existing files under it."""
    columns = ["folder", "source_file", "sha256"]
    combined = (
        _match_parent_folders(existing_files, incoming_files)
        .select(columns)
        .union(incoming_files.select(columns).distinct())
    )
    return (
        combined.groupBy(columns).count().where("count = 1").select("folder").distinct()
    )


def diff_expenses(
    old_filings: DataFrame, new_filings: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return the amounts that differ per target, operator and period, using the first filing in the target's `folder`.

    The `change` is 'added', 'removed' or 'changed'. An amount of 0 is distinct from a missing amount.
    """
    keys = ["folder", *OPERATOR_PERIOD_KEYS]

    def get_first_filing_amounts(filings: DataFrame, amount_alias: str) -> DataFrame:
        first_filings = keep_first(
            _match_parent_folders(filings, targets),
            keys,
            file_precedence("source_file"),
        )
        return first_filings.select(*keys, col("amount").alias(amount_alias))

    old_amount = col("old_amount")
    new_amount = col("new_amount")
    diffs = (
        get_first_filing_amounts(old_filings, "old_amount")
        .join(get_first_filing_amounts(new_filings, "new_amount"), keys, "full")
        .where(~old_amount.eqNullSafe(new_amount))
    )
    change_type = first_matching_condition(
        {"added": old_amount.isNull(), "removed": new_amount.isNull()},
        otherwise="changed",
    )
    diffs_with_targets = skew_aware_join(diffs, targets, ["folder"])
    return diffs_with_targets.select(
        *TARGET_KEYS,
        *OPERATOR_PERIOD_KEYS,
        change_type.alias("change"),
        old_amount,
        new_amount
    )


def _match_parent_folders(files: DataFrame, folders: DataFrame) -> DataFrame:
    return skew_aware_join(
        explode_parent_folders(files, "folder"),
        folders.select("folder").distinct(),
        ["folder"],
        "left_semi",
    )
