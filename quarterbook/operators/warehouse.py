"""Build and validate the rows of the star schema.

Parquet enforces no key or length constraints, so rows are validated before they are written. Each row gets a
rejection `reason`, which is null if the row can be loaded.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    row_number,
    when,
)

from quarterbook.core.keyed import keep_last, skew_aware_join
from quarterbook.core.ordering import with_position
from quarterbook.functions.identifiers import TAX_ID_LENGTH, operator_number
from quarterbook.functions.money import divide_to_cents
from quarterbook.functions.periods import is_regular, period_start
from quarterbook.functions.text import (
    all_matching_conditions,
    digits_only,
    first_matching_condition,
)
from quarterbook.operators.registry import clean_ids
from quarterbook.operators.summary import COMPANY_KEYS

FACT_AMOUNT_TYPE = "decimal(15,2)"
SUMMARY_AMOUNT_TYPE = "decimal(18,2)"

# The declared widths of the dimension's text columns, in characters.
MAX_LENGTHS = {"tax_id": TAX_ID_LENGTH, "legal_name": 255, "modality": 100, "state": 2}
REQUIRED_COLUMNS = ("tax_id", "legal_name")


def filter_accepted(validated: DataFrame) -> DataFrame:
    return validated.where(col("reason").isNull())


def filter_rejected(validated: DataFrame) -> DataFrame:
    return validated.where(col("reason").isNotNull())


def validate_operators(registry: DataFrame) -> DataFrame:
    """Add each operator's numeric key `number` and its rejection `reason`, if any: 'bad_key' or 'duplicate_key'.

    When ids differ only in leading zeros, the first in the registry is accepted.
    """
    number = col("number")
    # Ids with a null numeric key are partitioned by the id itself, so each partition holds only variants of one key.
    key_window = Window.partitionBy(
        number, when(number.isNull(), col("operator_id"))
    ).orderBy("row_no")
    rejection_rules = {
        "bad_key": number.isNull(),
        "duplicate_key": row_number().over(key_window) > 1,
    }
    keyed_registry = registry.withColumn("number", operator_number("operator_id"))
    return keyed_registry.withColumn(
        "reason", first_matching_condition(rejection_rules)
    )


def build_dimension_rows(validated: DataFrame, *extra_columns: Column) -> DataFrame:
    """Convert accepted operators to the dimension schema. Attributes are neither defaulted nor truncated."""
    tax_id = digits_only("tax_id").alias("tax_id")
    key = col("number").alias("operator_id")
    return filter_accepted(validated).select(
        key, tax_id, "legal_name", "modality", "state", *extra_columns
    )


def with_operator_key(expenses: DataFrame, dimension: DataFrame) -> DataFrame:
    """Add `number`, the smallest operator key matching the row's tax id digits. The join never duplicates rows."""
    key_lookup = dimension.groupBy(col("tax_id").alias("tax_id_digits")).agg(
        F.min("operator_id").alias("number")
    )
    return skew_aware_join(
        expenses.withColumn("tax_id_digits", digits_only("tax_id")),
        key_lookup,
        ["tax_id_digits"],
    )


def validate_expenses(expenses: DataFrame, dimension: DataFrame) -> DataFrame:
    """Add each detail row's operator `number` and rejection `reason`, if any: 'no_operator', 'bad_period' or 'amount_overflow'."""
    return with_operator_key(expenses, dimension).withColumn(
        "reason", first_matching_condition(_expense_rejection_rules())
    )


def build_fact_rows(validated: DataFrame) -> DataFrame:
    """Convert accepted expenses to the fact schema. `expense_id` is unique, but not consecutive or stable across runs."""
    return filter_accepted(validated).select(
        monotonically_increasing_id().alias("expense_id"),
        col("number").alias("operator_id"),
        col("year").try_cast("int").alias("year"),
        "quarter",
        period_start("year", "quarter").alias("period_start"),
        col("amount").try_cast(FACT_AMOUNT_TYPE).alias("amount"),
    )


def rank_within_state(summary: DataFrame) -> DataFrame:
    """Rank the company summary within each state and cast its measures to decimals. A measure that overflows is null."""
    measures = {
        "total": col("total"),
        "mean": divide_to_cents("total", "row_count"),
        "stddev": col("stddev"),
    }
    ranked = with_position(
        summary, ["state"], [desc("total"), "legal_name"], "state_rank"
    )
    # Sorted files let readers use Parquet statistics to skip to a state's top-ranked rows.
    return ranked.sortWithinPartitions("state", "state_rank").select(
        monotonically_increasing_id().alias("agg_id"),
        *COMPANY_KEYS,
        *(
            value.try_cast(SUMMARY_AMOUNT_TYPE).alias(name)
            for name, value in measures.items()
        ),
        "state_rank",
    )


def find_constraint_violations(registry: DataFrame, detail: DataFrame) -> DataFrame:
    """Return one row per input row and violated constraint, including constraints that don't cause rejection."""
    operators = validate_operators(registry)
    operator_rules = {
        **{reason: col("reason") == reason for reason in ("bad_key", "duplicate_key")},
        **{f"null_{name}": col(name).isNull() for name in REQUIRED_COLUMNS},
        **{f"long_{name}": length(name) > limit for name, limit in MAX_LENGTHS.items()},
    }
    incoming_operators = operators.withColumns(
        {"tax_id": digits_only("tax_id"), "source_file": lit("")}
    )
    incoming_expenses = with_operator_key(detail, build_dimension_rows(operators))
    return _explode_violations(
        "dim_operator", incoming_operators, operator_rules
    ).unionByName(
        _explode_violations(
            "fact_expense", incoming_expenses, _expense_rejection_rules()
        )
    )


def find_integrity_violations(dimension: DataFrame, facts: DataFrame) -> DataFrame:
    """Find stored operator ids that violate the primary key ('duplicate_key') or a fact's foreign key ('no_operator')."""
    key_occurrences = dimension.select("operator_id", lit(1).alias("listed")).union(
        facts.select("operator_id", lit(0))
    )
    violations = (
        key_occurrences.groupBy("operator_id")
        .agg(F.sum("listed").alias("listed"))
        .where(col("listed") != 1)
    )
    rule = when(col("listed") == 0, "no_operator").otherwise("duplicate_key")
    return violations.select("operator_id", rule.alias("rule"))


def validate_changes(changes: DataFrame, facts: DataFrame) -> DataFrame:
    """Deduplicate upserts and deletes, adding `number` and the rejection `reason`, if any: 'bad_key' or 'has_expenses'."""
    cleaned_changes = clean_ids(
        changes.where(col("change_kind").isin("upsert", "delete")).distinct()
    )
    cleaned_changes = cleaned_changes.withColumn(
        "number", operator_number("operator_id")
    )
    referenced_keys = facts.select(
        col("operator_id").alias("number"), lit(True).alias("has_expenses")
    ).distinct()
    rejection_rules = {
        "bad_key": col("number").isNull(),
        "has_expenses": (col("change_kind") == "delete") & col("has_expenses"),
    }
    return (
        skew_aware_join(cleaned_changes, referenced_keys, ["number"])
        .withColumn("reason", first_matching_condition(rejection_rules))
        .drop("has_expenses")
    )


def apply_changes(dimension: DataFrame, validated: DataFrame) -> DataFrame:
    """Apply each operator's latest accepted change to the dimension, recording its id in `last_change_id`."""
    latest_changes = keep_last(
        filter_accepted(validated), ["number"], "changed_at", "change_id"
    )
    unchanged = dimension.join(
        latest_changes.select(col("number").alias("operator_id")),
        "operator_id",
        "left_anti",
    )
    upserts = latest_changes.where(col("change_kind") == "upsert")
    return unchanged.unionByName(
        build_dimension_rows(upserts, col("change_id").alias("last_change_id")),
        allowMissingColumns=True,
    )


def _expense_rejection_rules() -> dict[str, Column]:
    return {
        "no_operator": col("number").isNull(),
        "bad_period": ~is_regular("year", "quarter"),
        "amount_overflow": col("amount").try_cast(FACT_AMOUNT_TYPE).isNull(),
    }


def _explode_violations(
    table_name: str, df: DataFrame, rules: dict[str, Column]
) -> DataFrame:
    rule = explode(all_matching_conditions(rules)).alias("rule")
    return df.select(
        lit(table_name).alias("table_name"), rule, "source_file", "operator_id"
    )
