"""Registry change history: snapshot diffs, SCD Type 2 versions and point-in-time lookups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_if,
    last,
    lit,
    struct,
    when,
)

from quarterbook.core.keyed import keep_last
from quarterbook.core.ordering import SortedGroups
from quarterbook.functions.periods import first_quarter_from
from quarterbook.functions.text import (
    all_matching_conditions,
    digits_only,
    first_matching_condition,
)
from quarterbook.operators.consolidation import ATTRIBUTE_DEFAULTS
from quarterbook.operators.registry import ATTRIBUTE_COLUMNS, clean_ids

VERSIONED_COLUMNS = ("legal_name", "modality", "state")


def diff_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return operators 'added', 'removed' or 'changed' between two registry snapshots, ignoring tax id formatting."""

    def prepare_snapshot(registry: DataFrame, alias: str) -> DataFrame:
        normalized = registry.where(col("operator_id") != "").withColumn(
            "tax_id", digits_only("tax_id")
        )
        return normalized.select("operator_id", struct(*ATTRIBUTE_COLUMNS).alias(alias))

    changed_columns = all_matching_conditions(
        {
            name: ~col(f"old.{name}").eqNullSafe(col(f"new.{name}"))
            for name in ATTRIBUTE_COLUMNS
        }
    )
    change_type = first_matching_condition(
        {"added": col("old").isNull(), "removed": col("new").isNull()}, "changed"
    )
    joined = prepare_snapshot(old, "old").join(
        prepare_snapshot(new, "new"), "operator_id", "full"
    )
    return joined.where(~col("old").eqNullSafe(col("new"))).select(
        "operator_id",
        change_type.alias("change"),
        when(change_type == "changed", array_join(changed_columns, ",")).alias(
            "changed_columns"
        ),
        col("old.legal_name").alias("old_name"),
        col("new.legal_name").alias("new_name"),
    )


def build_attribute_history(registry: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each operator's name, modality and state, with `valid_from` and `valid_to`.

    The registry row is the first version and has a null `valid_from`. No-op upserts do not create a version.
    Changes may be heavily skewed towards one operator, so this avoids a window partitioned by operator.
    """
    events = keep_last(
        _build_attribute_events(registry, changes),
        ["operator_id", "changed_at"],
        "change_id",
    )
    attributes = struct(*VERSIONED_COLUMNS)
    versions = (
        SortedGroups.sort(
            events.drop("change_id"), ["operator_id"], [asc_nulls_first("changed_at")]
        )
        .with_previous("before", attributes)
        .where(~attributes.eqNullSafe(col("before")))
        .with_position("version_no")
        .with_next("following", struct("changed_at"))
    )
    return versions.rows.select(
        "operator_id",
        col("version_no").cast("int"),
        *VERSIONED_COLUMNS,
        col("changed_at").alias("valid_from"),
        col("following.changed_at").alias("valid_to"),
    )


def compute_point_in_time_state_totals(
    quarters: DataFrame, registry: DataFrame, changes: DataFrame
) -> DataFrame:
    """Sum each calendar quarter's expenses by the operator's state as of 00:00 UTC on the quarter's first day.

    Only an operator's last change before each quarter matters. The as-of join unions those changes with the filings,
    so each window partition holds at most two rows per quarter and there is no join fan-out.
    """
    events = _build_attribute_events(registry, changes).withColumn(
        "quarter_index", first_quarter_from("changed_at")
    )
    state_changes = keep_last(
        events, ["operator_id", "quarter_index"], "changed_at", "change_id"
    ).select(
        "operator_id",
        "quarter_index",
        coalesce("state", lit(ATTRIBUTE_DEFAULTS["state"])).alias("state_then"),
    )
    filings = quarters.select(
        "operator_id", "quarter_index", "period_start", "amount", "state"
    )
    as_of_window = Window.partitionBy("operator_id").orderBy(
        "quarter_index", asc_nulls_first("period_start")
    )
    as_of_state = coalesce(
        last("state_then", ignorenulls=True).over(as_of_window),
        lit(ATTRIBUTE_DEFAULTS["state"]),
    )
    return (
        filings.unionByName(state_changes, allowMissingColumns=True)
        .withColumn("state_then", as_of_state)
        .where(col("period_start").isNotNull())
        .groupBy("period_start", "state_then")
        .agg(
            count("*").alias("operators"),
            F.sum("amount").alias("total"),
            count_if(col("state") != col("state_then")).alias("moved_operators"),
        )
        .withColumnRenamed("state_then", "state")
    )


def _build_attribute_events(registry: DataFrame, changes: DataFrame) -> DataFrame:
    """Union each operator's upserts with its registry row, which gets a null `changed_at`."""
    upserts = clean_ids(changes.where(col("change_kind") == "upsert"))
    events = upserts.select(
        "operator_id", *VERSIONED_COLUMNS, "changed_at", "change_id"
    ).unionByName(
        registry.select("operator_id", *VERSIONED_COLUMNS), allowMissingColumns=True
    )
    return events.where(col("operator_id") != "")
