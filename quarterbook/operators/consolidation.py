"""Join filings to the registry, producing two grains whose totals intentionally differ.

*Detail rows* are all filings of operators with a valid tax id; they feed the exports and the warehouse.
*Serving rows* are detail rows deduplicated by operator and period; they feed the dashboard and the market analyses.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from quarterbook.core.keyed import keep_first, skew_aware_join
from quarterbook.core.tuning import filter_without_pushdown
from quarterbook.functions.periods import (
    file_precedence,
    period_label,
    quarter_index,
    quarter_start,
)
from quarterbook.operators.ledger import PERIOD_KEYS
from quarterbook.operators.registry import ATTRIBUTE_COLUMNS, filter_valid_tax_ids

# Reports use these defaults for null attributes, and the placeholder for all attributes if the registry is empty.
ATTRIBUTE_DEFAULTS = {"legal_name": "DESCONHECIDA", "modality": "ND", "state": "BR"}
NO_REGISTRY_PLACEHOLDER = "N/A"

OPERATOR_PERIOD_KEYS = ("operator_id", *PERIOD_KEYS)


def enrich_filings(filings: DataFrame, registry: DataFrame) -> DataFrame:
    """Left join registry attributes onto the filings and fill in defaults. The tax id has no default."""
    has_registry = registry.exists()
    enriched = skew_aware_join(
        filings, registry.select("operator_id", *ATTRIBUTE_COLUMNS), ["operator_id"]
    ).fillna(ATTRIBUTE_DEFAULTS)
    return enriched.withColumns(
        {
            name: when(has_registry, col(name)).otherwise(NO_REGISTRY_PLACEHOLDER)
            for name in ATTRIBUTE_COLUMNS
        }
    )


def get_accepted_operators(registry: DataFrame) -> DataFrame:
    """Return the operators with a valid tax id, filling null attributes with defaults."""
    valid_operators = filter_valid_tax_ids(registry).fillna(ATTRIBUTE_DEFAULTS)
    return valid_operators.select(
        "operator_id", "tax_id", "tax_id_digits", *ATTRIBUTE_DEFAULTS
    )


def build_detail_rows(
    filings: DataFrame, registry: DataFrame, *, one_per_operator: bool = False
) -> DataFrame:
    """Inner join filings to the accepted operators' attributes. Tax ids are validated once per operator."""
    return skew_aware_join(
        filings,
        get_accepted_operators(registry),
        ["operator_id"],
        "inner",
        one_to_one=one_per_operator,
    )


def deduplicate_filings(filings: DataFrame) -> DataFrame:
    """Keep the filing from the highest-precedence file per operator and period. The rest are dropped, not summed."""
    return keep_first(filings, OPERATOR_PERIOD_KEYS, file_precedence("source_file"))


def serving_rows(filings: DataFrame, registry: DataFrame) -> DataFrame:
    """Return detail rows deduplicated by operator and period, with a `period_label`."""
    serving = build_detail_rows(deduplicate_filings(filings), registry)
    return serving.withColumn("period_label", period_label("year", "quarter"))


def merge_serving_rows(partial_rows: DataFrame) -> DataFrame:
    """Merge serving rows computed from arbitrary batches of ledger lines into the result for all lines.

    A filing dropped by deduplication in one batch is also dropped globally, so its partial sum is never needed.
    """
    keys = [*OPERATOR_PERIOD_KEYS, "source_file"]
    attributes = F.max(
        struct([name for name in partial_rows.columns if name not in (*keys, "amount")])
    ).alias("shown")
    filings = partial_rows.groupBy(keys).agg(
        F.sum("amount").alias("amount"), attributes
    )
    return deduplicate_filings(filings.select(*keys, "amount", "shown.*"))


def aggregate_by_operator(serving: DataFrame) -> DataFrame:
    """Count `periods` and sum `amount` per operator, keeping any attribute columns present."""
    attribute_columns = [name for name in ATTRIBUTE_COLUMNS if name in serving.columns]
    return serving.groupBy("operator_id", *attribute_columns).agg(
        count("*").alias("periods"), F.sum("amount").alias("amount")
    )


def compute_operator_totals(filings: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute `aggregate_by_operator` of the serving rows, pre-aggregating to join only one row per operator."""
    return build_detail_rows(
        aggregate_by_operator(deduplicate_filings(filings)),
        registry,
        one_per_operator=True,
    ).drop("tax_id_digits")


def filter_calendar_quarters(df: DataFrame) -> DataFrame:
    """Keep rows whose period is a calendar quarter, adding `quarter_index` and `period_start`."""
    index = col("quarter_index")
    indexed = df.withColumn("quarter_index", quarter_index("year", "quarter"))
    return filter_without_pushdown(indexed, index.isNotNull()).withColumn(
        "period_start", quarter_start(index)
    )
