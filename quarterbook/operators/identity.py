"""Entity resolution for the registry: shared tax ids, fuzzy name matches, company groups and renumberings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    left,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    struct,
    substr,
    substring,
    trim,
    upper,
    when,
    xxhash64,
)

from quarterbook.core.graphs import resolve_chains, connected_components
from quarterbook.core.keyed import keep_last, skew_aware_join
from quarterbook.core.storage import materialize
from quarterbook.core.tuning import repartition_across_cores
from quarterbook.functions.identifiers import clean_operator_id
from quarterbook.functions.money import zero_if_null
from quarterbook.operators.ledger import PERIOD_KEYS
from quarterbook.operators.registry import clean_ids, filter_valid_tax_ids

# Names are compared in blocks of this many characters, so a very long name is not copied once per character.
_BLOCK_LENGTH = 64


def find_tax_id_conflicts(registry_rows: DataFrame) -> DataFrame:
    """Find valid tax ids listed with multiple operators, names or formats, along with their first non-null name."""
    count_columns = {
        "operators": "operator_id",
        "names": "legal_name",
        "spellings": "tax_id",
    }
    first_named_row = F.min(when(col("legal_name").isNotNull(), col("row_no"))).alias(
        "row_no"
    )
    conflicts = (
        filter_valid_tax_ids(clean_ids(registry_rows))
        .groupBy("tax_id_digits")
        .agg(
            *(
                count_distinct(column).alias(name)
                for name, column in count_columns.items()
            ),
            first_named_row
        )
        .where(greatest(*count_columns) > 1)
    )
    names = registry_rows.select("row_no", col("legal_name").alias("chosen_name"))
    return skew_aware_join(conflicts, names, ["row_no"]).drop("row_no")


def find_names_one_edit_apart(registry_rows: DataFrame) -> DataFrame:
    """Find all pairs of trimmed, upper-cased names with a Levenshtein distance of 1.

    Two such names become equal when one character is deleted from the longer one, or from both at the same position.
    Using hashes of those deletions as the join key finds every pair and, apart from hash collisions, nothing else:
    names that only share a long substring never become candidates.
    """
    names = registry_rows.select(
        upper(trim("legal_name")).alias("name"), "row_no"
    ).where(col("name") != "")
    names = materialize(names.groupBy("name").agg(F.min("row_no").alias("row_no")))

    repartitioned_names = repartition_across_cores(names, "row_no")
    block = col("block")
    position = col("place")
    deletions = (
        _explode_name_blocks(repartitioned_names, missing=0)
        .withColumn("place", explode(sequence(lit(1), length(block))))
        .select(
            "row_no",
            xxhash64("context", overlay(block, lit(""), position, 1)).alias("key"),
            position,
        )
    )
    full_name_keys = _explode_name_blocks(repartitioned_names, missing=1).select(
        "row_no", xxhash64("context", block), lit(None)
    )
    match_keys = deletions.union(full_name_keys).toDF("partner", "key", "partner_place")
    is_substitution = (position == col("partner_place")) & (
        col("row_no") < col("partner")
    )
    # Spark's size estimate ignores the rows added by explode, so it might broadcast them without the merge hint.
    candidate_pairs = deletions.join(match_keys.hint("merge"), "key").where(
        is_substitution | col("partner_place").isNull()
    )

    verified_pairs = (
        candidate_pairs.select("row_no", "partner")
        .distinct()
        .join(names.select("row_no", struct("name", "row_no").alias("one")), "row_no")
        .join(
            names.select(
                col("row_no").alias("partner"), struct("name", "row_no").alias("other")
            ),
            "partner",
        )
        .where(levenshtein("one.name", "other.name", 1) == 1)
    )
    ordered_pairs = verified_pairs.select(
        least("one", "other").alias("a"), greatest("one", "other").alias("b")
    )
    return ordered_pairs.selectExpr(
        "a.name AS name_a", "b.name AS name_b", "a.row_no AS row_a", "b.row_no AS row_b"
    )


def build_company_groups(
    registry_rows: DataFrame, operator_totals: DataFrame
) -> DataFrame:
    """Group operators into connected components by shared valid tax ids, adding each group's size and total."""
    cleaned = clean_ids(registry_rows).where(col("operator_id") != "")
    operator_tax_ids = (
        filter_valid_tax_ids(cleaned)
        .select(col("operator_id").alias("node"), "tax_id_digits")
        .distinct()
    )
    # Linking to the smallest operator id of each tax id needs one edge per operator instead of one per pair.
    tax_id_roots = operator_tax_ids.groupBy("tax_id_digits").agg(
        F.min("node").alias("root")
    )
    edges = skew_aware_join(operator_tax_ids, tax_id_roots, ["tax_id_digits"]).where(
        col("node") != col("root")
    )
    components = connected_components(edges).withColumnRenamed("node", "operator_id")

    operators = (
        cleaned.select("operator_id").distinct().join(components, "operator_id", "left")
    )
    members = operators.select(
        "operator_id", coalesce("root", "operator_id").alias("group_id")
    )
    groups = (
        _with_total(members, operator_totals)
        .groupBy("group_id")
        .agg(count("*").alias("group_size"), F.sum("total").alias("group_total"))
    )
    return skew_aware_join(members, groups, ["group_id"], "inner")


def resolve_current_ids(changes: DataFrame) -> DataFrame:
    """Resolve each renumbered operator's `final_id` and number of `hops`; both are null if the chain hits a cycle."""
    renumberings = changes.where(col("change_kind") == "renumber").select(
        clean_operator_id("operator_id").alias("node"),
        clean_operator_id("new_operator_id").alias("target"),
        struct("changed_at", "change_id").alias("order"),
    )
    valid_renumberings = renumberings.where((col("node") != "") & (col("target") != ""))
    successors = keep_last(valid_renumberings, ["node"], "order").drop("order")
    resolved = successors.select("node").join(
        resolve_chains(successors), "node", "left"
    )
    return resolved.selectExpr(
        "node AS operator_id", "target AS final_id", "CAST(hops AS int) AS hops"
    )


def summarize_renumbered_operators(
    changes: DataFrame, operator_totals: DataFrame
) -> DataFrame:
    """Return the output of `resolve_current_ids` with the serving `total` of each old id."""
    return _with_total(resolve_current_ids(changes), operator_totals)


def aggregate_by_current_id(serving: DataFrame, changes: DataFrame) -> DataFrame:
    """Sum `amount` by `present_id` and period, including former ids, whose subtotal is `carried_amount`.

    An operator whose renumberings form a cycle keeps its own id, so no amount is lost.
    """
    final_id = col("final_id")
    resolved = skew_aware_join(serving, resolve_current_ids(changes), ["operator_id"])
    return resolved.groupBy(
        coalesce(final_id, "operator_id").alias("present_id"), *PERIOD_KEYS
    ).agg(
        F.sum("amount").alias("amount"),
        count(final_id).alias("former_ids"),
        zero_if_null(F.sum(when(final_id.isNotNull(), col("amount")))).alias(
            "carried_amount"
        ),
    )


def _with_total(operators: DataFrame, operator_totals: DataFrame) -> DataFrame:
    totals = operator_totals.select("operator_id", col("amount").alias("total"))
    return skew_aware_join(operators, totals, ["operator_id"]).withColumn(
        "total", zero_if_null("total")
    )


def _explode_name_blocks(names: DataFrame, missing: int) -> DataFrame:
    """Explode names into `block`s, each assumed to lack `missing` characters; `context` hashes the surrounding text."""
    name, start = col("name"), col("start")
    block_offsets = sequence(lit(0), length(name) + missing - 1, lit(_BLOCK_LENGTH))
    width = _BLOCK_LENGTH - missing
    context_hash = xxhash64(left(name, start), substr(name, start + width + 1))
    block = substring(name, start + 1, width)
    return names.withColumn("start", explode(block_offsets)).select(
        "row_no", context_hash.alias("context"), block.alias("block")
    )
