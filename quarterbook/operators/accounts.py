"""The account hierarchy within a filing.

Some operators file subtotals alongside their child accounts, and the published sums count both. Within a filing,
an account is a *subtotal* if its digits are a proper prefix of another account's, and a *leaf* otherwise.
When sorted by digits, a subtotal is directly followed by its descendants, so checking the next row identifies it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    explode,
    lag,
    lead,
    least,
    left,
    length,
    lit,
    sequence,
    substring,
    when,
)

from quarterbook.core.keyed import skew_aware_join
from quarterbook.core.storage import materialize
from quarterbook.functions.money import ratio, sum_cents, zero_if_null
from quarterbook.functions.text import digits_only
from quarterbook.operators.consolidation import OPERATOR_PERIOD_KEYS, serving_rows
from quarterbook.operators.ledger import (
    FILING_KEYS,
    PERIOD_KEYS,
    REVENUE_PREFIX,
    clean_lines,
    is_expense,
    aggregate_by_filing,
)

TOP_LEVELS = 3


def build_chart_of_accounts(lines: DataFrame) -> DataFrame:
    """Map each raw `account` to a `node` by longest prefix match on its digits; `is_own` marks an exact match.

    Nodes are the top-level prefixes, plus those that appear in the ledger both as an account and as an ancestor.
    Any other account is a leaf in every filing, so it can be aggregated with the other accounts under its node.
    """
    depth = length("digits")
    level = col("level")
    is_exact_match = col("is_own")
    prefixes = (
        lines.select("account")
        .distinct()
        .withColumn("digits", digits_only("account"))
        .withColumn("level", explode(sequence(lit(1), depth)))
        .select(
            "account",
            left("digits", level).alias("prefix"),
            (level == depth).alias("is_own"),
        )
    )
    prefix_flags = prefixes.groupBy("prefix").agg(
        (bool_or(is_exact_match) & bool_or(~is_exact_match)).alias("may_be_subtotal")
    )
    is_node = col("may_be_subtotal") | (length("prefix") <= TOP_LEVELS)
    node_prefixes = skew_aware_join(prefixes, prefix_flags, ["prefix"]).where(is_node)
    return node_prefixes.groupBy("account").agg(
        F.max("prefix").alias("node"), bool_or(is_exact_match).alias("is_own")
    )


def build_account_tree(lines: DataFrame) -> DataFrame:
    """Build one row per filing and node `account`, with the `leaf_amount` of leaves that have no deeper node, its
    `subtotal_amount` if it was filed as a subtotal, and the filing's `previous_account` in sort order.

    Each line contributes to one row. Lines are pre-aggregated, so a task holds a filing's nodes, never its lines.
    The output is partitioned by filing, so grouping or joining by filing needs no further shuffle.
    """
    is_exact_match = col("is_own")
    cents = col("cents")
    nodes = (
        skew_aware_join(lines, materialize(build_chart_of_accounts(lines)), ["account"])
        .groupBy(*FILING_KEYS, col("node").alias("account"))
        .agg(
            sum_cents(when(is_exact_match, cents)).alias("own"),
            sum_cents(when(~is_exact_match, cents)).alias("below"),
        )
    )
    filing_window = Window.partitionBy(*FILING_KEYS).orderBy("account")
    is_ancestor_of_next = (
        lead("account", default="").over(filing_window).startswith(col("account"))
    )
    has_children = col("below").isNotNull() | is_ancestor_of_next
    return nodes.select(
        *FILING_KEYS,
        "account",
        lag("account", default="").over(filing_window).alias("previous_account"),
        when(has_children, col("below")).otherwise(col("own")).alias("leaf_amount"),
        when(has_children, col("own")).alias("subtotal_amount"),
    )


def split_leaves_from_subtotals(tree: DataFrame) -> DataFrame:
    """Return each filing's total amount and its breakdown into leaf and subtotal amounts."""
    leaf_sum = F.sum("leaf_amount")
    subtotal_sum = zero_if_null(F.sum("subtotal_amount"))
    return tree.groupBy(*FILING_KEYS).agg(
        (leaf_sum + subtotal_sum).alias("amount"),
        leaf_sum.alias("leaf_amount"),
        subtotal_sum.alias("subtotal_amount"),
    )


def find_mismatched_subtotals(tree: DataFrame) -> DataFrame:
    """Return the subtotals that differ from the sum of their descendant leaves."""
    max_subtotal_depth = F.max(when(_is_subtotal(), length("account"))).over(
        Window.partitionBy(*FILING_KEYS)
    )
    with_subtotals = tree.withColumn("levels", max_subtotal_depth).where(
        col("levels").isNotNull()
    )
    return (
        _explode_account_prefixes(with_subtotals, col("levels"))
        .groupBy(*FILING_KEYS, col("prefix").alias("account"))
        .agg(
            F.sum(when(col("is_own"), col("subtotal_amount"))).alias("filed_amount"),
            F.sum("leaf_amount").alias("leaf_amount"),
        )
        .withColumn("difference", col("filed_amount") - col("leaf_amount"))
        .where(col("difference") != 0)
    )


def roll_up_accounts(tree: DataFrame, serving: DataFrame) -> DataFrame:
    """Sum leaf amounts and count operators across served filings, per period and top-level prefix.

    An operator has one served filing per period, so counting filings counts operators. Each filing is counted once
    per prefix, at its first node under that prefix: the one that does not share the prefix with the previous node.
    """
    previous_account = col("previous_account")
    shared_levels = sum(
        previous_account.startswith(substring("account", 1, n)).cast("int")
        for n in range(1, TOP_LEVELS + 1)
    )
    # `skew_aware_join` would reshuffle the tree. Cleaned keys are never null, and the chart bounds rows per filing.
    node_totals = (
        tree.join(serving.select(*FILING_KEYS, *PERIOD_KEYS), list(FILING_KEYS))
        .groupBy(
            *PERIOD_KEYS,
            substring("account", 1, TOP_LEVELS).alias("account"),
            shared_levels.alias("shared_levels"),
        )
        .agg(F.sum("leaf_amount").alias("leaf_amount"), count("*").alias("nodes"))
    )
    first_node_count = when(col("level") > col("shared_levels"), col("nodes"))
    return (
        _explode_account_prefixes(node_totals, lit(TOP_LEVELS))
        .groupBy(*PERIOD_KEYS, col("prefix").alias("account_prefix"))
        .agg(
            F.sum("leaf_amount").alias("total"),
            F.sum(first_node_count).alias("operators"),
        )
    )


def compare_expenses_to_revenue(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Compare each serving row's expenses with the same filing's revenue, aggregating both in one scan."""
    is_revenue = col("account").startswith(REVENUE_PREFIX)
    cents = col("cents")
    filings = aggregate_by_filing(
        clean_lines(ledger.where(is_expense() | is_revenue)),
        expenses=sum_cents(when(is_expense(), cents)),
        revenue=sum_cents(when(is_revenue, cents)),
    )
    serving = serving_rows(filings.where(col("expenses").isNotNull()), registry)
    return serving.select(
        *OPERATOR_PERIOD_KEYS,
        "expenses",
        "revenue",
        ratio("expenses", "revenue").alias("ratio"),
    )


def _is_subtotal() -> Column:
    return col("subtotal_amount").isNotNull()


def _explode_account_prefixes(tree: DataFrame, max_depth: Column) -> DataFrame:
    """Explode each row into one per account `prefix` of up to `max_depth` digits; `is_own` marks the full account.

    Summing `leaf_amount` by filing and prefix gives the total of all leaves under that prefix.
    """
    depth = length("account")
    prefix_cols = {"prefix": left("account", "level"), "is_own": col("level") == depth}
    return tree.withColumn(
        "level", explode(sequence(lit(1), least(depth, max_depth)))
    ).withColumns(prefix_cols)
