"""Predict an operator's modality from its spending profile.

The model is a Gaussian nearest-centroid classifier on the square roots of the spending shares. This transform
roughly equalizes variance across small and large account groups and gives every profile unit norm. The model holds
only counts and means, so an operator's contribution can be subtracted exactly: each gets a leave-one-out prediction
for the cost of training a single model. Centroids are stored in a DataFrame, so the number of modalities is unbounded.

Modalities are free text, so the number of rare classes grows with the registry. Each operator is therefore scored
against the few largest classes first, and the remaining classes are pruned using a lower bound on their cost.
Operator-class pairs are aggregated in the task that generates them and are never materialized or shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    lit,
    log,
    map_entries,
    map_from_entries,
    monotonically_increasing_id,
    pmod,
    rint,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    transform_values,
    try_divide,
    when,
)

from quarterbook.core.keyed import skew_aware_join
from quarterbook.core.storage import materialize, workspace
from quarterbook.core.tuning import get_parallelism
from quarterbook.functions.arrays import let
from quarterbook.functions.money import ratio
from quarterbook.models.profiles import aggregate_spending, squared_distance

# Assumed within-class standard deviation of the square root of a share.
SPREAD = 0.05
# Upper bound on the squared distance between any two profiles.
_MAX_SQUARED_DISTANCE = 2.0

# Number of classes scored first, number of buckets per profile for the lower bound, and approximate number of
# operators and classes per join key. These affect performance only, not results.
_NUM_TOP_CLASSES = 8
_PLACES = 31
_TILE_ROWS = 10_000

# Costs are quantized to this step, so costs that differ only by rounding error are tie-broken by class name.
_COST_STEP = 1e-10
_CLASS_ID_RANGE = 10**18

_EXAMPLE_COLUMNS = ("operator_id", "modality")


def predict_modalities(lines: DataFrame, operators: DataFrame) -> DataFrame:
    """Return the actual `modality` and the `predicted` one for each operator with ledger lines.

    The prediction is null only if no other such operator has a modality.
    """
    with workspace(lines.sparkSession) as persist:
        spending = aggregate_spending(lines, ["operator_id"])
        group_counts = (
            spending.where(col("weight").isNotNull()).groupBy("group").count()
        )
        groups = persist(
            _with_ordered_id(group_counts, "group_no", desc("count"), "group").drop(
                "count"
            )
        )
        examples = persist(
            operators.select(*_EXAMPLE_COLUMNS)
            .distinct()
            .join(_build_profiles(spending, groups), "operator_id")
        )
        classes = persist(
            _with_ordered_id(_aggregate_class_stats(examples), "class_no", "choice")
        )

        top_classes = classes.orderBy(desc("size"), "class_no").limit(_NUM_TOP_CLASSES)
        other_classes = persist(
            classes.join(top_classes.select("class_no"), "class_no", "left_anti")
        )
        scored = persist(_with_best_top_class(examples, top_classes))
        best = _select_min_cost_class(
            scored.select(*_EXAMPLE_COLUMNS, "cost", "class_no").union(
                _find_candidate_classes(scored, other_classes)
            )
        )
        class_names = classes.select("class_no", col("choice").alias("predicted"))
        return materialize(
            skew_aware_join(best, class_names, ["class_no"]).select(
                *_EXAMPLE_COLUMNS, "predicted"
            )
        )


def _with_ordered_id(df: DataFrame, id_col: str, *order_by: Column | str) -> DataFrame:
    """Add a unique, non-consecutive ID that increases in the given order. It is stable once materialized."""
    return df.orderBy(*order_by).withColumn(id_col, monotonically_increasing_id())


def _build_profiles(spending: DataFrame, groups: DataFrame) -> DataFrame:
    """Build each operator's `roots` map of group number to sqrt(share); empty if it has no weighted lines."""
    by_operator = (
        skew_aware_join(spending, groups, ["group"])
        .repartition("operator_id")
        .groupBy("operator_id")
    )
    weights = by_operator.agg(
        _collect_group_map("weight").alias("weights"), F.sum("weight").alias("total")
    )
    sqrt_shares = transform_values(
        "weights", lambda _, weight: sqrt(ratio(weight, "total"))
    )
    return weights.select("operator_id", sqrt_shares.alias("roots"))


def _aggregate_class_stats(examples: DataFrame) -> DataFrame:
    """Compute the `size`, number of non-empty `profiles` and `sums` of `roots` for each modality (`choice`)."""
    labeled = examples.dropna(subset=list(_EXAMPLE_COLUMNS)).select(
        col("modality").alias("choice"), "roots"
    )
    sizes = labeled.groupBy("choice").agg(
        F.count("*").alias("size"), count_if(F.size("roots") > 0).alias("profiles")
    )
    sqrt_shares = labeled.select("choice", explode("roots").alias("group_no", "root"))
    group_sums = sqrt_shares.groupBy("choice", "group_no").agg(
        F.sum("root").alias("sum")
    )
    class_sums = group_sums.groupBy("choice").agg(
        _collect_group_map("sum").alias("sums"),
        F.sum(col("sum") ** 2).alias("sum_squared"),
    )
    return sizes.join(class_sums, "choice", "left")


def _collect_group_map(value: str) -> Column:
    """Collect values into a map by group number. Spark map lookups are linear, so frequent groups come first."""
    return map_from_entries(
        sort_array(collect_list(when(isnotnull(value), struct("group_no", value))))
    )


def _with_best_top_class(examples: DataFrame, top_classes: DataFrame) -> DataFrame:
    """Add the `cost` and `class_no` of the lowest-cost top class; null if none has another member."""

    def score_class(class_stats: Column) -> Column:
        return struct(
            _leave_one_out_cost(class_stats).alias("cost"),
            class_stats["class_no"].alias("class_no"),
        )

    with_top_classes = examples.withColumn(
        "leaders", top_classes.agg(collect_list(struct(*top_classes.columns))).scalar()
    )
    scores = F.filter(
        transform("leaders", score_class), lambda score: score["cost"].isNotNull()
    )
    return with_top_classes.select(*examples.columns, inline(array(array_min(scores))))


def _find_candidate_classes(scored: DataFrame, classes: DataFrame) -> DataFrame:
    """Return the `cost` and `class_no` of every class that could match or beat an operator's current best cost.

    Reducing two profiles to bucket norms never lowers their dot product, and leaving an operator out never lowers
    a cost. The cost from the bucketed dot product is therefore a lower bound, and needs only arithmetic in the join.
    """
    num_classes, max_class_size = classes.agg(F.count("*"), F.max("size")).first()
    cost_threshold = col("cost") + 2 * _COST_STEP
    unresolved = scored.where(
        _negative_log_posterior(lit(0.0), lit(max_class_size or 1)) <= cost_threshold
    ).drop("class_no")
    num_operator_buckets = max(
        get_parallelism(scored.sparkSession), unresolved.count() // _TILE_ROWS
    )
    num_class_buckets = num_classes // _TILE_ROWS + 1
    unresolved = _replicate_for_grid_join(
        _with_bucket_norms(unresolved, "roots"),
        "operator_id",
        "lane",
        num_operator_buckets,
        "block",
        num_class_buckets,
    )
    candidates = _replicate_for_grid_join(
        _with_bucket_norms(classes, "sums"),
        "class_no",
        "block",
        num_class_buckets,
        "lane",
        num_operator_buckets,
    )

    bucketed_dot_product = expr(
        " + ".join(f"roots_{bucket} * sums_{bucket}" for bucket in range(_PLACES))
    )
    lower_bound = col("base") - col("slope") * bucketed_dot_product
    bound_coefficients = {
        "base": _negative_log_posterior(
            _leave_one_out_distance(
                struct("profiles", "sum_squared"), lit(0.0), lit(0)
            ),
            col("size"),
        ),
        "slope": 1 / (SPREAD**2 * greatest("profiles", lit(1))),
    }
    # Force a sort-merge join: Spark's size estimate ignores the replication, so it might broadcast one side.
    pairs = unresolved.join(
        candidates.withColumns(bound_coefficients).hint("merge"), ["lane", "block"]
    ).where(lower_bound <= cost_threshold)
    return pairs.select(
        *_EXAMPLE_COLUMNS,
        _leave_one_out_cost(struct(*classes.columns)).alias("cost"),
        "class_no",
    )


def _with_bucket_norms(df: DataFrame, vector_col: str) -> DataFrame:
    """Bucket the map's entries by key modulo `_PLACES`, and add a column with each bucket's L2 norm."""
    buckets = f"sequence(0, {_PLACES - 1})"
    sum_squares = f"""aggregate(map_entries({vector_col}), 0D,
        (total, entry) -> if(entry.key % {_PLACES} = place, total + entry.value * entry.value, total))"""
    bucketed = df.withColumn(
        "folded", expr(f"transform({buckets}, place -> sqrt({sum_squares}))")
    )
    norms = (
        f"coalesce(folded[{bucket}], 0D) AS {vector_col}_{bucket}"
        for bucket in range(_PLACES)
    )
    return bucketed.selectExpr(*df.columns, *norms)


def _replicate_for_grid_join(
    df: DataFrame,
    key: str,
    bucket_col: str,
    num_buckets: int,
    other: str,
    num_replicas: int,
) -> DataFrame:
    """Hash rows by `key` into buckets along one grid dimension, and replicate them along the `other`."""
    bucketed = df.withColumn(bucket_col, pmod(F.hash(key), lit(num_buckets)))
    return bucketed.withColumn(other, explode(sequence(lit(0), lit(num_replicas - 1))))


def _select_min_cost_class(candidates: DataFrame) -> DataFrame:
    """Select each operator's lowest-`cost` class, breaking ties by the lowest `class_no`.

    Both values are packed into one decimal, because `min` over a struct would force a sort-based aggregation.
    """
    packed = rint(col("cost") / _COST_STEP).cast("long").cast(
        "decimal(16,0)"
    ) * _CLASS_ID_RANGE + col("class_no")
    return candidates.groupBy(*_EXAMPLE_COLUMNS).agg(
        pmod(F.min(packed), lit(_CLASS_ID_RANGE)).cast("long").alias("class_no")
    )


def _leave_one_out_cost(class_stats: Column) -> Column:
    """Compute a class's leave-one-out cost for the current row; null if the class has no other member."""
    is_member = col("modality").eqNullSafe(class_stats["choice"]).cast("int")
    product = aggregate(
        map_entries("roots"),
        lit(0.0),
        lambda acc, entry: acc
        + entry["value"] * coalesce(class_stats["sums"][entry["key"]], lit(0.0)),
    )
    distance = when(
        F.size("roots") > 0,
        let(
            product,
            lambda dot_product: _leave_one_out_distance(
                class_stats, dot_product, is_member
            ),
        ),
    )
    return when(
        class_stats["size"] > is_member,
        _negative_log_posterior(
            distance.otherwise(_MAX_SQUARED_DISTANCE), class_stats["size"] - is_member
        ),
    )


def _leave_one_out_distance(
    class_stats: Column, product: Column, is_member: Column
) -> Column:
    """Compute the leave-one-out squared distance to a centroid from the dot product with the class's sum vector."""
    count = class_stats["profiles"]
    centroid_squared_norm = try_divide(class_stats["sum_squared"], count * count)
    centroid_distance = squared_distance(
        lit(1.0), try_divide(product, count), centroid_squared_norm
    )
    # Removing a point from a mean of n points scales its distance to the mean by n / (n - 1).
    return coalesce(
        centroid_distance * try_divide(count, count - is_member) ** 2,
        lit(_MAX_SQUARED_DISTANCE),
    )


def _negative_log_posterior(distance: Column, size: Column) -> Column:
    """Compute a class's negative log-posterior, up to a constant."""
    return distance / (2 * SPREAD**2) - log(size)
