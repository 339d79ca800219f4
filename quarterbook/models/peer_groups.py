"""Peer groups: k-means over the operators' spending profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    desc,
    expr,
    get,
    lit,
    sqrt,
    when,
)

from quarterbook.core.keyed import skew_aware_join
from quarterbook.core.ordering import with_position
from quarterbook.core.storage import materialize
from quarterbook.models.profiles import shares, aggregate_spending, squared_distance

# Profiles are reduced to this many dimensions for initialization. Later iterations use one dimension per group.
GUESS_PLACES = 64

# Iteration stops when at most this fraction of operators is closer to another cluster's centroid than to its own.
_CONVERGENCE_TOLERANCE = 0.005


def cluster_operators(
    lines: DataFrame, num_clusters: int = 6, seed: int = 7
) -> DataFrame:
    """Return each operator's `total`, its `cluster`, and the `distance` from its profile to the centroid.

    Only weighted lines are included. Profiles are normalized to shares, so operator size has no effect.
    """
    profiles = materialize(
        shares(
            aggregate_spending(lines, ["operator_id"]).where("operator_id != ''"),
            ["operator_id"],
        )
    )
    assignments = materialize(_init_centroids(profiles, num_clusters, seed))
    assigned_distance = get("squared", "cluster")
    min_distance = array_min("squared")
    while True:
        distances = materialize(
            _with_centroid_distances(assignments, profiles, num_clusters)
        )
        needs_reassignment = assigned_distance > min_distance + 1e-12
        if (
            distances.agg(avg(needs_reassignment.cast("int"))).first()[0] or 0
        ) <= _CONVERGENCE_TOLERANCE:
            return distances.select(
                "operator_id",
                "total",
                "cluster",
                sqrt(assigned_distance).alias("distance"),
            )
        new_cluster = when(
            needs_reassignment, array_position("squared", min_distance).cast("int") - 1
        ).otherwise(col("cluster"))
        assignments = distances.select("operator_id", new_cluster.alias("cluster"))


def _init_centroids(profiles: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Assign initial clusters by k-means on dense vectors, bucketing groups round-robin by descending total share."""
    if profiles.isEmpty():
        return profiles.select("operator_id", lit(0).alias("cluster"))
    groups = with_position(
        profiles.groupBy("group").agg(F.sum("share").alias("mass")),
        [],
        [desc("mass"), "group"],
    )
    bucketed = skew_aware_join(
        profiles,
        groups.select("group", (col("position") % GUESS_PLACES).alias("place")),
        ["group"],
    )
    bucket_sums = ", ".join(
        f"sum(if(place = {bucket}, share, 0))" for bucket in range(GUESS_PLACES)
    )
    reduced = materialize(
        bucketed.groupBy("operator_id").agg(
            expr(f"array({bucket_sums})").alias("folded")
        )
    )
    features = reduced.withColumn("features", array_to_vector(col("folded")))
    model = KMeans(k=num_clusters, seed=seed, maxIter=100, predictionCol="cluster").fit(
        features
    )
    return model.transform(features).select("operator_id", "cluster")


def _with_centroid_distances(
    assignments: DataFrame, profiles: DataFrame, num_clusters: int
) -> DataFrame:
    """Add each operator's `squared` distance to every centroid; the entry for an empty cluster is null."""
    share = col("share")
    cluster_ids = range(num_clusters)
    sizes = dict(assignments.groupBy("cluster").count().collect())
    assigned_profiles = profiles.join(assignments, "operator_id")
    means = [
        F.sum(share * (col("cluster") == cluster_id).cast("int"))
        / sizes.get(cluster_id)
        for cluster_id in cluster_ids
    ]
    centroids = materialize(
        assigned_profiles.groupBy("group").agg(array(means).alias("means"))
    )
    squared_norms = centroids.agg(
        *(F.sum(col("means")[cluster_id] ** 2) for cluster_id in cluster_ids)
    ).first()
    squared_distances = [
        squared_distance(
            F.sum(share * share),
            F.sum(share * col("means")[cluster_id]),
            lit(squared_norms[cluster_id]),
        )
        for cluster_id in cluster_ids
    ]
    by_operator = skew_aware_join(assigned_profiles, centroids, ["group"]).groupBy(
        "operator_id", "total", "cluster"
    )
    return by_operator.agg(array(squared_distances).alias("squared"))
