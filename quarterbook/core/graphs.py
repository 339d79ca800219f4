"""Iterative graph algorithms whose iteration count is logarithmic in the path length.

Each iteration is materialized to shared storage, which truncates lineage and limits recomputation after an
executor failure to one iteration.
"""

from collections.abc import Hashable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from quarterbook.core.keyed import skew_aware_join
from quarterbook.core.storage import materialize

MAX_NODES_IN_MEMORY = 500_000

# Pointer jumps within an iteration reuse the same shuffle or broadcast of the materialized state.
_JUMPS_PER_PASS = 3


def connected_components(
    edges_df: DataFrame, max_nodes_in_memory: int = MAX_NODES_IN_MEMORY
) -> DataFrame:
    """Given (`node`, `root`) edges, return each node with the minimum id in its component as `root`.

    The root itself has no row. Uses the alternating large-star/small-star algorithm (Kiveris et al., 2014).
    Each iteration also runs union-find within partitions, which greatly reduces the number of iterations.
    """
    while True:
        edges_df = materialize(
            _merge_within_partitions(
                edges_df.select("node", "root"), max_nodes_in_memory
            )
        )
        if _is_star_forest(edges_df):
            return edges_df.distinct()
        edges_df = _small_star(_large_star(edges_df))


def repartition_edges(
    edges_df: DataFrame, max_nodes_in_memory: int = MAX_NODES_IN_MEMORY
) -> DataFrame:
    """Repartition materialized edges into the fewest partitions that fit in memory. Larger ones converge faster."""
    return edges_df.repartition(2 * edges_df.count() // max_nodes_in_memory + 1)


def resolve_chains(successors_df: DataFrame) -> DataFrame:
    """Given one (`node`, `target`) row per node, return each node's terminal `target` and its distance in `hops`.

    Nodes that lead into a cycle are omitted. Each iteration uses pointer jumping to advance the unresolved nodes.
    An acyclic chain has a node at every distance from its end, so if an iteration resolves none, only cycles remain.
    """
    nodes_df = successors_df.select(
        col("node").alias("target"), lit(False).alias("finished")
    )
    state_df = materialize(
        skew_aware_join(successors_df, nodes_df, ["target"])
        .fillna(True)
        .withColumn("hops", lit(1).cast("long"))
    )
    resolved_dfs = [state_df.where("finished")]
    while not resolved_dfs[-1].isEmpty():
        state_df = state_df.where("NOT finished")
        pointers_df = reduce(DataFrame.union, resolved_dfs, state_df).selectExpr(
            "node AS target",
            "target AS further",
            "finished AS ends",
            "hops AS more_hops",
        )
        for _ in range(_JUMPS_PER_PASS):
            state_df = _jump_pointers(state_df, pointers_df)
        state_df = materialize(state_df)
        resolved_dfs.append(state_df.where("finished"))
    return reduce(DataFrame.union, resolved_dfs).drop("finished")


def _jump_pointers(state_df: DataFrame, pointers_df: DataFrame) -> DataFrame:
    """Advance each node to its target's target. Terminal targets have no row in `pointers_df` and are unchanged."""
    return skew_aware_join(state_df, pointers_df, ["target"]).selectExpr(
        "node",
        "coalesce(further, target) AS target",
        "coalesce(ends, finished) AS finished",
        "hops + coalesce(more_hops, 0) AS hops",
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour. `root` must be each edge's smaller endpoint."""
    min_neighbour_df = edges_df.groupBy(col("node").alias("hub")).agg(
        F.min("root").alias("smallest")
    )
    joined_df = skew_aware_join(
        edges_df.withColumnRenamed("root", "hub"), min_neighbour_df, ["hub"]
    )
    return joined_df.select(
        "node", coalesce("smallest", "hub").alias("root")
    ).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbour_df = edges_df.groupBy("node").agg(F.min("root").alias("smallest"))
    source_node = when(col("root") == col("smallest"), col("node")).otherwise(
        col("root")
    )
    new_edges_df = skew_aware_join(edges_df, min_neighbour_df, ["node"]).select(
        source_node.alias("node"), col("smallest").alias("root")
    )
    return new_edges_df.distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every `node` has exactly one root and is not itself a root."""
    assignments_df = edges_df.union(edges_df.select(col("root").alias("node"), "root"))
    return (
        assignments_df.groupBy("node")
        .agg((F.min("root") != F.max("root")).alias("torn"))
        .where("torn")
        .isEmpty()
    )


def _merge_within_partitions(
    edges_df: DataFrame, max_nodes_in_memory: int
) -> DataFrame:
    """Run union-find within each partition, replacing its edges with equivalent stars rooted at the minimum id."""

    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents = {}
        for batch in batches:
            for edge in zip(*batch.to_pydict().values()):
                smaller_root, larger_root = sorted(
                    _root(parents, node) for node in edge
                )
                if smaller_root != larger_root:
                    parents[larger_root] = smaller_root
                if len(parents) >= max_nodes_in_memory:
                    yield _build_star_edges(parents, batch.schema)
                    parents = {}
        if parents:
            yield _build_star_edges(parents, batch.schema)

    return edges_df.mapInArrow(union_find, edges_df.schema)


def _root(parents: dict[Hashable, Hashable], node: Hashable) -> Hashable:
    path = []
    while node in parents:
        path.append(node)
        node = parents[node]
    parents.update(dict.fromkeys(path, node))
    return node


def _build_star_edges(
    parents: dict[Hashable, Hashable], schema: pa.Schema
) -> pa.RecordBatch:
    nodes = list(parents)
    return pa.record_batch(
        [nodes, [_root(parents, node) for node in nodes]], schema=schema
    )
