"""Tests for the core utilities, with data spread across many partitions."""

import re
from itertools import accumulate, groupby
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, when

from quarterbook.core.concurrency import run_concurrently
from quarterbook.core.graphs import resolve_chains, connected_components
from quarterbook.core.keyed import keep_first, keep_last, skew_aware_join
from quarterbook.core.ordering import SortedGroups
from quarterbook.core.storage import (
    SharedPath,
    materialize,
    materialized,
    shared_root,
    workspace,
)
from tests.support.compare import assert_same_rows


@pytest.fixture
def grouped_rows():
    """Return skewed (group, key, value) rows, about half in one group and some in a null group."""
    rng = Random(3)
    return [
        (rng.choice(["hot"] * 4 + ["a", "b", "z", None]), key, rng.randint(-9, 9))
        for key in range(600)
    ]


def in_order(rows):
    """Yield the expected (group, key, value, position, running sum, group sum, previous value, next value) rows."""
    for _, group_rows in groupby(
        sorted(rows, key=lambda row: (row[0] or "", row[1])), key=lambda row: row[0]
    ):
        group_rows = list(group_rows)
        values = [value for *_, value in group_rows]
        window_rows = zip(
            group_rows, accumulate(values), [None, *values], [*values[1:], None]
        )
        for position, (row, running_sum, previous_value, next_value) in enumerate(
            window_rows, 1
        ):
            yield *row, position, running_sum, sum(values), previous_value, next_value


@pytest.mark.parametrize("smallest_kept", [None, 8])
def test_sorted_groups_match_reference(
    spark, like_a_cluster, grouped_rows, smallest_kept
):
    value = col("value")
    groups = SortedGroups.sort(
        spark.createDataFrame(grouped_rows, "g string, key int, value int"),
        ["g"],
        ["key"],
    )
    if smallest_kept:
        groups = groups.where(value >= smallest_kept)
        grouped_rows = [row for row in grouped_rows if row[2] >= smallest_kept]
    groups = (
        groups.with_position("position")
        .with_running_sum("running", value)
        .with_group_sum("total", value)
    )
    assert_same_rows(
        groups.with_previous("before", value).with_next("after", value).rows,
        in_order(grouped_rows),
    )


def test_forward_fills_across_all_null_partitions(spark, like_a_cluster, grouped_rows):
    groups = SortedGroups.sort(
        spark.createDataFrame(grouped_rows, "g string, key int, value int"),
        ["g"],
        ["key"],
    )
    latest_by_group, expected = {}, []
    for group, key, value in grouped_rows:
        latest_by_group |= {group: key} if key % 450 in range(20, 30) else {}
        expected.append((group, key, value, latest_by_group.get(group)))
    sparse_col = when((col("key") % 450).between(20, 29), col("key"))
    assert_same_rows(groups.with_latest("latest", sparse_col).rows, expected)


def test_skewed_group_is_split_into_balanced_partitions(
    spark, like_a_cluster, grouped_rows
):
    groups = SortedGroups.sort(
        spark.createDataFrame(grouped_rows, "g string, key int, value int"),
        ["g"],
        ["key"],
    )
    assert (
        max(row["count"] for row in groups.sliced.groupBy("_slice").count().collect())
        < len(grouped_rows) / 5
    )


def test_deduplication_sorts_nulls_first_and_preserves_all_keys(spark):
    df = spark.createDataFrame(
        [("a", None, 1), ("a", 5, 2), ("b", None, 3)], "key string, at int, value int"
    )
    assert_same_rows(keep_first(df, ["key"], "at"), [("a", None, 1), ("b", None, 3)])
    assert_same_rows(keep_last(df, ["key"], "at"), [("a", 5, 2), ("b", None, 3)])


def test_keep_first_uses_partial_window_group_limit(spark):
    top_n_df = keep_first(
        spark.range(0, 9000, 1, 8).withColumn("key", col("id") % 3),
        ["key"],
        "id",
        count=2,
    )
    assert_same_rows(top_n_df, [(n, n % 3) for n in range(6)])
    assert re.search(
        r"WindowGroupLimit .* Partial",
        top_n_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_join_with_aggregate_splits_skewed_partition(spark, like_a_cluster, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 5000) AS key", "md5(string(id)) AS x"
    )
    joined_df = skew_aware_join(df, df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("nodes_in_memory", [1, 1000])
def test_connected_components(spark, like_a_cluster, nodes_in_memory):
    rng = Random(5)
    ids = [str(number) for number in rng.sample(range(10_000), 400)]
    chain = ids[:200]
    star = ids[200:350]
    ring = ids[350:398]
    pair = ids[398:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), node) for node in star),
        *zip(ring, ring[1:] + ring[:1]),
    ]
    edges += [tuple(pair)] * 3
    edges_df = spark.createDataFrame(
        rng.sample(edges, len(edges)), "node string, root string"
    )
    expected = [
        (node, min(component))
        for component in (chain, star, ring, pair)
        for node in component
        if node != min(component)
    ]
    assert_same_rows(connected_components(edges_df, nodes_in_memory), expected)


def test_resolves_chains_to_terminal_nodes(spark, like_a_cluster):
    rng = Random(8)
    successors = {f"c{n}": f"c{n + 1}" for n in range(150)} | {
        "self": "self",
        "to_self": "self",
    }
    successors |= {f"r{n}": f"r{(n + 1) % 7}" for n in range(7)}
    successors |= {
        f"x{n}": rng.choice([f"x{rng.randrange(110)}"] * 8 + ["c3", "r2"])
        for n in range(100)
    }
    expected = []
    for node in successors:
        current, hops = node, 0
        while current in successors and hops <= len(successors):
            current, hops = successors[current], hops + 1
        if current not in successors:
            expected.append((node, current, hops))
    assert_same_rows(
        resolve_chains(
            spark.createDataFrame(successors.items(), "node string, target string")
        ),
        expected,
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark, configure, tmp_path):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    original_dir = spark.conf.get("spark.checkpoint.dir", None) or shared_root(spark)
    spark.conf.set("spark.checkpoint.dir", str(tmp_path))
    try:
        assert all(
            str(tmp_path) in path for path in materialize(spark.range(3)).inputFiles()
        )
    finally:
        spark.conf.set("spark.checkpoint.dir", original_dir)


def test_materialized_cleans_up_files_on_exit(spark):
    with materialized(spark.range(3)) as df:
        file = SharedPath(spark, df.inputFiles()[0])
        assert file.exists()
    assert not file.exists()


def test_workspace_cleans_up_files_on_error(spark):
    with pytest.raises(ZeroDivisionError), workspace(spark) as materialize_temp:
        files = [
            SharedPath(spark, materialize_temp(spark.range(size)).inputFiles()[0])
            for size in (1, 2)
        ]
        assert all(file.exists() for file in files)
        raise ZeroDivisionError
    assert not any(file.exists() for file in files)


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_shared_root_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(session)


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
