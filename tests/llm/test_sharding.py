import zlib
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import col, collect_list, lit, sort_array

from quarterbook.llm.jobs import document_shards
from quarterbook.llm.sharding import (
    assign_shards,
    hilbert_index,
    build_shard_manifest,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_doc_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.plans import executed_steps


def check_and_count_shard_rows(sharded_df):
    """Assert that each shard's slots are contiguous from zero and return the row count per shard."""
    slots_by_shard = dict(
        sharded_df.groupBy("shard").agg(sort_array(collect_list("slot"))).collect()
    )
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    return {shard: len(slots) for shard, slots in slots_by_shard.items()}


@pytest.mark.parametrize(
    ("axes", "bits"), [("x", 4), ("xy", 4), ("xyz", 3), ("wxyz", 2)]
)
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(spark, axes, bits):
    cells_df = spark.createDataFrame(
        product(range(1 << bits), repeat=len(axes)), list(axes)
    )
    path = sorted(
        collect_rows(
            cells_df.select(hilbert_index([col(axis) for axis in axes], bits), *axes)
        )
    )
    assert [index for index, *_ in path] == list(range(1 << bits * len(axes)))
    assert all(
        sum(abs(a - b) for a, b in zip(prev[1:], curr[1:])) == 1
        for prev, curr in pairwise(path)
    )


def test_shards_cluster_on_all_dimensions_with_skewed_values(
    spark, tmp_path, like_a_cluster
):
    grid_df = spark.range(1024).selectExpr(
        "id AS doc_id", "exp(id % 32) AS x", "format_string('%02d', id DIV 32) AS y"
    )
    with executed_steps(spark) as steps:
        write_shards(assign_shards(grid_df, ["x", "y"], 16), str(tmp_path / "shards"))
    assert not any(
        keyword in step.split()[0]
        for step in steps
        for keyword in ("Python", "Arrow", "Pandas")
    )
    manifest_df = build_shard_manifest(
        spark.read.parquet(str(tmp_path / "shards")), ["x", "y"]
    )
    assert {row.rows for row in manifest_df.collect()} == {64}
    assert manifest_df.where("exp(5) BETWEEN x.min AND x.max").count() == 4
    assert manifest_df.where("'20' BETWEEN y.min AND y.max").count() == 4


@pytest.mark.parametrize("by_weight", [False, True])
def test_hot_cell_is_split_into_balanced_shards(spark, like_a_cluster, by_weight):
    df = spark.range(1003).selectExpr(
        "id AS doc_id", "if(id % 3 > 0, NULL, id) AS x", "1 + id * id % 50 AS bytes"
    )
    sharded_df = assign_shards(
        with_conflicting_columns(df),
        ["x", lit(1)],
        7,
        col("bytes") if by_weight else None,
    )
    row_counts = check_and_count_shard_rows(sharded_df)
    assert collect_rows(sharded_df.select("row", "position", "weight").distinct()) == [
        ("extra",) * 3
    ]
    if by_weight:
        weights = [
            total for _, total in sharded_df.groupBy("shard").sum("bytes").collect()
        ]
        assert all(abs(total - sum(weights) / 7) < 50 for total in weights)
    else:
        assert sorted(row_counts.values()) == [143] * 5 + [144] * 2


@pytest.mark.parametrize("rows", [[], [{}], make_doc_rows(EDGE_CASE_TEXTS) * 2])
def test_assigns_slots_to_edge_case_and_duplicate_rows(spark, tmp_path, rows):
    result_df = document_shards(spark, write_corpus(tmp_path, documents=rows))
    payloads = [(row.get("doc_id"), (row.get("text") or "").encode()) for row in rows]
    expected = [
        (doc_id, len(payload) + 1, zlib.crc32(payload)) for doc_id, payload in payloads
    ]
    assert_same_rows(result_df.select("doc_id", "size", "text_crc32"), expected)
    assert set(check_and_count_shard_rows(result_df).values()) <= {-(-len(rows) // 8)}
