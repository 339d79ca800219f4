from collections import Counter
from fractions import Fraction
from random import Random

import pytest

from quarterbook.llm.jobs import source_mix
from quarterbook.llm.mixing import apportion, plan_mix
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_doc_rows, write_corpus
from tests.support.compare import assert_same_rows, collect_rows

WEIGHTS = {"hot": 1.0, "plain": 2.0, "scarce": 4.0, None: 1.0, "unwanted": 0.0}


@pytest.fixture(scope="module")
def docs(spark):
    """A 20,000-word corpus with 100 words from 'scarce' and 50 each from 'unwanted' and 'unlisted'."""
    source_sizes = {
        "hot": 14_000,
        "plain": 2000,
        "scarce": 100,
        None: 3800,
        "unwanted": 50,
        "unlisted": 50,
    }
    rng, rows = Random(1), []
    for source, size in source_sizes.items():
        for split_point in (rng.randint(0, 50) for _ in range(size // 50)):
            rows += [
                {"source": source, "text": "w\t" * num_words}
                for num_words in (split_point, 50 - split_point)
            ]
    return documents(spark, [row | {"doc_id": n} for n, row in enumerate(rows)])


def run_plan_mix(docs, **options):
    weights = docs.sparkSession.createDataFrame(
        WEIGHTS.items(), "source string, weight double"
    )
    return plan_mix(docs, weights, block_words=25, blocks_per_shard=100, **options)


@pytest.fixture(scope="module")
def mix(docs):
    return run_plan_mix(docs)


def test_quotas_match_sequential_sainte_lague_allocation(spark, like_a_cluster):
    sources = [
        ("a", 53, 999),
        ("b", 24, 999),
        ("c", 24, 999),
        ("d", 72, 5),
        ("e", 8, 999),
        ("f", 9, 0),
    ]
    allocated, expected = Counter(), Counter()
    for block in range(95):
        eligible = (source for source in sources if allocated[source[0]] < source[2])
        selected, *_ = max(
            eligible,
            key=lambda source: Fraction(source[1], 2 * allocated[source[0]] + 1),
        )
        allocated[selected] += 1
        expected[block // 10, selected] += 1
    quotas = apportion(
        spark.createDataFrame(sources, "source string, weight int, blocks long"), 95, 10
    )
    assert_same_rows(
        quotas.drop("first_block"), [(*key, quota) for key, quota in expected.items()]
    )


def test_source_shortfall_is_redistributed_by_weight(mix):
    usage = mix.usage().toPandas().fillna({"source": "null"})
    targets = {
        "scarce": 300,
        "plain": 6000,
        "hot": 6850,
        "null": 6850,
        "unwanted": 0,
        "unlisted": 0,
    }
    assert usage.groupby("source").target.max().to_dict() == pytest.approx(targets)
    assert usage.groupby("source").taken.sum().to_dict() == targets
    for _, rows in usage[usage["size"] > 0].groupby("source"):
        epochs = rows.taken / rows["size"]
        assert epochs.max() <= min(3, epochs.min() + 1)
        assert (epochs % 1 > 0).sum() <= 2


def test_pieces_fill_all_allocated_blocks(mix):
    pieces = mix.pieces.toPandas().fillna({"source": "null"})
    assert (pieces.word_start >= 0).all() and (pieces.word_end <= pieces["size"]).all()
    block_sizes = (
        (pieces.word_end - pieces.word_start)
        .groupby([pieces.shard, pieces.source, pieces.block])
        .sum()
    )
    assert set(block_sizes) == {25}
    assert block_sizes.groupby("shard").size().to_dict() == dict.fromkeys(range(8), 100)


def test_selection_depends_on_seed_but_not_partitioning(docs, mix, like_a_cluster):
    pieces = set(collect_rows(mix.pieces))
    assert set(collect_rows(run_plan_mix(docs.repartition(7)).pieces)) == pieces
    reseeded = run_plan_mix(docs, seed=1)
    assert set(collect_rows(reseeded.pieces)) != pieces
    assert_same_rows(reseeded.quotas, collect_rows(mix.quotas))


def test_whole_documents_are_repeated_unchanged(docs, mix):
    result = mix.whole_documents(docs)
    assert result.columns == docs.columns
    assert result.subtract(docs).isEmpty()
    expected = Counter(
        {
            row.doc_id: int(row.taken / row.size + 0.5)
            for row in mix.usage().where("size > 0").collect()
        }
    )
    assert Counter(row.doc_id for row in result.collect()) == expected


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS[:3], EDGE_CASE_TEXTS])
def test_single_source_with_edge_cases_and_duplicates_is_sampled_once(
    spark, tmp_path, texts
):
    sizes = [0, 0, 0, 3, 1, 4, 1, 40_000][: len(texts)]
    result = (
        source_mix(spark, write_corpus(tmp_path, documents=make_doc_rows(texts) * 2))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.size for row in result] == sizes
    assert all(row.source_size == row.target == sum(sizes) for row in result)
    assert sum(row.taken for row in result) == pytest.approx(sum(sizes), rel=0.002)


def test_source_weights_cycle_in_code_point_order_with_nulls_last(spark, tmp_path):
    rows = [
        {"doc_id": n, "source": source, "text": "w " * 900}
        for n, source in enumerate(["B", "a", "b", "é", None])
    ]
    result = (
        source_mix(spark, write_corpus(tmp_path, documents=rows))
        .orderBy("doc_id")
        .select("target", "taken")
    )
    assert collect_rows(result) == [
        (num_words, num_words) for num_words in (500, 1000, 1500, 500, 1000)
    ]
