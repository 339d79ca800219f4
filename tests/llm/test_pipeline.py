"""End-to-end tests for the corpus pipeline. The toxic texts and benchmark items are synthetic."""

from collections import Counter
from random import Random

import corpus_pipeline
from quarterbook.core.storage import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, write_corpus


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = Random(1)
    benchmark_text, texts = generate_text(rng, 25), [
        generate_text(rng, 100) for _ in range(120)
    ]
    texts += [
        f"{generate_text(rng, 60)} you stupid idiot, worthless moron" for _ in range(10)
    ]
    texts += [
        texts[0],
        texts[1].upper(),
        f"{texts[2]} appended",
        f"{texts[2]} appended twice",
    ]
    texts += [f"{generate_text(rng, 50)} {benchmark_text}", *EDGE_CASE_TEXTS[:-1]]
    rows = [
        {"doc_id": n, "text": text, "source": ["a", "b", None][n % 3]}
        for n, text in enumerate(texts)
    ]
    data_dir = write_corpus(
        tmp_path, benchmark=[{"item_id": 1, "text": benchmark_text}]
    )

    docs, ids_by_stage = documents(spark, [*rows, rows[5], {}]), {}
    columns = docs.columns
    input_ids = Counter([*range(len(rows)), 5, None])
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, data_dir))
        ids_by_stage[name] = Counter(
            row.doc_id for row in docs.select("doc_id").collect()
        )

    assert input_ids - ids_by_stage["toxicity"] == Counter(range(120, 130))
    assert ids_by_stage["toxicity"] - ids_by_stage["near_duplicates"] == Counter(
        [5, 130, 131, 132, 133]
    )
    assert ids_by_stage["near_duplicates"] - ids_by_stage["decontamination"] == Counter(
        [134]
    )
    source_counts = Counter(
        doc_id % 3 for doc_id in ids_by_stage["mixing"].elements() if doc_id < 120
    )
    assert all(
        abs(source_counts[source] - 20 * (source + 1)) <= 1 for source in range(3)
    )
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"]
    sharded_rows = docs.collect()
    assert len({(row.shard, row.slot) for row in sharded_rows}) == len(sharded_rows)
    assert all(
        row.text == texts[row.doc_id] and row.shard in range(8) for row in sharded_rows
    )


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
