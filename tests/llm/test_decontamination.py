import hashlib
import re
from collections import defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quarterbook.llm.decontamination import (
    build_index,
    drop_contaminated,
    find_contamination,
    remove_spans,
    search_index,
)
from quarterbook.llm.fm_index import FmIndex
from quarterbook.llm.jobs import benchmark_contamination
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_doc_rows, table
from tests.support.compare import assert_same_rows
from tests.support.tables import read_rows


def make_benchmark_df(spark, items):
    return spark.createDataFrame(
        table(
            "benchmark", ({"item_id": item_id, "text": text} for item_id, text in items)
        )
    )


def brute_force_contamination(texts, items, ngram_size):
    """Yield the word count, contaminated word positions and matched benchmark item IDs for each text."""

    def tokenize(text):
        return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))

    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            ngram_index[words[start : start + ngram_size]].add(str(item_id))
    lengths = set(map(len, ngram_index))
    for words in map(tokenize, texts):
        spans = [
            (start, start + length)
            for length in lengths
            for start in range(len(words) - length + 1)
        ]
        matches = [
            (start, end) for start, end in spans if words[start:end] in ngram_index
        ]
        hits = sorted({pos for span in matches for pos in range(*span)})
        yield len(words), hits, sorted(
            {item for start, end in matches for item in ngram_index[words[start:end]]}
        )


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 5), max_size=200),
    st.lists(st.integers(0, 5), min_size=1, max_size=4),
)
def test_fm_index_matches_linear_scan(text, phrase):
    index = FmIndex.build(np.array(text, int))
    query = np.array([symbol * (symbol in text) for symbol in phrase])
    (start,), (count,) = index.search(query, np.array([0]), np.array([len(phrase)]))
    expected = [
        pos for pos in range(len(text)) if text[pos : pos + len(phrase)] == phrase
    ]
    assert sorted(index.locate(np.arange(start, start + count))) == expected


@pytest.mark.parametrize(
    ("shard_bytes", "block_bytes"), [(300, 60), (1 << 20, 1 << 20)]
)
def test_spans_and_items_match_brute_force(spark, shard_bytes, block_bytes):
    rng = Random(1)

    def make_text(max_words):
        return "".join(
            rng.choice("aAbcé") + rng.choice([" ", ", ", "_"])
            for _ in range(rng.randint(3, max_words))
        )

    texts = [*(make_text(40) for _ in range(150)), *EDGE_CASE_TEXTS]
    items = [
        *((n * 7, make_text(8)) for n in range(12)),
        (-1, "TWO one"),
        (-1, "TWO one"),
        (-2, None),
        (-3, "?"),
        (-4, "x"),
    ]
    docs = documents(spark, make_doc_rows(texts) * 2)
    contamination = find_contamination(
        docs, make_benchmark_df(spark, items), 4, shard_bytes, block_bytes
    )
    rows = contamination.orderBy("doc_id").collect()
    hit_positions = [
        [pos for span in row.spans for pos in range(*span)] for row in rows
    ]
    assert [
        (row.n_words, hits, row["items"]) for row, hits in zip(rows, hit_positions)
    ] == list(brute_force_contamination(texts, items, 4))
    assert [row.n_hit for row in rows] == list(map(len, hit_positions))
    assert all(
        left.end < right.start
        for row in rows
        for left, right in zip(row.spans, row.spans[1:])
    )


def test_persisted_index_supports_removing_spans_and_dropping_documents(
    spark, tmp_path
):
    texts = [
        "- Keep this. The Secret answer, then: more; the secret answer",
        "the secret",
        "answer",
        None,
    ]
    docs = documents(spark, [*make_doc_rows(texts), {"text": "The secret answer!"}])
    build_index(docs.coalesce(1)).write.parquet(str(tmp_path / "index"))
    contamination = search_index(
        spark.read.parquet(str(tmp_path / "index")),
        make_benchmark_df(spark, [(None, "the secret answer")]),
    )
    clean_rows = list(enumerate(texts))[1:]
    redacted = remove_spans(docs, contamination)
    assert redacted.columns == docs.columns
    assert_same_rows(
        redacted.select("doc_id", "text"),
        [(0, "- Keep this. then: more; "), *clean_rows, (None, "")],
    )
    assert_same_rows(
        drop_contaminated(docs, contamination).select("doc_id", "text"), clean_rows
    )


def test_preserves_clean_text_sharing_id_with_contaminated_text(spark):
    leaked = "the secret answer is out"
    clean = "five words of plain prose"
    rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id in (7, None)
        for text in (leaked, clean)
    ]
    docs = documents(spark, rows).withColumnRenamed("lang", "text_hash")
    contamination = find_contamination(
        docs, make_benchmark_df(spark, [(1, "the secret answer")])
    )
    assert_same_rows(
        contamination.select("doc_id", "n_hit"), [(7, 3), (7, 0), (None, 3), (None, 0)]
    )
    assert_same_rows(
        drop_contaminated(docs, contamination).select("doc_id", "text"),
        [(7, clean), (None, clean)],
    )
    redacted = remove_spans(docs, contamination)
    assert redacted.columns == docs.columns
    assert_same_rows(redacted.select("text"), [("is out",), (clean,)] * 2)


@pytest.mark.parametrize(
    ("texts", "items"), [([], [(1, "a")]), (["a"], []), ([None], [(1, "a")])]
)
def test_empty_corpus_or_benchmark_has_no_matches(spark, texts, items):
    contamination = find_contamination(
        documents(spark, make_doc_rows(texts)), make_benchmark_df(spark, items)
    )
    assert [
        (row.n_hit, row.spans, row["items"]) for row in contamination.collect()
    ] == [(0, [], [])] * len(texts)


def test_contamination_matches_brute_force_on_sample_data(spark, sample_dir):
    docs = read_rows(sample_dir, "documents")
    items = [
        (row["item_id"], row["text"]) for row in read_rows(sample_dir, "benchmark")
    ]
    expected = [
        (
            doc["doc_id"],
            num_words,
            len(hits),
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            bool(hits),
        )
        for doc, (num_words, hits, item_ids) in zip(
            docs, brute_force_contamination([doc["text"] for doc in docs], items, 10)
        )
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(benchmark_contamination(spark, sample_dir), expected)
