from collections import Counter
from itertools import chain, combinations, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from quarterbook.llm import jaccard_join
from quarterbook.llm.jaccard_join import (
    deduplicate_by_group,
    find_near_duplicate_groups,
)
from quarterbook.llm.jobs import near_duplicate_groups
from quarterbook.llm.pigeonhole import (
    SizeBands,
    allocate_segment_thresholds,
    candidates,
)
from quarterbook.llm.shingles import build_shingle_sets
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_doc_rows, generate_text
from tests.support.compare import assert_same_rows
from tests.support.tables import read_rows


def make_shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def find_similar_pairs(sets, percent):
    return [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if (overlap := len(sets[a] & sets[b]))
        and 100 * overlap >= percent * (len(sets[a]) + len(sets[b]) - overlap)
    ]


def brute_force_groups(rows, width, percent):
    sets = [make_shingles(row["text"], width) for row in rows]
    labels = np.array([row["doc_id"] for row in rows])
    for pair in find_similar_pairs(sets, percent):
        labels[np.isin(labels, labels[list(pair)])] = labels[list(pair)].min()
    return [
        (row["doc_id"], len(shingles), label)
        for row, shingles, label in zip(rows, sets, labels.tolist())
    ]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = generate_text(
            rng, rng.randrange(2)
        ).split()
    return " ".join(words)


def generate_near_duplicates(rng):
    """Generate near duplicates above and below any threshold, a chain of edits, prefixes across size bands, and tiny sets."""
    bases = [generate_text(rng, num_words) for num_words in (8, 25, 60, 150, 400)]
    texts = [
        apply_random_edits(rng, base, rng.randrange(2 + len(base) // 120))
        for base in bases
        for _ in range(40)
    ]
    for _ in range(40):
        texts.append(apply_random_edits(rng, texts[-1], 5))
    texts += [
        " ".join(bases[3].split()[:num_words])
        for num_words in rng.sample(range(150), 25)
    ]
    return texts + [
        " ".join(rng.choices("abA", k=rng.randrange(12))) for _ in range(60)
    ]


@pytest.mark.parametrize(
    ("width", "percent"), [(1, 30), (2, 50), (4, 85), (5, 80), (3, 95), (2, 100)]
)
def test_candidates_include_all_similar_pairs_in_both_directions(width, percent):
    texts = generate_near_duplicates(Random(percent))
    bands = SizeBands(percent)
    doc_indices, entry_bands, _ = bands.entries(
        build_shingle_sets(pa.array(texts), width).sizes
    )
    candidate_pairs = set()
    for band in set(entry_bands):
        members = doc_indices[entry_bands == band]
        sets = build_shingle_sets(pa.array(texts).take(members), width)
        for probe_index, candidate_indices in candidates(
            sets, bands, band, len(members), 0
        ):
            candidate_pairs.update(
                product([members[probe_index]], members[candidate_indices])
            )
    similar_pairs = find_similar_pairs(
        [make_shingles(text, width) for text in texts], percent
    )
    assert candidate_pairs >= {*similar_pairs, *((b, a) for a, b in similar_pairs)}
    assert len(candidate_pairs) < len(texts) ** 2 * (1.05 - percent / 100)


def test_threshold_allocation_picks_cheapest_increments_without_skipping_levels():
    assert allocate_segment_thresholds(
        np.array([[0, 900, 1, 5]]), np.array([[2, 0, 50, 7]]), np.array([4])
    ).tolist() == [[2, 0, 1, 1]]


@pytest.mark.parametrize(
    ("width", "percent", "cell_shingles"), [(4, 85, 1000), (5, 80, 6000)]
)
def test_groups_match_brute_force(spark, like_a_cluster, width, percent, cell_shingles):
    rng = Random(width)
    texts = [*generate_near_duplicates(rng), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    rows = [
        {"doc_id": n, "text": text}
        for n, text in zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts)
    ]
    groups = find_near_duplicate_groups(
        documents(spark, rows), width, percent, cell_shingles
    )
    assert_same_rows(
        groups.drop("n_rows", "digest"), brute_force_groups(rows, width, percent)
    )


@pytest.mark.parametrize(
    ("width", "percent", "cell_shingles"), [(4, 85, 1000), (2, 60, 200_000)]
)
def test_link_counts_match_brute_force(spark, width, percent, cell_shingles):
    texts = generate_near_duplicates(Random(percent))
    rows = make_doc_rows(
        [
            *texts,
            *texts[::7],
            *map(str.upper, texts[::11]),
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
        ]
    )
    link_counts = Counter(
        chain.from_iterable(
            find_similar_pairs(
                [make_shingles(row["text"], width) for row in rows], percent
            )
        )
    )
    groups = find_near_duplicate_groups(
        documents(spark, rows + rows[::5]),
        width,
        percent,
        cell_shingles,
        count_links=True,
    )
    expected = [
        (*group, link_counts[group[0]])
        for group in brute_force_groups(rows, width, percent)
    ]
    assert_same_rows(groups.drop("n_rows", "digest"), expected)


def test_groups_match_brute_force_on_sample_data(spark, sample_dir):
    expected = brute_force_groups(read_rows(sample_dir, "documents"), 4, 85)
    assert_same_rows(near_duplicate_groups(spark, sample_dir), expected)


def test_large_duplicate_group_needs_few_probes_per_cell(spark, monkeypatch):
    rng = Random(7)
    probe_counts = []
    original_visits = jaccard_join._visits

    def spy_visits(*args):
        probes = original_visits(*args)
        probe_counts.append(probes.count())
        return probes

    monkeypatch.setattr(jaccard_join, "_visits", spy_visits)
    base = generate_text(rng, 200)
    docs = documents(
        spark, make_doc_rows(apply_random_edits(rng, base, 1) for _ in range(2000))
    )
    groups = find_near_duplicate_groups(docs, cell_shingles=8000)
    assert groups.where("component_id = 0").count() == 2000
    assert sum(probe_counts) < 1000


def test_deduplication_keeps_one_row_per_group_with_inclusive_threshold(spark):
    rows = (
        make_doc_rows(["a b c d e", "A b c d", "a b c x y", None, None])
        + [{"text": "a b c d e"}] * 2
    )
    docs = documents(spark, rows + rows[:4])
    deduplicated = deduplicate_by_group(
        docs, find_near_duplicate_groups(docs, width=1, percent=80)
    )
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id"), [(0,), (2,), (3,), (4,), (None,), (None,)]
    )


@pytest.mark.parametrize("count_links", [False, True])
def test_empty_input_has_no_groups(spark, count_links):
    assert find_near_duplicate_groups(
        documents(spark, []), count_links=count_links
    ).isEmpty()


def test_duplicate_rows_are_indexed_once(spark, monkeypatch):
    indexed_counts = []
    original_postings = jaccard_join._postings

    def spy_postings(texts, *args):
        indexed_counts.append(texts.count())
        return original_postings(texts, *args)

    monkeypatch.setattr(jaccard_join, "_postings", spy_postings)
    text = generate_text(Random(3), 60)
    first, second = make_doc_rows([text, f"{text} appended"])
    groups = find_near_duplicate_groups(documents(spark, [first] * 600 + [second]))
    assert_same_rows(
        groups.select("doc_id", "component_id", "n_rows"), [(0, 0, 600), (1, 0, 1)]
    )
    assert indexed_counts == [2]


def test_duplicate_ids_resolve_to_most_complete_text(spark):
    complete_texts = ["a b c", "a b c", "x y z", "x y z", "m n"]
    docs = documents(
        spark, make_doc_rows([None, "m n", "", None]) + make_doc_rows(complete_texts)
    )
    groups = find_near_duplicate_groups(docs, width=1)
    assert_same_rows(
        groups.select("doc_id", "component_id"),
        [(0, 0), (1, 0), (2, 2), (3, 2), (4, 4)],
    )
    assert_same_rows(
        deduplicate_by_group(docs, groups).select("doc_id", "text"),
        [*enumerate(complete_texts)][::2],
    )
