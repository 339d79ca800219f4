from itertools import pairwise
from random import Random

import numpy as np
import pytest

from quarterbook.llm.byte_gru import PADDING, ByteGru
from quarterbook.llm.jobs import document_languages
from quarterbook.llm.language import (
    identify_languages,
    label_language_runs,
    train_language_model,
)
from quarterbook.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    make_doc_rows,
    generate_text,
    write_corpus,
)
from tests.support.compare import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def labelled():
    rng = Random(1)
    rows = [
        {"text": generate_text(rng, 30, lang), "lang": lang}
        for lang in SYLLABLES
        for _ in range(30)
    ]
    return [
        *rows,
        {"text": None, "lang": "no text"},
        {"text": "123", "lang": "no letter"},
        {"text": "unlabelled"},
    ]


@pytest.fixture(scope="module")
def model(spark, labelled):
    return train_language_model(documents(spark, labelled), steps=80)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGru.untrained(3, 4, rng, np.float64)
    windows = rng.integers(5, size=(7, 3))
    labels = rng.integers(3, size=(7, 3))
    windows[4:, 0] = PADDING

    def compute_perturbed_loss(weights, delta):
        weights += delta
        label_probs = np.take_along_axis(
            network.probabilities(windows), labels[None], axis=0
        )[0]
        weights -= delta
        return -np.log(label_probs[windows != PADDING]).mean()

    for weights, gradient in zip(network.weights, network.gradients(windows, labels)):
        delta = rng.normal(0, 1e-6, weights.shape)
        central_difference = (
            compute_perturbed_loss(weights, delta)
            - compute_perturbed_loss(weights, -delta)
        ) / 2
        assert (gradient * delta).sum() == pytest.approx(central_difference, rel=1e-5)


def test_classifies_unseen_documents_using_full_text(spark, model):
    rng = Random(2)
    rows = [
        {"text": generate_text(rng, 6, lang), "lang": lang}
        for lang in SYLLABLES
        for _ in range(20)
    ]
    rows.append(
        {
            "text": generate_text(rng, 3000, "aa")
            + " "
            + generate_text(rng, 9000, "bb"),
            "lang": "bb",
        }
    )
    assert model.languages == ("aa", "bb", "cc")
    assert identify_languages(documents(spark, rows), model).where(
        "lang = lang_pred"
    ).count() == len(rows)


def test_labels_every_byte_and_detects_language_boundary(spark, model):
    first, second = (generate_text(Random(3), 40, lang) + " " for lang in ("aa", "cc"))
    texts = [first + second, None, "", "x"]
    runs = dict(
        label_language_runs(documents(spark, make_doc_rows(texts)), model)
        .select("doc_id", "runs")
        .collect()
    )
    assert all(left.end == right.start for left, right in pairwise(runs[0]))
    labels = [run.lang for run in runs[0] for _ in range(run.start, run.end)]
    assert (
        np.mean(np.array(labels) == ["aa"] * len(first) + ["cc"] * len(second.encode()))
        > 0.98
    )
    assert (runs[1], runs[2], runs[3][0][1:]) == ([], [], (0, 1))


def test_handles_edge_cases_and_duplicate_rows(spark, model):
    predictions = identify_languages(
        documents(spark, make_doc_rows(EDGE_CASE_TEXTS) * 2), model
    ).orderBy("doc_id")
    rows = collect_rows(predictions.select("lang_pred", "score"))
    assert rows[::2] == rows[1::2]
    assert rows[:8] == [("und", 0)] * 8
    assert all(lang in SYLLABLES and 1 / 3 <= score <= 1 for lang, score in rows[8:])


def test_training_is_independent_of_row_order(spark, labelled):
    original_model, reordered_model = (
        train_language_model(documents(spark, rows), 10, steps=3)
        for rows in (labelled, labelled[::-1])
    )
    assert all(
        map(
            np.array_equal,
            original_model.network.weights,
            reordered_model.network.weights,
        )
    )


@pytest.mark.parametrize(
    "rows", [[], [{"doc_id": 5, "text": "held out", "lang": "aa"}]]
)
def test_predicts_undetermined_without_training_data(spark, tmp_path, rows):
    expected = [(row["doc_id"], True, "und", 0.0) for row in rows]
    assert_same_rows(
        document_languages(spark, write_corpus(tmp_path, documents=rows)), expected
    )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    predictions = document_languages(spark, sample_dir).join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    assert (
        predictions.where("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        >= 0.98
    )
