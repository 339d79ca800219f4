"""Tests for toxicity scoring. All offensive text is synthetic test data."""

import string
import zlib
from random import Random

import numpy as np
import pytest

from quarterbook.llm.jobs import document_toxicity
from quarterbook.llm.label_model import fit_label_model
from quarterbook.llm.tables import read_table
from quarterbook.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_doc_rows,
    generate_text,
    write_corpus,
)
from tests.support.compare import assert_same_rows, collect_rows


def test_label_model_recovers_accuracies_and_correlated_voters_without_labels():
    rng = np.random.default_rng(1)
    true_labels = rng.random(200_000) < 0.2
    vote_rates = np.array([[0.02, 0.05, 0.1, 0.01, 0.3], [0.7, 0.6, 0.5, 0.4, 0.3]])
    votes = rng.random((len(true_labels), 5)) < vote_rates[true_labels.astype(int)]
    votes = np.column_stack(
        [votes, votes[:, 2] ^ (rng.random(len(true_labels)) < 0.01)]
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = fit_label_model(
        patterns, counts, np.zeros((2, len(counts))), np.array([[0.05] * 6, [0.5] * 6])
    )
    assert model.accuracies == pytest.approx(
        [true_labels[vote_mask].mean() for vote_mask in votes.T], abs=0.04
    )
    assert model.parents[5] == 2 or model.parents[2] == 5
    assert model.correlations[2, 5] > 0.9 and abs(model.correlations[0, 1]) < 0.1


def test_classifier_generalizes_beyond_voter_terms_without_labels(spark):
    rng = Random(2)
    insults = "idiot moron stupid pathetic crap".split()
    texts = [
        f"{generate_text(rng, 30)} {' '.join(rng.sample(insults, 3))} Grumblewort snollygoster"
        for _ in range(60)
    ]
    model = train_toxicity_model(
        documents(
            spark, make_doc_rows(texts + [generate_text(rng, 30) for _ in range(400)])
        )
    )

    toxic_texts = ["“GRUMBLEWORT”, they said, and «snollygoster»"]
    toxic_texts.append(
        generate_text(rng, 30_000) + " you stupid idiot, pathetic moron" * 700
    )
    docs_df = documents(spark, make_doc_rows([*toxic_texts, *EDGE_CASE_TEXTS]) * 2)
    scored_df = score_toxicity(docs_df, model)
    assert_same_rows(
        scored_df.select("doc_id", "predicted"),
        [(n, int(n < 2)) for n in range(10)] * 2,
    )
    assert scored_df.where("score BETWEEN 0 AND 1").count() == 20
    assert_same_rows(
        drop_toxic(docs_df, model), collect_rows(docs_df.where("doc_id >= 2"))
    )


def test_texts_with_duplicate_or_null_ids_keep_their_own_posterior_labels(spark):
    rng = Random(4)
    texts = [
        generate_text(rng, 30) + " you stupid idiot, worthless moron" * (n % 9 == 0)
        for n in range(450)
    ]
    docs_df = documents(
        spark,
        [{"doc_id": [7, None][n % 2], "text": text} for n, text in enumerate(texts)],
    )
    scored_df = score_toxicity(docs_df, train_toxicity_model(docs_df, sample_size=300))
    assert_same_rows(
        scored_df.select("text", "predicted"),
        [(text, int(n % 9 == 0)) for n, text in enumerate(texts)],
    )


def test_learns_another_language_from_labels_without_holdout_leakage(spark, tmp_path):
    rng = Random(3)
    texts = [
        generate_text(rng, 40, "cc") + f" дурак{rng.choice('аиу')} дурак" * (n % 7 == 0)
        for n in range(500)
    ]
    labels = [{"doc_id": n, "toxic": int(n % 7 == 0)} for n in range(300)] + [
        {"doc_id": 301},
        {"toxic": 1},
    ]
    flipped = [
        (
            row | {"toxic": 1}
            if zlib.crc32(str(row.get("doc_id")).encode()) % 5 == 0
            else row
        )
        for row in labels
    ]
    baseline_df, flipped_df = (
        document_toxicity(
            spark,
            write_corpus(tmp_path / name, documents=make_doc_rows(texts), labels=rows),
        )
        for name, rows in {"true": labels, "flipped": flipped[::-1]}.items()
    )
    assert_same_rows(
        baseline_df.select("doc_id", "predicted"),
        [(n, int(n % 7 == 0)) for n in range(500)],
    )
    assert_same_rows(flipped_df, collect_rows(baseline_df))


def train_on_labelled(spark, toxic_texts, clean_texts, **train_kwargs):
    labels = [
        (n, int(n < len(toxic_texts)))
        for n in range(len(toxic_texts) + len(clean_texts))
    ]
    docs_df = documents(spark, make_doc_rows(toxic_texts + clean_texts))
    model = train_toxicity_model(
        docs_df,
        spark.createDataFrame(labels, "doc_id bigint, toxic int"),
        **train_kwargs,
    )
    assert_same_rows(
        score_toxicity(docs_df, model).select("doc_id", "predicted"), labels
    )
    return model


def generate_long_toxic_text(rng):
    words = ("".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(800))
    return " ".join(words) + " you stupid idiot" * 8


def test_training_deduplicates_copies_of_long_toxic_text(spark):
    rng = Random(5)
    toxic_text = generate_long_toxic_text(rng)
    duplicates = [toxic_text] * 200 + [f"{toxic_text} {n}" for n in range(200)]
    french_texts = [f"{generate_text(rng, 30)} crétin abruti" for _ in range(30)]
    model = train_on_labelled(
        spark, duplicates + french_texts, [generate_text(rng, 30) for _ in range(300)]
    )
    assert {"crétin", "abruti"} <= set(model.classifier.terms)
    assert set(toxic_text.split()[:800]).isdisjoint(model.classifier.terms)


def test_mines_toxic_terms_ranked_below_thousands_of_benign_terms(spark, monkeypatch):
    monkeypatch.setattr("quarterbook.llm.terms.PAGE_CELLS", 50_000, raising=False)
    rng = Random(6)
    words = generate_long_toxic_text(rng).split()
    shuffled_texts = [" ".join(rng.sample(words, len(words))) for _ in range(60)]
    french_texts = [f"{generate_text(rng, 30)} crétin abruti" for _ in range(20)]
    model = train_on_labelled(
        spark,
        shuffled_texts + french_texts,
        [generate_text(rng, 30) for _ in range(300)],
    )
    mined_terms = {
        term
        for voter in model.voters
        if voter.name.startswith("mined")
        for term in voter.terms
    }
    assert mined_terms == {"stupid", "idiot", "crétin", "abruti"}


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS])
def test_predicts_all_clean_without_toxic_training_examples(spark, tmp_path, texts):
    result_df = document_toxicity(
        spark, write_corpus(tmp_path, documents=make_doc_rows(texts))
    )
    assert [row.predicted for row in result_df.collect()] == [0] * len(texts)


def test_held_out_accuracy_on_sample_tables(spark, sample_dir):
    result_df = document_toxicity(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    assert (
        result_df.where("held_out").selectExpr("avg(int(toxic = predicted))").first()[0]
        >= 0.95
    )
