"""Modalities are free text: any rare class can be predicted, and high cardinality does not multiply shuffle volume."""

import math

import numpy as np
import pytest

from quarterbook.models import modality
from tests.support.compare import assert_same_rows
from tests.support.plans import executed_stages


def predict(spark, cents, labels):
    lines = [
        (str(n), f"4{group:02}1", int(value))
        for (n, group), value in np.ndenumerate(cents)
    ]
    lines_df = spark.createDataFrame(
        lines, "operator_id string, account string, cents long"
    )
    operators = [(str(n), label) for n, label in enumerate(labels)]
    return modality.predict_modalities(
        lines_df,
        spark.createDataFrame(operators, "operator_id string, modality string"),
    )


def predict_leave_one_out(cents, labels):
    """Yield a leave-one-out prediction for each operator by refitting without it and scoring every class."""
    features = np.sqrt(cents / np.maximum(cents.sum(axis=1, keepdims=True), 1))
    for n, true_label in enumerate(labels):
        costs = []
        for candidate in set(labels[:n] + labels[n + 1 :]) - {None}:
            members = [
                features[other]
                for other, label in enumerate(labels)
                if label == candidate and other != n
            ]
            profiles = [member for member in members if member.any()]
            distance = (
                ((features[n] - np.mean(profiles, axis=0)) ** 2).sum()
                if profiles and features[n].any()
                else 2
            )
            costs.append(
                (
                    round(
                        distance / (2 * modality.SPREAD**2) - math.log(len(members)), 8
                    ),
                    candidate,
                )
            )
        yield str(n), true_label, min(costs)[1]


def test_operator_modality_pairs_are_not_shuffled(spark):
    cents = np.random.default_rng(1).integers(1, 1000, (400, 3))
    with executed_stages(spark) as stages:
        rows = predict(spark, cents, [f"kind {n}" for n in range(400)]).collect()
    assert len(rows) == 400
    assert all(row.predicted not in (None, row.modality) for row in rows)
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 400 * (
        50 + spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize(("places", "tile_rows"), [(31, 10_000), (2, 15)])
def test_rare_modality_predictions_match_brute_force(
    spark, like_a_cluster, monkeypatch, places, tile_rows
):
    monkeypatch.setattr(modality, "_PLACES", places)
    monkeypatch.setattr(modality, "_TILE_ROWS", tile_rows)
    cents = (np.random.default_rng(4).dirichlet([0.4] * 6, 200) * 50).astype(int)
    cents[::13] = 0
    cents[::9] = [0, 0, 0, 0, 0, 7]
    labels = (
        [f"common {n % 3}" for n in range(90)]
        + [f"rare {n % 70}" for n in range(100)]
        + [None] * 10
    )
    expected = list(predict_leave_one_out(cents, labels))
    assert len({predicted for *_, predicted in expected}) > 40
    assert_same_rows(predict(spark, cents, labels), expected)
