"""Check that estimates stay within their error bounds and models outperform their baselines on held-out data."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import median

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc

from quarterbook.operators.sketches import (
    estimate_amount_quantiles,
    combine_sketches,
    estimate_distinct_operators,
)
from quarterbook.plans import estimates, predictions
from tests.support import brute_force
from tests.support.compare import assert_same_rows, collect_rows, run_sql
from tests.support.tables import (
    make_ledger_rows,
    read_rows,
    registry,
    tax_id,
    write_inputs,
)


def expense_lines(data_dir):
    return run_sql("clean_expense_lines", data_dir).to_pylist()


def test_approx_operator_counts_within_tolerance(spark, data_dir, catalog):
    selected_periods = ["1T/2025", "2T/2025"]
    operators = defaultdict(list)
    for line in expense_lines(data_dir):
        label = f"{line['quarter']}/{line['year']}"
        for period in (
            [label, "all", *["chosen"] * (label in selected_periods)]
            if line["operator_id"]
            else []
        ):
            operators[line["account"][:3], period].append(line["operator_id"])

    result = estimates.approx_operator_counts(spark, data_dir, catalog.root)
    sketches_df = (
        catalog["serving/operator_sketches"]
        .read()
        .where(col("period_label").isin(selected_periods))
    )
    rows = collect_rows(
        result.union(
            estimate_distinct_operators(combine_sketches(sketches_df, "chosen"))
        )
    )
    assert_same_rows(
        [row[:3] for row in rows], [(*key, len(ids)) for key, ids in operators.items()]
    )
    for group, period, _, estimate in rows:
        assert estimate == pytest.approx(
            len(set(operators[group, period])), rel=0.03, abs=1
        )


def test_approx_amount_quantiles_within_rank_error(spark, data_dir):
    amounts = defaultdict(list)
    for line in sorted(expense_lines(data_dir), key=lambda line: line["amount"]):
        amounts[line["year"], line["quarter"]].append(line["amount"])
    rows = collect_rows(estimates.approx_amount_quantiles(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in rows],
        [(*period, len(values)) for period, values in amounts.items()],
    )
    for year, quarter, count, *quantiles in rows:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            lower_rank = bisect_left(amounts[year, quarter], value)
            upper_rank = bisect_right(amounts[year, quarter], value)
            assert lower_rank < upper_rank
            assert lower_rank <= (probability + 0.001) * count + 1
            assert upper_rank >= (probability - 0.001) * count - 1


def test_quantiles_stay_accurate_beyond_sketch_capacity(spark):
    count = 3_000_000
    lines_df = spark.range(count).selectExpr(
        "'2025' AS year", "'1T' AS quarter", f"id * 7919 % {count} AS cents"
    )
    result = estimate_amount_quantiles(lines_df).first()
    assert [float(value) * 100 / count for value in result[3:]] == pytest.approx(
        [0.5, 0.9, 0.99], abs=0.001
    )


def test_next_quarter_model_output_rows(spark, data_dir):
    serving_rows = run_sql("publish_serving_tables", data_dir).to_pylist()
    previous, actual = (
        {
            row["operator_id"]: row["amount"]
            for row in serving_rows
            if row["period_label"] == label and row["amount"] > 0
        }
        for label in ("2T/2025", "3T/2025")
    )
    rows = collect_rows(predictions.next_quarter_model(spark, data_dir))
    expected = [
        (operator, previous[operator], actual[operator])
        for operator in previous.keys() & actual.keys()
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(0 < row[3] < math.inf for row in rows)


def test_next_quarter_model_beats_naive_baseline_without_target_leakage(
    spark, sample_dir, tmp_path
):
    rows = predictions.next_quarter_model(spark, sample_dir).collect()

    def median_abs_log_error(column):
        return median(
            abs(math.log(float(row[column]) / float(row.actual))) for row in rows
        )

    assert median_abs_log_error("predicted") < 0.7 * median_abs_log_error("previous")

    lines = read_rows(sample_dir, "ledger_lines")
    for line in lines:
        if brute_force.period(line["source_file"]) == ("2025", "3T"):
            line["amount_raw"] = "1,00"
    masked_dir = write_inputs(
        tmp_path,
        ledger_lines=lines,
        registry_rows=read_rows(sample_dir, "registry_rows"),
    )
    masked_predictions = dict(
        predictions.next_quarter_model(spark, masked_dir)
        .select("operator_id", "predicted")
        .collect()
    )
    assert [masked_predictions[row.operator_id] for row in rows] == pytest.approx(
        [row.predicted for row in rows], rel=1e-9
    )


@pytest.mark.parametrize("quarters", [(2, 3), (1, 2, 3)])
def test_next_quarter_model_handles_minimal_training_data(spark, tmp_path, quarters):
    lines = make_ledger_rows(
        *((f"{quarter}T2025/a.csv", "1", "41", "100") for quarter in quarters)
    )
    input_dir = write_inputs(
        tmp_path, ledger_lines=lines, registry_rows=registry(("1", tax_id(1)))
    )
    assert_same_rows(
        predictions.next_quarter_model(spark, input_dir), [("1", 100, 100, 100.0)]
    )


def test_modality_model_output_rows(spark, data_dir):
    serving_ids = set(
        run_sql("publish_serving_tables", data_dir)["operator_id"].to_pylist()
    )
    registry_rows = run_sql("dedup_registry", data_dir).to_pylist()
    expected = [
        (row["operator_id"], row["modality"])
        for row in registry_rows
        if row["operator_id"] in serving_ids
    ]
    rows = collect_rows(predictions.predict_modality(spark, data_dir))
    assert_same_rows([row[:2] for row in rows], expected)
    assert {row[2] for row in rows} <= {modality for _, modality in expected} - {None}


def test_modality_model_beats_majority_baseline_without_target_leakage(
    spark, sample_dir, tmp_path
):
    rows = [
        row
        for row in predictions.predict_modality(spark, sample_dir).collect()
        if row.modality is not None
    ]
    baseline_accuracy = max(Counter(row.modality for row in rows).values()) / len(rows)
    assert (
        sum(row.predicted == row.modality for row in rows) / len(rows)
        > baseline_accuracy + 0.4
    )

    lines = read_rows(sample_dir, "ledger_lines")
    operators = read_rows(sample_dir, "registry_rows")
    for test_row, modality in zip(rows, ["made up", None]):
        relabelled = [
            (
                row | {"modality": modality}
                if brute_force.operator_id(row["operator_id"]) == test_row.operator_id
                else row
            )
            for row in operators
        ]
        input_dir = write_inputs(
            tmp_path / test_row.operator_id,
            ledger_lines=lines,
            registry_rows=relabelled,
        )
        assert (test_row.operator_id, modality, test_row.predicted) in collect_rows(
            predictions.predict_modality(spark, input_dir)
        )


@pytest.mark.parametrize(
    ("modalities", "expected"),
    [
        (("A", "B"), ("B", "A")),
        (("A", None), (None, "A")),
        ((None, None), (None, None)),
    ],
)
def test_modality_predictions_are_out_of_fold_with_two_operators(
    spark, tmp_path, modalities, expected
):
    lines = make_ledger_rows(
        ("1T2025/a.csv", "0", "4111", "5"), ("1T2025/a.csv", "1", "4", "ND")
    )
    operators = registry(
        *(
            (str(n), tax_id(n), "NAME", modality)
            for n, modality in enumerate(modalities)
        )
    )
    result = predictions.predict_modality(
        spark, write_inputs(tmp_path, ledger_lines=lines, registry_rows=operators)
    )
    assert_same_rows(result, zip("01", modalities, expected))


def account(group):
    return f"4{chr(0x4E00 + group)}11"


def test_modality_model_separates_twenty_balanced_classes(spark, tmp_path):
    lines = make_ledger_rows(
        *(("1T2025/a.csv", str(n), account(n % 20), "5") for n in range(400))
    )
    operators = registry(
        *((str(n), tax_id(n), "NAME", f"kind {n % 20}") for n in range(400))
    )
    result = predictions.predict_modality(
        spark, write_inputs(tmp_path, ledger_lines=lines, registry_rows=operators)
    )
    assert_same_rows(
        result, [(str(n), f"kind {n % 20}", f"kind {n % 20}") for n in range(400)]
    )


@pytest.mark.parametrize("places", [2, 64])
def test_clustering_captures_spending_concentrated_in_few_account_groups(
    spark, tmp_path, monkeypatch, places
):
    monkeypatch.setattr("quarterbook.models.peer_groups.GUESS_PLACES", places)
    amounts = np.hstack(
        [
            np.ones((60, 300)),
            np.random.default_rng(2).dirichlet([0.3] * 5, 60) * 1e6 + 1,
        ]
    ).round()
    cells = np.ndenumerate(amounts)
    lines = [
        ("1T2025/a.csv", f"{n:02}", account(group), f"{value:.0f}")
        for (n, group), value in cells
    ]
    result = predictions.spending_profile_clusters(
        spark, write_inputs(tmp_path, ledger_lines=make_ledger_rows(*lines))
    )
    clusters = result.toPandas().sort_values("operator_id").cluster.to_numpy()
    profiles = pd.DataFrame(amounts / amounts.sum(axis=1, keepdims=True))
    centroids = profiles.groupby(clusters).mean()
    assert len(centroids) >= 5
    nearest_indices = np.linalg.norm(
        profiles.values[:, None] - centroids.values, axis=2
    ).argmin(axis=1)
    assert (centroids.index[nearest_indices] == clusters).all()


def test_detects_mix_anomaly_between_rare_account_groups(spark, tmp_path):
    paths = [f"{index % 4 + 1}T{2024 + index // 4}/a.csv" for index in range(8)]
    lines = [
        (path, str(n), account(group), "1")
        for path in paths
        for n in range(4)
        for group in range(300)
    ]
    lines += [
        (path, "0", account(301 if path == paths[5] else 300), "9000") for path in paths
    ]
    operators = registry(*((str(n), tax_id(n), "NAME", f"kind {n}") for n in range(4)))
    input_dir = write_inputs(
        tmp_path, ledger_lines=make_ledger_rows(*lines), registry_rows=operators
    )
    top_anomaly = (
        predictions.filing_anomaly_scores(spark, input_dir)
        .orderBy(desc("score"))
        .first()
    )
    assert (
        top_anomaly.source_file,
        top_anomaly.operator_id,
        top_anomaly.main_signal,
    ) == (paths[5], "0", "mix")


def test_spending_profile_clusters(spark, data_dir):
    lines = pd.DataFrame(expense_lines(data_dir))
    lines = lines[
        (lines.amount > 0) & (lines.operator_id != "") & (lines.account.str.len() > 3)
    ]
    amounts = (
        lines.groupby(["operator_id", lines.account.str[:3]])
        .amount.sum()
        .unstack(fill_value=0)
    )
    profiles = amounts.astype(float).pipe(lambda pdf: pdf.div(pdf.sum(axis=1), axis=0))

    result = (
        predictions.spending_profile_clusters(spark, data_dir)
        .toPandas()
        .set_index("operator_id")
        .sort_index()
    )
    assert result.total.to_dict() == amounts.sum(axis=1).to_dict()
    assert set(result.cluster) <= set(range(6))
    centroids = profiles.groupby(result.cluster).mean()
    assigned_distances = np.linalg.norm(
        profiles.values - centroids.loc[result.cluster].values, axis=1
    )
    nearest_distances = np.linalg.norm(
        profiles.values[:, None] - centroids.values, axis=2
    ).min(axis=1)
    assert result.distance.values == pytest.approx(assigned_distances, abs=1e-9)
    assert np.mean(assigned_distances <= nearest_distances + 1e-9) >= 0.99
    assert np.sum(assigned_distances**2) <= 0.45 * np.sum(
        (profiles - profiles.mean()).values ** 2
    )


def test_centroid_distances_are_exact_for_high_dimensional_profiles(spark, tmp_path):
    lines = [
        ("1T2025/a.csv", str(n % 20), f"4{chr(0x4E00 + n)}11", str(n + 1))
        for n in range(768)
    ]
    input_dir = write_inputs(tmp_path, ledger_lines=make_ledger_rows(*lines))
    result = predictions.spending_profile_clusters(spark, input_dir).toPandas()
    profiles = np.array(
        [
            [int(line[3]) * (line[1] == operator) for line in lines]
            for operator in result.operator_id
        ]
    )
    profiles = profiles / profiles.sum(axis=1, keepdims=True)
    centroids = np.array(
        [profiles[result.cluster == cluster].mean(axis=0) for cluster in result.cluster]
    )
    assert result.distance.values == pytest.approx(
        np.linalg.norm(profiles - centroids, axis=1), abs=1e-7
    )


def test_every_detail_row_has_finite_anomaly_scores(spark, data_dir):
    rows = collect_rows(predictions.filing_anomaly_scores(spark, data_dir))
    assert_same_rows(
        [row[:5] for row in rows],
        [row[:5] for row in collect_rows(run_sql("consolidate_expenses", data_dir))],
    )
    assert all(0 <= score < math.inf for row in rows for score in row[5:9])


def test_injected_anomalies_score_highest_with_expected_signal(spark, tmp_path):
    rng, lines = np.random.default_rng(1), []
    for operator in range(60):
        base_amount = 1e9 if operator == 2 else rng.lognormal(8, 0.5)
        for index in range(8):
            amounts = (
                base_amount
                * (1.5 if index % 4 == 3 else 1)
                * rng.lognormal(0, 0.05, 3)
                * [0.7, 0.2, 0.1]
            )
            amounts = {(0, 5): amounts * 100, (1, 2): amounts[::-1]}.get(
                (operator, index), amounts
            )
            for account, amount in zip(("4111", "4221", "4331"), amounts):
                lines.append(
                    (
                        f"{index % 4 + 1}T{2024 + index // 4}/a.csv",
                        str(operator),
                        account,
                        f"{amount:.0f}",
                    )
                )
    operators = registry(
        *((str(n), tax_id(n), f"NAME {n}", "Cooperativa") for n in range(60))
    )
    input_dir = write_inputs(
        tmp_path, ledger_lines=make_ledger_rows(*lines), registry_rows=operators
    )

    top_anomalies = (
        predictions.filing_anomaly_scores(spark, input_dir)
        .orderBy(desc("score"))
        .take(10)
    )
    signal_counts = Counter((row.operator_id, row.main_signal) for row in top_anomalies)
    assert signal_counts == {("0", "history"): 1, ("1", "mix"): 1, ("2", "peer"): 8}
