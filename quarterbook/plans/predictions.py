"""Jobs that fit models to the filings."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.models.anomalies import score_filings
from quarterbook.models.modality import predict_modalities
from quarterbook.models.next_quarter import predict_quarter
from quarterbook.models.peer_groups import cluster_operators
from quarterbook.operators.registry import filter_valid_tax_ids
from quarterbook.operators.trends import compute_linear_forecast
from quarterbook.plans.datasets import Datasets

__all__ = [
    "expense_trend_forecast",
    "next_quarter_model",
    "predict_modality",
    "spending_profile_clusters",
    "filing_anomaly_scores",
]


def expense_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-quarter expenses from each operator's linear trend."""
    return compute_linear_forecast(Datasets(spark, data_dir).quarters)


def next_quarter_model(
    spark: SparkSession, data_dir: str, year: int = 2025, quarter: int = 3
) -> DataFrame:
    """Backtest the seasonal model on a held-out quarter and return predicted and actual expenses."""
    return predict_quarter(Datasets(spark, data_dir).quarters, year, quarter).dropna(
        subset="actual"
    )


def predict_modality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each published operator's modality from its expenses, alongside its registered modality, if any."""
    datasets = Datasets(spark, data_dir)
    return predict_modalities(
        datasets.expense_lines, filter_valid_tax_ids(datasets.registry)
    )


def spending_profile_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 6
) -> DataFrame:
    """Cluster operators into peer groups by spending profile, independent of size."""
    return cluster_operators(Datasets(spark, data_dir).expense_lines, clusters)


def filing_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid filing's anomaly score relative to its operator's history, typical account mix and peers."""
    datasets = Datasets(spark, data_dir)
    return score_filings(datasets.expense_lines, datasets.registry)
