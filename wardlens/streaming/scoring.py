"""Streaming readmission risk scoring for incoming patient profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlens.plans.readmission.risk import RiskModel, load_or_fit_risk_model
from wardlens.sources.raw import SCORING_REQUESTS
from wardlens.sources.scratch import output_folder
from wardlens.sources.tables import Table
from wardlens.streaming.batches import process_available_batches, read_stream


def score_stream(requests: DataFrame, model: RiskModel, out_dir: str) -> DataFrame:
    """Append one score per request. Deduplication state holds only the request IDs already seen."""
    scores = Table(requests.sparkSession, out_dir, "risk_scores")

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        scores.append(
            model.score(batch_df).select(
                "request_id", "requested_at", "probability", "risk_tier"
            ),
            batch_id,
        )

    process_available_batches(
        requests.dropDuplicates(["request_id"]), score_batch, out_dir, "risk_scores"
    )
    return scores.read()


def stream_risk_scoring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score requests with the stored model as they arrive; return all stored scores."""
    out_dir = output_folder(spark, out_dir)
    model = load_or_fit_risk_model(spark, data_dir, out_dir)
    return score_stream(
        read_stream(spark, SCORING_REQUESTS, data_dir, out_dir), model, out_dir
    )
