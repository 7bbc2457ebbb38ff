"""Scoring stage: predict an archetype and compute three wear indices for every feature row."""

import logging

from pyspark.sql import DataFrame, SparkSession

from treadline.functions.wear import segment_wear_indices
from treadline.models.classifier import Classifier
from treadline.models.specs import ARCHETYPE
from treadline.plans.train_stage import train_model
from treadline.reports.wear import mean_wear_by_prediction
from treadline.settings import Settings
from treadline.sources.csv_files import write_csv
from treadline.sources.tables import read_stored_features
from treadline.sources.workspace import resolve_output_dir

log = logging.getLogger(__name__)


def score_features(features: DataFrame, output_dir: str, models_dir: str) -> DataFrame:
    """Apply the saved archetype model, write `predictions` and `wear_by_archetype` as CSV, and return the former."""
    model = Classifier.load(features.sparkSession, models_dir, ARCHETYPE)
    scored = model.predict(features).select(
        "vehicle_id", "archetype", ARCHETYPE.prediction, *segment_wear_indices()
    )
    predictions = write_csv(scored, f"{output_dir}/predictions")
    # Safe to collect: the model predicts four archetypes, so the report has at most four rows.
    for row in write_csv(
        mean_wear_by_prediction(predictions), f"{output_dir}/wear_by_archetype"
    ).collect():
        log.info("Predicted %s: mean suspension wear %s, mean brake wear %s", *row)
    return predictions


def predict_and_score_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
    models_dir: str | None = None,
) -> DataFrame:
    """Score the stored features with a saved archetype model.

    If `models_dir` is omitted, use the model in the output directory, training it first if it is missing.
    """
    features = read_stored_features(spark, data_dir)
    job_dir = resolve_output_dir(spark, output_dir, "scoring")
    if models_dir is None and not Classifier.is_saved(
        spark, f"{job_dir}/models", ARCHETYPE
    ):
        train_model(ARCHETYPE, features, f"{job_dir}/models", settings)
    return score_features(features, job_dir, models_dir or f"{job_dir}/models")
