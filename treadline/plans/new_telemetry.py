"""Routine batch inference: classify and score new, unlabelled telemetry with saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, map_from_arrays

from treadline.models.classifier import Classifier
from treadline.models.specs import ARCHETYPE, DRIVING_STYLE, MODELS, ROAD_SURFACE
from treadline.operators.features import vehicle_features
from treadline.operators.voting import majority
from treadline.operators.wear import vehicle_wear
from treadline.parallel import map_concurrently
from treadline.plans.ingest import read_readings
from treadline.plans.train_stage import train_absent_models
from treadline.schema import LABELS, READING_KEY, TARGETS
from treadline.settings import Settings, Thresholds
from treadline.sources.tables import table_path, write_parquet
from treadline.sources.workspace import materialized, resolve_output_dir


def score_telemetry(
    spark: SparkSession,
    input_path: str,
    models_dir: str,
    output_dir: str,
    input_format: str = "csv",
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Write `reading_predictions` and `vehicle_predictions` in place of earlier ones, and return the latter.

    Nothing is trained, and any labels in the input are ignored. Readings without a vehicle are left out. A vehicle's
    surface and style are the commonest predictions over its readings.
    """
    archetype_model, surface_model, style_model = map_concurrently(
        spark,
        lambda spec: Classifier.load(spark, models_dir, spec, in_bulk=spec.per_second),
        MODELS,
    )
    vehicle_readings = read_readings(spark, input_path, input_format).filter(
        col("vehicle_id").isNotNull()
    )
    with materialized(
        vehicle_readings.withColumns(dict.fromkeys(LABELS, lit(None).cast("string")))
    ) as readings:
        probabilities = map_from_arrays(
            lit(list(surface_model.spec.classes)), "probabilities"
        )
        with_surface = (
            surface_model.predict(readings)
            .withColumn("surface_probabilities", probabilities)
            .drop("probabilities")
        )
        prediction_columns = [ROAD_SURFACE.prediction, DRIVING_STYLE.prediction]
        predictions = style_model.predict(with_surface).select(
            *READING_KEY, *prediction_columns, "surface_probabilities", "date"
        )
        reading_predictions = write_parquet(
            predictions, f"{output_dir}/reading_predictions", "date"
        )

        # Without labels, all readings of a vehicle form one segment.
        archetypes = archetype_model.predict(
            vehicle_features(readings, thresholds)
        ).select("vehicle_id", ARCHETYPE.prediction)
        vehicle_predictions = majority(reading_predictions, prediction_columns).join(
            archetypes, "vehicle_id"
        )
        scored = vehicle_predictions.join(
            vehicle_wear(readings, thresholds), "vehicle_id"
        )
        columns = ["vehicle_id", "readings", *TARGETS.names[1:]]
        return write_parquet(
            scored.select(*columns), f"{output_dir}/vehicle_predictions"
        )


def score_new_telemetry_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
    models_dir: str | None = None,
) -> DataFrame:
    """Return predicted labels and wear for each vehicle in the uploaded files, first training any missing models."""
    job_dir = resolve_output_dir(spark, output_dir, "new-telemetry")
    models_dir = models_dir or f"{job_dir}/models"
    train_absent_models(spark, data_dir, models_dir, settings)
    uploads_path = table_path(data_dir, "telemetry_csv")
    return score_telemetry(
        spark, uploads_path, models_dir, job_dir, "archive", settings.thresholds
    )
