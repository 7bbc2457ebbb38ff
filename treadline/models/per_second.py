"""Per-reading road surface and driving style predictions, and trip segmentation by predicted surface."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, map_from_arrays

from treadline.models.classifier import Classifier
from treadline.models.specs import DRIVING_STYLE, ROAD_SURFACE, ModelSpec
from treadline.operators.stretches import segment_trips_by_surface
from treadline.schema import READING_KEY, ROAD_SURFACES
from treadline.settings import Settings
from treadline.sources.tables import read_telemetry
from treadline.sources.workspace import resolve_output_dir


def predict_readings(
    spec: ModelSpec,
    readings: DataFrame,
    output_dir: str | None = None,
    settings: Settings = Settings(),
    models_dir: str | None = None,
) -> DataFrame:
    """Add the model's prediction and a `chances` map of class probabilities to each reading.

    If `models_dir` is given, the model is loaded from it and the readings need no labels. Otherwise a model is trained
    on the labelled readings that are not `held_out`, saved to the output directory and reloaded.
    """
    spark = readings.sparkSession
    flagged_df = readings.withColumn("held_out", spec.held_out(settings))
    if models_dir is None:
        models_dir = f"{resolve_output_dir(spark, output_dir, spec.label)}/models"
        Classifier.fit(spec, flagged_df.filter(~col("held_out")), settings).save(
            spark, models_dir
        )
    return _predict_with_probabilities(
        Classifier.load(spark, models_dir, spec, in_bulk=True), flagged_df
    )


def _predict_with_probabilities(model: Classifier, readings: DataFrame) -> DataFrame:
    class_probabilities = map_from_arrays(
        lit(list(model.spec.classes)), "probabilities"
    )
    return model.predict(readings).withColumn("chances", class_probabilities)


def _surface_probability_columns() -> list[Column]:
    return [
        coalesce(col("chances")[surface], lit(0.0)).alias(surface)
        for surface in ROAD_SURFACES
    ]


def road_surface_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
    models_dir: str | None = None,
) -> DataFrame:
    """Return the predicted road surface and per-surface probabilities for each reading."""
    scored_df = predict_readings(
        ROAD_SURFACE, read_telemetry(spark, data_dir), output_dir, settings, models_dir
    )
    return scored_df.select(
        *READING_KEY,
        "road_surface",
        "held_out",
        "predicted_surface",
        *_surface_probability_columns(),
    )


def driving_style_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
    models_dir: str | None = None,
) -> DataFrame:
    """Return the predicted driving style for each reading, including unlabelled ones."""
    scored_df = predict_readings(
        DRIVING_STYLE, read_telemetry(spark, data_dir), output_dir, settings, models_dir
    )
    return scored_df.select(
        *READING_KEY, "driving_style", "held_out", "predicted_style"
    )


def smoothed_surface_stretches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
    models_dir: str | None = None,
) -> DataFrame:
    """Segment each trip into smoothed stretches with a single predicted road surface.

    Without `models_dir`, uses the model in the output directory, first training it on all labelled readings if missing.
    """
    readings = read_telemetry(spark, data_dir)
    if models_dir is None:
        models_dir = f"{resolve_output_dir(spark, output_dir, 'stretches')}/models"
        if not Classifier.is_saved(spark, models_dir, ROAD_SURFACE):
            Classifier.fit(ROAD_SURFACE, readings, settings).save(spark, models_dir)
    scored_df = _predict_with_probabilities(
        Classifier.load(spark, models_dir, ROAD_SURFACE, in_bulk=True), readings
    )
    return segment_trips_by_surface(
        scored_df.select(*READING_KEY, *_surface_probability_columns())
    )
