"""Champion/challenger retraining on new labelled telemetry: promote a model only if it outperforms the active one."""

import logging
import uuid
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from treadline.models.classifier import Classifier
from treadline.models.inputs import holdout_split_column
from treadline.models.specs import MODELS, ModelSpec
from treadline.operators.features import vehicle_features
from treadline.parallel import map_concurrently
from treadline.plans.ingest import validate_lines
from treadline.plans.train_stage import train_absent_models
from treadline.schema import READING_COLUMNS
from treadline.settings import Settings
from treadline.sources.tables import read_uploads, create_literal_df, write_parquet
from treadline.sources.workspace import materialize, resolve_output_dir

log = logging.getLogger(__name__)

_REPORT_SCHEMA = "model string, label string, labelled_rows long, support long, old_correct long, new_correct long, promoted boolean"


def _train_and_evaluate_challenger(
    spec: ModelSpec, df: DataFrame, models_dir: str, settings: Settings
) -> list[tuple]:
    spark = df.sparkSession
    is_test = holdout_split_column(settings) == "test"
    spec = spec.with_classes_of(df)
    labelled = df.filter(spec.is_labelled())
    train_df = labelled.filter(~is_test)
    test_df = labelled.filter(is_test)
    support = Counter(dict(test_df.groupBy(spec.label).count().collect()))

    def count_correct(version: str | None = None) -> Counter:
        model = Classifier.load(
            spark, models_dir, spec, version, in_bulk=spec.per_second
        )
        counts = model.count_predictions(test_df, spec.label).collect()
        return Counter(
            {label: count for label, predicted, count in counts if label == predicted}
        )

    old_correct = count_correct()
    new_correct = Counter()
    train_counts = Counter()
    version = f"{spec.label}-{uuid.uuid4().hex}"
    if not train_df.isEmpty():
        challenger = Classifier.fit(spec, train_df, settings)
        challenger.save(spark, models_dir, version)
        new_correct = count_correct(version)
        train_counts = Counter(dict(zip(spec.classes, challenger.class_rows)))
    if promoted := new_correct.total() > old_correct.total():
        Classifier.promote(spark, models_dir, spec, version)
    log.info(
        "The %s model in use is %s",
        spec.label,
        Classifier.version_in_use(spark, models_dir, spec),
    )
    counters = train_counts + support, support, old_correct, new_correct
    return [
        (spec.label, name, *(counter[name] for counter in counters), promoted)
        for name in spec.classes
    ]


def retrain_and_promote(
    readings: DataFrame,
    models_dir: str,
    output_dir: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Train and save a new version of each model, with all its label values as classes, and write `promotion_report`.

    Both versions are evaluated on the holdout vehicles, and the new one is promoted if it makes more correct
    predictions. The old version stays on disk unchanged. No version is created if the training set is empty.
    """
    spark, readings = readings.sparkSession, materialize(
        readings.filter(col("vehicle_id").isNotNull())
    )

    def retrain_model(spec: ModelSpec) -> list[tuple]:
        df = (
            readings
            if spec.per_second
            else materialize(vehicle_features(readings, settings.thresholds))
        )
        return _train_and_evaluate_challenger(spec, df, models_dir, settings)

    report_rows = [
        row
        for report in map_concurrently(spark, retrain_model, MODELS)
        for row in report
    ]
    return write_parquet(
        create_literal_df(spark, report_rows, _REPORT_SCHEMA),
        f"{output_dir}/promotion_report",
    )


def parse_valid_readings(lines: DataFrame) -> DataFrame:
    """Parse numbered lines and return the readings that pass validation."""
    return validate_lines(lines).filter(col("reason").isNull()).select(*READING_COLUMNS)


def retrain_and_promote_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
    models_dir: str | None = None,
) -> DataFrame:
    """Retrain the models on the valid lines of the uploaded files, and compare the old and new versions per class."""
    job_dir = resolve_output_dir(spark, output_dir, "promotion")
    models_dir = models_dir or f"{job_dir}/models"
    train_absent_models(spark, data_dir, models_dir, settings)
    return retrain_and_promote(
        parse_valid_readings(read_uploads(spark, data_dir)),
        models_dir,
        job_dir,
        settings,
    )
