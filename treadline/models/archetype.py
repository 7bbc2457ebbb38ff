"""Feature importance, cross-validation and inference for the archetype random forest."""

import logging
from dataclasses import replace
from itertools import product
from statistics import fmean

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array_max,
    avg,
    coalesce,
    col,
    count,
    lit,
    struct,
    xxhash64,
)

from treadline.functions.labels import is_known_label
from treadline.models.classifier import Classifier
from treadline.models.inputs import build_label_index
from treadline.models.specs import ARCHETYPE
from treadline.operators.features import features_from_summaries, slice_summaries
from treadline.parallel import map_concurrently
from treadline.schema import SEGMENT_KEY
from treadline.settings import Settings
from treadline.sources.tables import (
    read_stored_features,
    read_telemetry,
    create_literal_df,
)
from treadline.sources.workspace import materialize

log = logging.getLogger(__name__)

_NUM_LOGGED_FEATURES = 8
_CV_RESULT_SCHEMA = "trees int, fold int, labelled_rows long, test_rows long, accuracy double, mean_accuracy double, chosen boolean"


def rank_features(spark: SparkSession, model: Classifier) -> DataFrame:
    """Rank features by impurity-based importance, starting at 1, and log the top eight."""
    importances = zip(
        model.spec.inputs, model.forest.featureImportances.toArray().tolist()
    )
    ranked = sorted(importances, key=lambda item: (-item[1], item[0]))
    top_features = ", ".join(
        f"{name} {importance:.3f}" for name, importance in ranked[:_NUM_LOGGED_FEATURES]
    )
    log.info("Most important %s features: %s", model.spec.label, top_features)
    rows = [
        (name, importance, rank) for rank, (name, importance) in enumerate(ranked, 1)
    ]
    return create_literal_df(
        spark, rows, "feature string, importance double, importance_rank int"
    )


def archetype_feature_importances(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Fit the same archetype forest as the training stage and return its ranked feature importances."""
    train_df = read_stored_features(spark, data_dir).filter(
        ~ARCHETYPE.held_out(settings)
    )
    return rank_features(spark, Classifier.fit(ARCHETYPE, train_df, settings))


def classify_new_period(
    history: DataFrame, readings: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Train on historical features, then predict an archetype and its probability for each segment in `readings`."""
    segments = features_from_summaries(slice_summaries(readings, settings.thresholds))
    predictions = Classifier.fit(ARCHETYPE, history, settings).predict(segments)
    confidence = array_max("probabilities").alias("confidence")
    return predictions.select(
        *SEGMENT_KEY, "readings", ARCHETYPE.prediction, confidence
    )


def archetype_for_new_period(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Predict archetypes for the current period's segments using a model trained only on the earlier period."""
    return classify_new_period(
        read_stored_features(spark, data_dir), read_telemetry(spark, data_dir), settings
    )


def assign_folds(features: DataFrame, folds: int, seed: int) -> DataFrame:
    """Add a 1-based `fold` column, assigning vehicles round-robin in seeded hash order."""
    hashed_df = features.withColumn(
        "draw", struct(xxhash64(lit(seed), "vehicle_id").alias("hash"), "vehicle_id")
    )
    fold = (col("label_code") % folds + 1).alias("fold")
    return hashed_df.join(build_label_index(hashed_df, "draw"), "draw").select(
        *features.columns, fold
    )


def cross_validate(
    features: DataFrame,
    tree_counts: tuple[int, ...] = (25, 50, 100),
    folds: int = 3,
    settings: Settings = Settings(),
) -> DataFrame:
    """Return held-out vehicle accuracy per tree count and fold; `chosen` marks the best count (smallest on ties)."""
    spark = features.sparkSession
    labelled_df = features.filter(
        col("vehicle_id").isNotNull() & is_known_label("archetype")
    )
    folds_df = materialize(assign_folds(labelled_df, folds, settings.seed))
    fold_numbers = range(1, folds + 1)

    def evaluate_trial(trial: tuple[int, int]) -> Row:
        trees, fold = trial
        trial_settings = replace(
            settings, archetype=replace(settings.archetype, trees=trees)
        )
        model = Classifier.fit(
            ARCHETYPE, folds_df.filter(col("fold") != fold), trial_settings
        )
        is_correct = (col("archetype") == col(ARCHETYPE.prediction)).cast("int")
        predictions = model.predict(folds_df.filter(col("fold") == fold))
        return predictions.agg(
            count("*").alias("rows"),
            coalesce(avg(is_correct), lit(0.0)).alias("accuracy"),
        ).first()

    trials = list(product(sorted(tree_counts), fold_numbers))
    results = dict(zip(trials, map_concurrently(spark, evaluate_trial, trials)))
    mean_accuracy = {
        trees: fmean(results[trees, fold].accuracy for fold in fold_numbers)
        for trees in sorted(tree_counts)
    }
    best_tree_count = max(mean_accuracy, key=mean_accuracy.get)
    total_rows = sum(results[best_tree_count, fold].rows for fold in fold_numbers)
    rows = [
        (
            trees,
            fold,
            total_rows,
            *result,
            mean_accuracy[trees],
            trees == best_tree_count,
        )
        for (trees, fold), result in results.items()
    ]
    return create_literal_df(spark, rows, _CV_RESULT_SCHEMA)


def archetype_cross_validation(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Cross-validate forests of 25, 50 and 100 trees on the stored features, with folds grouped by vehicle."""
    return cross_validate(read_stored_features(spark, data_dir), settings=settings)
