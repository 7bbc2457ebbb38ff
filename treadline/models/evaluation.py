"""Model evaluation: per-class precision, recall and F1, and confusion matrices."""

from collections import Counter
from itertools import product
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when

from treadline.functions.labels import is_known_label
from treadline.operators.voting import majority
from treadline.schema import (
    ARCHETYPES,
    KNOWN_VALUES,
    LABELS,
    PREDICTION_COLUMN_BY_LABEL,
)
from treadline.sources.tables import (
    read_stored_features,
    read_stored_targets,
    read_telemetry,
    create_literal_df,
)

SCORE_SCHEMA = "support long, predicted long, correct long, precision double, recall double, f1 double"


class ReportRow(NamedTuple):
    """Classification metrics for one class, or an average over all classes. Undefined metrics are reported as 0."""

    label: str
    support: int
    predicted: int
    correct: int
    precision: float
    recall: float
    f1: float


def _safe_divide(numerator: float, denominator: int) -> float:
    return numerator / denominator if denominator else 0.0


def compute_report_rows(counts_df: DataFrame, label: str) -> list[ReportRow]:
    """Compute classification metrics from the `count` of each (label, prediction) pair.

    Returns one row per known class, even if absent from the data, plus `accuracy`, `macro_avg` and `weighted_avg`.
    Both columns must contain only known values, so at most 16 rows are collected to the driver.
    """
    classes = KNOWN_VALUES[label]
    prediction_col = PREDICTION_COLUMN_BY_LABEL[label]
    counts = Counter(
        {(row[label], row[prediction_col]): row["count"] for row in counts_df.collect()}
    )

    class_rows = []
    for name in classes:
        support = sum(counts[name, other] for other in classes)
        predicted = sum(counts[other, name] for other in classes)
        correct = counts[name, name]
        scores = (
            _safe_divide(correct, predicted),
            _safe_divide(correct, support),
            _safe_divide(2 * correct, support + predicted),
        )
        class_rows.append(ReportRow(name, support, predicted, correct, *scores))

    _, supports, _, true_positives, *scores_by_metric = zip(*class_rows)
    total, correct = sum(supports), sum(true_positives)
    averages = {
        "accuracy": [_safe_divide(correct, total)] * len(scores_by_metric),
        "macro_avg": [fmean(scores) for scores in scores_by_metric],
        "weighted_avg": [
            fmean(scores, supports) if total else 0.0 for scores in scores_by_metric
        ],
    }
    return class_rows + [
        ReportRow(name, total, total, correct, *scores)
        for name, scores in averages.items()
    ]


def classification_report(df: DataFrame, label: str) -> DataFrame:
    """Return the `compute_report_rows` metrics for rows whose label and prediction are both known values."""
    prediction_col = PREDICTION_COLUMN_BY_LABEL[label]
    valid_df = df.filter(
        is_known_label(label) & col(prediction_col).isin(*KNOWN_VALUES[label])
    )
    report_rows = compute_report_rows(
        valid_df.groupBy(label, prediction_col).count(), label
    )
    return create_literal_df(
        df.sparkSession, report_rows, f"label string, {SCORE_SCHEMA}"
    )


def archetype_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the stored archetype predictions against the stored segment labels."""
    predictions_df = read_stored_targets(spark, data_dir).select(
        "vehicle_id", "predicted_archetype"
    )
    joined_df = read_stored_features(spark, data_dir).join(predictions_df, "vehicle_id")
    return classification_report(joined_df, "archetype").select(
        "label", "precision", "recall", "f1", "support"
    )


ARCHETYPE_CLASSIFICATION_REPORT_SQL = f"""
WITH cases AS (
    SELECT archetype AS a, predicted_archetype AS p FROM stored_features JOIN stored_targets USING (vehicle_id)
    WHERE a IN {ARCHETYPES} AND p IN {ARCHETYPES}
), classes AS (
    SELECT label, coalesce(avg((a = p)::INT) FILTER (p = label), 0) AS pr,
           coalesce(avg((a = p)::INT) FILTER (a = label), 0) AS re,
           coalesce(2 * pr * re / nullif(pr + re, 0), 0) AS f, count(*) FILTER (a = label) AS n
    FROM unnest({list(ARCHETYPES)}) known(label) LEFT JOIN cases ON true GROUP BY label
)
SELECT label, pr AS "precision", re AS recall, f AS f1, n AS support FROM classes
UNION ALL SELECT 'macro_avg', avg(pr), avg(re), avg(f), sum(n)::BIGINT FROM classes
UNION ALL SELECT 'weighted_avg', sum(COLUMNS(['pr', 're', 'f']) * n) / greatest(sum(n), 1), sum(n)::BIGINT FROM classes
UNION ALL SELECT 'accuracy', x, x, x, n FROM (SELECT coalesce(avg((a = p)::INT), 0) AS x, count(*) AS n FROM cases)
"""


def majority_confusion_matrix(targets: DataFrame, readings: DataFrame) -> DataFrame:
    """Build confusion matrices of each vehicle's three predictions vs. its majority known labels, with zero counts."""
    cleaned_df = readings.withColumns(
        {label: when(is_known_label(label), col(label)) for label in LABELS}
    )
    stack_args = ", ".join(
        f"'{label}', {label}, {prediction_col}"
        for label, prediction_col in PREDICTION_COLUMN_BY_LABEL.items()
    )
    cell_keys = ["target", "actual", "predicted"]
    counts_df = (
        majority(cleaned_df, LABELS)
        .join(targets, "vehicle_id")
        .selectExpr(
            f"stack({len(LABELS)}, {stack_args}) AS (target, actual, predicted)"
        )
        .groupBy(*cell_keys)
        .agg(count("*").alias("vehicles"))
    )
    cells = [
        (label, *pair)
        for label, classes in KNOWN_VALUES.items()
        for pair in product(classes, classes)
    ]
    matrix_df = create_literal_df(
        targets.sparkSession, cells, "target string, actual string, predicted string"
    )
    share = try_divide(
        "vehicles", F.sum("vehicles").over(Window.partitionBy("target", "actual"))
    )
    return (
        matrix_df.join(counts_df, cell_keys, "left")
        .fillna(0)
        .withColumn("share_of_actual", share)
    )


def prediction_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build confusion matrices of the stored predictions vs. the majority labels in the current telemetry."""
    return majority_confusion_matrix(
        read_stored_targets(spark, data_dir), read_telemetry(spark, data_dir)
    )


PREDICTION_CONFUSION_MATRIX_SQL = " UNION ALL ".join(f"""
SELECT '{label}' AS target, actual, predicted, count(vehicle_id) AS vehicles,
       vehicles / nullif(sum(vehicles) OVER (PARTITION BY actual), 0) AS share_of_actual
FROM unnest({list(classes)}) a(actual) CROSS JOIN unnest({list(classes)}) p(predicted)
NATURAL LEFT JOIN (
    SELECT vehicle_id, first({label} ORDER BY n DESC, {label}) AS actual, {PREDICTION_COLUMN_BY_LABEL[label]} AS predicted
    FROM (SELECT vehicle_id, {label}, count(*) AS n FROM telemetry WHERE {label} IN {classes} GROUP BY ALL)
    JOIN stored_targets USING (vehicle_id) GROUP BY ALL)
GROUP BY actual, predicted""" for label, classes in KNOWN_VALUES.items())
