"""Explain random forest archetype predictions using decision-path contributions (Saabas, 2014).

Each split on a row's decision path changes the probability of the predicted class, and that change is attributed to
the split feature. Averaged over the trees, the contributions sum exactly to the row's probability minus the class's
base rate.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    col,
    get,
    lit,
    pandas_udf,
    posexplode,
    sort_array,
    struct,
    when,
)

from treadline.functions.labels import is_known_label
from treadline.models.classifier import Classifier
from treadline.models.specs import ARCHETYPE, filled
from treadline.schema import SEGMENT_KEY
from treadline.settings import Settings
from treadline.sources.tables import read_stored_features
from treadline.sources.workspace import ScratchDir, get_shared_dir


def _load_forest_nodes(spark: SparkSession, model: Classifier) -> pd.DataFrame:
    """Save the forest and collect its nodes, ordered by tree. The result size is bounded by tree count and depth."""
    scratch_dir = ScratchDir(spark, get_shared_dir(spark))
    model.forest.save(scratch_dir.path)
    threshold = get("split.leftCategoriesOrThreshold", 0).alias("threshold")
    nodes = (
        spark.read.parquet(f"{scratch_dir.path}/data")
        .select("treeID", "nodeData.*")
        .select(
            "treeID",
            "id",
            "leftChild",
            "rightChild",
            "impurityStats",
            "split.featureIndex",
            threshold,
        )
        .toArrow()
    )
    scratch_dir.discard()
    return nodes.to_pandas().sort_values(["treeID", "id"], ignore_index=True)


def _feature_contributions(
    spark: SparkSession, model: Classifier, inputs: Column, class_index: Column
) -> Column:
    """Return an array column of each feature's contribution to the probability of the given class."""
    nodes = _load_forest_nodes(spark, model)
    class_counts = np.stack(nodes["impurityStats"])
    probs = class_counts / np.maximum(class_counts.sum(axis=1, keepdims=True), 1)
    root_offsets = (nodes.index - nodes["id"]).to_numpy()
    # Skip trees with an empty bootstrap sample, as they do not contribute to the prediction.
    roots = [root for root in np.unique(root_offsets) if class_counts[root].any()]
    left, right = (
        nodes[child_col].to_numpy() + root_offsets
        for child_col in ("leftChild", "rightChild")
    )
    feature = nodes["featureIndex"].to_numpy()
    threshold = nodes["threshold"].to_numpy()

    @pandas_udf("array<double>")
    def compute_contributions(
        feature_values: pd.Series, class_indices: pd.Series
    ) -> pd.Series:
        x = np.stack(feature_values)
        class_idx = class_indices.to_numpy()
        contributions = np.zeros_like(x)
        for root in roots:
            row = np.arange(len(x))
            node = np.full(len(x), root)
            while (is_internal := feature[node] >= 0).any():
                row, node = row[is_internal], node[is_internal]
                child = np.where(
                    x[row, feature[node]] <= threshold[node], left[node], right[node]
                )
                contributions[row, feature[node]] += (
                    probs[child, class_idx[row]] - probs[node, class_idx[row]]
                )
                node = child
        return pd.Series(list(contributions / len(roots)))

    return compute_contributions(inputs, class_index)


def explain(model: Classifier, features: DataFrame, top_k: int = 3) -> DataFrame:
    """Return the `top_k` features that contribute most to each segment's predicted archetype.

    `confidence` is the predicted probability, `base_rate` is the class prior, and `contribution` is the feature's
    share of the difference. `disagrees` is null when the label is not a known value.
    """
    spec, inputs = model.spec, col("inputs")
    class_index = array_position(lit(list(spec.classes)), col(spec.prediction)) - 1
    candidates = (
        struct(
            (-col("credits")[index]).alias("against"),
            lit(name).alias("name"),
            inputs[index].alias("value"),
        )
        for index, name in enumerate(spec.inputs)
    )
    top_features = F.slice(sort_array(array(*candidates)), 1, top_k)
    return (
        model.predict(features)
        .withColumn("inputs", array(*map(filled, spec.inputs)))
        .withColumn(
            "credits",
            _feature_contributions(features.sparkSession, model, inputs, class_index),
        )
        .select(
            "*",
            array_max("probabilities").alias("confidence"),
            posexplode(top_features).alias("place", "reason"),
        )
        .select(
            *SEGMENT_KEY,
            spec.prediction,
            when(
                is_known_label(spec.label), col(spec.label) != col(spec.prediction)
            ).alias("disagrees"),
            "confidence",
            aggregate("credits", col("confidence"), lambda acc, x: acc - x).alias(
                "base_rate"
            ),
            (col("place") + 1).alias("reason_rank"),
            col("reason.name").alias("feature"),
            col("reason.value").alias("feature_value"),
            (-col("reason.against")).alias("contribution"),
        )
    )


def archetype_prediction_explanations(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return the top three feature contributions per stored segment, for investigating misclassifications."""
    features = read_stored_features(spark, data_dir)
    return explain(
        Classifier.fit(
            ARCHETYPE, features.where(~ARCHETYPE.held_out(settings)), settings
        ),
        features,
    )
