"""Target label and input feature definitions for the three classifiers."""

from dataclasses import dataclass, replace

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit

from treadline.functions.stats import nan_to_null, deterministic_uniform
from treadline.schema import (
    KNOWN_VALUES,
    MODEL_FEATURES,
    PREDICTION_COLUMN_BY_LABEL,
    READING_KEY,
    SEGMENT_KEY,
    SIGNALS,
)
from treadline.settings import Ensemble, Settings

MAX_CLASSES = 1_000


def filled(name: str) -> Column:
    """Cast a feature column to double, replacing null and NaN with 0."""
    return coalesce(nan_to_null(col(name).cast("double")), lit(0.0))


@dataclass(frozen=True)
class ModelSpec:
    """Classifier specification, identified by its target label: a random forest, or gradient boosting if `boosted`.

    `classes` follows the order of the predicted probabilities. It defaults to the label's known values, but can be
    set explicitly or inferred from data.
    """

    label: str
    inputs: tuple[str, ...]
    per_second: bool
    boosted: bool = False
    standardized: bool = False
    classes: tuple[str, ...] | None = None

    def __post_init__(self) -> None:
        if self.classes is None:
            object.__setattr__(self, "classes", KNOWN_VALUES[self.label])

    def with_classes_of(self, df: DataFrame) -> "ModelSpec":
        """Return a copy whose classes are the distinct non-null labels in `df`, in code point order."""
        label_rows = df.select(self.label).dropna().distinct().head(MAX_CLASSES + 1)
        if len(label_rows) > MAX_CLASSES:
            raise ValueError(
                f"{self.label} has over {MAX_CLASSES} different values, so it is no class label."
            )
        return replace(self, classes=tuple(sorted(value for (value,) in label_rows)))

    def is_labelled(self) -> Column:
        """Return whether a row's label exactly matches one of the classes; never null."""
        return coalesce(col(self.label).isin(list(self.classes)), lit(False))

    def input_vector(self) -> Column:
        """Assemble the input columns into a Spark ML feature vector."""
        return array_to_vector(array(*map(filled, self.inputs)))

    @property
    def identity(self) -> tuple[str, ...]:
        """The key columns that identify a training example."""
        return (*READING_KEY, *self.inputs) if self.per_second else SEGMENT_KEY

    @property
    def prediction(self) -> str:
        """The name of the prediction column."""
        return PREDICTION_COLUMN_BY_LABEL[self.label]

    def size(self, settings: Settings) -> Ensemble:
        """Return the model's ensemble hyperparameters: trees, depth, levels and seed."""
        return getattr(settings, self.label)

    def held_out(self, settings: Settings) -> Column:
        """Flag labelled rows in the holdout set. The flag depends only on the row, so duplicates share a split."""
        return self.is_labelled() & (
            deterministic_uniform(settings.seed, *self.identity)
            < settings.holdout_share
        )


def _signals_except(excluded: str) -> tuple[str, ...]:
    return tuple(signal for signal in SIGNALS if signal != excluded)


ARCHETYPE = ModelSpec("archetype", MODEL_FEATURES, per_second=False)
ROAD_SURFACE = ModelSpec(
    "road_surface", _signals_except("fuel_rate_lph"), per_second=True, boosted=True
)
DRIVING_STYLE = ModelSpec(
    "driving_style", _signals_except("vibration_g"), per_second=True, standardized=True
)
MODELS = (ARCHETYPE, ROAD_SURFACE, DRIVING_STYLE)
