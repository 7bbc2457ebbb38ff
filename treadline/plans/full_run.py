"""Resumable three-stage pipeline from raw telemetry to predictions. Stages pass data through the output directory.

Each stage writes a manifest to `_stages` once all its output is written. The manifest records the output's lineage,
including the upstream stage's manifest id, so partial or stale output is never treated as complete.
"""

import logging
import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from treadline.errors import MissingInputError
from treadline.models.classifier import Classifier
from treadline.models.specs import MODELS
from treadline.plans.feature_stage import features_from_csv
from treadline.plans.score_stage import score_features
from treadline.plans.train_stage import train_models
from treadline.schema import DATED_TELEMETRY, FEATURES, PREDICTIONS
from treadline.settings import Settings
from treadline.sources import files
from treadline.sources.csv_files import read_csv
from treadline.sources.tables import read_parquet, table_path
from treadline.sources.workspace import resolve_output_dir

log = logging.getLogger(__name__)

# Output tables of each stage, in execution order.
_STAGE_TABLES = {
    "features": ("readings", "vehicle_features", "surface_style_summary"),
    "train": ("model_report", "feature_importances"),
    "score": ("predictions", "wear_by_archetype"),
}
STAGES = tuple(_STAGE_TABLES)


@dataclass(frozen=True)
class Run:
    """A pipeline run, defined by its output directory, input and settings. Only the feature stage needs the input.

    If `models_dir` is set, scoring uses the models saved there and the train stage is skipped.
    """

    spark: SparkSession
    output_dir: str
    input_path: str | None = None
    input_format: str = "csv"
    settings: Settings = Settings()
    models_dir: str | None = None

    def execute(self, stages: Iterable[str] = STAGES, resume: bool = True) -> list[str]:
        """Run the selected stages in order and return those that ran. With `resume`, skip up-to-date stages."""
        selected = set(stages)
        if unknown := selected - set(STAGES):
            raise ValueError(
                f"Unknown stages: {', '.join(sorted(unknown))}. Choose from {', '.join(STAGES)}."
            )
        executed = []
        for stage in filter(selected.__contains__, self._stages):
            lineage = self._origin(stage)
            manifest = self._receipt(stage)
            if resume and manifest and manifest["origin"] == lineage:
                log.info("The %s stage is up to date", stage)
                continue
            self._write_receipt(stage, {})
            self._run(stage)
            self._write_receipt(stage, {"id": uuid.uuid4().hex, "origin": lineage})
            executed.append(stage)
        return executed

    def predictions(self) -> DataFrame:
        """Read the predictions written by the scoring stage."""
        return read_csv(self.spark, self._path("predictions"), PREDICTIONS)

    @property
    def _stages(self) -> list[str]:
        return [
            stage for stage in STAGES if stage != "train" or self.models_dir is None
        ]

    @property
    def _models(self) -> str:
        return self.models_dir or self._path("models")

    def _before(self, stage: str) -> str:
        return self._stages[self._stages.index(stage) - 1]

    def _run(self, stage: str) -> None:
        if stage == "features":
            features_from_csv(
                self.spark,
                self.input_path,
                self.output_dir,
                self.settings.thresholds,
                self.input_format,
            )
            return
        features = read_csv(self.spark, self._path("vehicle_features"), FEATURES)
        if stage == "train":
            readings = read_parquet(self.spark, self._path("readings"), DATED_TELEMETRY)
            train_models(features, readings, self.output_dir, self.settings)
        else:
            score_features(features, self.output_dir, self._models)

    def _origin(self, stage: str) -> dict:
        """Return the stage's current lineage: the inputs and settings it would use if run now."""
        if stage == "features":
            version = self.input_path and files.version(self.spark, self.input_path)
            if not version:
                raise MissingInputError(
                    f"The features stage needs telemetry, but there is none at {self.input_path}."
                )
            source = {
                "path": self.input_path,
                "format": self.input_format,
                "version": version,
            }
            return {"input": source, "thresholds": asdict(self.settings.thresholds)}
        upstream_manifest = self._receipt(self._before(stage))
        if upstream_manifest is None:
            raise MissingInputError(
                f"The {stage} stage needs finished, current output of the {self._before(stage)} stage"
                f" in {self.output_dir}. Run that stage first."
            )
        if stage == "train":
            return {
                "previous": upstream_manifest["id"],
                "settings": asdict(self.settings),
            }
        return {
            "previous": upstream_manifest["id"],
            "models": files.version(self.spark, self._models),
        }

    def _receipt(self, stage: str) -> dict | None:
        """Return the stage's manifest if its output is complete and no upstream stage has run since, else None."""
        manifest = files.read_metadata(self.spark, self._path(f"_stages/{stage}.json"))
        if not manifest or not all(
            files.is_complete(self.spark, self._path(name))
            for name in _STAGE_TABLES[stage]
        ):
            return None
        if stage == "train" and not all(
            Classifier.is_saved(self.spark, self._path("models"), spec)
            for spec in MODELS
        ):
            return None
        if stage == "features":
            return manifest
        upstream_manifest = self._receipt(self._before(stage)) or {}
        return (
            manifest
            if manifest["origin"]["previous"] == upstream_manifest.get("id")
            else None
        )

    def _write_receipt(self, stage: str, manifest: dict) -> None:
        files.write_note(self.spark, self._path(f"_stages/{stage}.json"), manifest)

    def _path(self, name: str) -> str:
        return f"{self.output_dir}/{name}"


def full_run_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Run the feature, training and scoring stages on the uploaded CSV files and return the predictions."""
    resolved_dir = resolve_output_dir(spark, output_dir, "full-run")
    run = Run(
        spark, resolved_dir, table_path(data_dir, "telemetry_csv"), "archive", settings
    )
    run.execute()
    return run.predictions()
