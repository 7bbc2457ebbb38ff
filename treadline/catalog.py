"""Registry of the named queries and streaming jobs exposed by the CLI."""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from treadline.models import (
    archetype,
    evaluation,
    explanations,
    inputs,
    peers,
    per_second,
)
from treadline.plans import (
    durability,
    feature_stage,
    full_run,
    ingest,
    merges,
    new_telemetry,
    promotion,
    refresh,
    score_stage,
    train_stage,
    warehouse,
    weekly_report,
)
from treadline.reports import (
    drive_cycle,
    driving,
    fleet,
    quality,
    relations,
    sketches,
    vibration,
    wear,
)
from treadline.streaming import readings, vehicles, windows


class Query(NamedTuple):
    """Wrapper for a query function that takes `(spark, data_dir)` and any optional parameters."""

    run: Callable[..., DataFrame]

    @property
    def purpose(self) -> str:
        """The summary line of the query function's docstring."""
        return inspect.getdoc(self.run).splitlines()[0]

    def takes(self, option: str) -> bool:
        """Return whether the query function accepts the given parameter, such as `output_dir` or `settings`."""
        return option in inspect.signature(self.run).parameters


_QUERIES = (
    ingest.telemetry_csv_load,
    ingest.csv_quarantine,
    feature_stage.vehicle_features_job,
    feature_stage.feature_job_from_csv,
    feature_stage.surface_style_summary,
    train_stage.train_models_job,
    score_stage.predict_and_score_job,
    full_run.full_run_job,
    durability.durability_targets_job,
    new_telemetry.score_new_telemetry_job,
    promotion.retrain_and_promote_job,
    weekly_report.weekly_fleet_report_job,
    warehouse.create_and_load_tables,
    merges.telemetry_upsert,
    merges.late_data_backfill,
    merges.feature_table_merge,
    merges.durability_targets_upsert,
    refresh.incremental_feature_refresh,
    fleet.surface_style_signals,
    fleet.hard_brake_by_archetype,
    fleet.event_rates_by_threshold_set,
    fleet.fleet_usage_cube,
    fleet.usage_mix_by_archetype,
    fleet.speed_rpm_load_histogram,
    fleet.fuel_economy,
    fleet.vehicle_majority_labels,
    wear.vehicle_wear_scores,
    wear.segment_wear_scores,
    wear.top_suspension_wear,
    wear.top_brake_wear,
    wear.wear_by_predicted_archetype,
    wear.top_wear_per_archetype,
    wear.wear_percentile_targets,
    wear.daily_wear_trend,
    driving.jerk_and_event_flags,
    driving.segment_trip_features,
    driving.vehicle_event_features,
    driving.per_trip_features,
    driving.drive_event_episodes,
    driving.hard_brake_context,
    driving.surface_transitions,
    vibration.vibration_by_surface,
    vibration.roughest_minute,
    vibration.peer_vibration_outliers,
    vibration.vibration_baseline_clipped,
    vibration.vibration_rainflow_cycles,
    vibration.vibration_fatigue_damage,
    quality.constraint_audit,
    quality.duplicate_key_report,
    quality.daily_recording_volume,
    quality.daily_signal_quality,
    quality.stuck_sensor_runs,
    quality.resample_to_one_hertz,
    relations.surface_style_association,
    relations.signal_correlations,
    relations.wear_exposure_correlations,
    relations.feature_drift,
    relations.fuel_rate_regression,
    sketches.approx_active_vehicles,
    sketches.approx_signal_quantiles,
    sketches.approx_frequent_event_vehicles,
    drive_cycle.durability_test_cycle,
    inputs.archetype_model_input,
    inputs.standardize_signals,
    inputs.holdout_split,
    inputs.training_prefix_sample,
    evaluation.archetype_classification_report,
    evaluation.prediction_confusion_matrix,
    archetype.archetype_feature_importances,
    archetype.archetype_for_new_period,
    archetype.archetype_cross_validation,
    explanations.archetype_prediction_explanations,
    per_second.road_surface_predictions,
    per_second.driving_style_predictions,
    per_second.smoothed_surface_stretches,
    peers.approx_similar_vehicles,
    peers.usage_clusters,
    readings.stream_csv_ingest,
    readings.stream_dedup_readings,
    readings.stream_jerk,
    readings.stream_surface_scoring,
    windows.stream_surface_style_windows,
    windows.stream_hard_brake_alerts,
    windows.stream_trip_sessions,
    windows.stream_accel_then_brake,
    vehicles.stream_event_features,
    vehicles.stream_wear_upsert,
    vehicles.stream_event_enrichment,
)

QUERIES = {query_fn.__name__: Query(query_fn) for query_fn in _QUERIES}

STREAMS = {
    "csv_ingest": readings.start_csv_ingest,
    "deduplication": readings.start_deduplication,
    "jerk": readings.start_jerk,
    "surface_scoring": readings.start_surface_scoring,
    "surface_style_windows": windows.start_surface_style_windows,
    "brake_alerts": windows.start_brake_alerts,
    "trip_detection": windows.start_trip_detection,
    "manoeuvre_detection": windows.start_manoeuvre_detection,
    "event_counting": vehicles.start_event_counting,
    "wear_tracking": vehicles.start_wear_tracking,
    "event_enrichment": vehicles.start_event_enrichment,
}
