"""Incremental merges into stored tables. Each merge has a change ID and is idempotent, even after a crash.

Tables that report an `outcome` also store the `change` that last wrote each row; other changes report it as `kept`.
"""

from collections.abc import Sequence
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from treadline.functions.clock import utc_date
from treadline.functions.events import is_event
from treadline.functions.stats import nan_to_null
from treadline.operators.features import VEHICLE_FEATURES_SQL, vehicle_features
from treadline.operators.joins import anti_join
from treadline.operators.messages import (
    ARRIVAL_ORDER,
    earliest_per_key,
    max_row_per_key,
    latest_per_key,
)
from treadline.operators.skew import crowded_filter
from treadline.operators.timeline import (
    time_range_filter,
    has_key,
    get_slice_buckets,
    split_by_slice_buckets,
    get_vehicle_slices,
    get_slices_for_dates,
    filter_to_slices,
)
from treadline.operators.wear import VEHICLE_WEAR_SQL, vehicle_wear
from treadline.schema import (
    FEATURES,
    LABELS,
    PREDICTION_COLUMN_BY_LABEL,
    READING_COLUMNS,
    READING_KEY,
    SIGNALS,
    TARGETS,
    WEAR_INDICES,
)
from treadline.settings import Settings, Thresholds
from treadline.sources import files
from treadline.sources.merge_table import MergeTable, VehicleTable
from treadline.sources.partitions import (
    in_partitions,
    overwrite_partitions,
    get_partition_values,
    read_partitions,
)
from treadline.sources.tables import (
    read_feed,
    read_stored_features,
    read_stored_targets,
    read_telemetry,
    table_path,
    write_parquet,
)
from treadline.sources.workspace import materialize, resolve_output_dir

_INITIAL_LOAD_CHANGE_ID = "first-load"


def _mark_inserted(df: DataFrame, change_id: str) -> DataFrame:
    return df.withColumns({"outcome": lit("inserted"), "change": lit(change_id)})


def _select_change_outcomes(
    df: DataFrame, change_id: str, columns: Sequence[str]
) -> DataFrame:
    return df.select(
        *columns,
        when(col("change") == change_id, col("outcome"))
        .otherwise("kept")
        .alias("outcome"),
    )


def _derive_change_id(
    spark: SparkSession, data_dir: str, table: str, thresholds: Thresholds | None = None
) -> str:
    """Build a deterministic change ID from the input table's name and version, plus any thresholds."""
    threshold_values = astuple(thresholds) if thresholds else ()
    return "-".join(
        map(
            str,
            (
                table,
                files.version(spark, table_path(data_dir, table)),
                *threshold_values,
            ),
        )
    )


class TelemetryTable:
    """Date-partitioned readings with one row per vehicle and timestamp. Rows with a null key are quarantined.

    Each row stores the arrival metadata of its source message, so batches can be merged in any order.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.table = MergeTable(spark, f"{output_dir}/telemetry", "date")
        self.quarantine = f"{output_dir}/telemetry_quarantine"

    def seed(self, readings: DataFrame) -> None:
        """Initialize the table from the readings if it does not exist, keeping the maximum row per key."""
        if self.table.exists():
            return
        null_metadata = {
            "message_id": lit(None).cast("long"),
            "received_at": lit(None).cast("timestamp"),
        }
        self._set_aside(readings.withColumns(null_metadata), _INITIAL_LOAD_CHANGE_ID)
        keyed = readings.filter(has_key())
        # Range partitioning cannot split a hot key, so deduplicate skewed slices first.
        if (is_skewed := crowded_filter(keyed)) is not None:
            keyed = keyed.filter(~is_skewed).unionByName(
                max_row_per_key(keyed.filter(is_skewed))
            )
        deduplicated = _deduplicate_sorted_by_date(
            keyed.withColumn("date", utc_date("ts"))
        ).withColumns(null_metadata)
        columns = dict.fromkeys(
            [*readings.columns, *null_metadata, "outcome", "change", "date"]
        )
        self.table.seed(
            _mark_inserted(deduplicated, _INITIAL_LOAD_CHANGE_ID).select(*columns),
            is_gathered=True,
        )

    def upsert(self, change_id: str, messages: DataFrame) -> DataFrame:
        """Upsert the latest message per key, replacing whole rows, and return the table with this change's outcomes."""
        self._set_aside(messages, change_id)
        latest = _mark_inserted(latest_per_key(messages.filter(has_key())), change_id)
        self.table.merge(
            change_id, latest.withColumn("date", utc_date("ts")), merge_readings
        )
        return _select_change_outcomes(self.table.read(), change_id, READING_COLUMNS)

    def _set_aside(self, df: DataFrame, change_id: str) -> None:
        overwrite_partitions(
            df.filter(~has_key()).withColumn("change", lit(change_id)),
            self.quarantine,
            "change",
        )


def merge_readings(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Keep the latest arrival per key. Stored rows are shuffled only if their vehicle-hour may be affected."""
    affected, unaffected = split_by_slice_buckets(
        stored, materialize(get_slice_buckets(get_vehicle_slices(incoming)))
    )
    candidates = affected.withColumn("is_new", lit(False)).unionByName(
        incoming.withColumn("is_new", lit(True))
    )
    outcome = when(col("is_new") & (col("rivals") > 1), "updated").otherwise(
        col("outcome")
    )
    latest = _deduplicate_sorted_by_date(
        candidates, *ARRIVAL_ORDER, "is_new"
    ).withColumn("outcome", outcome)
    return unaffected.unionByName(latest.select(*stored.columns))


def _deduplicate_sorted_by_date(df: DataFrame, *order_by: str) -> DataFrame:
    """Return each key's maximum row and row count (`rivals`), using a single shuffle that also orders by date."""
    key = ("date", *READING_KEY)
    values = struct(
        *order_by, *(name for name in df.columns if name not in (*key, *order_by))
    )
    max_rows = (
        df.repartitionByRange(*key)
        .groupBy(*key)
        .agg(F.max(values).alias("row"), count("*").alias("rivals"))
    )
    return max_rows.select(*key, "row.*", "rivals")


def telemetry_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed's new, late and corrected readings into a copy of the telemetry table and return it."""
    table = TelemetryTable(
        spark, resolve_output_dir(spark, output_dir, "telemetry-upsert")
    )
    table.seed(read_telemetry(spark, data_dir))
    return table.upsert(
        _derive_change_id(spark, data_dir, "telemetry_feed"), read_feed(spark, data_dir)
    )


TELEMETRY_UPSERT_SQL = f"""
SELECT {", ".join(READING_COLUMNS)},
       CASE WHEN message_id IS NULL THEN 'kept' WHEN bool_or(message_id IS NULL) OVER k THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM (FROM telemetry UNION ALL BY NAME FROM telemetry_feed) WHERE vehicle_id IS NOT NULL AND ts IS NOT NULL
WINDOW k AS (PARTITION BY vehicle_id, ts)
QUALIFY row_number() OVER (k ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in (*ARRIVAL_ORDER, *LABELS, *SIGNALS))}) = 1
"""


def daily_summary(
    readings: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Aggregate keyed readings into fleet totals per `date`. `added` counts the rows where `is_late` is true."""
    return readings.groupBy("date").agg(
        count("*").alias("readings"),
        count_if("is_late").alias("added"),
        count_distinct("vehicle_id").alias("vehicles"),
        count_if(is_event("hard_brake", thresholds)).alias("hard_brake_count"),
        avg("speed_kmh").alias("mean_speed"),
    )


def backfill_summary(
    readings: DataFrame,
    messages: DataFrame,
    change_id: str,
    output_dir: str,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Seed `daily_summary` from the readings, then recompute the dates for which the messages add missing readings.

    Backfilled rows are persisted in `late_readings`, so later backfills neither drop nor duplicate them.
    """
    spark = readings.sparkSession
    late_dir = f"{output_dir}/late_readings"
    table = MergeTable(spark, f"{output_dir}/daily_summary", "date")
    columns = [*READING_KEY, "braking_force", "speed_kmh", utc_date("ts").alias("date")]
    recorded = readings.filter(has_key()).select(*columns, lit(False).alias("is_late"))
    initial_summary = daily_summary(recorded, thresholds)
    table.seed(initial_summary)
    if not table.has_applied(change_id):
        backfilled = read_partitions(
            spark,
            late_dir,
            StructType(list(recorded.schema)).add("change", "string"),
            "change",
        )
        existing = recorded.unionByName(
            backfilled.filter(col("change") != change_id).drop("change")
        )
        incoming = earliest_per_key(
            messages.filter(has_key()).select(*columns, *ARRIVAL_ORDER)
        ).drop(*ARRIVAL_ORDER)
        # Only keys in the messages' vehicle-hours can match, so filter out the rest before the shuffle.
        slices = materialize(get_vehicle_slices(messages))
        existing_keys = filter_to_slices(
            existing.select(*READING_KEY).filter(time_range_filter(slices)), slices
        ).distinct()
        missing = incoming.join(
            existing_keys, list(READING_KEY), "left_anti"
        ).withColumn("is_late", lit(True))
        late = write_parquet(missing, f"{late_dir}/change={change_id}")
        dates = get_partition_values(late, "date")
        affected = existing.filter(
            time_range_filter(get_slices_for_dates(late)) & in_partitions("date", dates)
        ).unionByName(late)
        table.rewrite(change_id, dates, lambda _: daily_summary(affected, thresholds))
    return table.read().select(*initial_summary.columns)


def late_data_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Backfill the daily fleet summary with readings found only in the feed, leaving other dates unchanged."""
    change_id = _derive_change_id(spark, data_dir, "telemetry_feed")
    job_dir = resolve_output_dir(spark, output_dir, "backfill")
    readings = read_telemetry(spark, data_dir)
    messages = read_feed(spark, data_dir)
    return backfill_summary(readings, messages, change_id, job_dir, settings.thresholds)


LATE_DATA_BACKFILL_SQL = """
SELECT ts::DATE AS date, count(*) AS readings, count(message_id) AS added, count(DISTINCT vehicle_id) AS vehicles,
       count(*) FILTER (braking_force > 3) AS hard_brake_count, avg(speed_kmh) AS mean_speed
FROM (FROM telemetry UNION ALL BY NAME (
    SELECT DISTINCT ON (vehicle_id, ts) * FROM telemetry_feed ANTI JOIN telemetry USING (vehicle_id, ts)
    ORDER BY received_at, message_id))
WHERE vehicle_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
"""


def _prepare_features_for_storage(features: DataFrame) -> DataFrame:
    cleaned_doubles = {
        name: nan_to_null(name) for name, dtype in features.dtypes if dtype == "double"
    }
    return features.filter(col("vehicle_id").isNotNull()).withColumns(cleaned_doubles)


def merge_features(
    table: VehicleTable, change_id: str, updates: DataFrame
) -> DataFrame:
    """Replace all stored rows of each vehicle in `updates`, insert new vehicles, and return the table with outcomes."""

    def merge_rows(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        stored_keys = stored.select(
            "vehicle_id", lit("replaced").alias("seen")
        ).distinct()
        upserts = incoming.join(stored_keys, "vehicle_id", "left").withColumn(
            "outcome", coalesce("seen", "outcome")
        )
        return anti_join(stored, incoming, ["vehicle_id"]).unionByName(
            upserts.drop("seen")
        )

    table.merge(
        change_id,
        _mark_inserted(_prepare_features_for_storage(updates), change_id),
        merge_rows,
    )
    return _select_change_outcomes(table.rows(), change_id, FEATURES.names)


def feature_table_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Return a copy of the stored feature table, updated for every vehicle with readings in the current period."""
    table = VehicleTable(
        spark,
        f"{resolve_output_dir(spark, output_dir, 'feature-merge')}/vehicle_features",
    )
    table.seed(
        _mark_inserted(
            _prepare_features_for_storage(read_stored_features(spark, data_dir)),
            _INITIAL_LOAD_CHANGE_ID,
        )
    )
    updates = vehicle_features(read_telemetry(spark, data_dir), settings.thresholds)
    return merge_features(
        table,
        _derive_change_id(spark, data_dir, "telemetry", settings.thresholds),
        updates,
    )


_WITHOUT_NAN_SQL = ", ".join(
    (
        "if(isnan({0}), NULL, {0})" if field.dataType.typeName() == "double" else "{0}"
    ).format(field.name)
    for field in FEATURES
)

FEATURE_TABLE_MERGE_SQL = f"""
SELECT *, if(vehicle_id IN (SELECT vehicle_id FROM stored_features), 'replaced', 'inserted') AS outcome
FROM ({VEHICLE_FEATURES_SQL}) WHERE vehicle_id IS NOT NULL
UNION ALL
SELECT {_WITHOUT_NAN_SQL}, 'kept'
FROM stored_features ANTI JOIN telemetry USING (vehicle_id) WHERE vehicle_id IS NOT NULL
"""


def upsert_wear(table: VehicleTable, change_id: str, wear: DataFrame) -> DataFrame:
    """Upsert wear indices by vehicle into a seeded durability table, preserving the predicted labels."""

    def merge_rows(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        labels = stored.select(
            "vehicle_id",
            *PREDICTION_COLUMN_BY_LABEL.values(),
            lit("updated").alias("seen"),
        )
        upserts = incoming.join(labels, "vehicle_id", "left").withColumn(
            "outcome", coalesce("seen", "outcome")
        )
        return stored.join(incoming, "vehicle_id", "left_anti").unionByName(
            upserts.drop("seen")
        )

    table.merge(
        change_id,
        _mark_inserted(wear.select("vehicle_id", *WEAR_INDICES), change_id),
        merge_rows,
    )
    return _select_change_outcomes(table.rows(), change_id, TARGETS.names)


def durability_targets_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Upsert recomputed wear indices into a copy of the durability table. Predictions are unchanged until rescored."""
    table = VehicleTable(
        spark,
        f"{resolve_output_dir(spark, output_dir, 'targets-upsert')}/durability_targets",
    )
    table.seed(
        _mark_inserted(read_stored_targets(spark, data_dir), _INITIAL_LOAD_CHANGE_ID)
    )
    updates = vehicle_wear(read_telemetry(spark, data_dir), settings.thresholds)
    return upsert_wear(
        table,
        _derive_change_id(spark, data_dir, "telemetry", settings.thresholds),
        updates,
    )


DURABILITY_TARGETS_UPSERT_SQL = f"""
SELECT w.vehicle_id, predicted_archetype, predicted_surface, predicted_style, w.suspension_wear_idx, w.brake_wear_idx,
       w.engine_stress_idx, if(s.vehicle_id IS NULL, 'inserted', 'updated') AS outcome
FROM ({VEHICLE_WEAR_SQL}) w LEFT JOIN stored_targets s ON w.vehicle_id = s.vehicle_id
UNION ALL SELECT *, 'kept' FROM stored_targets ANTI JOIN telemetry USING (vehicle_id)
"""
