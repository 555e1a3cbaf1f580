"""Fire detections and incidents by location, from readings, camera frames and the log of placements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberflow.operators import ingest as I
from emberflow.operators import metrics as M
from emberflow.operators import readings as R
from emberflow.operators.fence import filter_computed
from emberflow.operators.placements import with_location
from emberflow.operators.runs import runs_by_gap
from emberflow.plans.detection import messages
from emberflow.plans.images import detect_image_objects
from emberflow.plans.scoring import replay_confirmations
from emberflow.sources.tables import read_table

# Jobs of this module, each (spark, data_dir) -> DataFrame.
__all__ = ["fire_detections_by_location", "location_fire_incidents", "fire_incident_dossiers"]

FIRE_LABELS = ("fire", "smoke")


def fire_detections_by_location(spark: SparkSession, data_dir: str, steps=M.CONNECTION_STEPS) -> DataFrame:
    """Messages, stored readings and fire risks per location and UTC day of arrival.

    A message counts where its device was mounted when it arrived. Error records, messages without a device and devices that were nowhere
    mounted count under the null location, so that the total is the number of distinct records. ``band`` is the colour that
    ``steps`` give the number of fire risks. Each record moves as a few narrow columns.
    """
    valid = I.validate_messages(messages(spark, data_dir, "broker_ts")).withColumn("readable", R.detection_error().isNull())
    v = R.reading_values()
    risk = R.fire_risk(*(v[m] for m in R.MEASURES))
    records = R.distinct_messages(valid.select(
        *R.MESSAGE_KEY, "broker_ts", F.when(F.col("readable"), v["device_id"]).alias("asset"),
        F.col("reason").isNull().alias("stored"), (F.col("readable") & risk).alias("fire_risk"),
    ))
    until = read_table(spark, data_dir, "sensor_messages").agg(F.max("broker_ts")).scalar()
    located = with_location(records, read_table(spark, data_dir, "placements"), until, ts="broker_ts")
    counts = located.groupBy("location", F.to_date("broker_ts").alias("day")).agg(
        F.count("*").alias("messages"), F.count_if("stored").alias("stored"), F.count_if("fire_risk").alias("fire_risks")
    )
    return counts.withColumn("band", M.threshold_band(F.col("fire_risks"), steps))


def _camera(path: str):
    """``site/camera`` from the third and fourth folder of an image's path, or the path itself if it has fewer."""
    folders = F.split(F.regexp_replace(path, "^/+", ""), "/")
    return F.when(F.size(folders) > 4, F.concat_ws("/", folders[2], folders[3])).otherwise(F.col(path))


def _located(spark: SparkSession, data_dir: str, rows: DataFrame) -> DataFrame:
    """``rows`` (``asset``, ``ts``, ...) with the location of the asset then, or the asset itself if it was nowhere mounted."""
    newest = read_table(spark, data_dir, "sensor_messages").agg(F.max("broker_ts").alias("ts")).unionByName(
        read_table(spark, data_dir, "image_files").agg(F.max("modification_time").alias("ts"))
    ).agg(F.max("ts")).scalar()
    located = with_location(rows, read_table(spark, data_dir, "placements"), newest)
    return located.withColumn("location", F.coalesce("location", "asset"))


def location_fire_incidents(spark: SparkSession, data_dir: str, gap_s: int = 600) -> DataFrame:
    """Incidents: confirmed sensor alerts and frames showing fire or smoke at one location, without a gap above ``gap_s``.

    Sensor evidence counts at its arrival, a frame at the time of its file, once however often it was scored. Evidence of an asset that was nowhere
    mounted belongs to a location named after the asset. Returns ``location``, ``started_at``, ``ended_at``, ``alerts``, ``frames`` and
    ``devices`` (distinct sensors, a missing id being one).
    """
    arrived = read_table(spark, data_dir, "sensor_messages").select(*R.MESSAGE_KEY, "broker_ts").distinct()
    alerts = replay_confirmations(spark, data_dir).select(*R.MESSAGE_KEY, "device_id").join(arrived, R.MESSAGE_KEY)
    files = read_table(spark, data_dir, "image_files").select(F.col("path").alias("image_path"), "modification_time")
    fires = detect_image_objects(spark, data_dir).filter(F.col("label").isin(*FIRE_LABELS)).select("image_path").distinct()
    evidence = alerts.select(
        F.col("device_id").alias("asset"), F.col("broker_ts").alias("ts"), F.lit("sensor").alias("kind")
    ).unionByName(fires.join(files, "image_path").select(
        _camera("image_path").alias("asset"), F.col("modification_time").alias("ts"), F.lit("camera").alias("kind")
    ))
    located = _located(spark, data_dir, evidence)
    runs = runs_by_gap(located, "location", gap_s, ["kind", "asset"])
    sensor = F.col("kind") == "sensor"
    return runs.groupBy("location", "started_at", "ended_at").agg(
        F.coalesce(F.sum(F.when(sensor, F.col("rows"))), F.lit(0)).alias("alerts"),
        F.coalesce(F.sum(F.when(~sensor, F.col("rows"))), F.lit(0)).alias("frames"),
        F.count_if(sensor).alias("devices"),
    )


def fire_incident_dossiers(spark: SparkSession, data_dir: str, before_s: int = 600) -> DataFrame:
    """What sensors and cameras at the location of each fire incident reported, from ``before_s`` before it to its end.

    Returns per incident its readings, their devices and rule hits, the first hit, the highest temperature and smoke (NaN left out) and the newest image.
    Readings and images meet the few incidents of their location and hour.
    """
    results = R.classify_messages(messages(spark, data_dir, "broker_ts"), keep=("broker_ts",))
    readings = R.distinct_messages(filter_computed(results, F.col("error").isNull()).select(
        *R.MESSAGE_KEY, "broker_ts", "device_id", "temperature", "smoke", "is_fire_risk"
    ))
    reported = readings.select(
        F.col("device_id").alias("asset"), F.col("broker_ts").alias("ts"), "temperature", "smoke", "is_fire_risk"
    ).unionByName(read_table(spark, data_dir, "image_files").select(
        _camera("path").alias("asset"), F.col("modification_time").alias("ts"), "path"
    ), allowMissingColumns=True)
    seen = _located(spark, data_dir, reported).withColumn("hour", F.date_trunc("hour", "ts"))

    begin = F.col("started_at") - F.expr(f"interval {int(before_s)} seconds")
    hours = F.sequence(F.date_trunc("hour", begin), F.date_trunc("hour", "ended_at"), F.expr("interval 1 hour"))
    incidents = location_fire_incidents(spark, data_dir).select(
        F.col("location").alias("at"), "started_at", "ended_at", begin.alias("begin"), F.explode(hours).alias("of_hour")
    )
    covered = incidents.join(seen, (
        F.col("at").eqNullSafe(F.col("location")) & (F.col("of_hour") == F.col("hour")) & F.col("ts").between(F.col("begin"), F.col("ended_at"))
    ), "left")
    image, reading, hit = F.col("path").isNotNull(), F.col("is_fire_risk").isNotNull(), F.col("is_fire_risk")
    return covered.groupBy(F.col("at").alias("location"), "started_at", "ended_at").agg(
        F.count_if(reading).alias("readings"), F.count_distinct(F.when(reading, F.struct("asset"))).alias("devices"),
        F.count_if(hit).alias("hits"), F.min(F.when(hit, F.col("ts"))).alias("first_hit_at"),
        *(F.max(F.when(~F.isnan(m), F.col(m))).alias(f"max_{m}") for m in ("temperature", "smoke")),
        F.max(F.when(image, F.struct("ts", "path")))["path"].alias("latest_image"),
    )
