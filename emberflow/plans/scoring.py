"""Model triage, alert confirmation and replays of recorded model calls."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from emberflow.functions.jsontext import with_exact_json
from emberflow.operators import ingest as I
from emberflow.operators import readings as R
from emberflow.operators import scoring as S
from emberflow.operators.encode import rule_message, triage_message
from emberflow.operators.fence import filter_computed
from emberflow.operators.summaries import inference_call_stats as _call_stats
from emberflow.operators.summaries import reply_shape_counts as _shape_counts
from emberflow.plans.detection import abnormal_keys, rule_hits
from emberflow.plans.detection import messages as detection_messages
from emberflow.sources.tables import materialize, read_table

# Jobs of this module, each (spark, data_dir) -> DataFrame.
__all__ = [
    "triage_abnormal_readings",
    "triage_result_messages",
    "confirm_fire_alerts",
    "replay_detector_replies",
    "replay_confirmations",
    "fire_alert_chain",
    "inference_call_stats",
    "reply_shape_counts",
    "inference_latency_percentiles",
    "detector_call_gaps",
    "triage_outcome_rates",
    "confirmed_alerts_per_hour",
    "model_call_delay",
    "alert_escalation_runs",
]


def triage_readings(messages: DataFrame, scorer: S.Scorer, gate: R.AbnormalGate = R.AbnormalGate(),
                    concurrency: int = 1, durable: bool = False, deduplicate: bool = True) -> DataFrame:
    """Triage over landed messages: abnormal readings are scored, error records kept,
    normal readings dropped. Records are de-duplicated before any call; with
    ``durable`` the replies are written once to the checkpoint folder, so a lost
    executor never causes a second model call. Streams de-duplicate upstream and pass
    ``deduplicate=False``."""
    records = R.by_record(messages.select(*R.MESSAGE_KEY, "raw"))
    parsed = R.with_parsed_message(records).withColumn("error", R.detection_error())
    v = R.reading_values()
    rows = parsed.select(
        *R.MESSAGE_KEY, *[v[c].alias(c) for c in ("timestamp", "device_id", *R.MEASURES)],
        "error", "raw",
    )
    gated = R.abnormal(F.col("temperature"), F.col("smoke"), gate)
    keep = F.col("error").isNotNull() | gated
    slim = filter_computed(rows, keep).select(
        *R.MESSAGE_KEY,
        *[F.when(F.col("error").isNull(), F.col(c)).alias(c) for c in ("timestamp", "device_id", *R.MEASURES)],
        "error", "raw",
    )
    one = R.distinct_messages(slim) if deduplicate else slim
    scored = one.withColumn(
        "reply", S.score(F.when(F.col("error").isNull(), F.col("raw")), scorer, concurrency))
    if durable:
        scored = materialize(scored, "triage-replies")
    return S.merge_triage(scored.withColumn("original_data", F.when(F.col("error").isNotNull(), F.col("raw"))))


def triage_abnormal_readings(spark: SparkSession, data_dir: str, scorer: S.Scorer) -> DataFrame:
    """Send only abnormal readings to the detector model, merge its reply or fall back
    to HIGH, and keep error records; normal readings produce nothing."""
    msgs = read_table(spark, data_dir, "sensor_messages")
    return triage_readings(msgs, scorer, durable=True)


def triage_result_messages(spark: SparkSession, data_dir: str, scorer: S.Scorer) -> DataFrame:
    """The JSON text triage publishes on the model output topic for each row."""
    res = triage_abnormal_readings(spark, data_dir, scorer)
    return res.select(*R.MESSAGE_KEY, triage_message().alias("message"))


def confirm_hits(results: DataFrame, scorer: S.Scorer, concurrency: int = 1, durable: bool = False) -> DataFrame:
    """Alerts for rule results: a 'rule' row per hit and a 'confirmed' row per hit the
    confirmation model confirms. Only hits are sent, as their published JSON text;
    ``durable`` writes the replies once to the checkpoint folder (batch only)."""
    hit = F.coalesce(F.col("is_fire_risk"), F.lit(False))
    hits = filter_computed(results, hit)
    payload = rule_message()
    scored = hits.select(*R.MESSAGE_KEY, "device_id", "alert_level",
                         S.score(payload, scorer, concurrency).alias("reply"))
    if durable:
        scored = materialize(scored, "confirmation-replies")
    scored = with_exact_json(scored, "reply", "reply_json")
    flag, level = S.confirmed_level(F.col("reply"), F.col("reply_json"))
    rows = F.array(
        F.struct(F.lit("rule").alias("stage"), F.col("alert_level").alias("level")),
        F.when(flag, F.struct(F.lit("confirmed").alias("stage"), level.alias("level"))),
    )
    staged = scored.select(*R.MESSAGE_KEY, "device_id", F.explode(F.filter(rows, lambda r: r.isNotNull())).alias("a"))
    return staged.select(*R.MESSAGE_KEY, "a.stage", "device_id", "a.level")


def confirm_fire_alerts(spark: SparkSession, data_dir: str, scorer: S.Scorer) -> DataFrame:
    """Ask the confirmation model about each rule hit; alert only on confirmed hits."""
    return confirm_hits(rule_hits(spark, data_dir), scorer, durable=True)


def latest_calls(calls: DataFrame, model: str) -> DataFrame:
    """Per scored record, its latest call of ``model`` (greatest call_id)."""
    mine = calls.filter(F.col("model") == model).select(*R.MESSAGE_KEY, "call_id", "request_ts", "status", "reply")
    latest = mine.groupBy(*R.MESSAGE_KEY).agg(
        F.max_by(F.struct("call_id", "request_ts", "status", "reply"), F.col("call_id")).alias("c"))
    return latest.select(*R.MESSAGE_KEY, "c.call_id", "c.request_ts", "c.status", "c.reply")


def replay_detector_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triage outcome of each abnormal reading rebuilt from recorded detector calls."""
    readings = abnormal_keys(spark, data_dir)
    calls = latest_calls(read_table(spark, data_dir, "inference_calls"), "fire_detector")
    joined = readings.join(calls, R.MESSAGE_KEY, "left")
    usable = F.when(F.col("status") == 200, F.col("reply"))
    joined = with_exact_json(joined.withColumn("reply_text", usable), "reply_text", "reply_json")
    outcome, level = S.reply_outcome(F.col("reply_text"), F.col("reply_json"))
    out = joined.withColumns({"outcome": outcome, "alert_level": level})
    return out.select(
        *R.MESSAGE_KEY, "call_id", "outcome", "alert_level",
        F.when(F.col("outcome") == "fallback", F.lit(True)).alias("model_failed"),
    )


def replay_confirmations(spark: SparkSession, data_dir: str, with_request_time: bool = False) -> DataFrame:
    """Confirmed alerts rebuilt from recorded confirmation-model calls; with
    ``with_request_time`` each alert also carries its call's ``request_ts``."""
    hits = rule_hits(spark, data_dir)
    calls = latest_calls(read_table(spark, data_dir, "inference_calls"), "fire_model")
    joined = hits.select(*R.MESSAGE_KEY, "device_id").join(calls, R.MESSAGE_KEY, "inner")
    joined = with_exact_json(joined, "reply", "reply_json")
    flag, level = S.confirmed_level(F.col("reply"), F.col("reply_json"))
    out = joined.withColumns({"confirmed": flag, "level": level})
    extra = ["request_ts"] if with_request_time else []
    return filter_computed(out, F.col("confirmed")).select(*R.MESSAGE_KEY, "call_id", *extra, "device_id", "level")


def chain_results(messages: DataFrame, scorer: S.Scorer, now=None, concurrency: int = 1,
                  durable: bool = False) -> DataFrame:
    """Ingest, rule detection on what ingest forwards, and confirmation, per stored record.

    Rule detection reads the forwarded original message, so a reading stored with
    the run time as its timestamp keeps '' as its rule timestamp.
    """
    validated = I.validate_messages(R.by_record(messages.select(*R.MESSAGE_KEY, "raw")), now)
    v = R.reading_values()
    risk = R.fire_risk(v["temperature"], v["humidity"], v["smoke"])
    rows = validated.select(
        *R.MESSAGE_KEY, "id", "device_id", v["timestamp"].alias("rule_timestamp"),
        risk.alias("is_fire_risk"), R.alert_level(risk).alias("alert_level"), "reason",
        *[v[m].alias(m) for m in R.MEASURES],
    )
    stored = R.distinct_messages(filter_computed(rows, F.col("reason").isNull()).drop("reason"))
    # The confirmation model receives the rule result exactly as it is published.
    none = F.lit(None).cast("string")
    as_result = stored.withColumns({"timestamp": F.col("rule_timestamp"), "error": none, "original_data": none})
    payload = F.when(F.col("is_fire_risk"), rule_message())
    scored = as_result.select(*R.MESSAGE_KEY, "id", "device_id", "rule_timestamp", "is_fire_risk", "alert_level",
                              S.score(payload, scorer, concurrency).alias("reply"))
    if durable:
        scored = materialize(scored, "chain-replies")
    scored = with_exact_json(scored, "reply", "reply_json")
    flag, level = S.confirmed_level(F.col("reply"), F.col("reply_json"))
    return scored.select(*R.MESSAGE_KEY, "id", "device_id", "rule_timestamp", "is_fire_risk", "alert_level",
                         level.alias("confirmed_level"))


def fire_alert_chain(spark: SparkSession, data_dir: str, scorer: S.Scorer,
                     now: datetime | None = None) -> DataFrame:
    """Ingest, then rule detection on forwarded messages, then confirmation."""
    msgs = read_table(spark, data_dir, "sensor_messages")
    now_col = None if now is None else F.lit(now).cast("timestamp_ntz")
    return chain_results(msgs, scorer, now_col, durable=True)


def inference_call_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, successes, errors, timeouts and latency per model."""
    calls = read_table(spark, data_dir, "inference_calls").select("model", "status", "latency_us")
    return _call_stats(calls)


def reply_shape_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded replies per model, status and JSON shape."""
    calls = read_table(spark, data_dir, "inference_calls").select("model", "status", "reply")
    return _shape_counts(calls)


def inference_latency_percentiles(spark: SparkSession, data_dir: str,
                                  percentages: tuple[float, ...] = (0.5, 0.95, 0.99),
                                  accuracy: int = 10_000) -> DataFrame:
    """Approximate latency percentiles per model and hour of request time.

    Percentiles come from a bounded-memory sketch (relative rank error about
    1 / ``accuracy``), so a model with most of the calls never gathers its values in
    one task. Columns: model, hour, calls, p50_us, p95_us, p99_us.
    """
    calls = read_table(spark, data_dir, "inference_calls").select("model", "request_ts", "latency_us")
    timed = calls.filter(F.col("latency_us").isNotNull())
    grouped = timed.groupBy("model", F.date_trunc("hour", "request_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.percentile_approx("latency_us", list(percentages), accuracy).alias("p"),
    )
    names = [f"p{round(p * 100)}_us" for p in percentages]
    return grouped.select("model", "hour", "calls", *[F.col("p")[i].alias(n) for i, n in enumerate(names)])



def detector_call_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records where triage and the detector's call log disagree.

    One row per record that is abnormal but was never sent to the detector
    ('abnormal_not_called'), or was sent without being abnormal ('called_not_abnormal'),
    with the number of recorded calls. Both sides are keyed by record, so the full
    outer join shuffles each once.
    """
    abnormal = abnormal_keys(spark, data_dir).withColumn("abnormal", F.lit(True))
    calls = read_table(spark, data_dir, "inference_calls").filter(
        (F.col("model") == "fire_detector") & F.col("topic_partition").isNotNull() & F.col("msg_offset").isNotNull()
    ).groupBy(*R.MESSAGE_KEY).agg(F.count(F.lit(1)).alias("calls"))
    joined = abnormal.join(calls, R.MESSAGE_KEY, "full_outer")
    issue = (F.when(F.col("abnormal") & F.col("calls").isNull(), F.lit("abnormal_not_called"))
             .when(F.col("abnormal").isNull() & F.col("calls").isNotNull(), F.lit("called_not_abnormal")))
    gaps = joined.select(*R.MESSAGE_KEY, issue.alias("issue"), F.coalesce(F.col("calls"), F.lit(0)).alias("calls"))
    return gaps.filter(F.col("issue").isNotNull())

def triage_outcome_rates(spark: SparkSession, data_dir: str, gate: R.AbnormalGate = R.AbnormalGate()) -> DataFrame:
    """What triage made of its records per hour of arrival, from recorded detector calls.

    Triage handles every unreadable message (an error record) and every abnormal
    reading; each reading's outcome comes from its latest recorded detector call, as
    in ``replay_detector_replies``. A rising fallback share means the model server is
    failing before alerts go silent. Columns: hour (of broker time), records,
    readings, model_results, fallbacks, bad_replies (a reply that is neither an object
    nor empty), uncalled (readings with no recorded call; counted as fallbacks too),
    error_records, model_share and fallback_share (of readings, null without
    readings), error_record_share (of records).

    Records are de-duplicated by a keyed hash aggregate, so they stay partitioned by
    record for the join with the per-record latest call; the hourly counts are
    partial aggregates folded before their small exchange.
    """
    msgs = R.with_parsed_message(detection_messages(spark, data_dir, "broker_ts"))
    parsed = msgs.withColumn("error", R.detection_error())
    v = R.reading_values()
    rows = parsed.select(*R.MESSAGE_KEY, "broker_ts", F.col("error").isNotNull().alias("unreadable"),
                         v["temperature"].alias("temperature"), v["smoke"].alias("smoke"))
    keep = F.col("unreadable") | R.abnormal(F.col("temperature"), F.col("smoke"), gate)
    # Copies of a record are identical, so max() keeps their common values.
    records = filter_computed(rows, keep).groupBy(*R.MESSAGE_KEY).agg(
        F.max("broker_ts").alias("broker_ts"), F.max("unreadable").alias("unreadable"))
    calls = latest_calls(read_table(spark, data_dir, "inference_calls"), "fire_detector")
    joined = records.join(calls, R.MESSAGE_KEY, "left")
    usable = F.when(~F.col("unreadable") & (F.col("status") == 200), F.col("reply"))
    joined = with_exact_json(joined.withColumn("reply_text", usable), "reply_text", "reply_json")
    outcome, _ = S.reply_outcome(F.col("reply_text"), F.col("reply_json"))
    kinds = joined.select(
        F.date_trunc("hour", "broker_ts").alias("hour"),
        F.when(F.col("unreadable"), F.lit("error_record")).otherwise(outcome).alias("outcome"),
        (~F.col("unreadable") & F.col("call_id").isNull()).alias("uncalled"),
    )

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))

    o = F.col("outcome")
    counts = kinds.groupBy("hour").agg(
        F.count(F.lit(1)).alias("records"),
        n(o != "error_record").alias("readings"),
        n(o == "model").alias("model_results"),
        n(o == "fallback").alias("fallbacks"),
        n(o == "error").alias("bad_replies"),
        n(F.col("uncalled")).alias("uncalled"),
        n(o == "error_record").alias("error_records"),
    )
    per_reading = F.when(F.col("readings") > 0, F.col("readings").cast("double"))
    return counts.select(
        "hour", "records", "readings", "model_results", "fallbacks", "bad_replies", "uncalled", "error_records",
        (F.col("model_results") / per_reading).alias("model_share"),
        (F.col("fallbacks") / per_reading).alias("fallback_share"),
        (F.col("error_records") / F.col("records").cast("double")).alias("error_record_share"),
    )


def confirmed_alerts_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed fire alerts per hour of the confirmation call and alert level.

    The alerts are those ``replay_confirmations`` rebuilds from recorded
    confirmation-model calls; an alert is raised when its call is made. Columns: hour,
    level (null when the model gives a null level), alerts, devices (distinct devices
    alerting in that hour and level).
    """
    alerts = replay_confirmations(spark, data_dir, with_request_time=True)
    return alerts.groupBy(F.date_trunc("hour", "request_ts").alias("hour"), "level").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.countDistinct("device_id").alias("devices"),
    )


def model_call_delay(spark: SparkSession, data_dir: str, late_after_s: float = 60.0) -> DataFrame:
    """How long after a record lands its first call of each model is made.

    Per model and hour of the record's broker time: records with a call, the mean
    and maximum delay in seconds from landing to the first call, and the records
    scored more than ``late_after_s`` seconds late. A growing delay means the
    scoring stage is falling behind the stream. Image calls, which score no record,
    are left out.

    Both sides are reduced before the join: landed copies to one row per record (the
    copies are identical) and calls to their earliest per record and model, so a
    record called many times never reaches the join whole. Columns: model, hour,
    records, mean_delay_s, max_delay_s, late_records.
    """
    landed = read_table(spark, data_dir, "sensor_messages").select(*R.MESSAGE_KEY, "broker_ts")
    records = landed.groupBy(*R.MESSAGE_KEY).agg(F.max("broker_ts").alias("broker_ts"))
    calls = read_table(spark, data_dir, "inference_calls").select("model", *R.MESSAGE_KEY, "request_ts")
    scored = calls.filter(F.col("topic_partition").isNotNull() & F.col("msg_offset").isNotNull())
    first = scored.groupBy("model", *R.MESSAGE_KEY).agg(F.min("request_ts").alias("first_call_ts"))
    joined = first.join(records, R.MESSAGE_KEY, "inner")
    # Whole microseconds add exactly, so the mean does not depend on partition order.
    delay_us = F.unix_micros(F.col("first_call_ts")) - F.unix_micros(F.col("broker_ts"))
    delays = joined.select("model", F.date_trunc("hour", "broker_ts").alias("hour"), delay_us.alias("delay_us"))
    counts = delays.groupBy("model", "hour").agg(
        F.count(F.lit(1)).alias("records"),
        F.avg("delay_us").alias("mean_delay_us"),
        F.max("delay_us").alias("max_delay_us"),
        F.count_if(F.col("delay_us") > F.lit(late_after_s * 1e6)).alias("late_records"),
    )
    return counts.select("model", "hour", "records", (F.col("mean_delay_us") / F.lit(1e6)).alias("mean_delay_s"),
                         (F.col("max_delay_us") / F.lit(1e6)).alias("max_delay_s"), "late_records")


def alert_escalation_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive hours in which a device raised confirmed alerts.

    Alerts are those ``replay_confirmations`` rebuilds, placed in the hour of their
    confirmation call. A run is a maximal stretch of consecutive hours with at least
    one alert, so a sustained risk can be paged on instead of single hits. Alerts are
    first counted per (device, hour), so the per-device ordering sees at most one row
    per hour of the range however many alerts a device raises. Columns: device_id,
    run_start, run_end (hours), hours, alerts.
    """
    alerts = replay_confirmations(spark, data_dir, with_request_time=True)
    hourly = alerts.groupBy("device_id", F.date_trunc("hour", "request_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("alerts"))
    # Consecutive hours keep (hour number - position) constant within a run.
    hour_no = F.floor(F.unix_seconds(F.col("hour")) / F.lit(3600))
    position = F.row_number().over(Window.partitionBy("device_id").orderBy("hour"))
    numbered = hourly.withColumn("run", hour_no - position)
    return numbered.groupBy("device_id", "run").agg(
        F.min("hour").alias("run_start"), F.max("hour").alias("run_end"),
        F.count(F.lit(1)).alias("hours"), F.sum("alerts").alias("alerts"),
    ).drop("run")


# Reference SQL (DuckDB) stating what jobs of this module return.
INFERENCE_CALL_STATS_SQL = """
SELECT model, count(*) AS requests,
       count(*) FILTER (WHERE status = 200) AS successes,
       count(*) FILTER (WHERE status IS NOT NULL AND status <> 200) AS errors,
       count(*) FILTER (WHERE status IS NULL) AS timeouts,
       sum(latency_us) AS latency_us_total, avg(latency_us) AS latency_us_avg
FROM inference_calls GROUP BY model
"""

MODEL_CALL_DELAY_SQL = """
WITH records AS (
    SELECT topic_partition, msg_offset, max(broker_ts) AS broker_ts
    FROM sensor_messages GROUP BY topic_partition, msg_offset
), first_calls AS (
    SELECT model, topic_partition, msg_offset, min(request_ts) AS first_call_ts
    FROM inference_calls
    WHERE topic_partition IS NOT NULL AND msg_offset IS NOT NULL
    GROUP BY model, topic_partition, msg_offset
), delays AS (
    SELECT c.model, date_trunc('hour', r.broker_ts) AS hour,
           epoch_us(c.first_call_ts) - epoch_us(r.broker_ts) AS delay_us
    FROM first_calls c JOIN records r USING (topic_partition, msg_offset)
)
SELECT model, hour, count(*) AS records, avg(delay_us) / 1e6 AS mean_delay_s, max(delay_us) / 1e6 AS max_delay_s,
       count(*) FILTER (WHERE delay_us > 60e6) AS late_records
FROM delays GROUP BY model, hour
"""
