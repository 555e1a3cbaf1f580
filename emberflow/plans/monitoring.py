"""Monitoring jobs: the dashboards' panels as Spark queries over metric samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberflow.operators import metrics as M
from emberflow.operators.jmx import relabel_beans
from emberflow.operators.readings import MESSAGE_KEY, distinct_messages
from emberflow.operators.runs import runs_by_state
from emberflow.operators.summaries import stream_throughput as _throughput
from emberflow.sources.tables import read_table
from emberflow.plans import sqltext as Q

# Jobs of this module, each (spark, data_dir) -> DataFrame.
__all__ = [
    "select_series",
    "series_at_steps",
    "series_last_value",
    "counter_rate",
    "series_count_by_label",
    "gpu_utilization_percent",
    "heap_usage_overlay",
    "error_request_bands",
    "service_health_status",
    "service_outages",
    "series_legends",
    "postgres_transaction_rates",
    "postgres_row_changes",
    "postgres_status_tiles",
    "kafka_broker_tiles",
    "kafka_topic_rates",
    "broker_host_resources",
    "flink_job_panels",
    "torchserve_tiles",
    "stack_overview_panels",
    "relabel_jmx_beans",
    "jmx_broker_tiles",
    "stream_throughput",
    "stale_series_report",
]

# Counters whose per-second rate the panels show.
COUNTER_METRICS = (
    "ts_inference_requests_total", "ts_inference_latency_microseconds", "ts_model_load_count",
    "pg_stat_database_xact_commit", "pg_stat_database_xact_rollback",
    "pg_stat_database_tup_inserted", "pg_stat_database_tup_updated", "pg_stat_database_tup_deleted",
)

# Legend templates of the panels, by metric.
LEGENDS = {
    "kafka_topic_partitions": "Topic: {{topic}}",
    "ts_inference_requests_total": "Model: {{model_name}}",
    "ts_model_load_count": "Model: {{model_name}}",
    "flink_jobmanager_job_uptime": "Job: {{job}}",
    "flink_taskmanager_job_task_numRecordsInPerSecond": "{{job_name}}",
    "ts_gpu_utilization": "GPU {{gpu_id}}",
}

# Services the overview panel checks through their ``up`` series.
HEALTH_JOBS = ("flink_jobmanager", "flink_taskmanager", "kafka", "torchserve", "postgres")

# Name the stream processor panel gives its JVM CPU series.
JVM_CPU_LEGEND = "JVM CPU 负载"


def samples(spark: SparkSession, data_dir: str, metrics: tuple[str, ...] | None = None) -> DataFrame:
    """Metric samples with their series identity; ``metrics`` filters at the scan."""
    df = read_table(spark, data_dir, "metric_samples")
    if metrics is not None:
        df = df.filter(F.col("metric").isin(*metrics))
    return M.with_series(df)


def _legend(metric_templates: dict[str, str]):
    """Legend of a sample's series: its metric's ``{{label}}`` template filled in
    (a template without placeholders is a fixed name)."""
    legend = None
    for metric, template in metric_templates.items():
        text = M.render_legend(template, F.col("labels"))
        cond = F.col("metric") == metric
        legend = F.when(cond, text) if legend is None else legend.when(cond, text)
    return legend


def _datname(df: DataFrame, value: str = "sensordata") -> DataFrame:
    return df.filter(M.label_value(F.col("labels"), "datname") == value)


def select_series(spark: SparkSession, data_dir: str, name: str = "up",
                  matchers: dict[str, str] | None = None) -> DataFrame:
    """Samples of the series matching a metric name and label equalities."""
    matchers = {"job": "kafka"} if matchers is None else matchers
    df = M.select_samples(samples(spark, data_dir, (name,)), name, matchers)
    return M.distinct_samples(df, ["series"])


def _with_metric(df: DataFrame) -> DataFrame:
    """The metric name, recovered from the series text after aggregating by series only
    (metric names cannot contain '{'), so shuffles carry one key string, not two."""
    return df.withColumn("metric", F.substring_index(F.col("series"), "{", 1))


def series_at_steps(spark: SparkSession, data_dir: str, grid: M.StepGrid = M.DEFAULT_GRID) -> DataFrame:
    """Every series evaluated at regular steps (newest sample within the lookback)."""
    vals = M.values_at_steps(samples(spark, data_dir), ["series"], grid)
    return _with_metric(vals).select("series", "metric", "step_ts", "value")


def series_last_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series reduced to its newest non-NaN sample."""
    last = M.last_values(samples(spark, data_dir), ["series"])
    return _with_metric(last).select("series", "metric", "ts", "value")


def counter_rate(spark: SparkSession, data_dir: str, metrics: tuple[str, ...] = COUNTER_METRICS,
                 grid: M.StepGrid = M.DEFAULT_GRID) -> DataFrame:
    """Per-second increase of counters over the lookback at each step, across resets."""
    rates = M.rates_at_steps(samples(spark, data_dir, metrics), ["series"], grid)
    return _with_metric(rates).select("series", "metric", "step_ts", "rate")


def series_count_by_label(spark: SparkSession, data_dir: str, name: str = "up", label: str = "job",
                          grid: M.StepGrid = M.DEFAULT_GRID) -> DataFrame:
    """How many series of a metric have a value at each step, per value of one label."""
    df = samples(spark, data_dir, (name,)).withColumn("label_value", M.label_value(F.col("labels"), label))
    vals = M.values_at_steps(df, ["series", "label_value"], grid)
    return vals.groupBy("step_ts", "label_value").agg(F.count(F.lit(1)).alias("series_count"))


def gpu_utilization_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """GPU utilisation ratio of the model server as percent, per sample."""
    one = M.distinct_samples(samples(spark, data_dir, ("ts_gpu_utilization",)), ["series"])
    return one.filter(~F.isnan("value")).select("series", "ts", (F.col("value") * 100.0).alias("percent"))


def heap_usage_overlay(spark: SparkSession, data_dir: str, grid: M.StepGrid = M.DEFAULT_GRID) -> DataFrame:
    """Used and maximum heap of the stream processor side by side at each step."""
    pair = {"flink_jobmanager_Status_JVM_Memory_Heap_Used": "heap_used",
            "flink_jobmanager_Status_JVM_Memory_Heap_Max": "heap_max"}
    df = samples(spark, data_dir, tuple(pair))
    return M.pivot_at_steps(df.withColumnRenamed("labels_text", "labels_key"), ["labels_key"], pair, grid) \
        .withColumnRenamed("labels_key", "labels")


def error_request_bands(spark: SparkSession, data_dir: str, steps=M.ERROR_REQUEST_STEPS) -> DataFrame:
    """Latest error-request count of each model-server series, coloured by thresholds."""
    df = M.select_samples(samples(spark, data_dir, ("ts_inference_requests_total",)),
                          "ts_inference_requests_total", {"status": "error"})
    last = M.last_values(df, ["series"])
    return last.select("series", "value", M.threshold_band(F.col("value"), steps).alias("band"))


def service_health_status(spark: SparkSession, data_dir: str, jobs: tuple[str, ...] = HEALTH_JOBS) -> DataFrame:
    """Each requested service as running, down or unknown from its latest ``up`` sample."""
    ups = samples(spark, data_dir, ("up",)).withColumn("job", M.label_value(F.col("labels"), "job"))
    ups = ups.filter(F.col("job").isin(*jobs))
    last = M.last_values(ups, ["job", "series"])
    wanted = spark.createDataFrame([(j,) for j in jobs], "job string")
    joined = wanted.join(last, "job", "left")
    status = (F.when(F.col("series").isNull(), F.lit("unknown"))
              .when(F.col("value") == 1.0, F.lit("running")).otherwise(F.lit("down")))
    return joined.select("job", "series", "value", status.alias("status"))


def service_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every outage of each monitored service: successive ``up`` samples other than 1.

    An outage starts with its first down sample and ends with the series' next sample that is up (null if none follows). Missing scrapes and
    stale markers neither start nor end one. Returns ``series``, ``job``, ``started_at``, ``ended_at`` and ``down_samples``.
    """
    live = samples(spark, data_dir, ("up",)).filter(~F.isnan("value")).withColumn("job", M.label_value(F.col("labels"), "job"))
    states = M.distinct_samples(live, ["series", "job"]).withColumn("down", F.col("value") != 1.0)
    runs = runs_by_state(states, ["series", "job"], "down")
    return runs.filter("down").select("series", "job", "started_at", "ended_at", F.col("rows").alias("down_samples"))


def series_legends(spark: SparkSession, data_dir: str, templates: dict[str, str] | None = None) -> DataFrame:
    """Display name of every series of the legended panels."""
    templates = templates or LEGENDS
    df = samples(spark, data_dir, tuple(templates))
    named = df.select("series", "metric", _legend(templates).alias("legend"))
    return named.distinct()


def postgres_transaction_rates(spark: SparkSession, data_dir: str, grid: M.StepGrid = M.DEFAULT_GRID) -> DataFrame:
    """Commit and rollback rates of the readings database per exporter at each step."""
    pair = {"pg_stat_database_xact_commit": "commit_rate", "pg_stat_database_xact_rollback": "rollback_rate"}
    df = _datname(samples(spark, data_dir, tuple(pair))).withColumnRenamed("labels_text", "labels_key")
    return M.rates_at_steps(df, ["labels_key"], grid, pivot=pair).withColumnRenamed("labels_key", "labels")


def postgres_row_changes(spark: SparkSession, data_dir: str, grid: M.StepGrid = M.DEFAULT_GRID) -> DataFrame:
    """Rows inserted, updated and deleted in the readings database at each step."""
    trio = {"pg_stat_database_tup_inserted": "inserted", "pg_stat_database_tup_updated": "updated",
            "pg_stat_database_tup_deleted": "deleted"}
    df = _datname(samples(spark, data_dir, tuple(trio))).withColumnRenamed("labels_text", "labels_key")
    return M.pivot_at_steps(df, ["labels_key"], trio, grid).withColumnRenamed("labels_key", "labels")


def postgres_status_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest connection count and size of the readings database per exporter."""
    pair = {"pg_stat_database_numbackends": "connections", "pg_database_size_bytes": "size_bytes"}
    df = _datname(samples(spark, data_dir, tuple(pair))).withColumnRenamed("labels_text", "labels_key")
    return M.pivot_last_values(df, ["labels_key"], pair).withColumnRenamed("labels_key", "labels")


def kafka_broker_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest active-controller, partition and under-replicated counts per broker exporter."""
    trio = {"kafka_controller_kafkacontroller_activecontrollercount_value": "active_controllers",
            "kafka_server_replicamanager_partitioncount_value": "partitions",
            "kafka_server_replicamanager_underreplicatedpartitions_value": "under_replicated"}
    df = samples(spark, data_dir, tuple(trio)).withColumnRenamed("labels_text", "labels_key")
    return M.pivot_last_values(df, ["labels_key"], trio).withColumnRenamed("labels_key", "labels")


def _legended_steps(spark: SparkSession, data_dir: str, templates: dict[str, str],
                    grid: M.StepGrid) -> DataFrame:
    """Values at steps of the templates' metrics, each series named by its template."""
    df = samples(spark, data_dir, tuple(templates)).withColumn("legend", _legend(templates))
    vals = M.values_at_steps(df, ["series", "metric", "legend"], grid)
    return vals.select("series", "metric", "step_ts", "legend", "value")


def kafka_topic_rates(spark: SparkSession, data_dir: str, grid: M.StepGrid = M.DEFAULT_GRID) -> DataFrame:
    """Message-in and byte-out one-minute rates per series and step, legended by topic."""
    return _legended_steps(spark, data_dir, {
        "kafka_server_brokertopicmetrics_messagesinpersec_oneminuterate": "{{topic}}",
        "kafka_server_brokertopicmetrics_bytesoutpersec_oneminuterate": "{{topic}}",
    }, grid)


def broker_host_resources(spark: SparkSession, data_dir: str, grid: M.StepGrid = M.DEFAULT_GRID) -> DataFrame:
    """Broker process CPU load with free and total physical memory at each step."""
    trio = {"java_lang_operatingsystem_processcpuload": "cpu_load",
            "java_lang_operatingsystem_freephysicalmemorysize": "free_memory",
            "java_lang_operatingsystem_totalphysicalmemorysize": "total_memory"}
    df = samples(spark, data_dir, tuple(trio)).withColumnRenamed("labels_text", "labels_key")
    return M.pivot_at_steps(df, ["labels_key"], trio, grid).withColumnRenamed("labels_key", "labels")


def flink_job_panels(spark: SparkSession, data_dir: str, grid: M.StepGrid = M.DEFAULT_GRID) -> DataFrame:
    """Records in per second per task and the job manager's CPU load at each step."""
    return _legended_steps(spark, data_dir, {
        "flink_taskmanager_job_task_numRecordsInPerSecond": "{{job_name}}",
        "flink_jobmanager_Status_JVM_CPU_Load": JVM_CPU_LEGEND,
    }, grid)


def torchserve_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest request, success, error, model-load, queue and latency values per series."""
    metrics = ("ts_inference_requests_total", "ts_model_load_count", "ts_queue_size",
               "ts_inference_latency_microseconds")
    df = samples(spark, data_dir, metrics).withColumn("status", M.label_value(F.col("labels"), "status"))
    last = M.last_values(df, ["series", "metric", "status"])
    m, st = F.col("metric"), F.col("status")
    panel = (
        F.when((m == "ts_inference_requests_total") & (st == "success"), F.lit("successes"))
        .when((m == "ts_inference_requests_total") & (st == "error"), F.lit("errors"))
        .when(m == "ts_inference_requests_total", F.lit("requests"))
        .when(m == "ts_model_load_count", F.lit("model_loads"))
        .when(m == "ts_queue_size", F.lit("queue_size"))
        .otherwise(F.lit("latency_us"))
    )
    return last.select("series", "metric", panel.alias("panel"), "value")


def stack_overview_panels(spark: SparkSession, data_dir: str, grid: M.StepGrid = M.DEFAULT_GRID) -> DataFrame:
    """Job uptime, topic partitions, inference requests and model loads at each step."""
    names = ("flink_jobmanager_job_uptime", "kafka_topic_partitions", "ts_inference_requests_total",
             "ts_model_load_count")
    return _legended_steps(spark, data_dir, {n: LEGENDS[n] for n in names}, grid)


def relabel_jmx_beans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw broker JMX attributes turned into named, labelled metric samples."""
    return relabel_beans(read_table(spark, data_dir, "jmx_beans"))


def jmx_broker_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest value of every relabelled broker JMX metric per instance."""
    rows = relabel_jmx_beans(spark, data_dir).filter(~F.isnan("value"))
    keys = ["instance", "metric", "label_type", "label_name"]
    newest = rows.groupBy(*keys).agg(F.max(F.struct("scrape_ts", "value")).alias("s"))
    return newest.select(*keys, F.col("s.scrape_ts").alias("scrape_ts"), F.col("s.value").alias("value"))


def stream_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and bytes per minute and partition on the readings topic."""
    msgs = read_table(spark, data_dir, "sensor_messages").select(*MESSAGE_KEY, "broker_ts", "raw")
    slim = msgs.select(*MESSAGE_KEY, "broker_ts", F.octet_length("raw").alias("raw_bytes"))
    one = distinct_messages(slim)
    return _throughput(one)



def stale_series_report(spark: SparkSession, data_dir: str, grid: M.StepGrid = M.DEFAULT_GRID) -> DataFrame:
    """Which series were still reporting at the end of the range.

    For every series: its newest sample at or before the range end, and a status:
    'stale_marker' when that sample is the NaN a scraper writes for a vanished series,
    'silent' when it is older than the lookback, else 'live'. Columns: series, metric,
    last_ts, last_value, status.
    """
    end = F.lit(grid.end).cast("timestamp")
    df = samples(spark, data_dir).filter(F.col("ts") <= end)
    newest = df.groupBy("series", "metric").agg(F.max(F.struct("ts", "value")).alias("s"))
    age_s = (F.unix_micros(end) - F.unix_micros(F.col("s.ts"))) / F.lit(1e6)
    status = (F.when(F.isnan(F.col("s.value")), F.lit("stale_marker"))
              .when(age_s >= grid.lookback_s, F.lit("silent")).otherwise(F.lit("live")))
    return newest.select("series", "metric", F.col("s.ts").alias("last_ts"),
                         F.col("s.value").alias("last_value"), status.alias("status"))

# Reference SQL (DuckDB) stating what jobs of this module return.
SERIES_AT_STEPS_SQL = f"""
WITH s AS (
  SELECT {Q.SERIES} AS series, metric, epoch_us(ts) AS t, max(value) AS value
  FROM metric_samples GROUP BY ALL
), span AS (
  SELECT series, metric, min(t) AS t0, max(t) AS t1 FROM s GROUP BY ALL
), grid AS (
  SELECT series, metric, {Q.GRID_START_US} + k * {Q.STEP_US} AS step_us
  FROM span, range({Q.GRID_STEPS}) r(k)
  WHERE {Q.GRID_START_US} + k * {Q.STEP_US} BETWEEN t0 AND t1 + {Q.LOOKBACK_US}
), newest AS (
  SELECT g.series, g.metric, g.step_us, s.t, s.value
  FROM grid g ASOF JOIN s ON g.series = s.series AND g.step_us >= s.t
)
SELECT series, metric, make_timestamp(step_us) AS step_ts, value
FROM newest WHERE t > step_us - {Q.LOOKBACK_US} AND NOT {Q.NAN}
"""

SERIES_LAST_VALUE_SQL = f"""
WITH s AS (
  SELECT {Q.SERIES} AS series, metric, ts, max(value) AS value
  FROM metric_samples WHERE NOT {Q.NAN} GROUP BY ALL
)
SELECT series, metric, max(ts) AS ts, arg_max(value, ts) AS value FROM s GROUP BY ALL
"""

SELECT_SERIES_SQL = f"""
SELECT {Q.SERIES} AS series, ts, max(value) AS value
FROM metric_samples
WHERE metric = 'up' AND coalesce({Q.label('job')}, '') = 'kafka'
GROUP BY ALL
"""

COUNTER_RATE_SQL = f"""
WITH s AS (
  SELECT {Q.SERIES} AS series, metric, epoch_us(ts) AS t, max(value) AS value
  FROM metric_samples
  WHERE metric IN ('ts_inference_requests_total', 'ts_inference_latency_microseconds',
                   'ts_model_load_count', 'pg_stat_database_xact_commit',
                   'pg_stat_database_xact_rollback', 'pg_stat_database_tup_inserted',
                   'pg_stat_database_tup_updated', 'pg_stat_database_tup_deleted')
  GROUP BY ALL
), live AS (
  SELECT *, lag(t) OVER w AS prev_t, lag(value) OVER w AS prev_v
  FROM s WHERE NOT {Q.NAN} WINDOW w AS (PARTITION BY series ORDER BY t)
), per_step AS (
  SELECT l.*, {Q.GRID_START_US} + k * {Q.STEP_US} AS step_us
  FROM live l, range({Q.GRID_STEPS}) r(k)
  WHERE {Q.GRID_START_US} + k * {Q.STEP_US} >= l.t
    AND {Q.GRID_START_US} + k * {Q.STEP_US} < l.t + {Q.LOOKBACK_US}
)
SELECT series, metric, make_timestamp(step_us) AS step_ts,
       sum(CASE WHEN prev_t > step_us - {Q.LOOKBACK_US}
                THEN CASE WHEN value >= prev_v THEN value - prev_v ELSE value END END)
       / ((max(t) - min(t)) / 1e6) AS rate
FROM per_step GROUP BY ALL HAVING count(*) >= 2
"""

GPU_UTILIZATION_PERCENT_SQL = f"""
SELECT series, ts, value * 100 AS percent FROM (
  SELECT {Q.SERIES} AS series, ts, max(value) AS value
  FROM metric_samples WHERE metric = 'ts_gpu_utilization' GROUP BY ALL
) WHERE NOT {Q.NAN}
"""

SERIES_LEGENDS_SQL = f"""
SELECT DISTINCT {Q.SERIES} AS series, metric,
  CASE metric
    WHEN 'kafka_topic_partitions' THEN 'Topic: ' || coalesce({Q.label('topic')}, '')
    WHEN 'ts_inference_requests_total' THEN 'Model: ' || coalesce({Q.label('model_name')}, '')
    WHEN 'ts_model_load_count' THEN 'Model: ' || coalesce({Q.label('model_name')}, '')
    WHEN 'flink_jobmanager_job_uptime' THEN 'Job: ' || coalesce({Q.label('job')}, '')
    WHEN 'flink_taskmanager_job_task_numRecordsInPerSecond' THEN coalesce({Q.label('job_name')}, '')
    WHEN 'ts_gpu_utilization' THEN 'GPU ' || coalesce({Q.label('gpu_id')}, '')
  END AS legend
FROM metric_samples
WHERE metric IN ('kafka_topic_partitions', 'ts_inference_requests_total', 'ts_model_load_count',
                 'flink_jobmanager_job_uptime', 'flink_taskmanager_job_task_numRecordsInPerSecond',
                 'ts_gpu_utilization')
"""

POSTGRES_STATUS_TILES_SQL = f"""
WITH s AS (
  SELECT {Q.LABELS} AS labels, metric, ts, max(value) AS value
  FROM metric_samples
  WHERE metric IN ('pg_stat_database_numbackends', 'pg_database_size_bytes')
    AND {Q.label('datname')} = 'sensordata' AND NOT {Q.NAN}
  GROUP BY ALL
), last AS (
  SELECT labels, metric, arg_max(value, ts) AS value FROM s GROUP BY ALL
)
SELECT labels,
       max(value) FILTER (WHERE metric = 'pg_stat_database_numbackends') AS connections,
       max(value) FILTER (WHERE metric = 'pg_database_size_bytes') AS size_bytes
FROM last GROUP BY labels
"""

STREAM_THROUGHPUT_SQL = """
WITH m AS (
  SELECT DISTINCT topic_partition, msg_offset, broker_ts, raw FROM sensor_messages
)
SELECT make_timestamp(epoch_us(broker_ts) // 60000000 * 60000000) AS window_start, topic_partition,
       count(*) AS records, coalesce(sum(octet_length(encode(raw))), 0) AS bytes,
       count(*) / 60.0 AS records_per_s, coalesce(sum(octet_length(encode(raw))), 0) / 60.0 AS bytes_per_s
FROM m GROUP BY ALL
"""

SERIES_COUNT_BY_LABEL_SQL = f"""
WITH s AS (
  SELECT {Q.SERIES} AS series, {Q.label('job')} AS label_value, epoch_us(ts) AS t, max(value) AS value
  FROM metric_samples WHERE metric = 'up' GROUP BY ALL
), {Q.at_steps('s')}
SELECT make_timestamp(a.step_us) AS step_ts, l.label_value, count(*) AS series_count
FROM at_steps a JOIN (SELECT DISTINCT series, label_value FROM s) l USING (series)
GROUP BY ALL
"""

HEAP_USAGE_OVERLAY_SQL = f"""
WITH s AS (
  SELECT {Q.LABELS} AS labels, metric, {Q.SERIES} AS series, epoch_us(ts) AS t, max(value) AS value
  FROM metric_samples
  WHERE metric IN ('flink_jobmanager_Status_JVM_Memory_Heap_Used', 'flink_jobmanager_Status_JVM_Memory_Heap_Max')
  GROUP BY ALL
), {Q.at_steps('s')}
SELECT l.labels, make_timestamp(a.step_us) AS step_ts,
       max(a.value) FILTER (WHERE l.metric = 'flink_jobmanager_Status_JVM_Memory_Heap_Used') AS heap_used,
       max(a.value) FILTER (WHERE l.metric = 'flink_jobmanager_Status_JVM_Memory_Heap_Max') AS heap_max
FROM at_steps a JOIN (SELECT DISTINCT series, labels, metric FROM s) l USING (series)
GROUP BY ALL
"""

KAFKA_BROKER_TILES_SQL = f"""
WITH s AS (
  SELECT {Q.LABELS} AS labels, metric, ts, max(value) AS value
  FROM metric_samples
  WHERE metric IN ('kafka_controller_kafkacontroller_activecontrollercount_value',
                   'kafka_server_replicamanager_partitioncount_value',
                   'kafka_server_replicamanager_underreplicatedpartitions_value') AND NOT {Q.NAN}
  GROUP BY ALL
), last AS (SELECT labels, metric, arg_max(value, ts) AS value FROM s GROUP BY ALL)
SELECT labels,
  max(value) FILTER (WHERE metric = 'kafka_controller_kafkacontroller_activecontrollercount_value') AS active_controllers,
  max(value) FILTER (WHERE metric = 'kafka_server_replicamanager_partitioncount_value') AS partitions,
  max(value) FILTER (WHERE metric = 'kafka_server_replicamanager_underreplicatedpartitions_value') AS under_replicated
FROM last GROUP BY labels
"""

TORCHSERVE_TILES_SQL = f"""
WITH s AS (
  SELECT {Q.SERIES} AS series, metric, {Q.label('status')} AS status, ts, max(value) AS value
  FROM metric_samples
  WHERE metric IN ('ts_inference_requests_total', 'ts_model_load_count', 'ts_queue_size',
                   'ts_inference_latency_microseconds') AND NOT {Q.NAN}
  GROUP BY ALL
)
SELECT series, metric,
  CASE WHEN metric = 'ts_inference_requests_total' AND status = 'success' THEN 'successes'
       WHEN metric = 'ts_inference_requests_total' AND status = 'error' THEN 'errors'
       WHEN metric = 'ts_inference_requests_total' THEN 'requests'
       WHEN metric = 'ts_model_load_count' THEN 'model_loads'
       WHEN metric = 'ts_queue_size' THEN 'queue_size'
       ELSE 'latency_us' END AS panel,
  arg_max(value, ts) AS value
FROM s GROUP BY ALL
"""

ERROR_REQUEST_BANDS_SQL = f"""
WITH s AS (
  SELECT {Q.SERIES} AS series, ts, max(value) AS value
  FROM metric_samples
  WHERE metric = 'ts_inference_requests_total' AND {Q.label('status')} = 'error' AND NOT {Q.NAN}
  GROUP BY ALL
), last AS (SELECT series, arg_max(value, ts) AS value FROM s GROUP BY ALL)
SELECT series, value, CASE WHEN value >= 1 THEN 'red' ELSE 'green' END AS band FROM last
"""


def _pivot_steps_sql(metrics: dict[str, str], where: str = "TRUE") -> str:
    names = ", ".join(f"'{m}'" for m in metrics)
    cols = ",\n       ".join(f"max(a.value) FILTER (WHERE l.metric = '{m}') AS {out}" for m, out in metrics.items())
    return f"""
WITH s AS (
  SELECT {Q.LABELS} AS labels, metric, {Q.SERIES} AS series, epoch_us(ts) AS t, max(value) AS value
  FROM metric_samples WHERE metric IN ({names}) AND {where}
  GROUP BY ALL
), {Q.at_steps('s')}
SELECT l.labels, make_timestamp(a.step_us) AS step_ts,
       {cols}
FROM at_steps a JOIN (SELECT DISTINCT series, labels, metric FROM s) l USING (series)
GROUP BY ALL
"""


def _legend_steps_sql(legends: dict[str, str]) -> str:
    names = ", ".join(f"'{m}'" for m in legends)
    cases = "\n    ".join(f"WHEN '{m}' THEN {expr}" for m, expr in legends.items())
    return f"""
WITH s AS (
  SELECT {Q.SERIES} AS series, metric,
  CASE metric
    {cases}
  END AS legend, epoch_us(ts) AS t, max(value) AS value
  FROM metric_samples WHERE metric IN ({names})
  GROUP BY ALL
), {Q.at_steps('s')}
SELECT a.series, l.metric, make_timestamp(a.step_us) AS step_ts, l.legend, a.value
FROM at_steps a JOIN (SELECT DISTINCT series, metric, legend FROM s) l USING (series)
"""


POSTGRES_ROW_CHANGES_SQL = _pivot_steps_sql(
    {"pg_stat_database_tup_inserted": "inserted", "pg_stat_database_tup_updated": "updated",
     "pg_stat_database_tup_deleted": "deleted"}, f"{Q.label('datname')} = 'sensordata'")

BROKER_HOST_RESOURCES_SQL = _pivot_steps_sql(
    {"java_lang_operatingsystem_processcpuload": "cpu_load",
     "java_lang_operatingsystem_freephysicalmemorysize": "free_memory",
     "java_lang_operatingsystem_totalphysicalmemorysize": "total_memory"})

KAFKA_TOPIC_RATES_SQL = _legend_steps_sql({
    "kafka_server_brokertopicmetrics_messagesinpersec_oneminuterate": f"coalesce({Q.label('topic')}, '')",
    "kafka_server_brokertopicmetrics_bytesoutpersec_oneminuterate": f"coalesce({Q.label('topic')}, '')",
})

FLINK_JOB_PANELS_SQL = _legend_steps_sql({
    "flink_taskmanager_job_task_numRecordsInPerSecond": f"coalesce({Q.label('job_name')}, '')",
    "flink_jobmanager_Status_JVM_CPU_Load": f"'{JVM_CPU_LEGEND}'",
})

STACK_OVERVIEW_PANELS_SQL = _legend_steps_sql({
    "flink_jobmanager_job_uptime": f"'Job: ' || coalesce({Q.label('job')}, '')",
    "kafka_topic_partitions": f"'Topic: ' || coalesce({Q.label('topic')}, '')",
    "ts_inference_requests_total": f"'Model: ' || coalesce({Q.label('model_name')}, '')",
    "ts_model_load_count": f"'Model: ' || coalesce({Q.label('model_name')}, '')",
})

SERVICE_HEALTH_STATUS_SQL = f"""
WITH s AS (
  SELECT {Q.SERIES} AS series, {Q.label('job')} AS job, ts, max(value) AS value
  FROM metric_samples WHERE metric = 'up' GROUP BY ALL
), last AS (
  SELECT series, job, arg_max(value, ts) AS value FROM s WHERE NOT {Q.NAN} GROUP BY ALL
), wanted AS (
  SELECT unnest(['flink_jobmanager', 'flink_taskmanager', 'kafka', 'torchserve', 'postgres']) AS job
)
SELECT w.job, l.series, l.value,
       CASE WHEN l.series IS NULL THEN 'unknown' WHEN l.value = 1 THEN 'running' ELSE 'down' END AS status
FROM wanted w LEFT JOIN last l USING (job)
"""

SERVICE_OUTAGES_SQL = f"""
WITH s AS (
  SELECT {Q.SERIES} AS series, {Q.label('job')} AS job, ts, max(value) <> 1 AS down
  FROM metric_samples WHERE metric = 'up' AND NOT {Q.NAN} GROUP BY ALL
), numbered AS (
  SELECT *, count(*) FILTER (WHERE NOT down) OVER (PARTITION BY series ORDER BY ts) AS ups,
         min(ts) FILTER (WHERE NOT down) OVER (
           PARTITION BY series ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS up_again
  FROM s
)
SELECT series, job, min(ts) AS started_at, any_value(up_again) AS ended_at, count(*) AS down_samples
FROM numbered WHERE down GROUP BY series, job, ups
"""

POSTGRES_TRANSACTION_RATES_SQL = f"""
WITH s AS (
  SELECT {Q.LABELS} AS labels, metric, {Q.SERIES} AS series, epoch_us(ts) AS t, max(value) AS value
  FROM metric_samples
  WHERE metric IN ('pg_stat_database_xact_commit', 'pg_stat_database_xact_rollback')
    AND {Q.label('datname')} = 'sensordata'
  GROUP BY ALL
), live AS (
  SELECT *, lag(t) OVER w AS prev_t, lag(value) OVER w AS prev_v
  FROM s WHERE NOT {Q.NAN} WINDOW w AS (PARTITION BY series ORDER BY t)
), per_step AS (
  SELECT l.*, {Q.GRID_START_US} + k * {Q.STEP_US} AS step_us
  FROM live l, range({Q.GRID_STEPS}) r(k)
  WHERE {Q.GRID_START_US} + k * {Q.STEP_US} >= l.t AND {Q.GRID_START_US} + k * {Q.STEP_US} < l.t + {Q.LOOKBACK_US}
), rates AS (
  SELECT labels, metric, step_us,
         sum(CASE WHEN prev_t > step_us - {Q.LOOKBACK_US}
                  THEN CASE WHEN value >= prev_v THEN value - prev_v ELSE value END END)
         / ((max(t) - min(t)) / 1e6) AS rate
  FROM per_step GROUP BY ALL HAVING count(*) >= 2
)
SELECT labels, make_timestamp(step_us) AS step_ts,
       max(rate) FILTER (WHERE metric = 'pg_stat_database_xact_commit') AS commit_rate,
       max(rate) FILTER (WHERE metric = 'pg_stat_database_xact_rollback') AS rollback_rate
FROM rates GROUP BY ALL
"""

RELABEL_JMX_BEANS_SQL = r"""
WITH b AS (
  SELECT *, split_part(bean, '<', 1) IN ('kafka.server', 'kafka.controller', 'kafka.network', 'kafka.log',
                                         'java.lang', 'java.nio') AS allowed
  FROM jmx_beans
), named AS (
  SELECT scrape_ts, instance, bean, value,
    CASE
      WHEN regexp_full_match(bean, 'kafka.(\w+)<type=(.+), name=(.+)><>([a-z-]+)')
        THEN 'kafka_' || regexp_extract(bean, '^kafka.(\w+)<type=(.+), name=(.+)><>([a-z-]+)$', 1) || '_'
                      || regexp_extract(bean, '^kafka.(\w+)<type=(.+), name=(.+)><>([a-z-]+)$', 4)
      WHEN regexp_full_match(bean, 'kafka.(\w+)<type=(.+)><>([a-z-]+)')
        THEN 'kafka_' || regexp_extract(bean, '^kafka.(\w+)<type=(.+)><>([a-z-]+)$', 1) || '_'
                      || regexp_extract(bean, '^kafka.(\w+)<type=(.+)><>([a-z-]+)$', 3)
      WHEN regexp_full_match(bean, 'java.lang<type=OperatingSystem><>(\w+)')
        THEN 'java_lang_OperatingSystem_' || regexp_extract(bean, '^java.lang<type=OperatingSystem><>(\w+)$', 1)
      WHEN regexp_full_match(bean, 'java.lang<type=Runtime><>Uptime') THEN 'java_lang_Runtime_Uptime'
    END AS raw_name,
    CASE
      WHEN regexp_full_match(bean, 'kafka.(\w+)<type=(.+), name=(.+)><>([a-z-]+)')
        THEN regexp_extract(bean, '^kafka.(\w+)<type=(.+), name=(.+)><>([a-z-]+)$', 2)
      WHEN regexp_full_match(bean, 'kafka.(\w+)<type=(.+)><>([a-z-]+)')
        THEN regexp_extract(bean, '^kafka.(\w+)<type=(.+)><>([a-z-]+)$', 2)
    END AS label_type,
    CASE
      WHEN regexp_full_match(bean, 'kafka.(\w+)<type=(.+), name=(.+)><>([a-z-]+)')
        THEN regexp_extract(bean, '^kafka.(\w+)<type=(.+), name=(.+)><>([a-z-]+)$', 3)
    END AS label_name
  FROM b WHERE allowed
)
SELECT scrape_ts, instance, bean, regexp_replace(lower(raw_name), '[^a-zA-Z0-9_:]', '_', 'g') AS metric,
       label_type, label_name, value
FROM named WHERE raw_name IS NOT NULL
"""

JMX_BROKER_TILES_SQL = f"""
WITH r AS ({RELABEL_JMX_BEANS_SQL}), live AS (
  SELECT instance, metric, label_type, label_name, scrape_ts, max(value) AS value
  FROM r WHERE NOT {Q.NAN} GROUP BY ALL
)
SELECT instance, metric, label_type, label_name, max(scrape_ts) AS scrape_ts, arg_max(value, scrape_ts) AS value
FROM live GROUP BY ALL
"""

STALE_SERIES_REPORT_SQL = f"""
WITH s AS (
  SELECT {Q.SERIES} AS series, metric, ts, max(value) AS value
  FROM metric_samples WHERE epoch_us(ts) <= {Q.GRID_END_US}
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY series ORDER BY ts DESC, {Q.NAN} DESC, value DESC) AS rn FROM s
)
SELECT series, metric, ts AS last_ts, value AS last_value,
  CASE WHEN {Q.NAN} THEN 'stale_marker'
       WHEN {Q.GRID_END_US} - epoch_us(ts) >= {Q.LOOKBACK_US} THEN 'silent'
       ELSE 'live' END AS status
FROM ranked WHERE rn = 1
"""
