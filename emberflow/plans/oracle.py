"""Reference SQL of the jobs, by job name.

Each statement lives beside its job (``plans/<module>.py``) and reads the landed tables
registered as DuckDB views under their own names.
"""

from __future__ import annotations

from emberflow.plans import detection, history, images, ingest, monitoring, scoring

ORACLE_SQL: dict[str, str] = {
    "series_at_steps": monitoring.SERIES_AT_STEPS_SQL,
    "series_last_value": monitoring.SERIES_LAST_VALUE_SQL,
    "select_series": monitoring.SELECT_SERIES_SQL,
    "counter_rate": monitoring.COUNTER_RATE_SQL,
    "gpu_utilization_percent": monitoring.GPU_UTILIZATION_PERCENT_SQL,
    "series_legends": monitoring.SERIES_LEGENDS_SQL,
    "postgres_status_tiles": monitoring.POSTGRES_STATUS_TILES_SQL,
    "stream_throughput": monitoring.STREAM_THROUGHPUT_SQL,
    "series_count_by_label": monitoring.SERIES_COUNT_BY_LABEL_SQL,
    "heap_usage_overlay": monitoring.HEAP_USAGE_OVERLAY_SQL,
    "kafka_broker_tiles": monitoring.KAFKA_BROKER_TILES_SQL,
    "torchserve_tiles": monitoring.TORCHSERVE_TILES_SQL,
    "error_request_bands": monitoring.ERROR_REQUEST_BANDS_SQL,
    "postgres_row_changes": monitoring.POSTGRES_ROW_CHANGES_SQL,
    "broker_host_resources": monitoring.BROKER_HOST_RESOURCES_SQL,
    "kafka_topic_rates": monitoring.KAFKA_TOPIC_RATES_SQL,
    "flink_job_panels": monitoring.FLINK_JOB_PANELS_SQL,
    "stack_overview_panels": monitoring.STACK_OVERVIEW_PANELS_SQL,
    "service_health_status": monitoring.SERVICE_HEALTH_STATUS_SQL,
    "service_outages": monitoring.SERVICE_OUTAGES_SQL,
    "postgres_transaction_rates": monitoring.POSTGRES_TRANSACTION_RATES_SQL,
    "relabel_jmx_beans": monitoring.RELABEL_JMX_BEANS_SQL,
    "jmx_broker_tiles": monitoring.JMX_BROKER_TILES_SQL,
    "stale_series_report": monitoring.STALE_SERIES_REPORT_SQL,
    "duplicate_landing_report": ingest.DUPLICATE_LANDING_REPORT_SQL,
    "class_dictionary_rows": images.CLASS_DICTIONARY_ROWS_SQL,
    "inference_call_stats": scoring.INFERENCE_CALL_STATS_SQL,
    "model_call_delay": scoring.MODEL_CALL_DELAY_SQL,
    "stored_reading_conflicts": history.STORED_READING_CONFLICTS_SQL,
    "rules_over_stored_readings": detection.RULES_OVER_STORED_READINGS_SQL,
    "image_requests": images.IMAGE_REQUESTS_SQL,
}
