"""DuckDB SQL equivalents of the final tables produced by :mod:`quadrille.streaming.tracking`."""

from quadrille.plans.requests_sql import VALIDATED_REQUESTS
from quadrille.plans.runs_sql import LOG_ENTRIES
from quadrille.plans.series_sql import LATEST_REPORTS
from quadrille.plans.workspaces_sql import (
    METADATA_DOCUMENTS,
    json_number_sql,
    json_string_sql,
)

DEMAND_HISTORY_SQL = f"""
SELECT product_category, demand_date, demand, is_holiday, report_id, reported_at FROM {LATEST_REPORTS}"""

CURRENT_METRICS_SQL = f"""
SELECT run_id, metric, max(seq) AS last_seq, last(entry.metric_value ORDER BY seq) AS metric_value,
       last(epoch_no ORDER BY seq) AS epoch_no, min(entry.metric_value) AS lowest_value
FROM {LOG_ENTRIES} AS entry GROUP BY run_id, metric"""

CHECKPOINT_REGISTRY_SQL = f"""
SELECT workspace_id, problem, upload_id, written_at, upload_count, document IS NOT NULL AS is_readable,
       {json_string_sql("$.model_type")} AS model_type, {json_number_sql("$.training_time_seconds")} AS training_time_seconds
FROM {METADATA_DOCUMENTS}"""

REQUEST_OUTCOMES_SQL = f"""
SELECT to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start,
       if(status = 'unknown_route', 'unknown', route) AS route, count(*) AS request_count,
       count(*) FILTER (status = 'ok') AS valid_count, request_count - valid_count AS rejected_count,
       count(*) FILTER (status = 'ok' AND len(defaulted_fields) > 0) AS defaulted_count
FROM {VALIDATED_REQUESTS} GROUP BY 1, 2"""

STORED_LOG_SQL = "SELECT DISTINCT * FROM metric_log"
