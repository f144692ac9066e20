"""DuckDB SQL equivalents of the plans in :mod:`quadrille.plans.runs`."""

LOG_ENTRIES = """(
SELECT DISTINCT * REPLACE (if(isfinite(metric_value), metric_value, NULL) AS metric_value) FROM metric_log)"""

_RUNS = """(
SELECT run_id, arg_min(problem, seq) AS problem, min(logged_at) AS started_at, max(logged_at) AS finished_at
FROM metric_log GROUP BY run_id)"""

LATEST_METRICS_SQL = f"""
SELECT run_id, metric, row_number() OVER (PARTITION BY run_id ORDER BY min(seq)) AS metric_no,
       last(metric_value ORDER BY seq) AS metric_value, last(epoch_no ORDER BY seq) AS epoch_no,
       count(*) AS times_logged
FROM {LOG_ENTRIES} GROUP BY run_id, metric"""

FIRST_METRICS_SQL = f"""
SELECT run_id, place AS metric_no, metric, metric_value
FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY metric_no) AS place
      FROM ({LATEST_METRICS_SQL}) WHERE metric != 'train_loss' AND metric_value IS NOT NULL)
WHERE place <= 3"""

EARLY_STOPPING_SQL = f"""
WITH epochs AS (
    SELECT run_id, problem, epoch_no, last(metric_value ORDER BY seq) AS loss
    FROM {LOG_ENTRIES}
    WHERE metric = 'train_loss' AND epoch_no IS NOT NULL AND problem IN ('fraud_detection', 'demand_forecasting')
    GROUP BY ALL),
judged AS (
    SELECT *, row_number() OVER curve AS place,
           loss < coalesce(min(loss) OVER (curve ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 'inf') AS improves
    FROM epochs WINDOW curve AS (PARTITION BY run_id, problem ORDER BY epoch_no)),
walked AS (
    SELECT run_id, problem, epoch_no AS stop_epoch,
           place - coalesce(max(place) FILTER (improves) OVER curve, 0) >= if(problem = 'fraud_detection', 5, 10)
               AS stopped_early,
           max(epoch_no) FILTER (improves) OVER curve AS best_epoch, min(loss) OVER curve AS best_loss,
           loss AS last_loss
    FROM judged WINDOW curve AS (PARTITION BY run_id, problem ORDER BY epoch_no))
SELECT * FROM walked
QUALIFY row_number() OVER (
    PARTITION BY run_id, problem ORDER BY stopped_early DESC, if(stopped_early, stop_epoch, -stop_epoch)) = 1"""

LATEST_RESULTS_SQL = f"""
SELECT problem, metric, run_id, metric_no, metric_value
FROM (SELECT * FROM {_RUNS} QUALIFY row_number() OVER (PARTITION BY problem ORDER BY finished_at DESC, run_id DESC) = 1)
JOIN ({LATEST_METRICS_SQL}) USING (run_id)"""

RUN_METADATA_SQL = f"""
SELECT run_id, problem, finished_at,
       round_even((epoch_us(finished_at) - epoch_us(started_at)) / 1e5, 0) / 10 AS training_time_seconds,
       'configs/' || problem || '.yaml' AS config_file,
       list(metric ORDER BY metric_no) AS metric_names, list(metric_value ORDER BY metric_no) AS metric_values
FROM {_RUNS} JOIN ({LATEST_METRICS_SQL}) USING (run_id) GROUP BY ALL"""
