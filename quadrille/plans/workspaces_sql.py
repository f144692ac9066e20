"""DuckDB SQL equivalents of the plans in :mod:`quadrille.plans.workspaces`."""

NUMBER_TYPES = "('UBIGINT', 'BIGINT', 'DOUBLE')"


def json_number_sql(path: str) -> str:
    return f"if(json_type(document, '{path}') IN {NUMBER_TYPES}, TRY_CAST(document ->> '{path}' AS DOUBLE), NULL)"


def json_string_sql(path: str) -> str:
    return f"if(json_type(document, '{path}') = 'VARCHAR', document ->> '{path}', NULL)"


def json_object_sql(text: str) -> str:
    return f"if(json_type(TRY_CAST({text} AS JSON)) = 'OBJECT', TRY_CAST({text} AS JSON), NULL)"


_CURRENT_FILES = """(
SELECT *, count(DISTINCT upload_id) OVER (PARTITION BY workspace_id, file_path) AS upload_count FROM workspace_files
QUALIFY row_number() OVER (PARTITION BY workspace_id, file_path ORDER BY written_at DESC, upload_id DESC) = 1)"""

METADATA_DOCUMENTS = rf"""(
SELECT *, split_part(file_path, '/', 2) AS problem, {json_object_sql("file_text")} AS document,
       if(json_type(document, '$.metrics') = 'OBJECT',
          list_zip(json_keys(document, '$.metrics'), json_extract(document, '$.metrics.*')), NULL) AS metrics
FROM {_CURRENT_FILES}
WHERE regexp_full_match(
    file_path, 'checkpoints/(credit_risk|fraud_detection|price_prediction|demand_forecasting)/metadata\.json'))"""

METRIC_LINES_SQL = rf"""
WITH files AS (
    SELECT workspace_id, file_path[9:-13] AS problem,
           list_filter(regexp_split_to_array(file_text, '\r?\n')[2:], lambda line: line != '') AS lines
    FROM {_CURRENT_FILES} WHERE regexp_full_match(file_path, 'results/[^/]*_metrics\.csv')),
lines AS (
    SELECT workspace_id, problem, generate_subscripts(lines, 1) AS metric_no,
           regexp_extract(unnest(lines), '^("(?:[^"]|"")*"|[^,]*),?("[^"]*"|[^,]*)', ['name', 'value']) AS fields
    FROM files)
SELECT workspace_id, problem, metric_no,
       nullif(if(fields.name LIKE '"%"', replace(fields.name[2:-2], '""', '"'), fields.name), '') AS metric,
       list_filter([TRY_CAST(trim(fields.value, '"') AS DOUBLE)], lambda x: isfinite(x))[1] AS metric_value
FROM lines"""

MODEL_CATALOG_SQL = f"""
SELECT workspace_id, problem, {json_string_sql("$.model_type")} AS model_type,
       TRY_CAST({json_string_sql("$.timestamp")} || 'Z' AS TIMESTAMPTZ) AS trained_at,
       {json_number_sql("$.training_time_seconds")} AS training_time_seconds, {json_string_sql("$.config_file")} AS config_file,
       {json_number_sql("$.hyperparameters.learning_rate")} AS learning_rate,
       list_transform(coalesce(metrics, []), lambda entry: entry[1]) AS metric_names,
       list_transform(coalesce(metrics, []),
           lambda entry: if(json_type(entry[2]) IN {NUMBER_TYPES}, TRY_CAST(entry[2] AS DOUBLE), NULL)) AS metric_values
FROM {METADATA_DOCUMENTS} WHERE document IS NOT NULL"""

_DASHBOARD_METRIC_COLUMNS = ", ".join(
    f"shown[{n}][1] AS metric_{n}, shown[{n}][2]::DOUBLE AS value_{n}"
    for n in range(1, 5)
)
MODEL_DASHBOARD_SQL = f"""
SELECT workspace_id,
       array_to_string(list_transform(split(problem, '_'), lambda word: upper(word[1]) || word[2:]), ' ')
           AS model_label,
       coalesce({json_string_sql("$.model_type")}, 'N/A') AS model_type,
       printf('%.1fs', coalesce({json_number_sql("$.training_time_seconds")}, 0)) AS training_time, {_DASHBOARD_METRIC_COLUMNS}
FROM (SELECT *, list_filter(metrics, lambda entry: json_type(entry[2]) = 'DOUBLE') AS shown FROM {METADATA_DOCUMENTS})
WHERE document IS NOT NULL"""

FRAUD_THRESHOLDS_SQL = f"""
SELECT workspace_id,
       CASE WHEN problem IS NULL THEN 'no_checkpoint' WHEN metrics IS NULL THEN 'unreadable'
            WHEN stated IS NULL THEN 'default' ELSE 'metadata' END AS threshold_source,
       if(threshold_source = 'default', 0.18, stated) AS anomaly_threshold
FROM (SELECT DISTINCT workspace_id FROM workspace_files)
LEFT JOIN (SELECT *, {json_number_sql("$.metrics.anomaly_threshold")} AS stated
           FROM {METADATA_DOCUMENTS} WHERE problem = 'fraud_detection') USING (workspace_id)"""
