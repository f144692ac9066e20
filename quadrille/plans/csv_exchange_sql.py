"""DuckDB reference queries for :mod:`quadrille.plans.csv_exchange`."""

from quadrille.sources.schemas import DEMAND, HOMES, LOANS, TRANSACTIONS, Dataset

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^,"]*'
_TYPE_CHECKS = {
    "string": "true",
    "bigint": r"regexp_full_match({0}, '[+-]?\d+') AND TRY_CAST({0} AS BIGINT) IS NOT NULL",
    "double": r"regexp_full_match({0}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST({0} AS DOUBLE))",
    "date": r"regexp_full_match({0}, '\d\d\d\d-\d\d-\d\d') AND TRY_CAST({0} AS DATE) IS NOT NULL",
}


def _typed_lines(dataset: Dataset) -> str:
    header_names = {name: name.removeprefix("demand_") for name in dataset.columns}
    raw_fields = {
        name: f"nullif(fields[list_position(header, '{header_name}')], '')"
        for name, header_name in header_names.items()
    }
    type_checks = [
        f"({raw_fields[name]} IS NULL OR {_TYPE_CHECKS[data_type].format(raw_fields[name])})"
        for name, data_type in dataset.columns.items()
    ]
    typed_columns = [
        f"if(status = 'ok', TRY_CAST({raw_fields[name]} AS {data_type}), NULL) AS {name}"
        for name, data_type in dataset.columns.items()
    ]
    return f"""
WITH lines AS (
    SELECT *, if(regexp_full_match(line_text || ',', '(({_FIELD_PATTERN}),)+'),
                 list_transform(regexp_extract_all(line_text || ',', '({_FIELD_PATTERN}),', 1),
                                lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)),
                 NULL) AS fields
    FROM raw_csv_lines WHERE dataset = '{dataset.name}')
SELECT file_id, line_no,
       CASE WHEN NOT coalesce(list_has_all(header, {list(header_names.values())}), false) THEN 'bad_header'
            WHEN len(fields) IS DISTINCT FROM len(header) THEN 'bad_shape'
            WHEN {" AND ".join(type_checks)} THEN 'ok' ELSE 'bad_value' END AS status,
       {", ".join(typed_columns)}
FROM lines LEFT JOIN (SELECT file_id, fields AS header FROM lines WHERE line_no = 1) USING (file_id)
WHERE line_no != 1 AND line_text != ''"""


TYPED_LOAN_LINES_SQL = _typed_lines(LOANS)
TYPED_TRANSACTION_LINES_SQL = _typed_lines(TRANSACTIONS)
TYPED_HOME_LINES_SQL = _typed_lines(HOMES)
TYPED_DEMAND_LINES_SQL = _typed_lines(DEMAND)
EXPORTED_TRANSACTIONS_SQL = "SELECT * FROM card_transactions"
