"""Explicit schemas for the four datasets and their supporting tables. Schemas are never inferred."""

from collections.abc import Mapping
from dataclasses import dataclass

CREDIT_RISK = "credit_risk"
FRAUD_DETECTION = "fraud_detection"
PRICE_PREDICTION = "price_prediction"
DEMAND_FORECASTING = "demand_forecasting"
PROBLEMS = (CREDIT_RISK, FRAUD_DETECTION, PRICE_PREDICTION, DEMAND_FORECASTING)


def to_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True)
class Dataset:
    """Dataset definition for one problem. ``name`` is the base name of its CSV files."""

    problem: str
    name: str
    table: str
    key: str
    columns: Mapping[str, str]
    label: str

    @property
    def inputs(self) -> dict[str, str]:
        """Raw model input columns and their types, in schema order."""
        return {
            name: data_type
            for name, data_type in self.columns.items()
            if name != self.label
        }

    @property
    def schema(self) -> str:
        return to_ddl({self.key: "bigint", **self.columns})


LOANS = Dataset(
    problem=CREDIT_RISK,
    name="credit_risk",
    table="loans",
    key="loan_id",
    label="is_default",
    columns={
        "age": "bigint",
        "annual_income": "double",
        "credit_score": "bigint",
        "num_open_accounts": "bigint",
        "payment_history_pct": "double",
        "debt_to_income_ratio": "double",
        "employment_years": "double",
        "loan_amount": "double",
        "is_default": "bigint",
    },
)
TRANSACTIONS = Dataset(
    problem=FRAUD_DETECTION,
    name="fraud_transactions",
    table="card_transactions",
    key="txn_id",
    label="is_fraud",
    columns={
        "transaction_amount": "double",
        "merchant_category": "string",
        "hour_of_day": "bigint",
        "day_of_week": "bigint",
        "distance_from_home": "double",
        "is_online": "bigint",
        "card_age_days": "bigint",
        "num_transactions_last_hour": "bigint",
        "amount_vs_avg_ratio": "double",
        "is_fraud": "bigint",
    },
)
HOMES = Dataset(
    problem=PRICE_PREDICTION,
    name="housing",
    table="homes",
    key="home_id",
    label="price",
    columns={
        "square_feet": "bigint",
        "bedrooms": "bigint",
        "bathrooms": "bigint",
        "year_built": "bigint",
        "lot_size_sqft": "bigint",
        "garage_spaces": "bigint",
        "has_pool": "bigint",
        "neighborhood_tier": "bigint",
        "proximity_to_city_center": "double",
        "price": "bigint",
    },
)
DEMAND = Dataset(
    problem=DEMAND_FORECASTING,
    name="daily_demand",
    table="daily_demand",
    key="report_id",
    label="demand",
    columns={
        "demand_date": "date",
        "product_category": "string",
        "demand": "bigint",
        "is_holiday": "bigint",
    },
)
DATASETS = {
    dataset.problem: dataset for dataset in (LOANS, TRANSACTIONS, HOMES, DEMAND)
}

# Maps column names to their CSV header names where the two differ.
CSV_COLUMN_NAMES = {"demand_date": "date"}

TABLE_SCHEMAS = {
    LOANS.table: LOANS.schema,
    TRANSACTIONS.table: TRANSACTIONS.schema,
    HOMES.table: HOMES.schema,
    DEMAND.table: f"{DEMAND.schema}, reported_at timestamp",
    "scoring_requests": "request_id bigint, received_at timestamp, route string, body string",
    "raw_csv_lines": "file_id bigint, dataset string, line_no bigint, line_text string",
    "metric_log": (
        "run_id bigint, seq bigint, problem string, metric string, metric_value double, epoch_no bigint,"
        " logged_at timestamp"
    ),
    "workspace_files": (
        "upload_id bigint, workspace_id bigint, file_path string, written_at timestamp, file_text string"
    ),
    "eval_pairs": "pair_id bigint, eval_id bigint, problem string, data_split string, y_true double, y_score double",
    "forecast_log": (
        "forecast_id bigint, model_version string, product_category string, origin_date date,"
        " scaled_values array<double>"
    ),
    "checkpoint_trees": (
        "problem string, tree_no bigint, node_no bigint, feature_name string, threshold double, left_no bigint,"
        " right_no bigint, leaf_value double, node_rows bigint"
    ),
    "checkpoint_tensors": "problem string, tensor_name string, row_no bigint, weights array<double>",
    "label_codes": "column_name string, value string, code bigint",
    "standard_scaler": "column_no bigint, column_name string, mean double, deviation double",
    "product_scalers": "product_category string, min_demand bigint, max_demand bigint",
}
