"""A copy of the test tables with awkward values sprinkled in, all of them made up for the tests."""

import math
import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_NUMBERS = [
    None,
    "",
    " ",
    "NaN",
    "-Infinity",
    "1e999",
    "7d",
    "0x1p3",
    "1-2",
    "e",
    "\t5",
    "5\n",
    "+.5",
    "5.",
    " 1E2 ",
]
_WORDS = [
    None,
    "",
    " ",
    "NA",
    "null",
    "ALL",
    "ａ",
    "🎁",
    "é",
    "it's",
    'a "b"\\',
    "line\r\nbreak",
    "${x}",
]
_SCORES = [None, math.nan, 0.0, -0.0, 0.05, -0.05]
_TIMES = [
    None,
    " 2024-01-01 10:00:00",
    "2024-03-10 02:30:00",
    "2024-02-30 10:00:00",
    "2024-1-1 1:00:00",
]
_CODES = [None, 7]
EDGE_CASE_VALUES = {
    "order_lines": {
        "order_date": [
            None,
            "1-07-2024",
            "31-06-2024",
            "01-07-2024\n",
            "29-02-2024",
            "01-07-+2024",
            " 04-10-1999",
        ],
        "store_code": ["GLOBAL", *_WORDS],
        "sales_region": _WORDS,
        "category": _WORDS,
        "product_name": _WORDS,
        "sales_amount": _NUMBERS,
    },
    "feature_store": {"y": [0.0, -250.0, 1e-7]},
    "forecast_log": {
        "yhat": [0.0, -1e6],
        "model_version": ["", "XGB_v1", "xgb_v1 "],
        "created_at": [
            datetime(2024, 3, 10, 2, 30),
            datetime(2025, 1, 1, 23, 59, 59, 999_999),
        ],
    },
    "metric_log": {
        "series_id": _WORDS[1:],
        "run_id": _WORDS[1:],
        "mae": _SCORES,
        "mape": _SCORES,
    },
    "subscribers": {
        "tenure": [None, -1],
        "monthly_charges": [None, math.nan, 1e8],
        "total_charges": _NUMBERS,
        "plan_type": _WORDS,
        "paperless": [None],
        "churn": _WORDS,
    },
    "invoice_lines": {
        "invoice": [None, "", " ", "C", "c1", " C1"],
        "description": _WORDS,
        "quantity": [None, 0, -1],
        "invoice_date": _TIMES,
        "price": [None, math.nan, 0.0, -7.5],
        "customer_id": [None, -1, 2**63 - 1],
    },
    "exposures": {
        "customer_id": [None],
        "f0": _NUMBERS,
        "f7": _NUMBERS,
        "treatment": _CODES,
        "conversion": _CODES,
    },
    "churn_feed": {"p_churn": [0.0, 1.0]},
    "clv_feed": {"clv": [0.0, -40.0]},
    "uplift_feed": {"uplift": _SCORES[2:]},
    "scored_users": {"p_churn": _SCORES, "clv": [*_SCORES, -40.0], "uplift": _SCORES},
    "holdout_scores": {"logit_score": [0.0, 1.0, 1e-300], "xgb_score": [0.0, 1.0]},
}
_TABLES_ALLOWING_DUPLICATES = (
    "order_lines",
    "forecast_log",
    "metric_log",
    "invoice_lines",
)


def write_edge_case_tables(source_dir: str, target_dir: Path) -> str:
    """Copy the tables, replacing 1 in 30 values of each listed column with an edge case.

    Tables that allow duplicates are also skewed by repeating one row until it makes up a third of the table.
    """
    rng = random.Random(11)
    for name, values_by_column in EDGE_CASE_VALUES.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()
        hot_row = dict(rows[len(rows) // 2])
        for column, values in values_by_column.items():
            for row in rng.sample(rows, len(rows) // 30):
                row[column] = rng.choice(values)
        if name in _TABLES_ALLOWING_DUPLICATES:
            rows += [hot_row] * (len(rows) // 2)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
    return str(target_dir)
