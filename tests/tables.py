"""Helpers for building test input tables. All hand-written rows, including the malformed ones, are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = float("nan"), float("inf")
NEW_YEAR = datetime(2025, 1, 1, tzinfo=UTC)
SPECIAL_CHARS_DATASET = "odd `set`.x"

NON_NULL_COLUMNS = {
    "census_people": ("person_id", "split_name"),
    "census_lines": ("line_id", "file_name", "line_no", "received_at"),
    "model_outputs": (
        "output_id",
        "run_id",
        "epoch_no",
        "phase",
        "batch_no",
        "task_name",
        "task_type",
    ),
    "customer_transactions": ("transaction_id", "received_at"),
    "legacy_customers": ("cust_id",),
    "dataset_catalog": ("dataset_name",),
    "column_catalog": ("dataset_name", "column_name", "ordinal"),
    "column_annotations": (
        "annotation_id",
        "annotated_at",
        "received_at",
        "dataset_name",
        "column_name",
    ),
    "schema_files": ("file_id", "saved_at", "file_path", "file_kind"),
    "feature_requirements": ("requirement_id", "dataset_name"),
    "question_log": ("question_id", "asked_at", "received_at", "dataset_name"),
    "stop_words": ("word",),
    "embeddings": ("vec_id",),
}
TABLES_ALLOWING_DUPLICATES = (
    "census_lines",
    "model_outputs",
    "customer_transactions",
    "column_annotations",
    "question_log",
)

_CENSUS_LINE_TEMPLATE = (
    "Company,HS-grad,Single,Care,Alone,Aveni,F,Valdoria,{},100,{},0,0,40,{}"
)
_BASE_MODEL_OUTPUT = {"run_id": 77, "epoch_no": 1, "phase": "val", "batch_no": 1}
_BASE_CATALOG_ENTRY = {
    "dataset_name": SPECIAL_CHARS_DATASET,
    "ordinal": 1,
    "related_columns": None,
}

# Each entry overrides fields in a copy of the table's first row, which is assigned a new ID.
EDGE_CASE_ROWS = {
    "census_people": [
        *[{"n_feature_0": age} for age in (0, 25, 30, 35, 45, 50, 60, 65, 100, 101)],
        {"c_feature_0": "Unknown", "c_feature_5": "Unknown", "target_col": 10},
        {
            "c_feature_0": "",
            "c_feature_2": 'it\'s \\ "odd"',
            "target_col": 2,
            "split_name": "test",
        },
        {"c_feature_7": "\U0001f600", "c_feature_3": "～", "split_name": "Train"},
        {"c_feature_7": "～", "n_feature_3": 2**31 - 1, "n_feature_4": 2**31 - 1},
    ],
    "census_lines": [
        {"line_text": text}
        for text in (
            _CENSUS_LINE_TEMPLATE.format(16, 21, "01"),
            _CENSUS_LINE_TEMPLATE.format("\t100 ", "?", "-0\r"),
            _CENSUS_LINE_TEMPLATE.format("", 22, 1),
            _CENSUS_LINE_TEMPLATE.format("+40", 9, 1),
            _CENSUS_LINE_TEMPLATE.format("1234567890", 9, 1),
            _CENSUS_LINE_TEMPLATE.format("٤٠", 9, 1),
            _CENSUS_LINE_TEMPLATE.format(40, 9, "1\n"),
            _CENSUS_LINE_TEMPLATE.format(40, 9, "1,"),
            " c_feature_0\r",
            "," * 14,
            "",
        )
    ],
    "model_outputs": [
        *[
            _BASE_MODEL_OUTPUT
            | {
                "task_name": "b",
                "task_type": "binary",
                "y_true": label,
                "outputs": outputs,
            }
            for label, outputs in [
                (1, [0.0]),
                (0, [-0.0]),
                (0, [800.0]),
                (1, [-800.0, 3.0]),
                (1, [1.0, None]),
            ]
        ],
        *[
            _BASE_MODEL_OUTPUT
            | {
                "task_name": "c",
                "task_type": "categorical",
                "y_true": label,
                "outputs": outputs,
            }
            for label, outputs in [
                (1, [5.0, 5.0]),
                (0, [-800.0, 800.0]),
                (0.5, [1.0]),
                (1e30, [1.0]),
                (0, [-INF, 1]),
            ]
        ],
        _BASE_MODEL_OUTPUT
        | {
            "task_name": "c",
            "task_type": "regression",
            "y_true": INF,
            "outputs": [1.0],
        },
        _BASE_MODEL_OUTPUT
        | {"task_name": "x", "task_type": "Binary", "y_true": 1, "outputs": [1.0]},
    ],
    "customer_transactions": [
        *[
            {
                "customer_id": -7,
                "transaction_date": NEW_YEAR
                + timedelta(hours=hours, microseconds=micros),
            }
            for hours, micros in [(0, -1), (0, 0), (0, 0), (720, 0), (720, 1)]
        ],
        {
            "customer_id": -8,
            "transaction_date": None,
            "transaction_amount_usd": None,
            "customer_segment": "Unknown",
        },
        {
            "customer_region": "Nil",
            "customer_segment": "Lone",
            "transaction_amount_usd": Decimal(0),
            "memo": " \t",
        },
        {"memo": "a b\x0bc", "income_annual_usd": 2**31 - 1},
    ],
    "legacy_customers": [
        *[
            {"f1": age}
            for age in (
                "041",
                "+41",
                "41.",
                ".5e2",
                "4.1e1\n",
                "NaN",
                "41d",
                "1e999",
                ".",
                "0x1p3",
            )
        ],
        {
            "var_2": Decimal("-2.50"),
            "fx": Decimal(1),
            "ccy": "Lone",
            "tags": [None],
            "bal_hist": [INF, None],
        },
        {
            "var_2": Decimal("999999999999.99"),
            "fx": Decimal("9999.999999"),
            "natid": " é",
        },
        {"var_2": Decimal(0), "fx": Decimal(1), "tags": [], "bal_hist": []},
    ],
    "dataset_catalog": [
        {
            "dataset_name": SPECIAL_CHARS_DATASET,
            "description": "100% <odd>",
            "business_domain": "retail",
        }
    ],
    "column_catalog": [
        _BASE_CATALOG_ENTRY
        | {
            "column_name": "a.b",
            "stype": "categorical",
            "categories": ["", None, "x y", "x y"],
        },
        _BASE_CATALOG_ENTRY
        | {
            "column_name": "A.b",
            "stype": "categorical",
            "categories": ["  "],
            "description": '"x"\n\\%s',
        },
        _BASE_CATALOG_ENTRY
        | {
            "column_name": "cost`; --",
            "stype": "numerical",
            "description": "Cost paid",
            "valid_min": NAN,
        },
        _BASE_CATALOG_ENTRY
        | {
            "column_name": "",
            "description": "",
            "business_meaning": "Guides  SPENDING, plans",
        },
        _BASE_CATALOG_ENTRY
        | {
            "column_name": "*",
            "description": "star",
            "business_meaning": "misguides overspending, often",
        },
        _BASE_CATALOG_ENTRY
        | {
            "column_name": "ok\n",
            "stype": "timestamp",
            "valid_min": -0.001,
            "valid_max": 2.675,
        },
        _BASE_CATALOG_ENTRY
        | {
            "column_name": "x" * 70,
            "valid_min": -1e20,
            "valid_max": INF,
            "examples": [None],
        },
        _BASE_CATALOG_ENTRY
        | {
            "column_name": "up",
            "related_columns": ["down", "down", "up", None, "gone"],
        },
        _BASE_CATALOG_ENTRY
        | {
            "column_name": "down",
            "related_columns": ["up", "*"],
            "valid_min": -0.125,
            "valid_max": 1e20,
        },
    ],
    "column_annotations": [
        {
            "dataset_name": "new",
            "column_name": name,
            "annotated_at": NEW_YEAR,
            "stype": stype,
            "purpose": None,
        }
        for name, stype in [
            ("b", "numerical"),
            ("a", "timestamp"),
            ("b", "categorical"),
            ("b", "Numerical"),
        ]
    ],
    "feature_requirements": [
        {"concept": "o'neil 2nd-ÉTAGE"},
        {"subject_area": "", "concept": "", "granularity": "", "value_type": ""},
        {"subject_area": "a", "concept": "paid", "business_purpose": "x" * 20},
        {"subject_area": "A", "concept": "PAID", "business_purpose": "x" * 20},
        {"subject_area": "a", "concept": "paid", "business_purpose": "\U0001f600" * 19},
    ],
    "question_log": [
        {"dataset_name": SPECIAL_CHARS_DATASET, "question_text": text}
        for text in (
            "TOTAL cost by X Y last year",
            "top cost`; -- this year'; DROP TABLE t",
            "été VS hiver vs  spring; recompare a and b",
            "star",
            "y" * 3000 + "x" * 70 + "z",
            "x" * 69,
        )
    ],
    "embeddings": [
        {"embedding": values}
        for values in ([], [1.0], [NAN] * 64, [None] * 64, [0.5] * 64, [0.5] * 64)
    ],
}


def read_rows(data_dir: str, table_name: str) -> pa.Table:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet"))


def add_file(data_dir: str | Path, table_name: str, table: pa.Table) -> None:
    """Append a Parquet part file to a table's directory, as an ingestion job would."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def write_edge_case_tables(source_dir: str, output_dir: Path) -> None:
    rng = random.Random(7)
    for table_name, non_null_cols in NON_NULL_COLUMNS.items():
        table = read_rows(source_dir, table_name)
        rows, key_col = table.to_pylist(), non_null_cols[0]
        new_ids = (
            {key_col: 2**60 + offset} if key_col.endswith("_id") else {}
            for offset in range(100)
        )
        edge_rows = [
            rows[0] | new_id | overrides
            for new_id, overrides in zip(new_ids, EDGE_CASE_ROWS.get(table_name, []))
        ]
        rows_by_key = {}
        for row in rows:
            null_overrides = {
                field: None
                for field in row
                if field not in non_null_cols and rng.random() < 0.03
            }
            skewed_key = (
                {"customer_id": rows[0]["customer_id"]}
                if "customer_id" in row and rng.random() < 0.33
                else {}
            )
            rows_by_key.setdefault(
                tuple(row[field] for field in non_null_cols),
                row | null_overrides | skewed_key,
            )
        rows = [*rows_by_key.values(), *edge_rows]
        if table_name in TABLES_ALLOWING_DUPLICATES:
            rows += rng.sample(rows, len(rows) // 10) + [rows[3]] * (len(rows) // 3)
        rng.shuffle(rows)
        for part in range(3):
            add_file(
                output_dir,
                table_name,
                pa.Table.from_pylist(rows[part::3], table.schema),
            )
