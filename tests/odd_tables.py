"""Small, deliberately corrupted versions of all delivered tables, made up for the tests.

Values come from tiny pools, so ties, repeats and nulls are everywhere. One customer, one record,
one file and one job each hold about a third of their table.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from terrace.customers import CUSTOMERS, PLACEHOLDER_EMAIL
from terrace.plans.audit import RUN_COLUMNS
from terrace.plans.master_data import REVIEW_COLUMNS
from terrace.queries.other_entities import LINE_ITEMS, USER_EVENTS
from terrace.sources.deliveries import LINE_COLUMNS
from tests.building import FEED_COLUMNS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

_EXTRACT_COLUMNS = {"record_id": "bigint", **CUSTOMERS.columns}
_SCHEMAS = {
    "customer_extract": _EXTRACT_COLUMNS,
    "customer_increment": _EXTRACT_COLUMNS,
    "customer_refresh": _EXTRACT_COLUMNS,
    "customer_upserts": {**_EXTRACT_COLUMNS, "batch_date": "date"},
    "customer_cdc": FEED_COLUMNS,
    "customer_csv": LINE_COLUMNS,
    "run_audit": {"record_id": "bigint", **RUN_COLUMNS},
    "match_reviews": REVIEW_COLUMNS,
    "events": USER_EVENTS.columns,
    "lineitem": {
        **LINE_ITEMS.columns,
        "l_returnflag": "string",
        "l_discount": "double",
    },
    "orders": {
        "o_orderkey": "bigint",
        "o_custkey": "bigint",
        "o_orderstatus": "string",
        "o_orderdate": "timestamp_ntz",
        "o_orderpriority": "string",
    },
    "customer": {"c_custkey": "bigint", "c_nationkey": "int"},
    "nation": {"n_nationkey": "int", "n_name": "string"},
}

_UNIQUE_KEYS = {"orders": "o_orderkey", "customer": "c_custkey"}

_HOT_CUSTOMER = 7
_IDS = [None, -(2**63), 2**63 - 1, 3_000_000_000, *range(-3, 70)]
_NAMES = [
    None,
    "",
    "  ",
    "Ada",
    " Ada ",
    "ADA",
    "\tAda",
    "Zoé",
    "Zoé",
    'Al "Bo"',
    "Li, Jr.",
]
_EDGE_CASE_STRINGS = [
    "x" * 3000,
    "two\nlines",
    "cr\r\nlf",
    "back\\slash\\",
    "😀 ",
    "#1",
    "～",
]
_PLACES = [None, "", "Elm", "Elm", "elm ", "Oak", "Ålm"]
_TIMES = [
    None,
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    datetime(2026, 3, 8, 2, 30),
    datetime(2026, 3, 8, 2, 30, 0, 1),
    *(datetime(2026, 3, 5) + timedelta(hours=12 * step) for step in range(16)),
]
_NUMBERS = [None, -1.5, 0.0, 2.25, float("nan"), float("inf")]

_VALUE_POOLS = {
    "customer_id": _IDS,
    "first_name": _NAMES,
    "last_name": [None, "", "Quill", "Quill", *_EDGE_CASE_STRINGS],
    "city": _PLACES,
    "state": _PLACES,
    "country": _PLACES,
    "signup_date": [
        None,
        date(1, 1, 1),
        date(1970, 1, 1),
        date(2024, 2, 29),
        date(2099, 12, 31),
    ],
    "status": [None, "", "Active", " active ", "INACTIVE", "Active\t", "gelé"],
    "updated_at": _TIMES,
    "operation": [None, "", "X", "U\t", "I", " i", "U", "U", "U", "u ", "D", "d"],
    "batch_date": [date(2026, 3, day) for day in (6, 7, 8, 11)],
    "job_name": ["big", "big", "big", "Big", "big ", "a", "b", "c"],
    "dq_status": ["PASSED", "FAILED"],
    "reconciliation_status": ["PASSED", "FAILED"],
    "run_status": ["SUCCESS", "FAILED", "FAILED", "failed"],
    "run_timestamp": _TIMES[1:],
    **{
        name: [0, 1, 10, 10, 30, 31, 100]
        for name in RUN_COLUMNS
        if name.endswith("_count")
    },
    "left_customer_id": _IDS[1:],
    "right_customer_id": _IDS[1:],
    "same_person": [None, True, False],
    "user_id": _IDS[:12],
    "event_id": [1, 2],
    "ts": _TIMES[:3],
    "event_type": [None, "", "view", " View", "😀", "～"],
    "value": _NUMBERS,
    "props": _NAMES,
    "l_orderkey": range(25),
    "l_linenumber": [None, 1, 2, 3],
    "l_shipdate": _TIMES[:4],
    "l_extendedprice": _NUMBERS,
    "l_quantity": _NUMBERS,
    "l_discount": _NUMBERS,
    "c_nationkey": [None, 0, 1, 9],
    "n_nationkey": [None, 0, 1],
    "n_name": _PLACES,
    "l_returnflag": [None, "R", "R", "r", "N"],
    "o_orderkey": range(10, 400),
    "o_custkey": _IDS[:20],
    "c_custkey": _IDS[10:],
    "o_orderstatus": [None, "", "F", " o ", "P\t", "X"],
    "o_orderdate": _TIMES,
    "o_orderpriority": [None, "", "  ", "\t", "HIGH"],
}

_CSV_FIELD_POOLS = {
    "customer_id": [
        "",
        "+8",
        "-9",
        "007",
        " 5",
        "5 ",
        "1.0",
        "9223372036854775808",
        '"12"',
        "٣",
    ],
    "signup_date": [
        "",
        "0001-01-01",
        "0000-01-01",
        "2025-02-29",
        "2024-2-3",
        "2024-02-29 ",
    ],
    "updated_at": [
        "",
        "2026-03-08 24:00:00",
        "2026-03-08 23:59:60",
        "2026-03-08T02:30:00",
        "2026",
    ],
    "text": ["", '""', " ", " Ada ", '"Li, Jr."', '"Al \\"Bo\\", ok"', "é😀", "42"],
}


def _row(rng: random.Random, table: str, index: int) -> dict:
    row = {
        name: rng.choice(_VALUE_POOLS[name])
        for name in _SCHEMAS[table]
        if name in _VALUE_POOLS
    }
    if "email" in _SCHEMAS[table]:
        email = f"c{row['customer_id']}@mail.example"
        email_pool = [
            None,
            "",
            " ",
            "no-at-sign",
            PLACEHOLDER_EMAIL,
            email,
            email,
            email,
            f" {email.upper()}",
        ]
        shared_email = f"shared{rng.randrange(25)}@mail.example"
        row["email"] = shared_email if rng.random() < 0.08 else rng.choice(email_pool)
    return {**row, "record_id": index * 3 - 20, "review_id": index}


def _generate_feed(rng: random.Random, table: str, size: int) -> list[dict]:
    rows = [_row(rng, table, index) for index in range(size)]
    for row, source_row in zip(rng.sample(rows, size // 3), rows, strict=False):
        row["customer_id"] = _HOT_CUSTOMER
        row.update(
            {name: source_row[name] for name in rng.choice([(), CUSTOMERS.attributes])}
        )
    redelivered = [
        {**row, "record_id": row["record_id"] + 1}
        for row in rng.sample(rows, size // 5)
    ]
    timestamp_updates = [
        {**row, "record_id": row["record_id"] + 2, "updated_at": rng.choice(_TIMES)}
        for row in rng.sample(rows, size // 5)
    ]
    rows[0].update(
        customer_id=9, email="c9@mail.example", operation="U", updated_at=_TIMES[5]
    )
    return [
        *rows,
        *redelivered,
        *timestamp_updates,
        *rng.sample(rows, size // 5),
        *[rows[0]] * (size * 2 // 3),
    ]


def _generate_csv_lines(rng: random.Random) -> list[dict]:
    columns = list(CUSTOMERS.columns)
    headers = [
        columns,
        columns,
        columns[::-1],
        [f'"{name}"' for name in columns],
        [*columns, "loyalty_tier"],
        [name for name in columns if name != "state"],
        [name.replace("email", "e_mail") for name in columns],
        [name.upper() for name in columns],
        [*columns[:-1], "city"],
        [*columns, "city", ""],
        ["  "],
        None,
    ]

    def generate_field(name: str, is_dirty: bool) -> str:
        valid_values = {
            "customer_id": str(rng.randrange(40)),
            "signup_date": "2024-02-29",
            "updated_at": f"2026-03-08 0{rng.randrange(4)}:30:00",
        }
        if name in valid_values and not (is_dirty and rng.random() < 0.3):
            return valid_values[name]
        return rng.choice(_CSV_FIELD_POOLS.get(name, _CSV_FIELD_POOLS["text"]))

    lines = [{"file_id": 99, "line_no": 1, "line_text": ",".join(columns)}]
    for file_id, header in enumerate(headers):
        is_dirty = file_id != 1
        file_lines = [",".join(header or [])]
        for _ in range(120 if file_id == 0 else 20):
            fields = [
                generate_field(name.strip('"'), is_dirty) for name in header or columns
            ]
            variants = [fields] * 8 + [
                fields[:4],
                [*fields, "", "extra"],
                [""],
                ["  "],
                columns,
            ]
            file_lines.append(",".join(rng.choice(variants) if is_dirty else fields))
        numbered_lines = [
            (index * 2 - 1, text) for index, text in enumerate(file_lines, start=1)
        ]
        for line_no, text in numbered_lines[0 if header else 1 :]:
            lines.append({"file_id": file_id, "line_no": line_no, "line_text": text})
    return lines


def _write(output_dir: Path, table: str, rows: list[dict]) -> None:
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in _SCHEMAS[table].items()}
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), output_dir / f"{table}.parquet")


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    for table, columns in _SCHEMAS.items():
        if table == "customer_csv":
            rows = _generate_csv_lines(rng)
        elif "customer_id" in columns:
            rows = _generate_feed(rng, table, 450 if table == "customer_cdc" else 120)
        else:
            rows = [_row(rng, table, index) for index in range(200)]
        if key := _UNIQUE_KEYS.get(table):
            rows = list({row[key]: row for row in rows}.values())
        rng.shuffle(rows)
        _write(output_dir, table, rows)
    return str(output_dir)


def write_tables(output_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write all source tables, leaving those missing from ``rows_by_table`` empty."""
    for table in _SCHEMAS:
        _write(output_dir, table, rows_by_table.get(table, []))
    return str(output_dir)
