"""Builders for small retail test datasets. All rows, including malformed text, are synthetic."""

import csv
import io
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillroll.schemas import HEADER_LINE, LABEL_COLUMNS, ORDER_COLUMNS

_RAW_ORDER_FIELDS = [(name, pa.string()) for name in ORDER_COLUMNS]
ARROW_SCHEMAS = {
    "raw_orders": pa.schema(_RAW_ORDER_FIELDS),
    "order_csv_lines": pa.schema(
        {"file_id": pa.int64(), "line_no": pa.int64(), "line_text": pa.string()}
    ),
    "order_ledger": pa.schema(
        dict(_RAW_ORDER_FIELDS)
        | {
            "order_date": pa.date32(),
            "sales": pa.decimal128(10, 2),
            "profit": pa.decimal128(10, 2),
        }
        | dict.fromkeys(["quantity", "order_year", "order_month"], pa.int32())
    ),
    "order_feed": pa.schema(
        [("feed_id", pa.int64()), ("sent_at", pa.timestamp("us")), *_RAW_ORDER_FIELDS]
    ),
    "score_requests": pa.schema(
        {"request_id": pa.int64(), "requested_at": pa.timestamp("us")}
        | dict.fromkeys(["region", "category", "quantity", "profit"], pa.string())
    ),
}

# The last two sort one way by code point and the other way in UTF-16.
EDGE_CASE_STRINGS = [
    "",
    " ",
    "north",
    "North ",
    'a,"b"\\',
    "it's ${x}",
    "e\u0301",
    "\uff21",
    "\U0001f600",
]
EDGE_CASE_NUMBERS = [
    "0",
    "-0",
    "-4.5",
    " 3",
    "3.0",
    "+3.",
    ".5",
    "1E+02",
    "1.005",
    "2.675",
    "1e-400",
]
INVALID_NUMBERS = [
    "",
    " ",
    "NaN",
    "inf",
    "1e999",
    "$5",
    "1,250",
    "2d",
    "3\n",
    "\t3",
    "0x1p3",
    "\u0663",
]
EDGE_CASE_DATES = [
    "2024-02-29",
    "2023-02-29",
    "0000-01-01",
    "2024-6-1",
    " 2024-06-01",
    "2024-06-01\n",
]


def write_parquet_file(path: Path, table: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, ARROW_SCHEMAS[table]), path)


def write_tables(folder: Path, **rows: list[dict]) -> str:
    for table in ARROW_SCHEMAS:
        write_parquet_file(folder / f"{table}.parquet", table, rows.get(table, []))
    return str(folder)


def make_raw_order(**overrides) -> dict:
    defaults = [
        "A-1",
        "2024-03-05",
        "North",
        "Garden",
        "Tools",
        "Spade",
        "10",
        "2",
        "1",
    ]
    return dict(zip(ORDER_COLUMNS, defaults)) | overrides


def make_ledger_row(**overrides) -> dict:
    row = (
        make_raw_order(
            order_date=date(2024, 3, 5), quantity=1, order_year=2024, order_month=3
        )
        | overrides
    )
    for name in ("sales", "profit"):
        if row[name] is not None:
            row[name] = Decimal(f"{float(row[name]):.2f}")
    return row


def make_feed_message(feed_id: int, minute: int = 0, **overrides) -> dict:
    return make_raw_order(
        feed_id=feed_id,
        sent_at=datetime(2026, 7, 1) + timedelta(minutes=minute),
        **overrides,
    )


def make_prediction_request(request_id: int, **overrides) -> dict:
    defaults = {"region": "North", "category": "Garden", "quantity": "2", "profit": "5"}
    return (
        {"request_id": request_id, "requested_at": datetime(2026, 5, 4, 9)}
        | defaults
        | overrides
    )


def csv_line(order: dict, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(
        [order[name] for name in ORDER_COLUMNS]
    )
    return buffer.getvalue().removesuffix("\r\n")


def make_csv_line_rows(file_id: int, lines: list[str | None]) -> list[dict]:
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, start=1)
    ]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate a few hundred rows per table, with about 20% null or edge-case values."""
    rng = random.Random(seed)

    def maybe_inject_edge_case(value, edge_cases: list):
        return rng.choice([None, None, *edge_cases]) if rng.random() < 0.2 else value

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 8) + [rows[0]] * (len(rows) // 3)
        return rng.sample(rows, len(rows))

    def generate_date() -> date:
        return date(2021, 1, 1) + timedelta(days=rng.randrange(1400))

    def generate_labels() -> dict:
        return {
            "order_id": maybe_inject_edge_case(
                f"A-{rng.randrange(400)}", ["", "a-1", "A-1" + " " * 17]
            ),
            **{
                name: maybe_inject_edge_case(
                    f"{name} {rng.randrange(4)}", EDGE_CASE_STRINGS
                )
                for name in LABEL_COLUMNS
            },
        }

    def generate_raw_order() -> dict:
        numbers = [*EDGE_CASE_NUMBERS, *INVALID_NUMBERS]
        boundary_values = [
            "99999999.994",
            "99999999.995",
            "2147483647.4",
            "-2147483648.5",
        ]
        return generate_labels() | {
            "order_date": maybe_inject_edge_case(
                generate_date().isoformat(), [*EDGE_CASE_DATES, ""]
            ),
            "sales": maybe_inject_edge_case(f"{rng.uniform(1, 900):.2f}", numbers),
            "profit": maybe_inject_edge_case(
                f"{rng.uniform(-20, 90):.2f}", numbers + boundary_values
            ),
            "quantity": maybe_inject_edge_case(
                str(rng.randint(1, 9)), numbers + boundary_values
            ),
        }

    def generate_ledger_row() -> dict:
        quantity = rng.randint(1, 9)
        profit = rng.uniform(-20, 90)
        sales = 25 * quantity + 3 * profit + rng.uniform(60, 90)
        return make_ledger_row(
            **generate_labels(),
            order_date=maybe_inject_edge_case(generate_date(), []),
            sales=maybe_inject_edge_case(sales, [0, -sales, sales * 100]),
            profit=maybe_inject_edge_case(profit, [0]),
            quantity=maybe_inject_edge_case(quantity, [0, -1, 500]),
            order_year=maybe_inject_edge_case(rng.randint(2021, 2024), []),
            order_month=maybe_inject_edge_case(rng.randint(1, 12), [0]),
        )

    def generate_prediction_request(request_id: int) -> dict:
        order = generate_raw_order()
        requested_at = datetime(2026, 1, 31, 23) + timedelta(
            minutes=rng.choice([0, 59, 60, 99_000])
        )
        fields = {
            name: order[name] for name in ("region", "category", "quantity", "profit")
        }
        return make_prediction_request(request_id, requested_at=requested_at, **fields)

    quantity_variants = [
        make_raw_order(quantity=text)
        for text in ["3", "3.0", " 3", "x", "y", None, "0", "-0"]
    ]
    overlong_orders = [
        make_raw_order(order_id="A" * 20 + " "),
        make_raw_order(product_name="\U0001f600" * 151),
    ]
    orders = (
        [generate_raw_order() for _ in range(400)] + quantity_variants + overlong_orders
    )
    orders += [
        make_raw_order(product_name="\U0001f600" * 150),
        dict.fromkeys(ORDER_COLUMNS),
    ]
    single_line_orders = [order for order in orders if "\n" not in csv_line(order)]
    edge_case_lines = [
        None,
        "",
        "  ",
        "\t",
        ",",
        '""',
        'a,"b',
        '"a"b,c',
        'a"b, "c"',
        "," * 9,
        HEADER_LINE,
    ]
    return {
        "raw_orders": add_duplicates(orders),
        "order_csv_lines": make_csv_line_rows(
            1, [HEADER_LINE, *edge_case_lines, *map(csv_line, single_line_orders)]
        )
        + make_csv_line_rows(
            2, [csv_line(order, csv.QUOTE_ALL) for order in single_line_orders[::3]]
        )
        + make_csv_line_rows(3, [HEADER_LINE]),
        "order_ledger": add_duplicates([generate_ledger_row() for _ in range(600)]),
        "order_feed": add_duplicates(
            [
                make_feed_message(n, rng.randrange(5) * 700, **order)
                for n, order in enumerate(orders)
            ]
        ),
        "score_requests": add_duplicates(
            [generate_prediction_request(request_id) for request_id in range(300)]
        ),
    }


def make_all_null_tables() -> dict[str, list[dict]]:
    """Build tables in which every imputable column is entirely null."""
    null_fields = dict.fromkeys([*LABEL_COLUMNS, "profit"])
    orders = [
        make_raw_order(order_id=f"A-{index}", **null_fields) for index in range(12)
    ]
    return {
        "raw_orders": orders,
        "order_csv_lines": make_csv_line_rows(
            1, [csv_line(order | {"quantity": None}) for order in orders]
        ),
        "order_ledger": [
            make_ledger_row(order_id=None, quantity=None, **null_fields)
            for _ in range(12)
        ],
        "order_feed": [
            make_feed_message(feed_id, **order) for feed_id, order in enumerate(orders)
        ],
        "score_requests": [
            make_prediction_request(1),
            make_prediction_request(2, region=None, profit=None),
        ],
    }
