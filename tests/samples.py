"""Test data helpers. All ids, names, comments and corrupted values here are synthetic."""

from __future__ import annotations

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillmart.functions.csv import BYTE_ORDER_MARK
from tillmart.schemas import DELIVERED_DATASETS, EXTRACTS

_TIMESTAMP_TYPE = pa.timestamp("us")
_TEXT_COLUMNS = {
    name: [(column, pa.string()) for column in table.raw_columns]
    for name, table in EXTRACTS.items()
}
SCHEMAS = {
    **{name: pa.schema(columns) for name, columns in _TEXT_COLUMNS.items()},
    "order_updates": pa.schema(
        [
            ("update_id", pa.int64()),
            ("changed_at", _TIMESTAMP_TYPE),
            ("received_at", _TIMESTAMP_TYPE),
            *_TEXT_COLUMNS["orders"],
        ]
    ),
    "csv_drops": pa.schema(
        [
            ("file_name", pa.string()),
            ("dataset", pa.string()),
            ("arrived_at", _TIMESTAMP_TYPE),
            ("file_text", pa.string()),
        ]
    ),
}


def write_rows(path: Path, table: str, rows) -> None:
    """Write raw rows as Parquet, padding short rows with nulls."""
    schema = SCHEMAS[table]
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path, row_group_size=500)


def write_landing_tables(directory: Path, **tables) -> str:
    """Write all landing tables to a directory. Omitted tables are written empty."""
    directory.mkdir(exist_ok=True)
    for name in SCHEMAS:
        write_rows(
            directory / f"{'' if name == 'csv_drops' else 'raw_'}{name}.parquet",
            name,
            tables.get(name, []),
        )
    return str(directory)


def read_landing_tables(directory: str) -> dict[str, list[tuple]]:
    paths = {
        name: Path(directory, f"{'' if name == 'csv_drops' else 'raw_'}{name}.parquet")
        for name in SCHEMAS
    }
    return {
        name: [tuple(row.values()) for row in pq.read_table(path).to_pylist()]
        for name, path in paths.items()
    }


def format_csv(
    header, rows, line_terminator: str = "\n", quoting: int = csv.QUOTE_MINIMAL
) -> str:
    def format_record(values) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="\r\n", quoting=quoting).writerow(values)
        return buffer.getvalue().removesuffix("\r\n") + line_terminator

    return "".join(map(format_record, [header, *rows]))


def write_extracts(directory: Path, tables: dict[str, list]) -> str:
    directory.mkdir(exist_ok=True)
    for name, table in EXTRACTS.items():
        text = format_csv(
            table.raw_columns, tables[name], "\r\n" if name == "order_reviews" else "\n"
        )
        (directory / f"{name}.csv").write_bytes(text.encode())
    return str(directory)


def update(update_id: int, *order_fields, changed_on: int | None = None) -> tuple:
    """Build a change log row. By default, a higher ``update_id`` has a later change timestamp."""
    changed_at = datetime(2019, 1, 1) + timedelta(
        days=update_id if changed_on is None else changed_on
    )
    return (update_id, changed_at, changed_at, *order_fields)


EDGE_CASE_INTS = [
    "007",
    " +3 ",
    "-1",
    "0",
    "1.0",
    "1e2",
    "\t4",
    "4\n",
    "2147483647",
    "2147483648",
    "٣",
    "255",
    "256",
]
EDGE_CASE_AMOUNTS = [
    "0",
    "-3.555",
    ".5",
    "7.",
    " 1.005 ",
    "5000",
    "5000.004",
    "5000.005",
    "99999.99",
]
EDGE_CASE_AMOUNTS += ["1e2", "12,50", ".", "9" * 17]
EDGE_CASE_TIMESTAMPS = [
    "2018-03-11 02:30:00",
    "2018-11-04 00:30:00",
    "2018-06-30T23:59:59.5",
    " 2018-06-30 23:59:59.4999999 ",
    "2018-02-30",
    "2018-01-01 24:00:00",
    "2018-01-01 10:00",
    "2018-1-1",
    "2018-01-01 10:00:00Z",
    "0000-01-01",
]
EXTREME_TIMESTAMPS = [
    "0001-01-01",
    "1582-10-10 12:00:00",
    "9999-12-31 23:59:59",
    "9999-12-31 23:59:59.9",
]
EDGE_CASE_STRINGS = [
    "São",
    "SÃO ",
    "\tx",
    " ",
    'a "b", c',
    "a\\",
    "one\ntwo",
    "one\r\n\r\ntwo",
    '"',
    "NULL",
    "#",
    "😀" * 201,
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate small tables with duplicate keys, orphaned foreign keys and many edge-case values."""
    rng = random.Random(seed)

    def fuzz(value, edge_cases=()):
        return (
            value if rng.random() < 0.85 else rng.choice([None, "", "  ", *edge_cases])
        )

    def make_id_generator(prefix: str, count: int):
        # The last two values sort differently by code point than by UTF-16 code unit.
        return lambda: fuzz(
            f"{prefix}{rng.randrange(count)}", [f"{prefix}1 ", prefix * 33, "～", "😀"]
        )

    def gen_int(upper_bound: int = 4):
        return fuzz(str(rng.randrange(1, upper_bound)), EDGE_CASE_INTS)

    def gen_amount():
        return fuzz(rng.choice(["10", "10.00", "19.9", "250.05"]), EDGE_CASE_AMOUNTS)

    def gen_location():
        return (
            gen_int(7),
            fuzz("porto", EDGE_CASE_STRINGS),
            fuzz(rng.choice(["AA", "aa", "BB"]), ["ABC", " cc "]),
        )

    def gen_coordinate(limit: int):
        return fuzz(
            f"{rng.uniform(-9, 9):.8f}",
            [str(limit), f"-{limit}.0000001", "999.99999995", *EDGE_CASE_AMOUNTS],
        )

    def gen_order():
        purchased_at = datetime(2017, 6, 1) + timedelta(
            seconds=rng.randrange(560 * 86_400)
        )
        timestamps = (
            purchased_at + timedelta(hours=rng.randrange(-30, 400)) for _ in range(4)
        )
        raw_timestamps = [
            fuzz(str(timestamp), EDGE_CASE_TIMESTAMPS + EXTREME_TIMESTAMPS)
            for timestamp in timestamps
        ]
        valid_status = rng.choice(["delivered"] * 4 + ["shipped", "canceled"])
        status = fuzz(valid_status, [" DELIVERED", "Unavailable", "cancelled"])
        return (
            gen_order_id(),
            gen_customer_id(),
            status,
            fuzz(str(purchased_at), EDGE_CASE_TIMESTAMPS),
            *raw_timestamps,
        )

    gen_customer_id = make_id_generator("c", 45)
    gen_person_id = make_id_generator("u", 60)
    gen_seller_id = make_id_generator("s", 11)
    gen_product_id = make_id_generator("p", 25)
    gen_order_id = make_id_generator("o", 160)
    gen_review_id = make_id_generator("r", 90)
    categories = [
        "casa",
        "CASA",
        " casa",
        "bebê",
        "BEBÊ",
        "bebe",
        "livros",
        "pet",
        "jogos",
        "moda",
    ]
    row_factories = {
        "customers": (
            70,
            lambda: (gen_customer_id(), gen_person_id(), *gen_location()),
        ),
        "sellers": (16, lambda: (gen_seller_id(), *gen_location())),
        "products": (
            40,
            lambda: (
                gen_product_id(),
                fuzz(rng.choice(categories)),
                *[gen_int(900) for _ in range(7)],
            ),
        ),
        "category_translation": (
            16,
            lambda: (fuzz(rng.choice(categories)), fuzz(f"en_{rng.randrange(7)}")),
        ),
        "orders": (260, gen_order),
        "order_items": (
            700,
            lambda: (
                gen_order_id(),
                gen_int(),
                gen_product_id(),
                gen_seller_id(),
                gen_order()[4],
                gen_amount(),
                gen_amount(),
            ),
        ),
        "order_payments": (
            240,
            lambda: (
                gen_order_id(),
                gen_int(),
                fuzz("wallet", ["WALLET "]),
                gen_int(),
                gen_amount(),
            ),
        ),
        "order_reviews": (
            150,
            lambda: (
                gen_review_id(),
                gen_order_id(),
                gen_int(6),
                fuzz(None, EDGE_CASE_STRINGS),
                rng.choice(EDGE_CASE_STRINGS),
                *gen_order()[4:6],
            ),
        ),
        "geolocation": (
            90,
            lambda: (
                gen_int(6),
                gen_coordinate(90),
                gen_coordinate(180),
                *gen_location()[1:],
            ),
        ),
    }
    tables = {
        name: [gen_row() for _ in range(count)]
        for name, (count, gen_row) in row_factories.items()
    }

    def gen_order_update(update_id: int):
        changed_at = datetime(2019, 3, 9) + timedelta(hours=12 * rng.randrange(6))
        lag = rng.choice(
            [
                timedelta(0),
                timedelta(hours=24),
                timedelta(hours=24, microseconds=1),
                timedelta(days=3),
            ]
        )
        return update_id, changed_at, changed_at + lag, *gen_order()

    def gen_delivery(index: int):
        dataset = rng.choice(DELIVERED_DATASETS)
        header = rng.choice(
            [EXTRACTS[dataset].raw_columns] * 5
            + [EXTRACTS[dataset].raw_columns[::-1], ["a", "b"]]
        )
        records = [row_factories[dataset][1]() for _ in range(rng.randrange(12))]
        records = [
            rng.choice([record] * 6 + [record[:2], (*record, "x"), ()])
            for record in records
        ]
        text = format_csv(
            header,
            records,
            rng.choice(["\n", "\r\n"]),
            rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        prefix = rng.choice(["", "", BYTE_ORDER_MARK, "\n", BYTE_ORDER_MARK + "\r\n"])
        text = prefix + rng.choice([text, text.rstrip("\r\n")])
        return (
            f"file_{index}.csv",
            dataset,
            datetime(2019, 1, rng.randrange(1, 3)),
            text,
        )

    tables["order_updates"] = [gen_order_update(update_id) for update_id in range(70)]
    tables = {
        name: rows + rng.sample(rows, len(rows) // 10) for name, rows in tables.items()
    }
    arrived_at = datetime(2019, 1, 1)
    invalid_deliveries = [
        ("empty", "customers", arrived_at, ""),
        ("mark", "customers", arrived_at, BYTE_ORDER_MARK),
        ("other", "Customers", arrived_at, "a\n1\n"),
    ]
    return {**tables, "csv_drops": [*map(gen_delivery, range(40)), *invalid_deliveries]}
