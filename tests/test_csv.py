"""CSV files and deliveries. The comments and the broken files are made up for the tests."""

import csv
import gzip
import random
from datetime import datetime

import pytest

from tests.comparison import sort_rows, rows_of
from tests.samples import format_csv
from tillmart.frames import create_small_df
from tillmart.functions.csv import BYTE_ORDER_MARK
from tillmart.plans.bronze.deliveries import (
    QUARANTINE,
    accepted_rows,
    land_dataset,
    parse_deliveries,
)
from tillmart.schemas import DELIVERIES_SCHEMA, EXTRACTS
from tillmart.sources.csv_files import MalformedCsv, read_csv

COLUMNS = ["a", "b", "c"]
SINGLE_LINE_FRAGMENTS = [
    "x",
    " ",
    ",",
    '"',
    '""',
    "\\",
    "\t",
    "#",
    "é",
    "😀",
    "NULL",
    "007",
    BYTE_ORDER_MARK,
]
ALL_FRAGMENTS = [*SINGLE_LINE_FRAGMENTS, "\n", "\r\n", "\r", "\n\n", "\x00"]


def random_rows(fragments, width: int, count: int = 600):
    rng = random.Random(len(fragments))
    return [
        tuple(
            "".join(rng.choices(fragments, k=rng.randrange(5))) or None
            for _ in range(width)
        )
        for _ in range(count)
    ]


@pytest.fixture
def read(spark, tmp_path):
    def read_texts(*texts: str):
        for index, text in enumerate(texts):
            (tmp_path / f"{index}.csv").write_bytes(text.encode())
        return rows_of(read_csv(spark, str(tmp_path), COLUMNS))

    return read_texts


@pytest.mark.parametrize(
    "pieces", [SINGLE_LINE_FRAGMENTS, ALL_FRAGMENTS], ids=["one-line", "multi-line"]
)
@pytest.mark.parametrize(
    ("row_end", "quoting"), [("\n", csv.QUOTE_MINIMAL), ("\r\n", csv.QUOTE_ALL)]
)
def test_values_round_trip_across_input_splits(
    read, configure, pieces, row_end, quoting
):
    configure({"spark.sql.files.maxPartitionBytes": 700})
    rows = [
        *random_rows(pieces, 3),
        tuple(COLUMNS),
        (None, None, None),
        ("long", pieces[-2] * 3000, "end"),
    ]
    text = BYTE_ORDER_MARK + format_csv(COLUMNS, rows, row_end, quoting).removesuffix(
        row_end
    )
    assert read(text) == sort_rows(rows)


@pytest.mark.parametrize("value", ["one line", "two\nlines"])
def test_skips_header_and_empty_lines_in_each_file(read, value):
    files = f'a,b,c\n1,"{value}",\n\n', "\r\na,b,c\r\n\r\n2,,x\r\n", "a,b,c"
    assert read(*files) == [("1", value, None), ("2", None, "x")]


def test_reads_compressed_files(spark, tmp_path):
    (tmp_path / "t.csv.gz").write_bytes(gzip.compress(b'a,b,c\n1,"x\ny",3\n'))
    assert rows_of(read_csv(spark, str(tmp_path), COLUMNS)) == [("1", "x\ny", "3")]


@pytest.mark.parametrize(
    "text", ["b,a,c\n1,2,3\n", "A,b,c\n", "a, b,c\n", "a,b\n", "1,2,3\na,b,c\n", "\n"]
)
def test_invalid_header_error_includes_file_name(read, text):
    with pytest.raises(MalformedCsv, match="1.csv"):
        read("a,b,c\n1,2,3\n", text)


def test_rejects_empty_extract(read):
    with pytest.raises(MalformedCsv, match="header"):
        read("")


@pytest.mark.parametrize("sound", ["1,2,3", '1,"2\n2",3'])
@pytest.mark.parametrize(
    "broken",
    [
        "1,2",
        "1,2,3,4",
        "  ",
        '1,"b"c,d',
        '1,"b" ,d',
        '1, "b",d',
        '1,b""c,d',
        '1,"b\nb"c,d',
        '1,"b\n,b"',
    ],
)
def test_rejects_malformed_record_regardless_of_adjacent_records(read, sound, broken):
    with pytest.raises(MalformedCsv, match="0.csv has a malformed record"):
        read(f"a,b,c\n{sound}\n{broken}\n")


def test_rejects_unclosed_quote(read):
    with pytest.raises(MalformedCsv, match="quote"):
        read('a,b,c\n1,"2,3\n4,5,6\n')


@pytest.mark.parametrize("split_bytes", [700, 10**6])
def test_long_quoted_field_parsing_is_independent_of_split_size(
    read, configure, split_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    quoted_text = "2,3\n" + "4,5,6\n" * 1000 + "7,8"
    assert read(f'a,b,c\n1,"{quoted_text}",9\n') == [("1", quoted_text, "9")]
    for malformed_record in (
        f'1,"{quoted_text}"x,9',
        f'1,x"{quoted_text}",9',
        f'1,"{quoted_text},9"',
    ):
        with pytest.raises(MalformedCsv, match="malformed record"):
            read(f"a,b,c\n{malformed_record}\n")


def test_multiline_record_materializes_only_its_file_and_shuffles_only_its_lines(
    spark, tmp_path
):
    (tmp_path / "plain one.csv").write_text("a,b,c\n" + "1,2,3\n" * 50)
    (tmp_path / "tangled 100%.csv").write_text('a,b,c\n4,5,6\n7,"8\n8",9\n')
    df = read_csv(spark, str(tmp_path), COLUMNS)
    assert rows_of(df) == [("1", "2", "3")] * 50 + [("4", "5", "6"), ("7", "8\n8", "9")]
    assert (
        spark.read.parquet(
            *[path for path in df.inputFiles() if path.endswith(".parquet")]
        ).count()
        == 4
    )
    final_plan = (
        df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    )
    assert (
        "Exchange hashpartitioning"
        not in final_plan[: final_plan.index("FileScan parquet")]
    )


def delivered(spark, dataset: str, **texts: str):
    files = [
        (name, dataset, datetime(2019, 1, 1), text) for name, text in texts.items()
    ]
    return create_small_df(spark, files, DELIVERIES_SCHEMA)


@pytest.mark.parametrize("large_file_bytes", [1, 10**9], ids=["dealt-out", "in-place"])
def test_delivery_values_round_trip(spark, large_file_bytes):
    rows = [
        *random_rows(ALL_FRAGMENTS, 7),
        ("long", '"\r\n,' * 200_000, "x" * 10**6, None, None, None, None),
    ]
    text = BYTE_ORDER_MARK + format_csv(
        EXTRACTS["order_reviews"].raw_columns, rows, "\r\n"
    )
    parsed_df = parse_deliveries(
        delivered(spark, "order_reviews", f=text), large_file_bytes
    )
    assert rows_of(
        accepted_rows(parsed_df, "order_reviews").drop("file_name", "arrived_at")
    ) == sort_rows(rows)


def test_rejected_files_and_records_are_quarantined_with_their_reason(spark, layer):
    header = ",".join(EXTRACTS["customers"].raw_columns)
    valid_header_csv = f"{header}\nc,u,1,x,AA\nc,u\nc,u,1,x,AA,\n"
    files_df = delivered(
        spark, "customers", good=valid_header_csv, renamed="a,b\n1,2", empty=""
    )
    assert rows_of(land_dataset(files_df, "customers", layer).drop("arrived_at")) == [
        ("good", "c", "u", "1", "x", "AA")
    ]
    assert rows_of(layer.read(QUARANTINE).drop("dataset")) == [
        ("empty", 0, "no header", None),
        ("good", 2, "too few fields", "c,u"),
        ("good", 3, "too many fields", "c,u,1,x,AA,"),
        ("renamed", 0, "wrong header", "a,b"),
        ("renamed", 1, "wrong header", "1,2"),
    ]
