"""Test CSV, database and catalog sources. All records, valid or malformed, are synthetic."""

import csv
import io
import uuid
from datetime import date
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from starloom.model import shop
from starloom.plans.shop_load import load_shop_from_csv
from starloom.sources import csv_records
from starloom.sources.csv import CORRUPT_RECORD_COLUMN, WHOLE_FILE_BYTES_CONF, Delivery
from starloom.sources.queries import shop_source_import
from starloom.sources.store import Store
from starloom.staging.text_staging import read_trimmed, stage_text
from tests.feeds import make_party_record, make_sales_record
from tests.support import values, write_csv

COLUMNS = ["one", "two", "three"]
EDGE_CASE_ROWS = [
    ("x\r\ny\rz", " padded ", None),
    (' a, "b"', 'two\n\n"lines"\n', "back\\"),
    ("#hash", '\\"', "\t工房🎨"),
    (None, None, None),
    ('"', ",", "x" * 5000),
]


@pytest.fixture(params=["whole", "split"])
def reader(request, spark):
    """Return a session that reads each file either in a single task or in small input splits."""
    session = spark.newSession()
    if request.param == "split":
        session.conf.set(WHOLE_FILE_BYTES_CONF, "10")
        session.conf.set("spark.sql.files.maxPartitionBytes", "1291")
    return session


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_csv_round_trip_preserves_values(reader, tmp_path, line_end):
    records = EDGE_CASE_ROWS[:4] * 60 + EDGE_CASE_ROWS
    write_csv(tmp_path / "a.csv", records, 3, line_end)
    write_csv(tmp_path / "header [only].csv", [], 3, line_end)
    df = Delivery.at(reader, str(tmp_path)).read(COLUMNS)
    assert values(df, "line_no", *COLUMNS) == [
        (n, *row) for n, row in enumerate(records, 2)
    ]


def test_records_with_wrong_field_count_are_quarantined_with_raw_text(reader, tmp_path):
    records = [("a,b", "c\nd"), ("a", None, None), ("a", "b", "c", None), ('",",',)]
    delivery = Delivery.at(reader, write_csv(tmp_path / "a.csv", records, 3))
    valid_df, quarantined_df = stage_text(
        Store(reader, str(tmp_path / "store")), delivery, "staged", COLUMNS
    )
    assert values(valid_df, "line_no", *COLUMNS) == [(3, "a", None, None)]
    assert values(quarantined_df, "line_no", "reason", "malformed_record") == [
        (2, "too_short", '"a,b","c\nd"'),
        (4, "too_long", "a,b,c,"),
        (5, "too_short", '""","","'),
    ]


def test_whole_file_and_split_reads_match_on_malformed_files(spark, tmp_path):
    rng, expected = Random(3), []
    fields = [
        "a",
        "",
        ' 12" steel',
        'x""',
        '"q,"',
        '"\n"',
        '"\r\n""\r"',
        '"a\n\n,b"c"',
        '""',
    ]
    for file_index, line_ends in enumerate(
        [["\n"], ["\r\n"], ["\r"], ["\n", "\r", "\r\n", "\n\n"]]
    ):
        lines = (
            ",".join(rng.choices(fields, k=num_fields))
            for num_fields in [2, 3, 3, 4] * 40
        )
        text = '"one\n",two' + "".join(rng.choice(line_ends) + line for line in lines)
        (tmp_path / f"{file_index}.csv").write_text(
            text, encoding="utf-8-sig", newline=""
        )
        records = [
            record for record in csv.reader(io.StringIO(text, newline="")) if record
        ]
        expected += [
            (f"{file_index}.csv", n, len(row) != 3)
            for n, row in enumerate(records[1:], 2)
        ]

    def read_records(whole_file_bytes: int, split_bytes: int):
        session = spark.newSession()
        session.conf.set(WHOLE_FILE_BYTES_CONF, whole_file_bytes)
        session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
        return values(Delivery.at(session, str(tmp_path)).read(COLUMNS))

    whole_file_rows = read_records(1 << 20, 1 << 20)
    assert [
        (row[0][-5:], row[1], row[-1] is not None) for row in whole_file_rows
    ] == expected
    assert read_records(0, 101) == whole_file_rows


def test_field_can_span_multiple_splits_and_stray_quote_is_literal(reader, tmp_path):
    long_field = "line\n" * 2_000
    (tmp_path / "a.csv").write_text(
        f'h\nRuler 12" steel,b,c\n"{long_field}",e,f\ng,h,i\n'
    )
    df = Delivery.at(reader, str(tmp_path)).read(COLUMNS)
    assert values(df, "line_no", "one", CORRUPT_RECORD_COLUMN) == [
        (2, 'Ruler 12" steel', None),
        (3, long_field, None),
        (4, "g", None),
    ]


def test_large_file_is_not_copied_and_keeps_splits_after_config_change(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(WHOLE_FILE_BYTES_CONF, 10)
    session.conf.set("spark.sql.files.maxPartitionBytes", 9_001)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    records = EDGE_CASE_ROWS[:4] * 500
    df = Delivery.at(session, write_csv(tmp_path / "a.csv", records, 3)).read(COLUMNS)
    session.conf.set("spark.sql.files.maxPartitionBytes", 5_003)
    assert values(df, "line_no", *COLUMNS) == [
        (n, *row) for n, row in enumerate(records, 2)
    ]
    parquet_files = [path for path in df.inputFiles() if path.endswith(".parquet")]
    assert 0 < sum(pq.read_metadata(path).num_rows for path in parquet_files) <= 10


@pytest.mark.parametrize(
    "rest", ["x\n", "x\n" * 3_000 + '",y\n'], ids=["never", "by accident"]
)
def test_unclosed_quote_fails_load_without_publishing(
    reader, tmp_path, monkeypatch, rest
):
    monkeypatch.setattr(csv_records, "MOST_RECORD_BYTES", 1_000)
    paths = write_csv(tmp_path / "sales.csv", [make_sales_record()]), write_csv(
        tmp_path / "p.csv", [make_party_record()]
    )
    with open(paths[0], "a") as sales_file:
        sales_file.write(f'Paints,"open\n{rest}')
    with pytest.raises(Exception, match="A quote is not closed in .*sales.csv"):
        load_shop_from_csv(reader, *paths, str(tmp_path / "shop"))
    assert Store(reader, str(tmp_path / "shop")).release().number == 0


def test_read_trimmed_fails_on_malformed_record_despite_column_pruning(spark, tmp_path):
    delivery = Delivery.at(
        spark, write_csv(tmp_path / "a.csv", [("a", "b", "c", "d")], 3)
    )
    with pytest.raises(SparkRuntimeException, match="Malformed CSV record"):
        read_trimmed(delivery, COLUMNS).count()


def test_shop_source_import_is_idempotent(spark, odd_extracts):
    first_result = values(shop_source_import(spark, odd_extracts))
    assert (
        len(first_result) == 8
        and values(shop_source_import(spark, odd_extracts)) == first_result
    )


ORDER_IDS = [-(10**12), *range(-20, 60), 10**6, *range(10**15, 10**15 + 40)]
