"""Tests for compressed input files and table compression. All records are synthetic."""

import gzip
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starloom.model import shop
from starloom.model.feeds import SALES
from starloom.sources.csv import WHOLE_FILE_BYTES_CONF, Delivery
from starloom.staging.cleaning import stage_records
from tests.feeds import read_staged_records, make_sales_record
from tests.support import make_df, get_query_plan, values


def make_compressed_delivery(spark, path: Path, text: str) -> Delivery:
    """Create a gzip delivery that fits the whole-file read limit only while compressed."""
    path.write_bytes(gzip.compress(text.encode("utf-8-sig")))
    session = spark.newSession()
    session.conf.set(WHOLE_FILE_BYTES_CONF, path.stat().st_size)
    return Delivery.at(session, str(path))


def test_large_gzip_file_is_read_line_by_line(spark, tmp_path, capsys):
    text = '"h\n",i\n' + "".join(f'{n},"a\n{n}"\n' for n in range(2, 500))
    result_df = make_compressed_delivery(spark, tmp_path / "a.csv.gz", text).read(
        ["one", "two"]
    )
    expected = [(n, str(n), f"a\n{n}") for n in range(2, 500)]
    assert values(result_df, "line_no", "one", "two") == expected
    plan = get_query_plan(result_df, capsys)
    assert "MapInArrow" in plan and "Exchange" not in plan


def test_unclosed_quote_in_gzip_file_fails_read(spark, tmp_path):
    with pytest.raises(Exception, match="A quote is not closed in .*a.csv.gz"):
        make_compressed_delivery(spark, tmp_path / "a.csv.gz", 'h\na\n"b\nc\n').read(
            ["one"]
        ).collect()


def test_stored_and_staging_tables_use_zstd_compression(spark, store):
    categories_df = make_df(spark, shop.CATEGORIES, [(1, "Paints")]).coalesce(1)
    with store.run() as run:
        stored_df = run.append(shop.CATEGORIES, categories_df)
    staged = stage_records(
        read_staged_records(spark, SALES, a=[make_sales_record()]).coalesce(1), SALES
    )
    for (path,) in (stored_df.inputFiles(), staged.screened.inputFiles()):
        assert pq.read_metadata(path).row_group(0).column(0).compression == "ZSTD"
