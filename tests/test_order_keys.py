"""Test single-pass key assignment for orders and their shipments. All records are synthetic."""

from pyspark.sql import DataFrameWriter

from starloom.model import star
from starloom.model.feeds import PARTIES, SALES
from starloom.operators import keys
from starloom.plans.warehouse_load import load_warehouse
from tests.feeds import read_staged_records, make_party_record, make_sales_record
from tests.support import make_df, utc, values


def test_parent_keys_match_standalone_key_assignment(spark, monkeypatch):
    monkeypatch.setattr(keys, "KEY_LANES", 4)
    schema = "parent bigint, detail string, key bigint"
    existing_keys = {3: 7, 11: 2}
    rows = [
        (n, detail, existing_keys.get(n))
        for n in (None, *range(30))
        for detail in (None, "a")
    ]
    actual = keys.assign_parent_keys(
        make_df(spark, schema, rows * 2), "key", ["parent"], ["detail"], 9
    )
    new_parents = (
        make_df(spark, schema, rows).where("key IS NULL").select("parent").distinct()
    )
    expected_keys = values(
        new_parents.withColumn("key", keys.unique_key_offset(["parent"]) + 9)
    )
    assert values(actual.where("is_first"), "parent", "key") == expected_keys
    key_by_parent = dict(expected_keys) | existing_keys
    assert values(actual.drop("is_first")) == [
        (n, detail, key_by_parent[n]) for n, detail, _ in rows
    ]


def test_shipments_reference_new_orders_without_rereading_fact_orders(
    spark, tmp_path, monkeypatch
):
    original_write = DataFrameWriter.parquet
    input_files = []

    def write_spy(writer, path):
        if "/fact_shipments/" in path:
            input_files.extend(writer._df.inputFiles())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    sales = read_staged_records(
        spark,
        SALES,
        a=[
            make_sales_record(),
            make_sales_record(),
            make_sales_record(shipped="1/5/2024"),
            make_sales_record(amount="7"),
        ],
    )
    parties = read_staged_records(spark, PARTIES, b=[make_party_record()])
    store = load_warehouse(sales, parties, utc(2025, 1, 1), str(tmp_path))
    joined_df = store.read(star.FACT_SHIPMENTS).join(
        store.read(star.FACT_ORDERS), "order_id", "full"
    )
    assert values(joined_df, "total_amount") == [(7,), (25,), (25,)]
    assert input_files and not any("/fact_orders/" in path for path in input_files)
