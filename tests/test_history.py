"""Test SCD2 merges into the product dimension against a sequential reference implementation."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import expr, lit

from starloom.history import merging
from starloom.history.queries import product_scd2_migrate
from starloom.history.versions import import_versions, migrate_to_scd2
from starloom.model.shop import PRODUCTS
from starloom.model.star import (
    DIM_PRODUCT,
    OPEN_END_TIMESTAMP,
    PRODUCT_UPDATES,
    PRODUCT_VERSIONS,
)
from starloom.sources.extracts import Extracts
from starloom.sources.store import Store
from tests.odd_shop import HOT_PRODUCT, make_edge_case_tables
from tests.support import make_df, utc, values

NOW = utc(2025, 1, 1)


def apply_updates_sequentially(version_rows, update_rows, null_safe):
    versions = [
        dict(zip(PRODUCT_VERSIONS.columns, row)) for row in sorted(version_rows)
    ]
    current_versions = {
        version["product_id"]: version
        for version in versions
        if version["current_flag"]
    }
    updates = [dict(zip(PRODUCT_UPDATES.columns, row)) for row in set(update_rows)]
    for update in sorted(
        updates, key=lambda u: (u["product_id"], u["change_ts"], u["update_id"])
    ):
        version, change_ts = (
            current_versions.get(update["product_id"]),
            update["change_ts"],
        )
        if version is None or (version["start_date"] or change_ts) > change_ts:
            continue
        new_values = {name: value for name, value in update.items() if name in version}
        descriptions = {
            version["product_description"],
            new_values["product_description"],
        }
        if (
            version["price"] == new_values["price"]
            and len(descriptions if null_safe else descriptions - {None}) < 2
        ):
            version.update(new_values)
            continue
        versions.append(
            version
            | new_values
            | {"start_date": change_ts, "end_date": OPEN_END_TIMESTAMP}
        )
        current_versions[update["product_id"]] = versions[-1]
        version.update(end_date=change_ts, current_flag=False)
    return [tuple(version.values())[1:] for version in versions]


@pytest.mark.parametrize("seed, null_safe", [(2, False), (3, False), (3, True)])
def test_apply_updates_matches_sequential_reference(spark, store, seed, null_safe):
    tables = make_edge_case_tables(seed)
    import_versions(store, make_df(spark, PRODUCT_VERSIONS, tables[PRODUCT_VERSIONS]))
    updates_df = make_df(spark, PRODUCT_UPDATES, tables[PRODUCT_UPDATES])
    merging.apply_updates(store, updates_df, null_safe=null_safe)
    actual = values(store.read(DIM_PRODUCT), *PRODUCT_VERSIONS.columns)
    expected = apply_updates_sequentially(
        tables[PRODUCT_VERSIONS], tables[PRODUCT_UPDATES], null_safe
    )
    assert [row[1:] for row in actual] == expected


MERGE_STRATEGIES = {
    "all": lambda store, source: merging.apply_updates(
        store, source.read(PRODUCT_UPDATES)
    ),
    "latest": lambda store, source: merging.merge_latest(
        store, source.read(PRODUCT_UPDATES)
    ),
    "snapshot": lambda store, source: merging.merge_snapshot(
        store, source.read(PRODUCTS), NOW
    ),
    "one price": lambda store, _: merging.update_price_by_name(
        store, HOT_PRODUCT, Decimal("29.99"), NOW
    ),
}


@pytest.mark.parametrize("kind", MERGE_STRATEGIES)
def test_merge_publishes_one_release_with_higher_ids_and_is_idempotent(
    spark, store, odd_extracts, kind
):
    source = Extracts(spark, odd_extracts)
    import_versions(store, source.read(PRODUCT_VERSIONS))
    ids_before = values(store.read(DIM_PRODUCT), "product_scd_id")
    for _ in range(2):
        MERGE_STRATEGIES[kind](store, source)
    ids_after = values(store.read(DIM_PRODUCT), "product_scd_id")
    assert store.release().number == 2
    assert ids_after[: len(ids_before)] == ids_before and len(set(ids_after)) == len(
        ids_after
    ) > len(ids_before)


def test_migration_preserves_products_and_opens_one_version_each(
    spark, store, odd_extracts
):
    migrated_df = product_scd2_migrate(spark, odd_extracts)
    products_df = Extracts(spark, odd_extracts).read(PRODUCTS).drop("stock_quantity")
    assert values(migrated_df, *products_df.columns) == values(products_df)
    validity_periods = values(migrated_df, "start_date", "end_date", "current_flag")
    assert set(validity_periods) == {(NOW, OPEN_END_TIMESTAMP, True)}

    import_versions(store, migrated_df)
    migrate_to_scd2(store, utc(2030, 1, 1))
    assert store.release().number == 1


def test_merge_does_not_rewrite_closed_version_files(at_scale, odd_extracts, tmp_path):
    store = Store(at_scale, str(tmp_path))
    import_versions(store, Extracts(at_scale, odd_extracts).read(PRODUCT_VERSIONS))

    def get_closed_version_files():
        closed_df = store.read(DIM_PRODUCT).where("NOT current_flag")
        return set(values(closed_df.select("product_scd_id", "_metadata.file_path")))

    files_before = get_closed_version_files()
    merging.update_price_by_name(store, HOT_PRODUCT, Decimal(1), NOW)
    assert files_before < get_closed_version_files()


def test_update_applies_scd2_to_price_and_scd1_to_supplier(spark, store):
    open_period = utc(2024, 1, 1), OPEN_END_TIMESTAMP, True
    versions = [
        (key, key, 1, 1, "Ink", None, Decimal(key - 1), *open_period)
        for key in (1, 2, 3)
    ]
    import_versions(store, make_df(spark, PRODUCT_VERSIONS, versions))
    changes = {"price": expr("price * 1.105"), "supplier_id": lit(9)}
    merging.update_products(store, expr("product_id < 3"), changes, NOW)
    assert values(
        store.read(DIM_PRODUCT), "product_id", "price", "supplier_id", "end_date"
    ) == [
        (1, 0, 9, OPEN_END_TIMESTAMP),
        (2, 1, 1, NOW),
        (2, Decimal("1.11"), 9, OPEN_END_TIMESTAMP),
        (3, 2, 1, OPEN_END_TIMESTAMP),
    ]
    with pytest.raises(ValueError, match="end_date"):
        merging.update_products(store, lit(True), {"end_date": lit(NOW)}, NOW)
