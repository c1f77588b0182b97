"""Runs commit atomically, and only if the data satisfies the table constraints."""

from pathlib import Path

import pytest

from starloom.model import shop, star
from starloom.model.table import Table, serial, text
from starloom.plans.appending import append_keyed
from starloom.quality.gate import ConstraintError, checked_run
from starloom.scratch import CHECKPOINT_DIR_CONF, materialize
from starloom.sources.catalog import publish_views
from starloom.sources.store import ConcurrentRunError, Store
from tests.support import make_df, values

NOTES = Table("notes", (serial("note_id"), text("note")))


def add(store, table, rows, **options):
    with checked_run(store, **options) as run:
        run.append(table, make_df(store.spark, table, rows).coalesce(1))


def list_data_files(store):
    return sorted(Path(store.location).rglob("*.parquet"))


def test_writes_are_isolated_until_published_and_old_releases_stay_readable(
    spark, store
):
    add(store, NOTES, [(1, "first")])
    with store.run() as run:
        run.replace(NOTES, make_df(spark, NOTES, [(2, "second")]))
        assert values(run.read(NOTES)) == [(2, "second")]
        assert values(store.read(NOTES)) == [(1, "first")]
    assert values(store.read(NOTES)) == [(2, "second")]
    assert values(store.release(1).read(NOTES)) == [(1, "first")]


def test_reader_finds_releases_from_another_writer_without_listing(store, monkeypatch):
    add(store, NOTES, [(1, "first")])
    assert store.release().number == 1
    monkeypatch.setattr(
        store.files, "last_name", lambda _: pytest.fail("Releases were listed")
    )
    for key in (2, 3):
        add(Store(store.spark, store.location), NOTES, [(key, "later")])
    assert store.release().number == 3


def test_failed_run_rolls_back_and_deletes_staged_files(spark, store):
    add(store, NOTES, [(1, "kept")])
    files_before = list_data_files(store)
    with pytest.raises(KeyboardInterrupt), store.run() as run:
        staged_df = materialize(make_df(spark, NOTES, [(2, "lost")]))
        run.replace(NOTES, staged_df)
        raise KeyboardInterrupt
    assert (store.release().number, list_data_files(store)) == (1, files_before)
    assert not any(
        Path(uri.removeprefix("file://")).exists() for uri in staged_df.inputFiles()
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    assert (
        spark.conf.get(CHECKPOINT_DIR_CONF)
        in materialize(spark.range(1)).inputFiles()[0]
    )


def test_empty_append_publishes_no_release(store):
    add(store, NOTES, [(1, "only")])
    add(store, NOTES, [])
    assert (store.release().number, len(list_data_files(store))) == (1, 1)


def test_run_fails_if_concurrent_run_commits_first(spark, store):
    with pytest.raises(ConcurrentRunError), store.run() as run:
        run.append(NOTES, make_df(spark, NOTES, [(1, "slow")]))
        add(store, NOTES, [(1, "fast")])
    assert values(store.read(NOTES)) == [(1, "fast")]
    assert len(list_data_files(store)) == 1


def test_upsert_rewrites_only_affected_files(at_scale, tmp_path):
    store = Store(at_scale, str(tmp_path / "with space"))
    for first_key in (1, 3, 5):
        add(store, NOTES, [(first_key, "old"), (first_key + 1, "old")])
    files_before = set(store.read(NOTES).inputFiles())
    with checked_run(store) as run:
        run.upsert(NOTES, make_df(at_scale, NOTES, [(3, "new"), (9, "new")]), "note_id")
    assert [key for key, note in values(store.read(NOTES)) if note == "new"] == [3, 9]
    assert store.read(NOTES).count() == 7
    assert len(files_before & set(store.read(NOTES).inputFiles())) == 2


def test_catalog_views_are_pinned_to_a_release_until_republished(at_scale, tmp_path):
    store = Store(at_scale, str(tmp_path / "with space"))
    add(store, NOTES, [(1, "first")])
    publish_views(store.release(), "noted")
    two_partition_df = make_df(
        at_scale, NOTES, [(2, "old"), (3, "old")]
    ).repartitionByRange(2, "note_id")
    with store.run() as run:
        run.append(NOTES, two_partition_df)
        run.upsert(NOTES, make_df(at_scale, NOTES, [(3, "new")]), "note_id")
    assert values(at_scale.table("noted.notes")) == [(1, "first")]
    publish_views(store.release(), "noted")
    assert values(at_scale.newSession().table("noted.notes")) == values(
        store.read(NOTES)
    )


def test_compaction_preserves_rows_and_key_sequence(spark, store):
    for key in (10**9, 2, 3):
        add(store, NOTES, [(key, "small")])
    with store.run() as run:
        run.compact(NOTES)
    assert len(store.read(NOTES).inputFiles()) == 1
    assert values(store.read(NOTES), "note_id") == [(2,), (3,), (10**9,)]
    with store.run() as run:
        appended_df = append_keyed(
            run, NOTES, make_df(spark, "note string", [("next",)]), ["note"]
        )
    assert appended_df.first().note_id > 10**9


@pytest.mark.parametrize(
    "row, column, rule",
    [
        ((1, 1, None, "Sent"), "shipment_id", "repeated_key"),
        ((2, 404, None, "Sent"), "order_id", "no_parent"),
        ((2, 1, None, None), "status", "missing"),
        ((2, 1, None, "x" * 33), "status", "too_long"),
    ],
)
def test_run_with_constraint_violation_is_not_published(
    either_spark, tmp_path, row, column, rule
):
    store = Store(either_spark, str(tmp_path))
    with store.run() as run:
        run.append(shop.ORDERS, make_df(either_spark, shop.ORDERS, [(1,)]))
        run.append(
            shop.SHIPMENTS,
            make_df(either_spark, shop.SHIPMENTS, [(1, 1, None, "Sent")]),
        )
    with pytest.raises(ConstraintError) as exc_info:
        add(store, shop.SHIPMENTS, [row, (3, 1, None, "🎨" * 32)], lengths=True)
    assert exc_info.value.findings == [("shipments", column, rule, 1, row[0])]
    assert store.release().number == 1


def test_conform_allows_omitting_only_optional_columns(spark):
    base_schema = "product_scd_id int, product_id int, category_id int, supplier_id int, price int"
    product_df = make_df(
        spark, f"{base_schema}, product_name string", [(1, 1, 1, 1, 5, "Ink")]
    )
    assert values(star.DIM_PRODUCT.conform(product_df), "current_flag", "end_date") == [
        (True, None)
    ]
    with pytest.raises(ValueError, match="needs a column price"):
        star.DIM_PRODUCT.conform(product_df.drop("price"))
