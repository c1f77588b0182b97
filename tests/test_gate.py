"""Tests for pre-publish constraint validation on keys that share a bitmap word."""

import pytest

from starloom.model import shop
from starloom.quality import gate
from starloom.quality.gate import ConstraintError, checked_run
from tests.support import make_df

BOUNDARY_VALUES = [-(2**63), -65, -64, -1, 0, 31, 32, 63, 64, 2**63 - 1]


def append(run, product_ids, referenced_ids):
    products = [(key, 1, 1, "Ink", None, 1, 1) for key in product_ids]
    inventory = [
        (inventory_id, key, 1, "A") for inventory_id, key in enumerate(referenced_ids)
    ]
    for table, rows in ((shop.PRODUCTS, products), (shop.INVENTORY, inventory)):
        run.append(table, make_df(run.spark, table, rows).coalesce(1))


def test_adjacent_keys_are_checked_in_one_row_per_bitmap_word(store):
    with store.run() as run:
        append(run, [-1], range(640))
        assert (
            gate._find_key_violations(
                run, {table: run.added(table) for table in run.written}
            ).count()
            == 10
        )


def test_keys_at_bitmap_word_boundaries_pass_validation(store):
    with checked_run(store) as run:
        append(run, BOUNDARY_VALUES, BOUNDARY_VALUES * 2)
    assert store.release().number == 1


@pytest.mark.parametrize(
    ("more", "asked", "rule"), [([63], [], "repeated_key"), ([], [127], "no_parent")]
)
def test_detects_single_violation_among_valid_adjacent_keys(store, more, asked, rule):
    with pytest.raises(ConstraintError, match=f"{rule} in 1 cases"), checked_run(
        store
    ) as run:
        append(run, BOUNDARY_VALUES + more, BOUNDARY_VALUES + asked)
