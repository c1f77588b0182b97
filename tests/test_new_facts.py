"""Test detection of shop rows not yet loaded into a fact table. All rows are synthetic."""

from starloom.model import shop, star
from starloom.plans.top_up import new_facts
from starloom.sources.extracts import Extracts
from starloom.sources.store import Store
from tests.support import make_df, values, write_extracts

IDS = [-(2**63), -65, -64, -1, *range(130), 2**63 - 1]


def run_new_facts(spark, base_dir, loaded_ids):
    extracts_dir = write_extracts(
        base_dir / "shop", {shop.INVENTORY: [(key, 1, 1, "A") for key in IDS]}
    )
    source_df = Extracts(spark, extracts_dir).read(shop.INVENTORY)
    facts = [
        (fact_id, 1, 1, "A", source_id, 1, 1)
        for fact_id, source_id in enumerate(loaded_ids)
    ]
    with Store(spark, str(base_dir / "store")).run() as run:
        run.append(star.FACT_INVENTORY, make_df(spark, star.FACT_INVENTORY, facts))
    return source_df, new_facts(run, star.FACT_INVENTORY, source_df)


def test_shop_rows_are_not_copied_when_no_fact_has_a_source_id(at_scale, tmp_path):
    source_df, new_df = run_new_facts(at_scale, tmp_path, [None, None])
    assert new_df.count() == len(IDS) and new_df.inputFiles() == source_df.inputFiles()


def test_returns_exactly_the_source_ids_not_yet_loaded(at_scale, tmp_path):
    _, new_df = run_new_facts(at_scale, tmp_path, [None, *IDS[::3]])
    assert values(new_df, "src_inventory_id") == [
        (key,) for key in IDS if key not in IDS[::3]
    ]
