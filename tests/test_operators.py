"""Test the generic operators against plain Spark or Python equivalents on skewed data."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lag,
    lead,
    rank,
    row_number,
    spark_partition_id,
)

from starloom.operators import spans
from starloom.operators.components import connected_components
from starloom.operators.joins import (
    blocked_join,
    lookup,
    null_safe_anti_join,
    anti_join_on_id,
)
from starloom.operators.keys import (
    unique_key_offset,
    with_dense_key,
    with_descending_rank,
)
from starloom.operators.picking import assign_random_candidates, sample_one_row
from starloom.operators.timeline import Timeline
from tests.support import make_df, values


def make_skewed_df(spark, num_rows=300):
    rows = [(i, [7, i % 40, None, 7][i % 4]) for i in range(num_rows)]
    return make_df(spark, "id bigint, key bigint", rows)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(either_spark, how):
    df = make_skewed_df(either_spark)
    lookup_df = make_df(
        either_spark,
        "key int, name string",
        [(7, "a"), (7, "b"), (5, "c"), (None, "d")],
    )
    assert values(lookup(df, lookup_df, "key", how)) == values(
        df.join(lookup_df, "key", how)
    )


def test_lookup_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="how must be"):
        lookup(make_skewed_df(spark), make_skewed_df(spark), "key", "full")


def test_lookup_distributes_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(200_000).selectExpr("id", "IF(id % 4 = 0, id, 1) AS key")
    joined_df = lookup(df, session.range(200_000).toDF("key"), "key")
    partition_sizes = joined_df.groupBy(spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) < 90_000


def test_blocked_join_matches_plain_join(either_spark):
    left = make_skewed_df(either_spark, 3_000)
    right = make_skewed_df(either_spark, 40).toDF("other", "key")
    condition = expr("other < id")
    actual = values(blocked_join(left, right, "key", condition), "id", "other")
    assert actual == values(left.join(right, "key").where(condition), "id", "other")


def test_nulls_match_in_null_safe_anti_join_but_not_in_anti_join_on_id(either_spark):
    source_df = make_df(
        either_spark, "id bigint, name string", [(1, None), (2, "a"), (None, "b")]
    )
    target_df = make_df(
        either_spark, "id bigint, name string", [(1, None), (2, "A"), (None, "b")]
    )
    assert values(null_safe_anti_join(source_df, target_df, ["id", "name"])) == [
        (2, "a")
    ]
    assert values(anti_join_on_id(source_df, target_df, "id")) == [(None, "b")]


def test_keys_are_unique_and_independent_of_partitioning(spark):
    def generate_keys(num_partitions):
        df = spark.range(150_000).repartition(num_partitions)
        return values(df.withColumn("key", unique_key_offset(["id"])))

    actual = generate_keys(1)
    assert actual == generate_keys(7)
    assert len({key for _, key in actual if key > 0}) == len(actual)


def test_dense_keys_follow_sort_order_and_start_after_offset(spark):
    keyed_df = with_dense_key(
        make_skewed_df(spark).repartition(5), "number", ["key", "id"], after=1000
    )
    assert [row[2] for row in values(keyed_df, "key", "id", "number")] == list(
        range(1001, 1301)
    )


def test_descending_rank_matches_global_window(either_spark):
    df = make_skewed_df(either_spark).dropna()
    expected = df.withColumn("rank", rank().over(Window.orderBy(desc("key"))))
    assert values(with_descending_rank(df, "rank", "key", "id")) == values(expected)


def test_sample_one_row_depends_on_seed_not_partitioning(spark):
    df = spark.range(1000)
    assert sample_one_row(df, ["id"], 1) == sample_one_row(df.repartition(3), ["id"], 1)
    assert sample_one_row(df, ["id"], 1) != sample_one_row(df, ["id"], 2)
    assert sample_one_row(df.limit(0), ["id"], 1) is None


def test_random_assignment_is_uniform_and_deterministic_with_sparse_ids(spark):
    candidates = make_df(spark, "candidate bigint", [(1,), (2,), (3,), (10**9,)])
    assigned = values(
        assign_random_candidates(spark.range(4000), ["id"], candidates, "candidate", 42)
    )
    assert all(
        880 < count < 1120
        for count in Counter(choice for _, choice in assigned).values()
    )
    shuffled_df = spark.range(4000).repartition(3)
    rerun_df = assign_random_candidates(
        shuffled_df, ["id"], candidates.repartition(2), "candidate", 42
    )
    assert values(rerun_df) == assigned
    assert assign_random_candidates(
        shuffled_df, ["id"], candidates.limit(0), "candidate", 42
    ).isEmpty()


def test_sliced_timeline_matches_window_functions_with_empty_slices(at_scale):
    df = make_skewed_df(at_scale).dropna()
    predicate = expr("id < 20 OR id > 280")
    timeline = Timeline.of(df, "key", ["id"])
    assert timeline.sliced
    actual = timeline.where(predicate).with_neighbours("id").with_position("place")
    window = Window.partitionBy("key").orderBy("id")
    expected_cols = [
        column.over(window) for column in (lag("id"), lead("id"), row_number())
    ]
    assert sorted(
        actual.select("id", "previous.id", "next.id", "place").collect()
    ) == sorted(df.where(predicate).select("id", *expected_cols).collect())


@pytest.mark.parametrize("many_spans", [3, 1000])
def test_range_join_returns_max_value_of_overlapping_spans(
    spark, monkeypatch, many_spans
):
    monkeypatch.setattr(spans, "MANY_SPANS", many_spans)
    rng = Random(3)
    starts = [(rng.choice([1, 1, 1, 2, 3]), rng.randrange(-10, 50)) for _ in range(60)]
    span_rows = [
        (key, day, day + rng.randrange(-1, 12), n)
        for n, (key, day) in enumerate(starts)
    ]
    probe_rows = [(key, day) for key in range(1, 5) for day in range(40)]
    resolved_df = spans.resolve_overlaps(
        make_df(spark, "key int, first_day int, end_day int, value int", span_rows),
        "key",
    )
    probe_df = make_df(spark, "key int, day int", probe_rows)
    actual = spans.range_join(probe_df, resolved_df, "key", col("day"), "left")
    assert values(actual, "key", "day", "value") == [
        (
            key,
            day,
            max(
                (n for k, a, b, n in span_rows if k == key and a <= day < b),
                default=None,
            ),
        )
        for key, day in probe_rows
    ]


def test_connected_components_resolves_long_chains_and_stars_over_multiple_levels(
    spark,
):
    rng = Random(5)
    nodes = rng.sample(range(-(10**15), 10**15), 900)
    chain = nodes[:500]
    star = nodes[500:800]
    rest = nodes[800:]
    pairs = list(zip(rest[::2], rest[1::2]))
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        *pairs,
        *pairs,
    ]
    rng.shuffle(edges)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    actual = connected_components(
        make_df(session, "a bigint, b bigint", edges), links_at_once=100
    )
    components = [chain, star, *pairs]
    assert values(actual) == sorted(
        (node, min(members)) for members in components for node in members
    )
