"""Test matching against a brute-force baseline and known duplicates. All names are synthetic."""

import re
from itertools import combinations
from random import Random

import pytest

from starloom.matching.golden import (
    build_golden_records,
    get_guest_matches,
    resolve_people,
)
from starloom.matching.products import find_near_duplicates
from starloom.model import shop
from starloom.model.channels import GUEST_CHECKOUTS
from starloom.model.feeds import PARTIES
from starloom.operators.similarity import LARGE_BUCKET_THRESHOLD, find_similar_pairs
from starloom.scratch import materialize
from starloom.sources.extracts import Extracts
from tests.support import make_df, values


def find_all_similar_pairs(names, threshold=0.8):
    def get_trigrams(name):
        text = re.sub(
            " +", " ", re.sub("[A-Z]", lambda match: match[0].lower(), name)
        ).strip(" ")
        return {text[i : i + 3] for i in range(len(text) - 2)}

    trigram_sets = [
        (key, get_trigrams(name)) for key, name in sorted(names) if get_trigrams(name)
    ]
    scored = (
        (a, b, len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(trigram_sets, 2)
    )
    return [pair for pair in scored if pair[2] >= threshold]


def test_near_duplicates_match_brute_force_on_edge_case_names(either_spark):
    long_name = "🎨 Collector's Édition\nGouache Pan Tin"
    names = [long_name, f"{long_name}s", long_name.replace("É", "é")]
    names += ["Ink Pad", " INK  PAD ", "ink pad", "ab", "ab"]
    names = list(
        enumerate(
            [*names, "", "aaa", "aaaa", "abcdef", "abcdefg", "\tInk Pad", long_name]
        )
    )
    products = make_df(either_spark, "product_id bigint, product_name string", names)
    assert values(find_near_duplicates(products, 0.8)) == find_all_similar_pairs(names)


def test_near_duplicates_match_brute_force_on_sample_products(spark, data_dir):
    products = Extracts(spark, str(data_dir / "sf0.01")).read(shop.PRODUCTS)
    expected = find_all_similar_pairs(values(products, "product_id", "product_name"))
    assert expected and values(find_near_duplicates(products, 0.8)) == expected


def test_splitting_large_buckets_preserves_pairs(spark):
    rng = Random(1)
    suffixes = {"".join(rng.choices("abcdef", k=rng.randint(1, 8))) for _ in range(300)}
    names = list(
        enumerate(f"plain canvas board {suffix}" for suffix in sorted(suffixes))
    )
    texts = make_df(spark, "id bigint, text string", names)
    split_pairs, unsplit_pairs = (
        values(
            find_similar_pairs(texts, 0.8, bucket_threshold),
            "id_a",
            "id_b",
            "similarity",
        )
        for bucket_threshold in (3, 1000)
    )
    expected = set(find_all_similar_pairs(names))
    assert split_pairs == unsplit_pairs
    assert (
        set(split_pairs) <= expected and len(split_pairs) >= 0.95 * len(expected) > 100
    )


@pytest.mark.parametrize("crowded", [3, LARGE_BUCKET_THRESHOLD])
def test_bucket_threshold_bounds_candidate_pairs_for_templated_names(
    spark, monkeypatch, crowded
):
    candidate_counts = []

    def materialize_spy(df, purpose="rows"):
        materialized_df = materialize(df, purpose)
        if purpose == "candidates":
            candidate_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr("starloom.operators.similarity.materialize", materialize_spy)
    name_expr = "'Plain Canvas Board Wide Ochre ' || left(conv(abs(xxhash64(id)), 10, 36), 7) AS text"
    find_similar_pairs(spark.range(3000).selectExpr("id", name_expr), 0.8, crowded)
    assert candidate_counts[0] < crowded * 3000


@pytest.fixture(scope="module")
def people(spark):
    feed_rows = [
        ("2021.csv", 2, "Marianne", "Holt", "m@old.example", "555-0101", "1 Elm Row"),
        ("2021.csv", 3, "Marianne", "Holt", "m@old.example", "555-0101", "1 Elm Row"),
        ("2022.csv", 2, "Marainne", "Holt", "m@new.example", "(555) 0101", "1 Elm Row"),
        ("2022.csv", 3, "Piet", "Holt", "m@old.example", "555-0101", "1 Elm Row"),
        ("2022.csv", 4, "Rene\u0301e\t", "Oak", "r@one.example", None, "7 Mill Lane"),
    ]
    customers = [
        (1, "Marianne", "Brook", "M@new.example", "555 01 01", "9 Quay Yard"),
        (2, "Marianne", "Broook", "mb@new.example", "000-000-0000", "9 quay yard"),
        (3, "Renée", "Oak", "r@two.example", None, "7 Mill Lane"),
        (4, "Jon", "Ash", "a@one.example", "000-000-0000", None),
        (5, "Jon", "Ash", "a@two.example", "000-000-0000", None),
        (6, "Jan", "Ash", "a@two.example", None, None),
        (7, "Jon", "Elm", "a@two.example", "000-000-0000", None),
    ]
    parties = make_df(spark, PARTIES.as_typed, feed_rows)
    return resolve_people(parties, make_df(spark, shop.CUSTOMERS, customers))


def test_golden_records_merge_duplicates_but_not_households_or_namesakes(people):
    assert values(build_golden_records(people).drop("person_id")) == [
        ("Jan", "Ash", "a@two.example", None, None, 6, 1, 0),
        ("Jon", "Ash", "a@one.example", None, None, 4, 1, 0),
        ("Jon", "Ash", "a@two.example", None, None, 5, 1, 0),
        ("Jon", "Elm", "a@two.example", None, None, 7, 1, 0),
        ("Marianne", "Holt", "mb@new.example", "555 01 01", "9 quay yard", 1, 2, 3),
        ("Piet", "Holt", "m@old.example", "555-0101", "1 Elm Row", None, 0, 1),
        ("Renée", "Oak", "r@two.example", None, "7 Mill Lane", 3, 1, 1),
    ]


def test_every_shop_row_maps_to_one_person(people):
    id_pairs = values(people.dropna(subset="customer_id"), "customer_id", "person_id")
    assert [customer_id for customer_id, _ in id_pairs] == [1, 2, 3, 4, 5, 6, 7]
    assert id_pairs[0][1] == id_pairs[1][1]


def test_fuzzy_first_name_match_needs_more_than_address_and_survivorship_ignores_resends(
    spark,
):
    resent = [
        ("a.csv", line, "Kathrine", "Lund", "k@example.org", None, None)
        for line in (2, 3)
    ]
    customers = [
        (1, "Maria", "Rossi", "maria@example.org", "555-1", "2 Bay Road"),
        (2, "Mario", "Rossi", "mario@example.org", "555-2", "2 Bay Road"),
        (3, "Daniel", "Berg", "d1@example.org", "555-3", "4 Hill Way"),
        (4, "Daniela", "Berg", "d2@example.org", "555-4", "4 Hill Way"),
        (5, "Jonh", "Smith", "js@example.org", "555-5", "6 Mill End"),
        (6, "John", "Smith", "js@example.org", "555-5", "6 Mill End"),
        (7, "Katherine", "Lund", "k@example.org", None, None),
    ]
    tables = make_df(spark, PARTIES.as_typed, resent), make_df(
        spark, shop.CUSTOMERS, customers
    )
    golden_df = build_golden_records(resolve_people(*tables))
    assert values(
        golden_df, "shop_customer_id", "first_name", "shop_rows", "feed_rows"
    ) == [
        (1, "Maria", 1, 0),
        (2, "Mario", 1, 0),
        (3, "Daniel", 1, 0),
        (4, "Daniela", 1, 0),
        (5, "John", 2, 0),
        (7, "Katherine", 1, 2),
    ]


def test_guests_are_matched_to_known_customers_and_other_guests(spark):
    parties = make_df(
        spark, PARTIES.as_typed, [("a.csv", 2, "Piet", "Holt", "p@example.org")]
    )
    customers = make_df(
        spark, shop.CUSTOMERS, [(1, "Marianne", "Holt", "m@example.org", "555-1")]
    )
    guests = [
        (1, "Mariane", "HOLT", None, "(555) 1", "Pickup Counter"),
        (2, "Piet", "Holt", "P@example.org", None, "Pickup Counter"),
        (3, "Ines", "Vale", None, "555-9", None),
        (4, "ines ", "Vale", "i@example.org", "555-9", None),
    ]
    people = resolve_people(parties, customers, make_df(spark, GUEST_CHECKOUTS, guests))
    assert values(get_guest_matches(people).drop("person_id")) == [
        (1, "shop", 1, 1),
        (2, "feed", None, 1),
        (3, None, None, 2),
        (4, None, None, 2),
    ]
