import random
from datetime import date

from starloom.llm.url_filters import flag_blocked_captures, build_validity_intervals
from tests.llm.corpus import with_clashing_columns
from tests.support import make_df, utc, values

CAPTURES_SCHEMA = "page_id bigint, url string, fetched_at timestamp"
LIST_CHANGES_SCHEMA = "list_name string, entry string, day date, listed boolean"


def day(day_of_month: int) -> date:
    return date(2024, 1, day_of_month)


def run_url_filters(spark, captures, changes):
    """Flag blocked captures given the list changes. All sites and lists here are synthetic."""
    input_dfs = make_df(spark, CAPTURES_SCHEMA, captures), make_df(
        spark, LIST_CHANGES_SCHEMA, changes
    )
    return flag_blocked_captures(
        *map(with_clashing_columns, input_dfs), allow_lists=["fine"]
    )


def test_builds_validity_intervals_from_changes(spark):
    history = [
        (1, False),
        (2, True),
        (2, True),
        (3, True),
        (5, False),
        (6, False),
        (8, True),
    ]
    changes = [
        ("spam", "A.example", day(day_of_month), listed)
        for day_of_month, listed in history
    ]
    changes += [
        ("spam", "*.a.example.", day(8), False),
        ("spam", "a.example", None, False),
    ]
    changes += [
        (None, "a", day(1), True),
        ("spam", None, day(1), True),
        ("spam", "", day(1), True),
    ]
    changes += [("spam", "a.example", day(9), None)]
    changes += [("ads", "https://www.b.org//x/?y", day(1), True)]
    assert values(
        build_validity_intervals(make_df(spark, LIST_CHANGES_SCHEMA, changes))
    ) == [
        ("ads", "b.org/x", day(1), None),
        ("spam", "a.example", day(2), day(5)),
        ("spam", "a.example", day(8), None),
    ]


def test_longest_active_match_takes_precedence(either_spark):
    entries = [
        ("spam", "a.example"),
        ("fine", "ok.a.example"),
        ("ads", "ok.a.example/ad"),
    ]
    entries += [
        ("ads", "tie.example"),
        ("fine", "tie.example"),
        ("ads", "0.0.1"),
        ("ads", "[::1]"),
    ]
    changes = [(name, entry, day(2), True) for name, entry in entries]
    cases = [
        ("HTTP://me:pw@WWW.A.example.:8080/x?q#f", "a.example", True),
        ("https://x.y.a.example", "a.example", True),
        ("https://nota.example/a.example", None, False),
        ("https://a.example@b.example/", None, False),
        ("https://ok.a.example/adult", "ok.a.example", False),
        ("https://ok.a.example/ad/" + "deep/" * 200_000, "ok.a.example/ad", True),
        ("tie.example", "tie.example", False),
        ("http://10.0.0.1/", None, False),
        ("http://[::1]:80/", "[::1]", True),
        ("", None, False),
        (None, None, False),
    ]
    captures = [(n, url, utc(2024, 1, 2)) for n, (url, _, _) in enumerate(cases)]
    actual = values(
        run_url_filters(either_spark, captures, changes), "page_id", "entry", "blocked"
    )
    assert actual == [
        (n, entry, blocked) for n, (_, entry, blocked) in enumerate(cases)
    ]


def test_normalizes_urls_before_matching(spark):
    entries = [
        "a.example",
        "b.example/x/../ad",
        "b.example/c++",
        "bücher.example",
        "www.org",
    ]
    cases = [
        ("http://me@fine.example@a.example/", "a.example"),
        ("http://a.example\\@fine.example/", "a.example"),
        ("http://%41.exam\tple/", "a.example"),
        ("http://b.example/%41d/100%", "b.example/ad"),
        ("http://b.example/../x/y/%2e%2e/.././ad", "b.example/ad"),
        ("http://b.example/" + "x/" * 100_000 + "../" * 100_000 + "ad", "b.example/ad"),
        ("http://b.example/ad/../news", None),
        ("http://b.example/c%2B+/", "b.example/c++"),
        ("http://www.xn--bcher-kva.example/", "xn--bcher-kva.example"),
        ("http://shop.B%C3%9Ccher。example/", "xn--bcher-kva.example"),
        ("http://" + "ü" * 100_000 + ".a.example/%ff", "a.example"),
        ("http://www.org/", "www.org"),
        ("http://other.org/", None),
    ]
    captures = [(n, url, utc(2024, 1, 2)) for n, (url, _) in enumerate(cases)]
    result_df = run_url_filters(
        spark, captures, [("spam", entry, day(1), True) for entry in entries]
    )
    assert values(result_df, "page_id", "entry") == [
        (n, entry) for n, (_, entry) in enumerate(cases)
    ]


def test_matches_lists_as_of_capture_date_with_skewed_host(at_scale):
    rng = random.Random(0)
    hosts = ["hot.example"] * 5 + [f"h{n}.example" for n in range(5)]
    changes = [
        (rng.choice("ab"), rng.choice(hosts), day(rng.randint(2, 28)), n % 5 < 2)
        for n in range(80)
    ]
    timestamps = [
        utc(2024, 1, day_of_month, *time)
        for day_of_month in range(1, 31)
        for time in ((0,), (23, 59, 59))
    ]
    captures = [(n, rng.choice(hosts), rng.choice(timestamps)) for n in range(600)]

    def is_blocked(host: str, as_of: date) -> bool:
        history = [
            change
            for change in sorted(changes)
            if change[1] == host and change[2] <= as_of
        ]
        return any({name: listed for name, _, _, listed in history}.values())

    expected = [
        (n, is_blocked(host, fetched_at.date())) for n, host, fetched_at in captures
    ]
    assert (
        values(run_url_filters(at_scale, captures, changes), "page_id", "blocked")
        == expected
    )


def test_handles_nulls_duplicate_rows_and_empty_tables(spark):
    changes = [("spam", "a.example", day(1), True)]
    captures = [(None, "a.example", utc(2024, 1, 1))] * 2 + [(1, "a.example", None)]
    result_df = run_url_filters(spark, captures, changes)
    assert values(result_df, "page_id", "blocked") == [
        (None, True),
        (None, True),
        (1, False),
    ]
    assert values(run_url_filters(spark, captures, []), "blocked") == [(False,)] * 3
    assert run_url_filters(spark, [], changes).isEmpty()
