"""Check each capture against the block and allow lists in effect when it was fetched.

Lists are stored as a change log with the columns ``list_name``, ``entry``, ``day`` and ``listed``
(true when the entry was added, false when it was removed), which is converted to validity intervals.
Each capture uses its host's parent domains and its path's prefixes as lookup keys, and an as-of
join selects each key's latest interval starting on or before the fetch date.

An entry is either a domain, which also matches its subdomains, or a host with a path, which matches
by prefix on whole path segments. Matching ignores scheme, user, port, query, a leading "www." and
case. Percent escapes, backslashes, "." and ".." segments, and Punycode are normalized.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_remove,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    date_from_unix_date,
    explode,
    floor,
    greatest,
    lag,
    lead,
    least,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    try_element_at,
    try_reflect,
    unix_seconds,
    url_decode,
    when,
)

from starloom.operators.frames import with_columns_no_pushdown
from starloom.operators.joins import lookup
from starloom.scratch import materialize

_URL_PATTERN = (
    r"^\s*+(?:[a-z][a-z0-9+.-]*+://|//)?+(?:[^/?#]*@)?+"
    r"(\[[^\]]*+\]|[^/?#:\s]*+)(?::\d*+)?+([^?#\s]*+)"
)
_PATH_ACCUMULATOR_SCHEMA = "struct<depth: int, kept: array<string>, most: int>"
_SECONDS_PER_DAY = 86_400


def build_validity_intervals(changes: DataFrame) -> DataFrame:
    """Return the [``valid_from``, ``valid_to``) intervals of each ``entry`` on each list.

    ``valid_to`` is null while the entry is still listed. No-op changes and changes containing a null
    are ignored. An entry both added and removed on the same day counts as listed. An entry has at
    most one row per day in the window.
    """
    host, path = _parse_url(col("entry"))
    path = _resolve_leading_segments(path, size(path))
    entry = when(host != "", concat_ws("/", regexp_replace(host, r"^\*?\.", ""), path))
    daily_changes = (
        changes.select(
            "list_name", entry.alias("entry"), col("day").cast("date"), "listed"
        )
        .dropna()
        .groupBy("list_name", "entry", "day")
        .agg(F.max("listed").alias("listed"))
    )
    entry_window = Window.partitionBy("list_name", "entry").orderBy("day")
    with_previous = daily_changes.withColumn(
        "before", lag("listed", 1, False).over(entry_window)
    )
    return (
        with_previous.where("listed <> before")
        .withColumn("valid_to", lead("day").over(entry_window))
        .where("listed")
        .select("list_name", "entry", col("day").alias("valid_from"), "valid_to")
    )


def flag_blocked_captures(
    captures: DataFrame, changes: DataFrame, allow_lists: Collection[str] = ()
) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and ``fetched_at`` with a ``blocked`` flag and reason.

    The longest active match takes precedence and is returned with its list and interval. Ties go to
    an allow list, then to the last list by name. Days begin at midnight UTC. A capture with a null
    or hostless URL, or a null timestamp, matches no entry. Duplicate rows are preserved; other
    columns are ignored.
    """
    intervals = build_validity_intervals(changes)
    histories = intervals.groupBy("entry", "list_name").agg(
        sort_array(collect_list(struct("valid_from", "valid_to"))).alias("intervals")
    )
    histories = materialize(histories, "list-histories")

    epoch_day = floor(
        unix_seconds(col("fetched_at").cast("timestamp")) / _SECONDS_PER_DAY
    )
    visit_key = struct("url", date_from_unix_date(epoch_day.cast("int")).alias("day"))
    keyed_captures = captures.select(
        "page_id", "url", "fetched_at", visit_key.alias("visit")
    )

    max_labels, max_segments = _max_entry_depths(histories)
    host, path = _parse_url(col("visit.url"))
    path = _resolve_leading_segments(path, lit(max_segments))
    parsed = with_columns_no_pushdown(
        keyed_captures.select("visit"), {"host": host, "path": path}
    )
    lookup_keys = _candidate_lookup_keys(col("host"), col("path"), max_labels)
    candidates = parsed.select("visit", explode(lookup_keys).alias("entry"))

    day = col("visit.day")
    latest_interval = try_element_at(
        F.filter("intervals", lambda interval: interval.valid_from <= day), lit(-1)
    )
    as_of = lookup(candidates, histories, "entry").withColumn("span", latest_interval)
    active = as_of.where(
        "span IS NOT NULL AND coalesce(visit.day < span.valid_to, true)"
    )
    is_allow_list = col("list_name").isin(*allow_lists).alias("allows")
    precedence = struct(
        length("entry").alias("size"), is_allow_list, "list_name", "entry", "span"
    )
    best_matches = materialize(
        active.groupBy("visit").agg(F.max(precedence).alias("by")), "verdicts"
    )

    return lookup(keyed_captures, best_matches, "visit", "left").select(
        "page_id",
        "url",
        "fetched_at",
        coalesce(~col("by.allows"), lit(False)).alias("blocked"),
        "by.list_name",
        "by.entry",
        "by.span.*",
    )


def _parse_url(url: Column) -> tuple[Column, Column]:
    """Parse a URL into its normalized ASCII host and path segments."""
    # Browsers treat a backslash as a slash and strip tabs and newlines.
    url = translate(lower(url), "\\\t\r\n", "/")
    host, path = (
        _percent_decode(regexp_extract(url, _URL_PATTERN, group)) for group in (1, 2)
    )
    host = coalesce(try_reflect(lit("java.net.IDN"), lit("toASCII"), host), host)
    host = regexp_replace(rtrim(host, lit(".")), r"^www\.(?=[^.]*+\.)", "")
    return host, array_remove(array_remove(split(path, "/"), ""), ".")


def _percent_decode(component: Column) -> Column:
    """Decode percent escapes and lowercase, preserving "+" and any "%" outside a valid escape."""
    component = regexp_replace(component, r"%(?![0-9a-f]{2})", "%25")
    return lower(url_decode(replace(component, lit("+"), lit("%2b"))))


def _resolve_leading_segments(path: Column, max_segments: Column) -> Column:
    """Resolve ".." segments and return the first ``max_segments`` of the resulting path."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        depth = greatest(acc.depth + when(segment == "..", -1).otherwise(1), lit(0))
        segments = F.slice(array_append(acc.kept, segment), 1, least(depth, acc.most))
        return struct(
            depth.alias("depth"), segments.alias("kept"), acc.most.alias("most")
        )

    initial = struct(
        lit(0).alias("depth"),
        F.slice(path, 1, 0).alias("kept"),
        max_segments.alias("most"),
    )
    resolved = aggregate(
        path, initial.cast(_PATH_ACCUMULATOR_SCHEMA), apply_segment
    ).kept
    return when(array_contains(path, ".."), resolved).otherwise(
        F.slice(path, 1, max_segments)
    )


def _max_entry_depths(histories: DataFrame) -> tuple[int, int]:
    """Return the maximum label and path segment counts of any entry. Longer keys cannot match."""
    segments = split("entry", "/")
    num_labels = size(split(segments[0], r"\."))
    depth = size(segments) - 1
    maxima = histories.agg(F.max(num_labels), F.max(depth)).first()
    return maxima[0] or 0, maxima[1] or 0


def _candidate_lookup_keys(host: Column, path: Column, max_labels: int) -> Column:
    domains = transform(
        F.slice(split(host, r"\."), 1, max_labels),
        lambda _, i: call_function("substring_index", host, lit("."), -i - 1),
    )
    is_ip_address = host.rlike(r"^[\d.]++$|^\[")
    prefixes = transform(
        path, lambda _, i: concat_ws("/", host, F.slice(path, 1, i + 1))
    )
    return concat(when(is_ip_address, array(host)).otherwise(domains), prefixes)
