"""Build one golden record per person from party feed and shop customers.

Two records match if they have the same name and share an email, phone or address. Stronger contact
matches allow larger name differences:

* any one contact field allows a typo in a long last name;
* an email or a phone allows a typo in a long first name. An address alone is not enough, because
  people with similar names, such as Maria and Mario, may share a household;
* an email plus a second contact field allows a typo in a short first name and any last name change.

Matches are transitive, so a person is tracked across successive address, email and phone changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    left,
    lower,
    max_by,
    regexp_replace,
    sequence,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from starloom.functions.text import folded, phone_key, trimmed
from starloom.operators.components import build_edges_by_value, with_group_id
from starloom.operators.frames import union_all
from starloom.operators.joins import lookup
from starloom.operators.keys import unique_key_offset
from starloom.plans.feed_load import CUSTOMER_FIELDS
from starloom.scratch import materialize

# Minimum lengths for fuzzy matching of long and short names. Shorter names get no typo tolerance.
_LONG_NAME_MIN_LENGTH = 5
_SHORT_NAME_MIN_LENGTH = 3

_CONTACT_KEY_COLUMNS = ["kind", "contact"]


def resolve_people(
    parties: DataFrame, customers: DataFrame, guests: DataFrame | None = None
) -> DataFrame:
    """Assign a ``person_id`` to each distinct customer record in the typed party feed and the shop.

    Shop rows keep their ``customer_id`` and guest rows their ``checkout_id``, so the result also
    maps those ids to people.
    """
    feed_customers = parties.groupBy(*CUSTOMER_FIELDS).agg(
        count("*").alias("feed_rows"),
        F.max(struct("file_name", "line_no")).alias("last_seen"),
    )
    cleaned_columns = {
        name: trimmed(regexp_replace(name, r"\s+", " ")) for name in CUSTOMER_FIELDS
    }
    sources = {"last_seen": feed_customers, "customer_id": customers}
    if guests is not None:
        sources["checkout_id"] = guests
    id_column = {"record_id": unique_key_offset(list(sources))}
    records = materialize(
        union_all(sources.values()).withColumns(cleaned_columns | id_column), "records"
    )
    people = with_group_id(records, "record_id", _build_match_edges(records))
    return materialize(people.withColumnRenamed("group_id", "person_id"), "people")


def build_golden_records(people: DataFrame) -> DataFrame:
    """Return each person's most frequent name spellings and latest value of each contact field.

    Duplicate records count once, and ties go to the most recent record. The shop is the live
    system, so its rows rank as newer than any feed row. Placeholder phone numbers are ignored.
    """
    recency = struct("customer_id", "last_seen")

    def latest_valid_value(column: str, valid_value: Column) -> Column:
        return max_by(column, when(valid_value.isNotNull(), recency)).alias(column)

    def most_frequent_spelling(name_part: str) -> Column:
        sort_key = when(col("part") == name_part, struct("votes", "seen"))
        return max_by("spelling", sort_key).alias(name_part)

    names = (
        people.groupBy("person_id", *CUSTOMER_FIELDS)
        .agg(F.max(recency).alias("seen"))
        .unpivot(["person_id", "seen"], ["first_name", "last_name"], "part", "spelling")
        .groupBy("person_id", "part", "spelling")
        .agg(count("*").alias("votes"), F.max("seen").alias("seen"))
        .groupBy("person_id")
        .agg(most_frequent_spelling("first_name"), most_frequent_spelling("last_name"))
    )
    details = people.groupBy("person_id").agg(
        latest_valid_value("email", col("email")),
        latest_valid_value("phone", phone_key("phone")),
        latest_valid_value("address", col("address")),
        F.min("customer_id").alias("shop_customer_id"),
        count("customer_id").alias("shop_rows"),
        zeroifnull(F.sum("feed_rows")).alias("feed_rows"),
    )
    return names.join(details, "person_id")


def get_guest_matches(people: DataFrame) -> DataFrame:
    """Return each guest checkout's person and the source, if any, that already contains them."""
    known_from = when(count("customer_id") > 0, "shop").when(
        count("feed_rows") > 0, "feed"
    )
    person_summary = people.groupBy("person_id").agg(
        known_from.alias("known_from"),
        F.min("customer_id").alias("shop_customer_id"),
        count("checkout_id").alias("checkouts"),
    )
    guests = people.select("checkout_id", "person_id").dropna()
    return lookup(guests, person_summary, "person_id").select(
        "checkout_id", *person_summary.columns
    )


def _build_match_edges(records: DataFrame) -> DataFrame:
    """Build edges between records with equal derived match keys, avoiding pairwise comparison."""
    normalized = records.select(
        "record_id",
        folded("first_name").alias("given"),
        folded("last_name").alias("family"),
        lower("email").alias("email"),
        phone_key("phone").alias("phone"),
        folded("address").alias("address"),
    )
    # An email plus a second contact field forms a composite match key that ignores the last name.
    contacts = (
        materialize(normalized, "comparable")
        .replace("", None, "address")
        .withColumn("email_and_phone", concat("email", "phone"))
        .withColumn("email_and_address", concat("email", "address"))
        .unpivot(["record_id", "given", "family"], None, *_CONTACT_KEY_COLUMNS)
        .dropna(subset="contact")
        .withColumn("family", expr("IF(startswith(kind, 'email_and'), '', family)"))
    )
    match_key_dfs = (contacts, _expand_name_variants(contacts))
    return union_all(build_edges_by_value(df, "record_id") for df in match_key_dfs)


def _expand_name_variants(contacts: DataFrame) -> DataFrame:
    """Generate deletion variants of the first or last name for contacts with multiple names."""
    name_hash = xxhash64("given", "family")
    conflict_flags = contacts.groupBy(_CONTACT_KEY_COLUMNS).agg(
        (F.min(name_hash) < F.max(name_hash)).alias("varies")
    )
    kind = col("kind")
    min_length = when(kind.startswith("email_and"), _SHORT_NAME_MIN_LENGTH).when(
        kind != "address", _LONG_NAME_MIN_LENGTH
    )
    variants = concat(
        transform(
            _deletion_variants("given", min_length),
            lambda given: concat_ws(" ", given, "family"),
        ),
        transform(
            _deletion_variants("family", _LONG_NAME_MIN_LENGTH),
            lambda family: concat_ws(" ", "given", family),
        ),
    )
    spellings = (
        lookup(
            contacts, conflict_flags.where("varies"), _CONTACT_KEY_COLUMNS, "left_semi"
        )
        .groupBy(*_CONTACT_KEY_COLUMNS, "given", "family")
        .agg(F.min("record_id").alias("record_id"))
    )
    return materialize(
        spellings.select("record_id", explode(variants), *_CONTACT_KEY_COLUMNS),
        "spellings",
    )


def _deletion_variants(column: str, min_length: Column | int) -> Column:
    """Return the name and, if it is at least ``min_length`` long, its single-character deletions.

    Two names share a variant if they differ by one deletion, substitution or adjacent transposition.
    """
    length = F.length(column)
    positions = sequence(when(length >= min_length, 0).otherwise(length), length)
    return transform(
        positions, lambda pos: concat(left(column, pos), substr(column, pos + 2))
    )
