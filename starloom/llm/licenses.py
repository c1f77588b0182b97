"""Detect the licenses declared in documents using sentence matching.

Based on German, Manabe and Inoue, "A sentence-matching method for automatic license identification
of source code files". Text is split into sentences, and those with a legal keyword are normalised
and mapped to the ids of known license sentences. Ordered rules then match sequences of these ids.
Everything runs as per-row Spark SQL expressions, with no shuffle and no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_max,
    array_sort,
    coalesce,
    col,
    concat,
    flatten,
    get,
    lit,
    lower,
    nullif,
    regexp_instr,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from starloom.llm.documents import null_to_empty
from starloom.llm.license_rules import (
    CATEGORIES,
    CROSS_REFERENCES,
    LEGAL_STEMS,
    LEGAL_WORDS,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)
from starloom.operators.frames import any_of, with_columns_no_pushdown

# Placeholder id for an unrecognised sentence with a legal keyword. It breaks up the id sequence, so
# a license with an extra condition is not mistaken for the standard one.
UNKNOWN_LICENSE = "unknown"

# Matches terminal punctuation before whitespace (except after an abbreviation), or a line that is
# blank or contains only comment markers.
_SENTENCE_END_PATTERN = (
    r"[.!?](?=\s)(?<!\b(?:v|ver|inc|ltd|co|corp|e\.g|i\.e)\.)|\n[ \t\r#*/;-]*+\n"
)

_NORMALIZATION_RULES = (
    (r"(?<=\d)\+", " or later"),
    (r"(?<!\d)\.|\.(?!\d)", " "),
    (r"[^a-z0-9.]+", " "),
    (r"licenc", "licens"),
    (r"\bv(?:er)? ?(?=\d)", "version "),
    # Ignore licenses that are negated or only cross-referenced.
    (
        r"\b(?:not|never|no longer) (?:be )?(?:licensed|released|distributed|available) under .*",
        "not licensed",
    ),
    (rf"^(?=.*?(?:{'|'.join(CROSS_REFERENCES)})).*", "another license"),
)


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[LicenseRule] = RULES,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    legal_stems: Sequence[str] = LEGAL_STEMS,
) -> DataFrame:
    """Return each row's ``doc_id``, sorted ``licenses`` and most restrictive ``category``.

    ``sentence_ids`` lists all legal sentences in the text, in order. ``category`` is "unknown" if
    they match no rule, and "none" if there are none, as in a null or empty text. Rows are processed
    independently, so ids may be null or duplicated. Other columns are ignored.
    """

    def has_legal_stem(text: Column) -> Column:
        return any_of(text.contains(stem) for stem in legal_stems)

    text = col("text")
    legal_sentences = when(
        has_legal_stem(text),
        F.filter(split(text, _SENTENCE_END_PATTERN), has_legal_stem),
    )
    normalized = transform(coalesce(legal_sentences, array()), _normalize_sentence)
    sentence_ids = flatten(
        transform(
            normalized,
            lambda sentence: _match_sentence_ids(sentence, sentence_patterns),
        )
    )

    df = docs.select("doc_id", lower(null_to_empty("text")).alias("text"))
    df = with_columns_no_pushdown(df, {"sentence_ids": sentence_ids})
    df = with_columns_no_pushdown(
        df, {"matched": _match_rules(col("sentence_ids"), rules)}
    )

    strictest_category = get(lit(list(CATEGORIES)), array_max("matched.strictness"))
    fallback_category = when(size("sentence_ids") > 0, UNKNOWN_LICENSE).otherwise(
        "none"
    )
    return df.select(
        "doc_id",
        array_sort(array_distinct("matched.license")).alias("licenses"),
        coalesce(strictest_category, fallback_category).alias("category"),
        "sentence_ids",
    )


def _normalize_sentence(sentence: Column) -> Column:
    for pattern, replacement in _NORMALIZATION_RULES:
        sentence = regexp_replace(sentence, pattern, replacement)
    return trim(sentence)


def _match_sentence_ids(
    sentence: Column, sentence_patterns: Mapping[str, str]
) -> Column:
    """Return matching sentence ids in text order. Missing punctuation can yield several matches."""
    positions = array(
        [
            struct(
                regexp_instr(sentence, lit(rf"\b(?:{pattern})\b")).alias("at"),
                lit(sentence_id).alias("identifier"),
            )
            for sentence_id, pattern in sentence_patterns.items()
        ]
    )
    matched_ids = array_sort(F.filter(positions, lambda position: position.at > 0))[
        "identifier"
    ]
    fallback_ids = when(
        sentence.rlike(rf"\b(?:{LEGAL_WORDS})\b"), lit([UNKNOWN_LICENSE])
    )
    return coalesce(nullif(matched_ids, array()), fallback_ids, array())


def _match_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Apply the rules in order to the serialised id sequence. Each consumes the ids it matches."""
    rule_array = array(
        [
            struct(
                lit(
                    "".join(f"<{sentence_id}>" for sentence_id in rule.sentences)
                ).alias("run"),
                lit(rule.license).alias("license"),
                lit(CATEGORIES.index(rule.category)).alias("strictness"),
                lit(rule.last_resort).alias("last_resort"),
            )
            for rule in rules
        ]
    )

    def build_state(remaining: Column, matched: Column) -> Column:
        return struct(remaining.alias("unread"), matched.alias("matched"))

    def apply_rule(acc: Column, rule: Column) -> Column:
        is_match = acc.unread.contains(rule.run) & ~(
            rule.last_resort & (size(acc.matched) > 0)
        )
        remaining = replace(acc.unread, rule.run, lit("<>"))
        return when(
            is_match, build_state(remaining, array_append(acc.matched, rule))
        ).otherwise(acc)

    sequence = concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))
    empty_matches = F.slice(rule_array, 1, 0)
    matched = aggregate(
        rule_array, build_state(sequence, empty_matches), apply_rule
    ).matched
    return when(size(sentence_ids) > 0, matched).otherwise(empty_matches)
