"""Rule-based licence detection by sentence matching (German et al. 2010). Runs entirely in the JVM.

Each text is split into sentences, which are normalised and mapped to the ids of the sentence patterns they match.
The resulting id sequence is then matched against an ordered list of rules.
"""

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    get,
    lit,
    lower,
    regexp_instr,
    regexp_like,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from dealsieve.llm.corpus import text_or_empty
from dealsieve.llm.license_rules import (
    CATEGORIES,
    LICENSE_KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    UNKNOWN_GRANT_PATTERN,
    LicenseRule,
)

# A sentence ends at a full stop that is not part of "v." or a list number, or at an empty line. Licence headers are
# line-wrapped, so a single line break is a boundary only before and after a line like "License: MIT".
SENTENCE_END_PATTERN = "|".join(
    [
        r"[.!?](?<!\bv\.)(?<!\binc\.)(?<!\n[ \t*#/]{0,8}\d\.)[\"')]*\s",
        r"\n(?:[ \t\r*#/]*(?:\n|(?=licen[sc]e:))|(?<=(?:identifier|licen[sc]e): [^\n]{1,40}\n))",
    ]
)
PROSE_ID = "-"
UNKNOWN_GRANT_ID = "unknown-grant"

NORMALISATION_RULES = (
    ("©", " copyright "),
    ("licenc", "licens"),
    (r"(\d)\.0\b", "$1"),
    (r"[^\p{L}\p{N}]+", " "),
    (r"(gpl|gfdl|mpl)v?(?=\d)", "$1 "),
    (r"\b(?:version |v ?)(?=\d)", ""),
)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `license`, `category`, `licenses` and the matched `sentence_ids`, in order, for each input row.

    `licenses` lists the SPDX identifiers of all licences detected in the text, most restrictive first, then by
    name. `license` and `category` describe the first entry. They are `unknown` if the text only grants an
    unrecognised licence, and `none` if nothing is detected, including for null or empty text. Mere mentions and
    negated grants do not count. Other columns are ignored. Requires no shuffle.
    """
    text = col("text")
    sentences = when(
        _has_license_keyword(text), split(text, SENTENCE_END_PATTERN)
    ).otherwise(array())
    df = docs.select("doc_id", lower(text_or_empty()).alias("text"))
    df = df.select(
        "doc_id",
        flatten(
            transform(transform(sentences, _normalise_sentence), _match_sentence_ids)
        ).alias("ids"),
    )
    matches = when(
        exists("ids", lambda sentence_id: sentence_id != PROSE_ID),
        _apply_rules(col("ids")),
    ).otherwise(array())
    df = df.select(
        "doc_id",
        array_remove("ids", PROSE_ID).alias("sentence_ids"),
        matches.alias("matches"),
    )
    fallback = when(
        array_contains("sentence_ids", UNKNOWN_GRANT_ID), "unknown"
    ).otherwise("none")
    return df.select(
        "doc_id",
        *(
            coalesce(get("matches", 0)[name], fallback).alias(name)
            for name in ("license", "category")
        ),
        col("matches.license").alias("licenses"),
        "sentence_ids",
    )


def _has_license_keyword(text: Column) -> Column:
    return reduce(or_, [text.contains(keyword) for keyword in LICENSE_KEYWORDS])


def _normalise_sentence(sentence: Column) -> Column:
    """Normalise a sentence for pattern matching. Returns null for plain prose, or empty if it has no letters."""
    normalised = reduce(
        lambda text, rule: regexp_replace(text, *rule), NORMALISATION_RULES, sentence
    )
    return when(_has_license_keyword(sentence), trim(normalised)).when(
        ~sentence.rlike(r"\p{L}"), ""
    )


def _match_sentence_ids(sentence: Column) -> Column:
    """Return the ids of the patterns that match a normalised sentence, ordered by match position."""
    match_positions = [
        struct(
            regexp_instr(sentence, lit(rf"\b(?:{pattern})\b")).alias("place"),
            lit(sentence_id).alias("name"),
        )
        for sentence_id, pattern in SENTENCE_PATTERNS.items()
    ]
    matched_ids = sort_array(
        F.filter(array(*match_positions), lambda match: match.place > 0)
    )["name"]
    fallback_ids = array(
        when(sentence.rlike(UNKNOWN_GRANT_PATTERN), UNKNOWN_GRANT_ID).otherwise(
            PROSE_ID
        )
    )
    first_non_empty = get(
        F.filter(array(matched_ids, fallback_ids), lambda ids: size(ids) > 0), 0
    )
    return (
        when(sentence.isNull(), array(lit(PROSE_ID)))
        .when(sentence == "", array())
        .otherwise(first_non_empty)
    )


def _apply_rules(ids: Column) -> Column:
    """Return the distinct licences whose rules match, sorted by restrictiveness and name."""

    def build_result(rule: LicenseRule) -> Column:
        values = {
            "rank": CATEGORIES.index(rule.category),
            "license": rule.license,
            "category": rule.category,
        }
        return struct(*(lit(value).alias(name) for name, value in values.items()))

    def apply_rule(state: Column, rule: Column) -> Column:
        remaining = regexp_replace(
            state.rest, rule.pattern, lit(f"<{PROSE_ID}>")
        ).alias("rest")
        next_state = struct(
            remaining, array_append(state.found, rule.result).alias("found")
        )
        return when(regexp_like(state.rest, rule.pattern), next_state).otherwise(state)

    rules = array(
        *(
            struct(
                _rule_pattern(rule).alias("pattern"), build_result(rule).alias("result")
            )
            for rule in RULES
        )
    )
    sequence = concat(lit("<"), array_join(ids, "><"), lit(">"))
    sequence = regexp_replace(sequence, f"<{PROSE_ID}>(?=<{PROSE_ID}>)", "")
    empty_matches = array().cast(
        "array<struct<rank: int, license: string, category: string>>"
    )
    initial_state = struct(sequence.alias("rest"), empty_matches.alias("found"))
    return aggregate(
        rules,
        initial_state,
        apply_rule,
        lambda state: sort_array(array_distinct(state.found)),
    )


def _rule_pattern(rule: LicenseRule) -> Column:
    """Convert a rule to a regex over sentence ids, each formatted as <id>."""
    parts = [token.partition("?") for token in rule.sentences.split()]
    return lit(
        "".join(
            f"(?:<{re.escape(sentence_id)}>){quantifier}"
            for sentence_id, quantifier, _ in parts
        )
    )
