"""Detect licence statements in text using Spark SQL expressions, in one pass without a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    arrays_overlap,
    coalesce,
    concat,
    exists,
    flatten,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tillwise.execution import spread
from tillwise.llm.columns import nested_literal, let, text_or_empty, with_struct_fields
from tillwise.llm.license_signatures import SIGNATURES, Signature

# A word is a run of digits, ASCII letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULES_TYPE = (
    "array<struct<rule: int, label: string, priority: int, confidence: double,"
    " keywords: array<string>, pattern: string>>"
)


def scan_licenses(
    docs_df: DataFrame, signatures: Sequence[Signature] = SIGNATURES, text: str = "text"
) -> DataFrame:
    """Scan each full text and add ``n_words``, ``detections``, ``licenses`` and ``score``.

    Each detection has zero-based ``first_word`` and ``last_word`` positions, a ``rule`` index into
    ``signatures``, a ``label``, ``priority`` and ``confidence``, and a ``suppressed`` flag. A
    detection is suppressed by an overlapping one of higher priority, or by one of equal priority
    that contains it. Ties on the same span go to the earlier rule. ``licenses`` holds the sorted,
    distinct labels of the unsuppressed detections, and ``score`` is their highest confidence, or 0.

    Null and empty texts have no words and no detections. Runtime is nearly linear in text length.
    All rows are preserved, including duplicates. Existing columns with the same names as the
    output columns are replaced.
    """

    def scan_words(words: Column) -> Column:
        def summarize(detections: Column) -> Column:
            unsuppressed = F.filter(
                detections, lambda detection: ~detection["suppressed"]
            )
            return struct(
                size(words).cast("bigint").alias("n_words"),
                detections.alias("detections"),
                sort_array(array_distinct(unsuppressed["label"])).alias("licenses"),
                coalesce(array_max(unsuppressed["confidence"]), lit(0.0)).alias(
                    "score"
                ),
            )

        matches = let(
            _prefilter_rules(words, signatures),
            lambda rules: _find_matches(words, rules),
        )
        return let(let(matches, _flag_suppressed_matches), summarize)

    # Replace the Kelvin sign first: it is the only non-ASCII letter that lowercases to ASCII.
    lowercase_text = lower(replace(text_or_empty(text), lit("K"), lit("ĸ")))
    return with_struct_fields(
        spread(docs_df),
        let(regexp_extract_all(lowercase_text, lit(WORD_PATTERN), 0), scan_words),
    )


def _prefilter_rules(words: Column, signatures: Sequence[Signature]) -> Column:
    """Return the rules with a keyword in ``words``. Most texts cost one hash lookup per word."""
    rules = [
        {
            "rule": rule_idx,
            "label": signature.label,
            "priority": signature.evidence,
            "confidence": signature.evidence.confidence,
            "keywords": signature.keywords,
            "pattern": f" (?:{signature.pattern})(?= )",
        }
        for rule_idx, signature in enumerate(signatures)
    ]
    keywords = sorted(
        {keyword for signature in signatures for keyword in signature.keywords}
    )

    def select_rules(matched_keywords: Column) -> Column:
        candidate_rules = F.filter(
            nested_literal(rules, _RULES_TYPE),
            lambda rule: arrays_overlap(rule.keywords, matched_keywords),
        )
        return when(size(matched_keywords) > 0, candidate_rules).otherwise(array())

    return let(
        array_intersect(words, nested_literal(keywords, "array<string>")), select_rules
    )


def _find_matches(words: Column, rules: Column) -> Column:
    """Return all matches of ``rules``, sorted by start position.

    Spark SQL has no function that returns every position of a pattern, so matches are wrapped in
    angle brackets, which no word contains, and located by the indices of the bracketed words.
    """

    def find_marker_positions(marked_words: Column, marker: str) -> Column:
        positions = transform(
            marked_words, lambda word, idx: when(word.contains(marker), idx)
        )
        return F.filter(positions, lambda idx: idx.isNotNull())

    def match_rule(joined_text: Column, rule: Column) -> Column:
        def build_detection(open_idx: Column, close_idx: Column) -> Column:
            # The text starts with a space, and a match includes the space before its first word.
            span = open_idx.alias("first_word"), (close_idx - 1).alias("last_word")
            field_names = "rule", "label", "priority", "confidence"
            return struct(*span, *(rule[name].alias(name) for name in field_names))

        return let(
            split(regexp_replace(joined_text, rule.pattern, lit("<$0>")), " "),
            lambda marked_words: zip_with(
                find_marker_positions(marked_words, "<"),
                find_marker_positions(marked_words, ">"),
                build_detection,
            ),
        )

    def match_all_rules(joined_text: Column) -> Column:
        matching_rules = F.filter(
            rules, lambda rule: regexp_like(joined_text, rule.pattern)
        )
        return sort_array(
            flatten(
                transform(matching_rules, lambda rule: match_rule(joined_text, rule))
            )
        )

    joined_text = concat(lit(" "), array_join(words, " "), lit(" "))
    return let(when(size(rules) > 0, joined_text), match_all_rules)


def _flag_suppressed_matches(matches: Column) -> Column:
    """Flag suppressed matches, comparing each only with the neighbours that could overlap it."""

    def suppresses(other: Column, match: Column) -> Column:
        overlaps = (other.first_word <= match.last_word) & (
            match.first_word <= other.last_word
        )
        contains = (other.first_word <= match.first_word) & (
            match.last_word <= other.last_word
        )
        is_longer = (
            other.last_word - other.first_word > match.last_word - match.first_word
        )
        wins_tiebreak = (
            (other.priority == match.priority)
            & contains
            & (is_longer | (other.rule < match.rule))
        )
        return (overlaps & (other.priority > match.priority)) | wins_tiebreak

    def flag_matches(max_offset: Column) -> Column:
        def flag_match(match: Column, idx: Column) -> Column:
            neighbour_indices = sequence(
                greatest(idx - max_offset, lit(0)),
                least(idx + max_offset, size(matches) - 1),
            )
            is_suppressed = exists(
                neighbour_indices,
                lambda other_idx: suppresses(get(matches, other_idx), match),
            )
            return match.withField("suppressed", is_suppressed)

        return transform(matches, flag_match)

    # At most one match per rule starts at any word, which bounds the neighbours to check.
    max_match_length = array_max(
        transform(matches, lambda match: match.last_word - match.first_word + 1)
    )
    return let(max_match_length * size(array_distinct(matches["rule"])), flag_matches)
