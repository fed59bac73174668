"""Heuristic quality rules as a cascade of Spark SQL expressions that stops at the first failure."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillwise.execution import spread
from tillwise.frames import with_column_evaluated_once
from tillwise.llm.columns import (
    let,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
)

WINDOW_WORDS = 5
SAMPLE_ROWS = 500
_SAMPLE_FRACTION = 0.2


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def _count_chars(text: Column, char_class: str) -> Column:
    return length(text) - length(regexp_replace(text, f"{char_class}+", ""))


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))


def _count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return let(values, lambda items: size(items) - size(array_distinct(items)))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    A check for duplicate n-gram hashes rules out most texts. For the rest, the n-grams are sorted
    so that duplicates are adjacent, and the words in the union of their spans are counted.
    """

    def map_ngrams(func: Callable[[list[Column], Column], Column]) -> Column:
        first_words = F.slice(
            words, 1, greatest(size(words) - WINDOW_WORDS + 1, lit(0))
        )
        return transform(
            first_words,
            lambda first, pos: func(
                [
                    first,
                    *(get(words, pos + offset) for offset in range(1, WINDOW_WORDS)),
                ],
                pos,
            ),
        )

    def find_repeat_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["text"].isin(
                *(get(ngrams, i + offset)["text"] for offset in (-1, 1))
            )

        return sort_array(F.filter(ngrams, is_duplicate)["at"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts, lambda pos, i: least(lit(WINDOW_WORDS), pos - get(starts, i - 1))
        )
        return aggregate(new_word_counts, lit(0), lambda total, count: total + count)

    hashes = map_ngrams(lambda ngram, _: xxhash64(*ngram))
    ngrams = map_ngrams(
        lambda ngram, pos: struct(concat_ws(" ", *ngram).alias("text"), pos.alias("at"))
    )
    exact_count = let(let(sort_array(ngrams), find_repeat_starts), count_covered_words)
    return when(_count_duplicates(hashes) > 0, exact_count).otherwise(0)


# Counts computed from a text and its words. Words are delimited by ASCII whitespace.
MEASURES: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: size(words),
    "word_chars": lambda text, words: length(array_join(words, "")),
    "n_symbols": lambda text, words: _count_chars(text, "[#*$%&|<>]"),
    "n_capitals": lambda text, words: _count_chars(text, r"\p{Lu}"),
    "n_non_letters": lambda text, words: _count_chars(text, r"[^\p{L}\s\p{M}]"),
    "n_lines": lambda text, words: size(_non_blank_lines(text)),
    "n_dup_lines": lambda text, words: _count_duplicates(_non_blank_lines(text)),
    "n_bullet_lines": lambda text, words: _count_matches(
        concat(lit("\n"), text), r"\n *+[-•‣◦] "
    ),
    "n_cut_lines": lambda text, words: _count_matches(
        text, r"(?m)[.…](?<=\.\.\.|…) *+$"
    ),
    "n_repeat_words": lambda text, words: _count_repeated_words(words),
}


@dataclass(frozen=True)
class Document:
    """The input to a rule: ``text``, ``words``, and any of the ``MEASURES`` by subscript.

    Reported measures are always computed. The rest are computed only if an evaluated rule uses them.
    """

    text: Column
    words: Column
    reported: dict[str, Column]

    def __getitem__(self, measure: str) -> Column:
        if measure in self.reported:
            return self.reported[measure]
        return MEASURES[measure](self.text, self.words).cast("bigint")


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Document], Column]


def max_percent_rule(name: str, numerator: str, denominator: str, percent: int) -> Rule:
    return Rule(
        name,
        lambda document: 100 * document[numerator] > percent * document[denominator],
    )


# These thresholds are lenient enough for any language that separates words with spaces.
DEFAULT_RULES = (
    Rule("too_few_words", lambda document: document["n_words"] < 10),
    max_percent_rule("repeated_passages", "n_repeat_words", "n_words", 20),
    max_percent_rule("repeated_lines", "n_dup_lines", "n_lines", 50),
    max_percent_rule("symbols", "n_symbols", "n_words", 30),
    max_percent_rule("capitals", "n_capitals", "word_chars", 50),
    max_percent_rule("few_letters", "n_non_letters", "word_chars", 60),
    max_percent_rule("long_words", "word_chars", "n_words", 2000),
    max_percent_rule("short_words", "n_words", "word_chars", 60),
    max_percent_rule("bullet_list", "n_bullet_lines", "n_lines", 90),
    max_percent_rule("teasers", "n_cut_lines", "n_lines", 50),
    Rule("placeholder", lambda document: document.text.contains("orem ipsum dolor")),
)


@dataclass(frozen=True)
class RuleProfile:
    """A rule's median runtime per sampled document and the indices of the documents it rejects."""

    rule: Rule
    nanoseconds: float
    rejected: frozenset[int]


@dataclass(frozen=True)
class Cascade:
    """Rules in evaluation order. The order does not affect which documents pass."""

    rules: tuple[Rule, ...] = DEFAULT_RULES

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        rules: Sequence[Rule] = DEFAULT_RULES,
        text: str = "text",
        sample_rows: int = SAMPLE_ROWS,
    ) -> "Cascade":
        """Order the rules by their cost and selectivity on at most ``sample_rows`` documents."""
        return cls.from_profiles(profile_rules(docs, rules, text, sample_rows))

    @classmethod
    def from_profiles(cls, profiles: Sequence[RuleProfile]) -> "Cascade":
        """Order the rules greedily by how many remaining documents they reject per unit of cost.

        Ties go to the cheaper rule, then to the one listed first.
        """
        remaining, rejected, ordered = (
            sorted(profiles, key=lambda p: p.nanoseconds),
            set(),
            [],
        )
        while remaining:
            best = max(
                remaining, key=lambda p: len(p.rejected - rejected) / p.nanoseconds
            )
            remaining.remove(best)
            rejected |= best.rejected
            ordered.append(best.rule)
        return cls(tuple(ordered))

    def judge(
        self, docs: DataFrame, report: Sequence[str] = (), text: str = "text"
    ) -> DataFrame:
        """Add ``kept``, ``rejected_by`` (the first failed rule) and the measures in ``report``.

        Null text is treated as empty, so all its measures are 0. A rule that evaluates to null
        passes. Runtime is O(n log n) in the text length. All rows are preserved, including
        duplicates, and existing columns with the same names as the outputs are overwritten.
        """

        def build_result(document: Document) -> Column:
            measures = [document[name].alias(name) for name in report]
            return let(
                self._first_failure(document),
                lambda failed_rule: struct(
                    *measures,
                    failed_rule.alias("rejected_by"),
                    failed_rule.isNull().alias("kept"),
                ),
            )

        return with_struct_fields(
            spread(docs), _evaluate_per_document(text, report, build_result)
        )

    def filter(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Return the rows that :meth:`judge` would mark as ``kept``, without adding columns."""
        failure_col = unique_column_name(docs, "rejected_by")
        first_failure = _evaluate_per_document(text, (), self._first_failure)
        evaluated = with_column_evaluated_once(spread(docs), failure_col, first_failure)
        return evaluated.where(col(failure_col).isNull()).drop(failure_col)

    def _first_failure(self, document: Document) -> Column:
        failures = (when(rule.rejects(document), rule.name) for rule in self.rules)
        return coalesce(*failures, lit(None).cast("string"))


def profile_rules(
    docs: DataFrame,
    rules: Sequence[Rule],
    text: str = "text",
    sample_rows: int = SAMPLE_ROWS,
) -> list[RuleProfile]:
    """Evaluate every rule on a sample, timing each one with the executor's clock.

    The sample is read from as few partitions as needed, so planning avoids a full corpus scan.
    """

    def time_rules(document: Document) -> Column:
        results = [lit(False), *(rule.rejects(document) for rule in rules)]
        clock = expr("bigint(reflect('java.lang.System', 'nanoTime'))").alias("clock")
        return array(*(struct(result.alias("rejects"), clock) for result in results))

    sample = docs.select(text).sample(_SAMPLE_FRACTION, seed=0)
    runs = [
        row[0]
        for row in sample.select(_evaluate_per_document(text, (), time_rules)).take(
            sample_rows
        )
    ]
    return [
        RuleProfile(
            rule,
            max(1, median([run[i].clock - run[i - 1].clock for run in runs] or [1])),
            frozenset(
                doc_index for doc_index, run in enumerate(runs) if run[i].rejects
            ),
        )
        for i, rule in enumerate(rules, 1)
    ]


def _evaluate_per_document(
    text_col: str, report: Sequence[str], func: Callable[[Document], Column]
) -> Column:
    text = text_or_empty(text_col)

    def with_words(words: Column) -> Column:
        def with_measures(reported: Column) -> Column:
            return func(
                Document(
                    text, words, {measure: reported[measure] for measure in report}
                )
            )

        doc = Document(text, words, {})
        return let(
            struct(*(doc[measure].alias(measure) for measure in report)), with_measures
        )

    return let(regexp_extract_all(text, lit(r"\S+"), 0), with_words)
