from pyspark.sql.functions import assert_true, lit

from tests.llm.corpus import (
    assert_native_plan,
    make_documents_df,
    generate_text,
    make_dirty_documents_df,
)
from tests.support import assert_same_rows, collect_rows
from tillwise.llm import queries
from tillwise.llm.quality_rules import (
    DEFAULT_RULES,
    Cascade,
    Rule,
    RuleProfile,
    profile_rules,
)
from tillwise.llm.queries_sql import BASIC_TEXT_COUNTS
from tillwise.sources.tables import read_table

# One synthetic text per rule, which fails that rule and passes all earlier ones.
FAILING_TEXT_BY_RULE = {
    "too_few_words": generate_text(1, 9),
    "repeated_passages": f"{generate_text(1, 20)} {generate_text(1, 5)}",
    "repeated_lines": "\n".join(
        generate_text(seed, 1) for seed in (1, 2, 3, 1, 1, 2, 2, 3, 3, 1, 3)
    ),
    "symbols": generate_text(1, 20).replace(" ", "# "),
    "capitals": generate_text(1, 20).upper(),
    "few_letters": " ".join(map(str, range(1000, 1020))),
    "long_words": " ".join(
        generate_text(seed, 5).replace(" ", "") for seed in range(12)
    ),
    "short_words": " ".join("abcdefghijklmnop"),
    "bullet_list": "\n".join(f"• {generate_text(seed, 4)}" for seed in range(5)),
    "teasers": "\n".join(f"{generate_text(seed, 4)}..." for seed in range(5)),
    "placeholder": f"Lorem ipsum dolor sit amet {generate_text(1, 10)}",
    None: generate_text(1, 10),
}


def test_query_matches_reference_sql_and_keeps_good_documents(
    spark, corpus_dir, corpus_duck, quality
):
    result_df = queries.quality_rule_verdicts(spark, corpus_dir)
    assert_native_plan(result_df)
    rows = collect_rows(result_df)
    assert_same_rows(
        [row[:-1] for row in rows], corpus_duck.execute(BASIC_TEXT_COUNTS).fetchall()
    )
    assert not any(base_failed and is_kept for *_, base_failed, is_kept in rows)
    predictions = {
        doc_id: is_kept for doc_id, *_, base_failed, is_kept in rows if not base_failed
    }
    labeled_predictions = [
        (quality[doc_id], is_kept)
        for doc_id, is_kept in predictions.items()
        if doc_id in quality
    ]
    assert sum(
        label == is_kept for label, is_kept in labeled_predictions
    ) >= 0.99 * len(labeled_predictions)


def test_each_rule_rejects_its_example_and_filtering_is_order_independent(spark):
    assert set(FAILING_TEXT_BY_RULE) == {None, *(rule.name for rule in DEFAULT_RULES)}
    docs = make_documents_df(spark, FAILING_TEXT_BY_RULE.values())
    assert_same_rows(
        Cascade().judge(docs).select("doc_id", "rejected_by"),
        enumerate(FAILING_TEXT_BY_RULE),
    )
    assert collect_rows(Cascade(DEFAULT_RULES[::-1]).filter(docs)) == [
        (11, FAILING_TEXT_BY_RULE[None])
    ]


def test_ratio_exactly_at_threshold_passes(spark):
    docs = make_documents_df(
        spark,
        [
            f"{generate_text(1, num_words)} {generate_text(1, 5)}"
            for num_words in (45, 44)
        ],
    )
    result_df = Cascade().judge(docs, ["n_words", "n_repeat_words"])
    expected = [(50, 10, True), (49, 10, False)]
    assert_same_rows(result_df.select("n_words", "n_repeat_words", "kept"), expected)


def test_cascade_short_circuits_on_first_failure(spark, corpus_dir):
    raising_rule = Rule(
        "trap", lambda document: assert_true(document["n_words"] >= 10).isNotNull()
    )
    docs = read_table(spark, corpus_dir, "documents")
    assert (
        0
        < Cascade((DEFAULT_RULES[0], raising_rule)).filter(docs).count()
        < docs.count()
    )


def test_orders_rules_by_marginal_rejections_per_cost():
    def make_profile(name: str, cost: float, rejected_ids) -> RuleProfile:
        return RuleProfile(
            Rule(name, lambda document: lit(False)), cost, frozenset(rejected_ids)
        )

    profiles = [
        make_profile("idle", 3, []),
        make_profile("costly", 100, range(100, 130)),
        make_profile("overlapping", 2, range(9)),
        make_profile("cheap", 1, range(10)),
    ]
    order = [rule.name for rule in Cascade.from_profiles(profiles).rules]
    assert order == ["cheap", "costly", "overlapping", "idle"]


def test_profiles_measure_cost_and_selectivity(spark, corpus_dir):
    docs = read_table(spark, corpus_dir, "documents")
    word_count_profile, repetition_profile = profile_rules(
        docs, DEFAULT_RULES[:2], sample_rows=150
    )
    assert repetition_profile.nanoseconds > 2 * word_count_profile.nanoseconds
    assert 0 < len(repetition_profile.rejected) < 50


def test_handles_dirty_and_empty_input(spark):
    docs = make_dirty_documents_df(
        spark, generate_text(1, 12), "kept", "n_words", "rejected_by"
    )
    cascade = Cascade.plan(docs)
    assert_same_rows(
        cascade.judge(docs, ["n_words"]).select("doc_id", "n_words", "kept"),
        [(7, 12, True), (7, 12, True), (None, 12, True), (None, 0, False)],
    )
    assert_same_rows(cascade.filter(docs), docs.where("text IS NOT NULL"))
    empty_df = make_documents_df(spark, [])
    assert Cascade.plan(empty_df).judge(empty_df).isEmpty()
