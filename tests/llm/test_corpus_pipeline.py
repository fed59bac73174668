import corpus_pipeline
from tests.llm import plain
from tests.llm.corpus import make_dirty_documents_df
from tests.support import assert_same_rows, collect_rows
from tillwise.sources.tables import read_table
from tillwise.workspace import materialize


def test_each_stage_processes_previous_stage_output(spark, corpus_dir, texts, quality):
    docs = read_table(spark, corpus_dir, "documents")
    texts_by_stage = [texts]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs
        docs = materialize(stage(spark, docs, corpus_dir), name)
        assert docs.dtypes == input_df.dtypes
        assert set(collect_rows(docs)) < set(collect_rows(input_df))
        texts_by_stage.append(dict(collect_rows(docs.select("doc_id", "text"))))

    _, after_classifier, after_rules, after_dedup = texts_by_stage
    good_ids = {doc_id for doc_id, label in quality.items() if label}
    assert len(good_ids & set(after_classifier)) >= 0.99 * len(good_ids)
    assert not (set(quality) - good_ids) & set(after_rules)
    groups = plain.duplicate_groups(after_rules, size=5, percent=80)
    assert set(after_dedup) == {doc_id for doc_id, *_, is_kept in groups if is_kept}
    plain.assert_valid_packing(
        corpus_pipeline.run(spark, corpus_dir).toArrow().to_pylist(), after_dedup
    )


def test_all_stages_handle_dirty_input(spark, corpus_dir, texts, quality):
    text = next(
        texts[doc_id]
        for doc_id, label in quality.items()
        if label and len(texts[doc_id]) > 500
    )
    docs = dirty_df = make_dirty_documents_df(
        spark, text[:500], "score", "rejected_by", "kept", "length"
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, corpus_dir), name)
    assert_same_rows(docs, dirty_df.where("doc_id = 7").distinct())
    pieces_df = corpus_pipeline.pack_training_windows(spark, docs, corpus_dir)
    assert collect_rows(pieces_df.select("doc_id", "start")) == [(7, 0)]


def test_all_stages_handle_empty_input(spark, corpus_dir):
    empty_df = read_table(spark, corpus_dir, "documents").where("doc_id < 0")
    assert all(
        stage(spark, empty_df, corpus_dir).isEmpty()
        for _, stage in corpus_pipeline.STAGES
    )
