"""Per-stage and end-to-end tests for the pipeline from raw documents to tokens."""

from collections import Counter

import pytest

import corpus_pipeline
from cellweave.llm import stages
from cellweave.sources.tables import table_path
from tests.llm.corpus import NO_BROADCAST, EDGE_CASE_ROWS
from tests.llm.test_simhash import reference_groups
from tests.support import assert_rows, collect_sorted_rows, run_sql, settings

LEAST, GREATEST = -(2**63), 2**63 - 1


def test_each_stage_processes_previous_stage_output(
    spark, corpus_dir, tokenizer, monkeypatch
):
    stage_inputs = []

    def capture_input(stage):
        def wrapper(spark, docs, data_dir):
            assert (
                docs.columns
                == spark.read.parquet(table_path(data_dir, "documents")).columns
            )
            stage_inputs.append(collect_sorted_rows(docs.select("doc_id", "text")))
            return stage(spark, docs, data_dir)

        return wrapper

    wrapped_stages = [
        (name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", wrapped_stages)
    tokens_df = corpus_pipeline.run(spark, corpus_dir)
    _, non_toxic, exact_deduped, near_deduped, mixed = stage_inputs

    labels = collect_sorted_rows(
        run_sql("SELECT doc_id, toxic FROM labels", corpus_dir)
    )
    texts = dict(non_toxic)
    outcomes = Counter((toxic, doc_id in texts) for doc_id, toxic in labels)
    assert outcomes[0, True] > 50 * outcomes[0, False]
    assert outcomes[1, False] > 3 * outcomes[1, True]
    assert {text: doc_id for doc_id, text in non_toxic} == {
        text: doc_id for doc_id, text in exact_deduped
    }
    assert len(exact_deduped) == len(set(texts.values())) < len(non_toxic)
    assert [row[0] for row in near_deduped] == sorted(
        {component_id for *_, component_id in reference_groups(exact_deduped)}
    )
    assert set(mixed) <= set(near_deduped) and max(Counter(mixed).values()) == 2
    words_before, words_after = (
        sum(len(text.split()) for _, text in rows) for rows in (near_deduped, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.02)
    expected = [(doc_id, tokenizer.encode(text).ids) for doc_id, text in mixed]
    assert_rows(tokens_df.select("doc_id", "ids"), expected)


@pytest.mark.parametrize(
    ("stage", "plan", "kept"),
    [
        (stages.drop_exact_copies, {}, [None, LEAST, 2, 4, 5, 6, 7, 8, 8, 9, GREATEST]),
        (
            stages.drop_exact_copies,
            NO_BROADCAST,
            [None, LEAST, 2, 4, 5, 6, 7, 8, 8, 9, GREATEST],
        ),
        (stages.drop_near_duplicates, {}, [None, LEAST, 1, 3, 6, 7, 8, 8, 9]),
        (stages.drop_near_duplicates, NO_BROADCAST, [None, LEAST, 1, 3, 6, 7, 8, 8, 9]),
    ],
)
def test_deduplication_stages_handle_edge_case_rows(spark, odd_docs, stage, plan, kept):
    with settings(spark, plan):
        result = stage(spark, odd_docs, "unused")
        assert result.schema == odd_docs.schema
        assert_rows(
            result.select("doc_id", "kept"), [(doc_id, "extra") for doc_id in kept]
        )


@pytest.mark.parametrize("stage", [stages.drop_toxic, stages.tokenise])
def test_row_wise_stages_preserve_edge_case_rows(spark, odd_docs, tmp_path, stage):
    labels = odd_docs.selectExpr("doc_id", "0 AS toxic", "1 AS label")
    labels.write.parquet(table_path(str(tmp_path), "labels"))
    assert_rows(
        stage(spark, odd_docs, str(tmp_path)).select("doc_id"),
        [r[:1] for r in EDGE_CASE_ROWS],
    )


def test_pipeline_handles_empty_input(spark, no_docs, tmp_path):
    no_docs.write.parquet(table_path(str(tmp_path), "documents"))
    no_docs.selectExpr("doc_id", "0 AS toxic").write.parquet(
        table_path(str(tmp_path), "labels")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
