"""Tests for joining filter and dedup decisions back to documents, with and without broadcasts."""

import pytest
from pyspark.sql import functions as F

from cellweave.llm import joins
from cellweave.llm.exact_dedup import drop_exact_duplicates
from cellweave.sources.scratch import materialize
from tests.llm.corpus import NO_BROADCAST
from tests.support import assert_rows, make_df, collect_sorted_rows, settings


@pytest.mark.parametrize("plan", [{}, NO_BROADCAST])
def test_filter_by_ids_handles_null_and_duplicate_ids(spark, odd_docs, plan):
    ids_df = make_df(spark, "doc_id bigint", [(1,), (1,), (None,), (99,)])
    with settings(spark, plan):
        result_df = joins.filter_by_ids(odd_docs, ids_df)
        assert result_df.schema == odd_docs.schema
        assert_rows(result_df.select("doc_id"), [(1,)] * 2 + [(None,)] * 3)


def test_tie_breaking_is_independent_of_plan_and_row_order(spark):
    rows = [
        (k or None, f"text {k}", source)
        for k in range(8)
        for source in ("a", "b", None)
    ]
    results = []
    for conf, input_rows in (
        ({}, rows),
        (NO_BROADCAST, rows),
        (NO_BROADCAST, rows[::-1]),
    ):
        docs_df = make_df(
            spark, "doc_id bigint, text string, source string", input_rows
        ).coalesce(1)
        decisions_df = docs_df.withColumns(
            {"digest": joins.text_digest(), "kept": F.lit(True)}
        )
        with settings(spark, conf):
            results.append(
                collect_sorted_rows(
                    joins.apply_dedup_decisions(
                        materialize(docs_df), decisions_df
                    ).orderBy("text")
                )
            )
    assert len(results[0]) == 8 and results[0] == results[1] == results[2]


def test_uses_sort_merge_join_above_broadcast_limit(spark, odd_docs, capsys):
    expected = collect_sorted_rows(drop_exact_duplicates(odd_docs))
    with settings(spark, NO_BROADCAST):
        deduplicated_df = drop_exact_duplicates(odd_docs)
        deduplicated_df.explain()
        assert_rows(deduplicated_df, expected)
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "EvalPython" not in plan
