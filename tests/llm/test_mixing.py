"""Tests for source mixing: target sizes, exponentially tilted sampling rates and rounding."""

import math
import random
import re
from collections import Counter

import pandas as pd
import pytest

from cellweave.llm import jobs, mixing
from tests.llm.corpus import NO_BROADCAST, EDGE_CASE_ROWS, make_documents
from tests.support import get_physical_plan, collect_sorted_rows, settings

CYCLIC_WEIGHTS = mixing.cyclic_weights([5, 2, 1])


def reference_targets(sizes: dict, weights: dict, budget_ratio: float) -> dict:
    capped = {}
    while True:
        remaining = budget_ratio * sum(sizes.values()) - sum(capped.values())
        uncapped = {source: weights[source] for source in sizes if source not in capped}
        targets = {
            name: remaining * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        newly_capped = {
            name: 2 * sizes[name]
            for name in uncapped
            if targets[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def group_by_source(plan_df) -> dict:
    groups = plan_df.toArrow().to_pandas().groupby("source", dropna=False)
    return {None if pd.isna(source) else source: rows for source, rows in groups}


def assert_cycle_targets(sources: dict) -> None:
    ordered = sorted(sources, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(ordered)}
    sizes = {source: rows["size"].sum() for source, rows in sources.items()}
    for source, target in reference_targets(sizes, weights, 1.5).items():
        assert set(sources[source]["source_size"]) == {sizes[source]}
        assert sources[source]["target"].to_numpy() == pytest.approx(target)


def test_job_meets_targets_within_half_a_document_without_python_udfs(
    spark, corpus_dir
):
    plan_df = jobs.source_mix(spark, corpus_dir)
    sources = group_by_source(plan_df)
    assert_cycle_targets(sources)
    for rows in sources.values():
        assert abs(rows["taken"].sum() - rows["target"].max()) <= rows["size"].max() / 2
        assert (rows["taken"] <= 2 * rows["size"]).all()
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(plan_df))


def test_sampling_rates_are_exponential_in_size_and_independent_of_query_plan(spark):
    rng = random.Random(1)
    names = ["down"] * 300 + ["up"] * 90 + ["full"] * 5 + ["unwanted"] * 5
    texts = ["w " * int(rng.lognormvariate(3, 1.5) + 1) for _ in names]
    rows = list(zip(range(len(names)), texts, names))
    weight_fn = mixing.named_weights({"down": 1, "up": 1, "full": 1})
    plan_df = mixing.plan_mix(make_documents(spark, rows), weight_fn, share=0.75)
    sources = group_by_source(plan_df)
    assert set(sources["full"]["copies"]) == {2} and set(
        sources["unwanted"]["copies"]
    ) == {0}
    for name, sign in (("down", -1), ("up", 1)):
        docs = sources[name]
        tilts = [
            math.log(rate) / n
            for rate, n in zip(docs["rate"], docs["size"])
            if rate < 2
        ]
        assert tilts == pytest.approx([tilts[0]] * len(tilts)) and sign * tilts[0] > 0
        assert (docs["rate"] * docs["size"]).sum() == pytest.approx(
            docs["target"].max(), abs=0.51
        )
        assert ((docs["copies"] - docs["rate"]).abs() < 1).all()
    with settings(spark, NO_BROADCAST):
        recomputed_df = mixing.plan_mix(
            make_documents(spark, rows[::-1]), weight_fn, share=0.75
        )
        assert collect_sorted_rows(recomputed_df) == collect_sorted_rows(plan_df)


def test_edge_case_rows_are_replicated_as_planned(odd_docs):
    plan_df = mixing.plan_mix(odd_docs, CYCLIC_WEIGHTS, share=1.5)
    assert_cycle_targets(group_by_source(plan_df))
    planned = collect_sorted_rows(plan_df.select("doc_id", "size", "copies"))
    sizes = Counter(
        (doc_id, len((text or "").split())) for doc_id, text, _ in EDGE_CASE_ROWS
    )
    assert Counter(row[:2] for row in planned) == sizes
    assert all(copies == 0 for _, size, copies in planned if size == 0)
    mixed_df = mixing.mix(odd_docs, CYCLIC_WEIGHTS, share=1.5)
    assert mixed_df.columns == odd_docs.columns
    expected = Counter(
        (doc_id,) for doc_id, _, copies in planned for _ in range(copies)
    )
    assert Counter(collect_sorted_rows(mixed_df.select("doc_id"))) == expected


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "", "web")]])
def test_corpus_without_words_has_zero_targets_and_copies(spark, rows):
    plan_df = mixing.plan_mix(make_documents(spark, rows), CYCLIC_WEIGHTS).select(
        "target", "copies"
    )
    assert collect_sorted_rows(plan_df) == [(0.0, 0)] * len(rows)


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        mixing.named_weights({"web": -1})
