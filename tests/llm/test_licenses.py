"""Tests for license scanning, using handwritten cases and a brute-force reference."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pyarrow as pa
import pytest

from cellweave.llm import jobs, license_templates
from cellweave.llm.license_templates import DEFAULT_TEMPLATES, Template
from cellweave.llm.licenses import TemplateIndex, scan_licenses
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, generate_text
from tests.support import assert_rows, collect_sorted_rows, run_sql


@pytest.fixture(scope="module")
def index() -> TemplateIndex:
    return TemplateIndex(DEFAULT_TEMPLATES, 0.8)


def test_detects_each_template_embedded_in_text(index):
    texts = [
        f"{generate_text(1)} {template.text}\n{generate_text(2)}"
        for template in DEFAULT_TEMPLATES
    ]
    for template, text, (match,) in zip(
        DEFAULT_TEMPLATES, texts, index.scan(pa.array(texts))
    ):
        assert (match.license, match.dice) == (template.license, 1)
        assert text[match.start : match.end] == template.text


def test_detects_rewrapped_edited_and_repeated_licenses(index):
    edited = (
        license_templates.MIT.replace("THE AUTHORS", "ACME")
        .replace(" ", "\n# ", 40)
        .upper()
    )
    text = (
        f"{LONG_TEXT}\n{edited}\nLICENCED UNDER cc by–sa 4.0!"
        + " All rights reserved." * 2
    )
    (matches,) = index.scan(pa.array([text]))
    reserved = "LicenseRef-All-Rights-Reserved"
    assert [match.license for match in matches] == [
        "MIT",
        "CC-BY-SA-4.0",
        reserved,
        reserved,
    ]
    assert 0.95 < matches[0].dice < 1


# These notices and copyright holders are synthetic test data.
@pytest.mark.parametrize(
    ("before", "notice", "after", "license"),
    [
        ("This project is ", "licensed under the MIT License.", "", "MIT"),
        (
            "Copyright 2024 Acme, ",
            "all rights reserved.",
            "",
            "LicenseRef-All-Rights-Reserved",
        ),
        ("İ 🙂 数据, ", "released under CC BY 4.0", ", is free to use.", "CC-BY-4.0"),
    ],
)
def test_detects_notice_within_sentence(index, before, notice, after, license):
    expected = (license, 1, len(before), len(before + notice))
    assert index.scan(pa.array([before + notice + after])) == [[expected]]


def test_ignores_mentions_that_are_not_notices(index):
    texts = [
        "We compare the MIT License with the Apache License.",
        "All seats are reserved.",
        None,
    ]
    assert index.scan(pa.array(texts)) == [[], [], []]


@pytest.mark.parametrize("min_dice", [0.5, 0.8, 1])
def test_length_filtering_matches_brute_force(min_dice):
    rng = random.Random(0)

    def generate_words(max_words: int) -> str:
        return " ".join(rng.choices("abcd", k=rng.randint(2, max_words)))

    templates = [Template(str(k), generate_words(12)) for k in range(8)]
    docs = [
        [generate_words(5) + rng.choice(["", " x"]) for _ in range(5)]
        for _ in range(300)
    ]
    results = TemplateIndex(templates, min_dice).scan(pa.array(map("\n".join, docs)))
    assert any(results)
    for lines, matches in zip(docs, results):
        candidates, tokens = [], " ".join(lines).split()
        for start, stop in combinations(range(len(tokens) + 1), 2):
            span_bigrams = Counter(pairwise(tokens[start:stop]))
            for name, text in templates:
                template_bigrams = Counter(pairwise(text.split()))
                overlap = (span_bigrams & template_bigrams).total()
                total = span_bigrams.total() + template_bigrams.total()
                candidates.append(
                    (total - 3 * overlap, -2 * overlap / total, start, stop, name)
                )
        expected, matched_positions = [], set()
        for _, neg_dice, start, stop, name in sorted(candidates):
            if -neg_dice >= min_dice and matched_positions.isdisjoint(
                range(start, stop)
            ):
                matched_positions.update(range(start, stop))
                expected.append((name, -neg_dice))
        assert [match[:2] for match in matches] == expected


def test_templates_load_from_directory_and_require_two_words(tmp_path):
    (tmp_path / "Own-1.0.txt").write_text("Word")
    assert license_templates.read_templates(str(tmp_path)) == [("Own-1.0", "Word")]
    with pytest.raises(ValueError, match="two words"):
        TemplateIndex(license_templates.read_templates(str(tmp_path)), 0.8)


def test_scan_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    assert_rows(
        scan_licenses(odd_docs), [(row[0], None, None, []) for row in EDGE_CASE_ROWS]
    )
    assert scan_licenses(no_docs).collect() == []


def test_job_flags_exactly_the_documents_with_notices(spark, corpus_dir):
    phrases = {
        "MIT": "under the MIT License",
        "Apache-2.0": "Apache License, Version 2.0",
        "GPL-3.0": "General Public License, version 3",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
    }
    texts = collect_sorted_rows(
        run_sql("SELECT doc_id, text FROM documents", corpus_dir)
    )
    expected = {
        (i, name)
        for i, text in texts
        for name, phrase in phrases.items()
        if phrase in text
    }
    matches_df = jobs.license_scan(spark, corpus_dir).selectExpr(
        "doc_id", "explode(matches.license)"
    )
    assert set(collect_sorted_rows(matches_df)) == expected != set()
