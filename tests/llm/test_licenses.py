import re

from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_native_plan,
    make_documents_df,
    make_dirty_documents_df,
)
from tests.support import assert_same_rows, collect_rows
from tillwise.llm import queries
from tillwise.llm.license_signatures import SIGNATURES
from tillwise.llm.licenses import WORD_PATTERN, scan_licenses
from tillwise.llm.queries_sql import COMMON_LICENSE_MENTIONS

# Synthetic license statements used as test data; they do not apply to this file.
LICENSE_CASES = {
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "Photo: CC BY-NC-SA 4.0; text: CC BY": ["cc-by", "cc-by-nc-sa"],
    "a Creative Commons Attribution-NoDerivatives 4.0 licence": ["cc-by-nd"],
    "https://creativecommons.org/licenses/by-sa/3.0/": ["cc-by-sa"],
    "under the terms of the GNU General Public License as published by the Free Software "
    "Foundation, either version 3 of the License, or (at your option) any later version": [
        "gpl-3.0-or-later"
    ],
    "GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "GPLv2 and AGPL-3.0-or-later": ["agpl-3.0-or-later", "gpl-2.0"],
    "SPDX-License-Identifier: BSD-3-Clause-Clear": ["bsd-3-clause-clear"],
    "This is free and unencumbered software released into the public domain.": [
        "unlicense"
    ],
    "© 2020 Exemple. TOUS DROITS RÉSERVÉS.": ["all-rights-reserved", "copyright"],
    "Ein Auto mit Lizenz; a driving license; the apache helicopter": [],
}


def reference_detections(text: str) -> list[tuple]:
    """Match every signature against the full text and compare all matches pairwise for suppression."""
    normalized = f" {' '.join(re.findall(WORD_PATTERN, text.lower()))} "
    detections = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()) - 1,
            rule_index,
            signature.evidence,
        )
        for rule_index, signature in enumerate(SIGNATURES)
        for match in re.finditer(f" (?:{signature.pattern})(?= )", normalized)
    ]

    def suppresses(other: tuple, detection: tuple) -> bool:
        other_span, span = (
            set(range(first, last + 1)) for first, last, *_ in (other, detection)
        )
        if other[3] != detection[3]:
            return other[3] > detection[3] and bool(other_span & span)
        return other_span > span or (other_span == span and other[2] < detection[2])

    return sorted(
        (*detection[:3], any(suppresses(other, detection) for other in detections))
        for detection in detections
    )


def test_query_matches_reference_sql(spark, corpus_dir, corpus_duck):
    result_df = queries.license_findings(spark, corpus_dir)
    assert_native_plan(result_df)
    rows = collect_rows(result_df)
    expected = corpus_duck.execute(COMMON_LICENSE_MENTIONS).fetchall()
    assert_same_rows([row[:6] for row in rows], expected)
    for *_, base_labels, labels, score in rows:
        assert set(base_labels.split(",")) - {""} <= set(labels.split(","))
        assert 0 <= score <= 1 and (score > 0) == bool(labels)


def test_most_specific_match_takes_precedence(spark):
    scanned_df = scan_licenses(make_documents_df(spark, LICENSE_CASES))
    assert dict(collect_rows(scanned_df.select("text", "licenses"))) == LICENSE_CASES


def test_prefilter_has_no_false_negatives(spark):
    examples = {signature: set() for signature in SIGNATURES}
    for signature, signature_examples in examples.items():
        pattern = signature.pattern.replace("[^ ]+", "word")

        @settings(
            max_examples=8, database=None, derandomize=True, phases=[Phase.generate]
        )
        @given(st.from_regex(pattern, fullmatch=True))
        def collect_example(example):
            signature_examples.add(example)

        collect_example()
    texts = sorted(set().union(*examples.values()))
    texts += [" ".join(texts[start::97]) for start in range(20)]
    scanned_df = scan_licenses(make_documents_df(spark, texts))
    for text, detections in collect_rows(scanned_df.select("text", "detections")):
        fields = "first_word", "last_word", "rule", "suppressed"
        assert [
            tuple(map(detection.get, fields)) for detection in detections
        ] == reference_detections(text), text


def test_handles_long_text_with_many_matches(spark):
    [row] = scan_licenses(
        make_documents_df(spark, ["see CC BY-NC 4.0 " * 10_000])
    ).collect()
    assert (row.n_words, len(row.detections), row.licenses) == (
        60_000,
        20_000,
        ["cc-by-nc"],
    )


def test_handles_dirty_and_empty_input(spark):
    docs = make_dirty_documents_df(
        spark, "MIT License", "score", "n_words", "licenses", "detections"
    )
    scanned_df = scan_licenses(docs)
    assert scanned_df.columns == docs.columns
    assert_same_rows(
        scanned_df.select("doc_id", "n_words", "licenses", "score"),
        [*((doc_id, 2, ["mit"], 0.6) for doc_id in (7, 7, None)), (None, 0, [], 0.0)],
    )
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()
