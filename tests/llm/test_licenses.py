"""Test license expressions against hand-computed results, and notice matching against a brute-force search."""

import random
import re

import pytest

from plantlog.llm.license_expressions import (
    MalformedExpressionError,
    evaluate,
    to_postfix,
)
from plantlog.llm.licenses import NOTICES, scan_licenses
from tests.llm.support import make_documents_df, edge_case_rows, prose


@pytest.mark.parametrize(
    "text, postfix, terms",
    [
        (
            "mit or gpl-3.0-only and cc-by-nc-4.0",
            "mit gpl-3.0-only cc-by-nc-4.0 and or",
            "permissive",
        ),
        (
            "(mit or gpl-3.0-only) and cc-by-nc-4.0",
            "mit gpl-3.0-only or cc-by-nc-4.0 and",
            "restricted",
        ),
        (
            "mit and gpl-2.0+ with gcc-exception-2.0",
            "mit gpl-2.0+ gcc-exception-2.0 with and",
            "weak-copyleft",
        ),
        (
            "gpl-2.0 with font-exception-2.0. Prose or more",
            "gpl-2.0 font-exception-2.0 with",
            "copyleft",
        ),
        ("licenseref-mine and isc\nor 0bsd", "licenseref-mine isc and", "unknown"),
        ("mitten) or mit", "mitten", "unknown"),
    ],
)
def test_operator_precedence_and_license_terms(text, postfix, terms):
    assert (" ".join(to_postfix(text)), evaluate(text).terms) == (postfix, terms)


def test_handles_deeply_nested_expressions():
    assert evaluate("(" * 5000 + "mit" + ")" * 5000).text == "mit"


@pytest.mark.parametrize(
    "text",
    ["", "or mit", "mit and", "(mit", "()", "(mit or isc) with x", "mit with a with b"],
)
def test_rejects_malformed_expressions(text):
    with pytest.raises(MalformedExpressionError):
        evaluate(text)


def test_detects_notices_at_any_word_position(spark):
    notices = {**NOTICES, "la la": "song", "Licence Libre Été": "libre"}
    rng = random.Random(0)
    fragments = [
        *notices,
        "CC BY-NC",
        "cc by",
        "xcc by nc",
        "cc by ncé",
        "Under the\nMIT_License",
        "la",
        "K",
        "...",
    ]
    rows = [(n, " ".join(rng.choices(fragments, k=n % 12))) for n in range(200)]
    rows += [(200, f"{prose(1, 100_000)} la la la cc by nc"), *edge_case_rows(300)]

    def tokenize(text: str) -> list[str]:
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )

    def build_expected_row(doc_id, text):
        words = tokenize(text)
        phrases = [(tokenize(phrase), label) for phrase, label in notices.items()]
        matches = [
            (i, label)
            for phrase, label in phrases
            for i in range(len(words))
            if words[i : i + len(phrase)] == phrase
        ]
        return (
            doc_id,
            len(words),
            sorted(matches),
            sorted({label for _, label in matches}),
            0.9 * bool(matches),
        )

    actual = [
        (
            row.doc_id,
            row.n_words,
            sorted((finding.word, *finding.labels) for finding in row.findings),
            row.labels,
            row.score,
        )
        for row in scan_licenses(make_documents_df(spark, rows), notices).collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        (build_expected_row(*row) for row in rows), key=repr
    )


def test_spdx_tags_are_parsed_and_combined_with_notices(spark):
    rows = [
        (1, "/* é SPDX-License-Identifier: (MIT OR GPL-3.0-or-later) */"),
        (2, "SPDX-License-Identifier: MIT OR Apache-2.0\nFigures: CC BY-NC 4.0"),
        (3, "SPDX-License-Identifier: (MIT"),
    ]
    actual = scan_licenses(make_documents_df(spark, rows)).select(
        "doc_id", "labels", "expression", "terms", "score"
    )
    assert sorted(map(tuple, actual.collect())) == [
        (1, ["gpl-3", "mit"], "mit OR gpl-3.0-or-later", "permissive", 1.0),
        (
            2,
            ["apache-2", "cc-by-nc", "mit"],
            "cc-by-nc AND (mit OR apache-2.0)",
            "restricted",
            1.0,
        ),
        (3, [], "noassertion", "unknown", 0.5),
    ]


def test_handles_empty_table(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
