"""Detect license notices and SPDX tags in documents with a single Aho-Corasick automaton."""

import re
from collections.abc import Iterator, Mapping
from functools import partial, reduce

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame

from plantlog.llm.batches import map_records
from plantlog.llm.corpus import text_bytes
from plantlog.llm.license_expressions import (
    Grant,
    MalformedExpressionError,
    combine,
    evaluate,
    license_grant,
)

# Maps common license notice phrases to their license labels.
NOTICES = {
    "all rights reserved": "all-rights-reserved",
    "apache license 2": "apache-2",
    "apache license version 2": "apache-2",
    "cc by 4 0": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0 1 0": "cc0",
    "creative commons attribution 4 0": "cc-by",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "eclipse public license": "epl",
    "free and unencumbered software released into the public domain": "unlicense",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "under the bsd license": "bsd",
    "under the isc license": "isc",
    "under the mit license": "mit",
}
SPDX_TAG = "spdx license identifier"
# Confidence that a document declares a license, by kind of finding.
CONFIDENCE = {"tag": 1.0, "notice": 0.9, "malformed-tag": 0.5}

_FINDINGS_FIELD = "findings array<struct<word: long, kind: string, text: string, labels: array<string>>>"
_RESULT_SCHEMA = f"doc_id long, n_words long, {_FINDINGS_FIELD}, labels array<string>, expression string, terms string, score double"
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_TAG_SEPARATOR = re.compile(r"""["']?[ \t]*[:=]?[ \t]*["']?""")
_NOASSERTION_GRANT = Grant("noassertion", frozenset(), "unknown")


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Scan the full text of each (doc_id, text) row for licenses, without a shuffle.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A phrase
    in `notices` matches wherever its words appear consecutively, including overlaps. Returns for each row:

    - doc_id and n_words;
    - findings: each notice and tag with its zero-based word offset, kind, text and labels;
    - labels: the detected licenses, distinct and sorted;
    - expression: all declarations joined by AND, and terms: the least restrictive of `TERMS` that it allows;
    - score: the highest `CONFIDENCE` among the findings.

    Text without findings, including null or empty text, has score 0 and a null expression and terms. A tag
    whose expression cannot be parsed has unknown terms. Rows are independent, so null and duplicate ids
    pass through. Other columns are ignored, and empty input returns no rows.
    """
    grants_by_phrase = {
        _normalize_words(phrase.encode()): license_grant(label)
        for phrase, label in notices.items()
    }

    def scan_records(records):
        automaton = ahocorasick.Automaton()
        for phrase, grant in {**grants_by_phrase, SPDX_TAG: None}.items():
            automaton.add_word(f" {phrase} ", (phrase, grant))
        automaton.make_automaton()
        for doc_id, text in records:
            words = _normalize_words(text)
            yield doc_id, words.count(" ") + bool(words), *_summarize_findings(
                list(_iter_findings(automaton, text, words))
            )

    return map_records(
        docs.select(docs["doc_id"].cast("long"), text_bytes()),
        scan_records,
        _RESULT_SCHEMA,
    )


def _normalize_words(text: bytes) -> str:
    """Return the normalized words joined by single spaces, decoded as one character per byte."""
    return b" ".join(text.translate(_NORMALIZATION_TABLE).split()).decode("latin-1")


def _iter_findings(
    automaton: ahocorasick.Automaton, text: bytes, words: str
) -> Iterator[tuple[int, str, str, Grant]]:
    padded = f" {words} "
    prev_end = 0
    word_count = 0
    tags = []
    for end, (phrase, grant) in automaton.iter(padded):
        word_count += padded.count(" ", prev_end, end)
        prev_end = end
        first_word = word_count - phrase.count(" ") - 1
        if grant is None:
            tags.append((first_word, word_count - 1))
        else:
            yield first_word, "notice", phrase.encode("latin-1").decode(), grant
    if not tags:
        return
    # Parse expressions from the original text, because normalization strips their punctuation.
    in_word = np.frombuffer(
        text.translate(_NORMALIZATION_TABLE) + b" ", np.uint8
    ) != ord(" ")
    word_ends = np.flatnonzero(in_word[:-1] & ~in_word[1:]) + 1
    lowercase_text = text.lower().decode("latin-1")
    for first_word, last_word in tags:
        try:
            grant = evaluate(
                lowercase_text,
                _TAG_SEPARATOR.match(lowercase_text, word_ends[last_word]).end(),
            )
            yield first_word, "tag", grant.text, grant
        except MalformedExpressionError:
            yield first_word, "malformed-tag", SPDX_TAG, _NOASSERTION_GRANT


def _summarize_findings(matches: list[tuple[int, str, str, Grant]]) -> tuple:
    if not matches:
        return [], [], None, None, 0.0
    findings = sorted(
        (word, kind, text, sorted(grant.labels)) for word, kind, text, grant in matches
    )
    grants_by_text = {grant.text: grant for *_, grant in matches}
    combined = reduce(
        partial(combine, "and"),
        (grants_by_text[text] for text in sorted(grants_by_text)),
    )
    return (
        findings,
        sorted(combined.labels),
        combined.text,
        combined.terms,
        max(CONFIDENCE[kind] for _, kind, *_ in matches),
    )
