"""Test repeated-substring removal and grouping against brute-force sliding-window counts."""

import random
import re
from collections import Counter, defaultdict
from itertools import groupby, product
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plantlog.llm import repeats
from plantlog.llm.repeat_groups import find_repeat_groups
from plantlog.llm.suffix_array import AnchorFinder, lcp_intervals, maximal_repeats
from tests.llm.support import make_documents_df, edge_case_rows, prose, texts_by_id


def brute_force(texts: dict[int, str], min_length: int) -> dict[int, tuple]:
    encoded_texts = {doc_id: text.encode() for doc_id, text in texts.items()}
    windows = {
        key: [text[pos : pos + min_length] for pos in range(len(text) - min_length + 1)]
        for key, text in encoded_texts.items()
    }
    counts = Counter(
        window for doc_windows in windows.values() for window in doc_windows
    )
    expected = {}
    for doc_id, text in encoded_texts.items():
        removal_mask = bytearray(len(text))
        for pos, window in enumerate(windows[doc_id]):
            if counts[window] > 1:
                removal_mask[pos : pos + min_length] = b"\1" * min_length
        runs = [
            list(positions)
            for is_removed, positions in groupby(
                range(len(text)), removal_mask.__getitem__
            )
            if is_removed
        ]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        expected[doc_id] = (
            len(text),
            [(run[0], run[-1] + 1) for run in runs],
            retained_bytes,
        )
    return expected


def bytes_in_passages(
    texts: dict[int, str], min_length: int, ngram_size: int
) -> dict[int, int]:
    occurrences = defaultdict(list)
    for doc_id, text in texts.items():
        normalized, data = (
            re.sub(r"\s", lambda match: " " * len(match[0].encode()), text).encode(),
            text.encode(),
        )
        word_spans = [word.span() for word in re.finditer(rb"[^ ]+", normalized)]
        for (start, _), (_, end) in zip(word_spans, word_spans[ngram_size - 1 :]):
            occurrences[data[start:end]].append((doc_id, start, end))
    spans = {
        doc_id: runs for doc_id, (_, runs, _) in brute_force(texts, min_length).items()
    }
    for doc_id, start, end in (
        occurrence
        for group in occurrences.values()
        if len(group) > 1
        for occurrence in group
    ):
        spans[doc_id].append((start, end))
    return {
        doc_id: len(set().union(*(range(*span) for span in doc_spans)))
        for doc_id, doc_spans in spans.items()
    }


def ascii_prose(seed: int, num_words: int) -> str:
    return prose(seed, num_words).encode("ascii", "replace").decode()


def collect_removal_results(spark, rows, *options) -> dict[int, tuple]:
    results = repeats.remove_repeats(make_documents_df(spark, rows), *options).collect()
    assert len(results) == len(texts_by_id(rows))
    return {
        row.doc_id: (row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in results
    }


def test_lcp_intervals_yields_children_before_parents():
    assert list(lcp_intervals([1, 3, 3, 2, 0, 5], 1)) == [
        (3, 1, 4),
        (2, 1, 5),
        (1, 0, 5),
        (5, 5, 7),
    ]


@given(
    st.lists(
        st.tuples(st.text("ab", max_size=4), st.text("ab", min_size=1, max_size=4)),
        min_size=1,
        max_size=9,
    )
)
@settings(deadline=None)
def test_reports_each_maximal_repeat_once_with_all_members(context_pairs):
    contexts = [((left + right).encode(), len(left)) for left, right in context_pairs]
    expected = {}
    for left_len, right_len in product(range(5), repeat=2):
        groups = defaultdict(list)
        for member, (text, anchor) in enumerate(contexts):
            if left_len <= anchor and anchor + right_len <= len(text):
                groups[text[anchor - left_len : anchor + right_len]].append(member)
        expected |= {
            tuple(members): (left_len, right_len)
            for members in groups.values()
            if len(members) > 1 and left_len + right_len >= 3
        }
    actual = [
        (tuple(sorted(members)), (left_len, right_len))
        for left_len, right_len, members in maximal_repeats(contexts, 3)
    ]
    assert sorted(actual) == sorted(expected.items())


@given(st.text("abc", min_size=8, max_size=120), st.integers(1, 8))
@settings(deadline=None)
def test_identical_windows_have_same_anchor(text, ngram_size):
    anchors_by_window, covered_positions = {}, []
    for bucket, start, anchor, end in zip(
        *AnchorFinder(8, ngram_size, 120).find(text.encode())
    ):
        for pos in range(start, end - 7):
            covered_positions.append(pos)
            assert anchors_by_window.setdefault(
                text[pos : pos + 8], (bucket, anchor - pos)
            ) == (bucket, anchor - pos)
    assert covered_positions == list(range(len(text) - 7))


def test_removal_handles_length_threshold_chunk_boundaries_and_edge_cases(spark):
    at_threshold, below_threshold, passage = (
        ascii_prose(seed, 200)[:size] for seed, size in ((1, 400), (2, 399), (3, 900))
    )
    filler = ascii_prose(4, 12_000)
    rows = [
        *(
            (10 + n, f"{n}{at_threshold}{n}{prose(10 + n, 90)}{n}{below_threshold}{n}")
            for n in range(3)
        ),
        (
            20,
            filler[: repeats.WINDOWS_PER_CHUNK - 450]
            + passage
            + filler[repeats.WINDOWS_PER_CHUNK :],
        ),
        (21, passage),
        (22, "é" * 200 + "x"),
        (23, "y" + "ü" * 201),
        (24, "la " * 30_000),
        (25, at_threshold[:250]),
        (26, at_threshold[250:]),
        (27, prose(27, 100) * 2),
        *edge_case_rows(100),
    ]
    assert collect_removal_results(spark, rows) == brute_force(texts_by_id(rows), 400)


@pytest.mark.parametrize("bucket_size", [2, 1000])
def test_splitting_skewed_buckets_preserves_results(spark, bucket_size):
    rng = random.Random(0)
    base_chars = rng.choices("ab", k=150)
    rows = [
        (
            n,
            "".join(
                rng.choice("abc") if rng.random() < 0.07 else char
                for char in base_chars
            ),
        )
        for n in range(40)
    ]
    assert collect_removal_results(spark, rows, 30, bucket_size) == brute_force(
        dict(rows), 30
    )


@pytest.mark.parametrize("bucket_size", [2, 1000])
def test_groups_are_maximal_repeats_with_all_occurrences(spark, bucket_size):
    passage, min_length = ascii_prose(1, 300), 50
    texts = [
        f"a{passage}a",
        f"bb{passage}b",
        f"{passage[:900]}c{passage[:900]}",
        passage[400:700],
        "tick " * 20,
        ascii_prose(2, 99),
    ]
    occurrences = defaultdict(list)
    for doc_id, text in enumerate(texts):
        for pos in range(len(text) - min_length + 1):
            occurrences[text[pos : pos + min_length]].append((doc_id, pos))
    expected = set()
    for group in (group for group in occurrences.values() if len(group) > 1):
        left_len = len(
            commonprefix([texts[doc_id][:pos][::-1] for doc_id, pos in group])
        )
        right_len = len(commonprefix([texts[doc_id][pos:] for doc_id, pos in group]))
        expected |= {
            (
                group[0][0],
                group[0][1] - left_len,
                left_len + right_len,
                len(group),
                key,
                pos - left_len,
            )
            for key, pos in group
        }
    assert (0, 1, len(passage), 2, 1, 2) in expected
    groups_df = find_repeat_groups(
        make_documents_df(spark, list(enumerate(texts))), min_length, bucket_size
    )
    assert sorted(groups_df.collect()) == sorted(expected)


def test_strip_repeated_text_preserves_other_columns_and_character_boundaries(spark):
    passage = prose(1, 100)
    docs_df = make_documents_df(
        spark,
        [
            (1, f"one{passage}é1", "a"),
            (2, f"two{passage}è2", None),
            (3, None, "c"),
            (4, "x", "d"),
        ],
    )
    stripped_df = repeats.strip_repeated_text(docs_df)
    assert stripped_df.columns == docs_df.columns
    assert sorted((*row[:3], row.spans) for row in stripped_df.collect()) == [
        (1, "one1", "a", "spans"),
        (2, "two2", None, "spans"),
        (3, None, "c", "spans"),
        (4, "x", "d", "spans"),
    ]


def test_empty_table(spark):
    assert collect_removal_results(spark, []) == {}
