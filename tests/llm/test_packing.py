"""Test bin-packing reduction and best fit against reference implementations, and packing end to end."""

import zlib
from collections import defaultdict
from functools import cache

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from plantlog.llm.packing import assemble_sequences, pack_documents
from plantlog.llm.packing_plan import best_fit, fix_dominant_sets
from tests.llm.support import (
    END_ID,
    make_documents_df,
    edge_case_rows,
    prose,
    texts_by_id,
    tokenizer_file,
)

CAPACITY = 20


@cache
def fewest_sequences(lengths: tuple[int, ...], room: int = 0) -> int:
    choices = {
        (length, lengths[:i] + lengths[i + 1 :]) for i, length in enumerate(lengths)
    }
    costs = (
        (
            fewest_sequences(remaining, room - length)
            if length <= room
            else 1 + fewest_sequences(remaining, CAPACITY - length)
        )
        for length, remaining in choices
    )
    return min(costs, default=0)


def histogram(lengths: list[int]) -> np.ndarray:
    return np.bincount(np.array(lengths, int), minlength=CAPACITY + 1)


def expand_patterns(patterns) -> list[list[int]]:
    return [
        [length for length, num_pieces in runs for _ in range(num_pieces)]
        for runs, count in patterns
        for _ in range(count)
    ]


@given(st.lists(st.integers(1, CAPACITY) | st.integers(4, 10), max_size=9))
@settings(deadline=None, max_examples=400)
def test_reduction_preserves_optimal_sequence_count(lengths):
    fixed_patterns, remaining_counts = fix_dominant_sets(histogram(lengths))
    sequences = expand_patterns(fixed_patterns)
    remaining = np.repeat(np.arange(CAPACITY + 1), remaining_counts).tolist()
    assert sorted(sum(sequences, remaining)) == sorted(lengths) and all(
        sum(sequence) <= CAPACITY for sequence in sequences
    )
    assert len(sequences) + fewest_sequences(tuple(remaining)) == fewest_sequences(
        tuple(sorted(lengths))
    )


def test_reduction_fixes_dominant_singles_pairs_and_triples():
    fixed_patterns, remaining_counts = fix_dominant_sets(
        histogram([19, 14, 6, 9, 6, 5])
    )
    assert (
        expand_patterns(fixed_patterns) == [[19], [14, 6], [9, 6, 5]]
        and not remaining_counts.any()
    )


@given(st.lists(st.integers(1, CAPACITY), max_size=80))
@settings(deadline=None)
def test_histogram_best_fit_matches_naive_best_fit(lengths):
    loads = []
    for length in sorted(lengths, reverse=True):
        if feasible_loads := [load for load in loads if load + length <= CAPACITY]:
            loads[loads.index(max(feasible_loads))] += length
        else:
            loads.append(length)
    assert sorted(map(sum, expand_patterns(best_fit(histogram(lengths))))) == sorted(
        loads
    )


def test_every_token_is_packed_once_without_gaps(spark):
    tokenizer_path = tokenizer_file("byte_bpe_50k")
    capacity = 128
    rows = [
        *((n, prose(n % 150, n % 75)) for n in range(400)),
        (500, prose(0, 20_000)),
        *edge_case_rows(600),
    ]
    rows += [
        (700, " a" * (capacity - 1)),
        (701, " a" * capacity),
        (702, " a" * (2 * capacity - 1)),
    ]
    packed_df = pack_documents(
        make_documents_df(spark, rows), tokenizer_path, END_ID, capacity
    )
    ids_by_document = defaultdict(list)
    pieces_by_sequence = defaultdict(list)
    for row in sorted(packed_df.collect()):
        ids = ids_by_document[row.doc_id]
        assert (row.start, row.piece, row.ids_crc32) == (
            len(ids),
            -(-len(ids) // capacity),
            zlib.crc32(row.ids),
        )
        assert 4 * row.length == len(row.ids) > 0 and (
            row.length == capacity or row.piece == 0
        )
        ids += np.frombuffer(row.ids, "<u4").tolist()
        pieces_by_sequence[row.sequence_id].append((row.offset, bytes(row.ids)))
    tokenizer = Tokenizer.from_file(tokenizer_path)
    assert ids_by_document == {
        doc_id: [*tokenizer.encode(text).ids, END_ID]
        for doc_id, text in texts_by_id(rows).items()
    }

    sequences = assemble_sequences(packed_df).collect()
    for sequence in sequences:
        expected_bytes = b""
        for offset, ids in sorted(pieces_by_sequence[sequence.sequence_id]):
            assert 4 * offset == len(expected_bytes)
            expected_bytes += ids
        assert sequence.ids == expected_bytes and len(expected_bytes) <= 4 * capacity
    assert len(sequences) <= 1.01 * sum(map(len, ids_by_document.values())) / capacity


def test_empty_table(spark):
    assert (
        pack_documents(
            make_documents_df(spark, []), tokenizer_file("byte_bpe_50k"), END_ID
        ).collect()
        == []
    )
