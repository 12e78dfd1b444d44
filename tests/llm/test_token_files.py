"""Test that per-word tokenization, Simple-8b encoding and token files reproduce token IDs exactly."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from plantlog.llm import simple8b, tokenizing
from plantlog.llm.token_files import Frame, read_token_files, write_token_files
from tests.llm.support import (
    END_ID,
    make_documents_df,
    edge_case_rows,
    prose,
    texts_by_id,
    tokenizer_file,
)

# Text fragments whose boundaries could expose splitting or normalization bugs.
EDGE_CASE_FRAGMENTS = [
    *" \n\t  　\u0085.,!#'-1aZsÉßÿİΣ語😀́\x00",
    " ",
    "  ",
    "'ll",
    " word",
    "<|endoftext|>",
]
RUNS = st.lists(st.tuples(st.integers(0, 32), st.integers(1, 700)), max_size=8)


def encode_texts(encoder, texts: list[str]) -> list[list[int]]:
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "text": [text.encode() for text in texts]}
    )
    return [
        doc_tokens.tolist()
        for _, lengths, ids in encoder.encode([batch])
        for doc_tokens in np.split(ids, np.cumsum(lengths)[:-1])
    ]


@pytest.fixture(scope="module", params=["byte_bpe_50k", "word_bpe_49k"])
def both_ways(spark, request):
    tokenizer_path = tokenizer_file(request.param)
    return tokenizing.DocumentEncoder(
        spark, tokenizer_path, END_ID
    ), Tokenizer.from_file(tokenizer_path)


@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=5,
    )
)
@settings(deadline=None, max_examples=400)
def test_per_word_encoding_matches_full_text_encoding(both_ways, texts):
    encoder, tokenizer = both_ways
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, END_ID]
        for text in texts
    ]
    assert encode_texts(encoder, texts) == expected


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding(spark, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k"))
    assert tokenizing.splits_at_words(tokenizer)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(tokenizer_path := str(tmp_path / "other.json"))
    encoder = tokenizing.DocumentEncoder(spark, tokenizer_path, END_ID)
    assert encode_texts(encoder, ["Well, well."]) == [
        [*tokenizer.encode("Well, well.").ids, END_ID]
    ]


@given(RUNS, st.integers(0, 10**6))
@settings(deadline=None)
def test_token_ids_round_trip_with_full_and_range_decoding(runs, seed):
    rng = np.random.default_rng(seed)
    ids = np.concatenate(
        [[], *(rng.integers(0, 1 << bits, count) for bits, count in runs)]
    ).astype("<u4")
    frame = Frame.from_bytes(
        Frame(np.array([7]), np.array([len(ids)]), simple8b.encode(ids)).to_bytes()
    )
    start, end = sorted(rng.integers(0, len(ids) + 1, 2))
    assert simple8b.decode(frame.coded).tolist() == ids.tolist()
    assert frame.ids(start, end).tolist() == ids[start:end].tolist()


def test_selectors_match_bit_widths_and_outlier_id_is_escaped():
    encoded = simple8b.encode(
        np.array([0] * 240 + [5] * 20 + [200] * 699 + [2**32 - 1], "<u4")
    )
    assert (encoded.words >> 60).tolist() == [0, 4, *[9] * 100]
    assert encoded.words[1] == (4 << 60) + int("101" * 20, 2)
    assert encoded.escapes.tolist() == [2**32 - 1]


def test_token_files_contain_all_documents_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tokenizing, "SLICE_BYTES", 5000)
    session = spark.newSession()
    output_dir = str(tmp_path / "token files")
    tokenizer_path = tokenizer_file("word_bpe_49k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        *((n * 37 % 101 - 20, prose(n, 3 * n)) for n in range(101)),
        (500, prose(0, 40_000)),
        *edge_case_rows(200),
    ]
    manifest_df = write_token_files(
        make_documents_df(session, rows), output_dir, tokenizer_path, END_ID
    )

    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    start = 0
    for doc_id, text in sorted(texts_by_id(rows).items()):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, END_ID], "<u4"
        )
        expected.append((doc_id, start, len(ids), ids.tobytes()))
        start += len(ids)
    assert (
        sorted(map(tuple, read_token_files(session, output_dir).collect())) == expected
    )

    files = {file.name: file.read_bytes() for file in Path(output_dir).glob("*.s8b")}
    entries = sorted(manifest_df.collect())
    frames = [
        files[entry.file][entry.offset : entry.offset + entry.n_bytes]
        for entry in entries
    ]
    assert len(frames) > len(files) > 1 and b"".join(frames) == b"".join(
        files[name] for name in sorted(files)
    )
    assert [doc_id for data in frames for doc_id in Frame.from_bytes(data).doc_ids] == [
        row[0] for row in expected
    ]
    assert all(entry.offset % 8 == 0 for entry in entries)
    # Truncate a frame to simulate corruption.
    with pytest.raises(ValueError):
        Frame.from_bytes(frames[0][:-9])
    with pytest.raises(FileExistsError):
        write_token_files(
            make_documents_df(session, rows), output_dir, tokenizer_path, END_ID
        )


def test_empty_table(spark, tmp_path):
    write_token_files(
        make_documents_df(spark, []),
        f"{tmp_path}/none",
        tokenizer_file("word_bpe_49k"),
        END_ID,
    )
    assert read_token_files(spark, f"{tmp_path}/none").collect() == []
