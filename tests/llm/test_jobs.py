"""Test the built-in jobs on the smallest dataset, and the pipeline on a synthetic corpus with known cases."""

import hashlib
import os
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from plantlog.llm import queries
from plantlog.llm.corpus import deduplicate_by_id, materialize_table
from tests.llm import test_near_duplicates, test_repeats, test_vector_search
from tests.llm.support import (
    END_ID,
    make_documents_df,
    junk,
    edge_case_rows,
    prose,
    tokenizer_file,
)


@pytest.fixture(scope="module")
def folder():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="module")
def texts(folder):
    return (
        pd.read_parquet(f"{folder}/documents.parquet")
        .set_index("doc_id")
        .text.sort_index()
    )


def collect_by_doc_id(df) -> pd.DataFrame:
    return df.toPandas().set_index("doc_id").sort_index()


def assign_folds(doc_ids: pd.Index, num_folds: int) -> np.ndarray:
    return np.array(
        [zlib.crc32(str(doc_id).encode()) % num_folds for doc_id in doc_ids]
    )


def test_quality_model_is_accurate_on_held_out_set_without_label_leakage(
    spark, folder, texts, tmp_path
):
    actual = collect_by_doc_id(queries.quality_scores(spark, folder))
    labels = pd.read_parquet(f"{folder}/labels.parquet")
    assert actual.held_out.tolist() == (assign_folds(texts.index, 4) == 2).tolist()
    held_out = assign_folds(labels.doc_id, 4) == 2
    assert (
        np.mean(
            actual.predicted[labels.doc_id[held_out]].to_numpy()
            == labels.quality[held_out]
        )
        >= 0.95
    )

    labels.assign(quality=labels.quality ^ held_out.astype(int)).to_parquet(
        tmp_path / "labels.parquet"
    )
    texts.reset_index().to_parquet(tmp_path / "documents.parquet")
    assert collect_by_doc_id(queries.quality_scores(spark, str(tmp_path))).equals(
        actual
    )


def test_cosine_neighbours_meet_recall_target(spark, folder):
    vectors = (
        pd.read_parquet(f"{folder}/embeddings.parquet")
        .set_index("vec_id")
        .embedding.map(np.float64)
    )
    exact = {
        row[:3:2]
        for row in test_vector_search.brute_force(
            vectors.to_dict(), test_vector_search.cosine, 50
        )
    }
    assert len(
        exact
        & {row[:3:2] for row in queries.cosine_neighbours(spark, folder).collect()}
    ) >= 0.9 * len(exact)


def test_inner_products_match_reference_sql(spark, folder):
    connection = duckdb.connect()
    connection.read_parquet(f"{folder}/embeddings.parquet").create_view("embeddings")
    expected = connection.sql(queries.HIGHEST_INNER_PRODUCTS_SQL).fetchall()
    assert sorted(queries.highest_inner_products(spark, folder).collect()) == sorted(
        expected
    )


def test_repeat_removal_digests_match_brute_force(spark, folder, texts):
    passage_bytes = test_repeats.bytes_in_passages(texts.to_dict(), 250, 51)
    assert sorted(queries.repeat_removal(spark, folder).collect()) == [
        (
            doc_id,
            size,
            size - len(cleaned),
            len(spans),
            hashlib.sha256(cleaned).hexdigest(),
            passage_bytes[doc_id],
        )
        for doc_id, (size, spans, cleaned) in test_repeats.brute_force(
            texts.to_dict(), 400
        ).items()
    ]


def test_passage_below_removal_threshold_is_still_reported(spark, tmp_path):
    passage, shorter = (
        " ".join(f"{letter}{n}" for n in range(num_words))
        for letter, num_words in (("a", 51), ("b", 50))
    )
    rows = [
        (1, f"one {passage}"),
        (2, f"{passage} two"),
        (3, shorter),
        (4, shorter),
        (5, None),
    ]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = queries.repeat_removal(spark, str(tmp_path)).select(
        "doc_id", "n_removed", "n_in_passages"
    )
    assert sorted(actual.collect()) == [
        (1, 0, len(passage)),
        (2, 0, len(passage)),
        (3, 0, 0),
        (4, 0, 0),
        (5, 0, 0),
    ]


def test_near_duplicates_match_brute_force(spark, folder, texts):
    actual = queries.near_duplicate_classes(spark, folder).collect()
    assert sorted(actual) == test_near_duplicates.brute_force(texts.to_dict())


def test_base_license_notices_are_counted_separately(spark, tmp_path):
    rows = [
        (1, "All rights reserved. CC-BY-NC, or under the MIT license; cc by nc"),
        (2, None),
    ]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(
        row[:8] for row in queries.license_findings(spark, str(tmp_path)).collect()
    ) == [
        (1, 14, 3, 3, 11, "cc-by-nc,mit", "all-rights-reserved,cc-by-nc,mit", 0.9),
        (2, 0, 0, None, None, "", "", 0.0),
    ]


def test_language_model_beats_unigram_baseline_on_held_out_documents(
    spark, folder, texts
):
    actual = collect_by_doc_id(queries.language_model_scores(spark, folder))
    assert actual.held_out.tolist() == (assign_folds(texts.index, 10) == 0).tolist()
    assert set(actual.train_tokens) == {actual.n_tokens[~actual.held_out].sum()}
    assert (
        actual.score[actual.held_out].sum() > actual.base_score[actual.held_out].sum()
    )


def test_token_checksums_match_tokenizer_output(spark, folder, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k"))
    expected = [
        zlib.crc32(np.array([*tokenizer.encode(text).ids, END_ID], "<u4"))
        for text in texts
    ]
    assert (
        collect_by_doc_id(queries.token_file_contents(spark, folder)).ids_crc32.tolist()
        == expected
    )


def test_deduplicate_by_id_is_independent_of_row_order(spark):
    rows = [
        (1, "a", "x"),
        (1, "b", None),
        (1, None, "z"),
        (None, "c", "x"),
        (2, None, None),
    ]
    forward, backward = (
        sorted(deduplicate_by_id(make_documents_df(spark, data)).collect())
        for data in (rows, rows[::-1])
    )
    assert forward == backward and [row.doc_id for row in forward] == [1, 2]


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, tmp_path):
    clean_texts = {n: prose(n, 100 + n) for n in range(200)}
    passage = prose(900, 55)
    rows = [
        (n, text, "web" if n % 4 else ("books", "news", None)[n % 3])
        for n, text in clean_texts.items()
    ]
    rows += [(300 + n, junk(300 + n, 150), "web") for n in range(45)]
    rows += [
        (400, clean_texts[5], "news"),
        (401, f"{clean_texts[6]} One more sentence.", "news"),
    ]
    rows += [
        (500 + n, f"{prose(500 + n, 80)}{n}{passage}{n}.", "books") for n in range(3)
    ]
    docs = make_documents_df(spark, [*rows, *edge_case_rows(600)]).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    pd.DataFrame({"doc_id": range(0, 200, 2), "quality": 1}).to_parquet(
        tmp_path / "labels.parquet"
    )

    columns, stage_outputs = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize_table(stage(spark, docs, str(tmp_path)), name)
        stage_outputs.append({row.doc_id: row for row in docs.collect()})
    filtered, deduplicated, trimmed, mixed, packed = stage_outputs
    assert {*clean_texts, 400, 401, 500} <= set(filtered) and not set(filtered) & set(
        range(300, 345)
    )
    assert set(filtered) - set(deduplicated) - {None} == {400, 401}
    assert {n: trimmed[n].text for n in clean_texts} == clean_texts
    assert [trimmed[500 + n].text for n in range(3)] == [
        f"{prose(500 + n, 80)}{n}{n}." for n in range(3)
    ]
    assert all(row.n_chars == len(row.text) > 0 for row in trimmed.values())
    before, after = (
        Counter(row.source for row in output.values()) for output in (trimmed, mixed)
    )
    assert (
        after["web"] < 0.7 * before["web"]
        and after["books"] >= before["books"] - queries.DOCUMENTS_PER_BLOCK
    )
    assert set(packed) == set(mixed)


def test_removes_repeats_over_fifty_words_regardless_of_word_length(spark, tmp_path):
    # Build synthetic passages of one-character words.
    def passage(first_char: str, num_words: int, separator: str = " ") -> str:
        return separator.join(chr(ord(first_char) + n) for n in range(num_words))

    over_limit = passage("A", 51)
    at_limit = passage("!", 50)
    em_spaced = passage("0", 51, "\u2003")
    repeated = passage("à", 60, "\n")
    cases = [
        (f"one {over_limit} two", "one  two"),
        (f"{over_limit}\tthree", "\tthree"),
        (f"four {at_limit} five", f"four {at_limit} five"),
        (at_limit, at_limit),
        (f"é {em_spaced}", "é "),
        (f"{em_spaced} six", " six"),
        (f"{repeated} seven {repeated}", " seven "),
        (f"eight {'la ' * 52}nine", "eight  nine"),
        (f"ten {'lo ' * 51}end", f"ten {'lo ' * 51}end"),
        (passage("ā", 70), passage("ā", 70)),
    ]
    docs = make_documents_df(
        spark,
        [(n, text) for n, (text, _) in enumerate(cases)]
        + [(20, over_limit), (21, None)],
    )
    actual = corpus_pipeline.cut_repeated_passages(spark, docs, str(tmp_path))
    assert {row.doc_id: row.text for row in actual.collect()} == {
        n: expected for n, (_, expected) in enumerate(cases)
    }


def test_pipeline_handles_empty_tables(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
