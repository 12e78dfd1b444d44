"""Test source mixing against a sequential reference scheduler, and check that deviation from the weights is bounded."""

import math
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from plantlog.llm import deadlines, mixing, ordering
from plantlog.llm.mixing import compute_damped_shares, apply_schedule, mix_sources
from plantlog.llm.queries import build_balanced_schedule
from tests.llm.support import make_documents_df

SHARES = {None: 1, "": 1, "books": 1, "code": 1, "news": 2, "web": 11}


def make_shares_df(spark, shares: dict):
    return spark.createDataFrame(list(shares.items()), "source string, share long")


def make_corpus_df(spark, doc_counts: dict):
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (doc_id, "x" * (doc_id % 9) or None, source)
        for doc_id, source in enumerate(sources)
    ]
    return make_documents_df(
        spark, [*rows, *rows[:1], *((None, "no id", source) for source in doc_counts)]
    )


def earliest_deadline_first(weights: dict, num_slots: int) -> list[tuple]:
    block_counts, schedule = Counter(), []
    for slot in range(num_slots):
        windows = {
            name: (block_counts[name] // w, math.ceil((block_counts[name] + 1) / w))
            for name, w in weights.items()
        }
        next_source = min(
            (name for name in weights if windows[name][0] <= slot),
            key=lambda name: windows[name][1],
        )
        schedule.append(
            (slot, next_source, block_counts[next_source], *windows[next_source])
        )
        block_counts[next_source] += 1
    return schedule


def test_each_source_stays_within_one_block_of_target_share(spark, capsys):
    doc_counts = {**dict.fromkeys(SHARES, 30), "news": 42, "web": 600, "unlisted": 5}
    docs = make_corpus_df(spark, doc_counts)
    schedule = mix_sources(docs, make_shares_df(spark, SHARES), block_size=3)
    rows = schedule.collect()
    assert sorted(row.doc_id for row in rows) == list(range(sum(doc_counts.values())))
    assert {(row.slot, row.selected) for row in rows if row.source == "unlisted"} == {
        (None, False)
    }

    weights = {
        source: Fraction(share, sum(SHARES.values()))
        for source, share in SHARES.items()
    }
    blocks = Counter(
        (row.slot, row.source, row.block, row.release, row.deadline)
        for row in rows
        if row.selected
    )
    *expected, first_missing = earliest_deadline_first(weights, len(blocks) + 1)
    assert (
        sorted(blocks) == expected
        and set(blocks.values()) == {3}
        and first_missing[1:3] == ("news", 14)
    )
    block_counts = Counter()
    for slot, source, _, release, deadline in sorted(blocks):
        block_counts[source] += 1
        assert release <= slot < deadline
        assert all(
            abs(block_counts[name] - weight * (slot + 1)) < 1
            for name, weight in weights.items()
        )

    mixed = apply_schedule(docs, schedule)
    expected_order = sorted(
        (row.slot, row.place, row.doc_id) for row in rows if row.selected
    )
    assert mixed.columns == docs.columns and [
        row.doc_id for row in mixed.collect()
    ] == [row[2] for row in expected_order]
    schedule.explain()
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_size_based_blocks_with_exhausted_source(spark):
    shares = make_shares_df(spark, {"a": 1, "b": 1})
    rows = mix_sources(
        make_corpus_df(spark, {"a": 9, "b": 400}),
        shares,
        20,
        F.length("text"),
        slots=40,
    ).collect()
    selected_chars = Counter()
    for row in rows:
        selected_chars[row.source] += row.selected * (row.doc_id % 9)
    assert selected_chars["a"] == 36 and 400 <= selected_chars["b"] < 400 + 8


def test_quota_counts_documents_with_size_based_blocks(spark):
    shares = spark.createDataFrame(
        [("a", 1, 7), ("b", 1, None)], "source string, share long, quota long"
    )
    schedule = mix_sources(
        make_corpus_df(spark, {"a": 30, "b": 30}),
        shares,
        20,
        F.length("text"),
        slots=40,
    )
    assert Counter(row.source for row in schedule.where("selected").collect()) == {
        "a": 7,
        "b": 30,
    }


def test_running_totals_are_independent_of_partitioning(spark, monkeypatch):
    df = spark.range(500).selectExpr("id", "id % 3 = 0 AS hot", "id % 4 AS amount")
    expected = sorted(
        ordering.shuffled_running_total(df, "hot", ["id"], 10**9, 0).collect()
    )
    monkeypatch.setattr(ordering, "FEWEST_STRETCH_BITS", 1)
    assert (
        sorted(ordering.shuffled_running_total(df, "hot", ["id"], 1, 0).collect())
        == expected
    )


def test_large_sources_are_downsampled_and_small_sources_keep_their_quota(spark):
    hosts = {f"host {i}": 5 for i in range(262)}
    docs = make_corpus_df(spark, {"web": 1000, "books": 250, None: 90, **hosts})
    shares = compute_damped_shares(docs)
    quotas = {"web": 100, "books": 50, None: 30, **hosts}
    assert {row.source: row.quota for row in shares.collect()} == quotas
    assert (
        Counter(
            row.source for row in mix_sources(docs, shares).where("selected").collect()
        )
        == quotas
    )


def test_long_tail_sources_are_scheduled_individually(spark):
    hosts = {f"host {i:04}": 4 for i in range(1200)}
    rows = build_balanced_schedule(
        make_corpus_df(spark, {**hosts, "web": 1205})
    ).collect()
    quotas = {**hosts, "web": 78}
    weights = {
        source: Fraction(math.ceil(quota / 4), 1220) for source, quota in quotas.items()
    }
    assert {(row.source, row.weight) for row in rows} == {
        (source, float(w)) for source, w in weights.items()
    }
    blocks = {
        (row.slot, row.source, row.block, row.release, row.deadline)
        for row in rows
        if row.selected
    }
    assert sorted(blocks) == earliest_deadline_first(weights, 1220)


def test_no_documents_are_lost_to_weight_rounding(spark):
    docs = spark.range(21_020).selectExpr(
        "id AS doc_id", "IF(id < 20, 'books', 'web') AS source"
    )
    selected = build_balanced_schedule(docs).where("selected").collect()
    assert Counter(row.source for row in selected) == {"books": 20, "web": 14_857}
    weights = {"books": Fraction(5, 3720), "web": Fraction(3715, 3720)}
    blocks = {
        (row.slot, row.source, row.block, row.release, row.deadline) for row in selected
    }
    assert sorted(blocks) == earliest_deadline_first(weights, 3720)


def test_slots_are_independent_of_partitioning(spark, monkeypatch):
    for module in (deadlines, mixing):
        monkeypatch.setattr(module, "ROWS_PER_STRETCH", 23)
    shares = {
        f"host {i:02}": 1 + 300 // (i * 7 % 60 + 1) ** 2 + i % 5 for i in range(60)
    }
    period = sum(shares.values())
    docs = make_corpus_df(
        spark, {source: 2 * share for source, share in shares.items()}
    )
    schedule = mix_sources(docs, make_shares_df(spark, shares)).select(
        "slot", "source", "block", "release", "deadline"
    )
    weights = {source: Fraction(share, period) for source, share in shares.items()}
    assert sorted(schedule.collect()) == earliest_deadline_first(weights, 2 * period)


@pytest.mark.parametrize("shares", [{}, SHARES])
def test_handles_empty_table(spark, shares):
    assert (
        mix_sources(
            make_documents_df(spark, []), make_shares_df(spark, shares)
        ).collect()
        == []
    )
