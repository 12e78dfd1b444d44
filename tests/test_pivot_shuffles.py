"""Test that pivoting shuffles readings only once, even when no table is small enough to broadcast."""

import pytest

from plantlog import session
from plantlog.operators import batch_extract
from plantlog.scratch import materialize
from tests.support.builders import at
from tests.support.metrics import collect_plan_metrics


@pytest.fixture(scope="module")
def answers(unhinted):
    """Request 1 has sensor `a` at 30 timestamps and `b` at only the first. Request 2 has `a` twice with a null `ts`."""
    rows = [(1, at(n), "a", float(n)) for n in range(30)] + [
        (1, at(0), "b", 0.5),
        *[(2, None, "a", 1.0)] * 2,
    ]
    schema = (
        "request_id long, ts timestamp_ntz, parameter_name string, value_numeric double"
    )
    return materialize(unhinted.createDataFrame(rows, schema), "answers")


def test_adding_sensor_names_does_not_reshuffle_pivoted_rows(answers, monkeypatch):
    # Force multiple tasks, as in any large batch: Spark always reshuffles a single partition.
    monkeypatch.setattr(session, "ROWS_IN_MEMORY", 10)
    wide_df = batch_extract.pivot_results(answers.filter("request_id = 1"))
    assert collect_plan_metrics(
        wide_df, "Exchange", "shuffleRecordsWritten", carrying=" ts#"
    ) == [31]


@pytest.mark.parametrize("rows_per_sort", [4, 1000])
def test_every_chunk_of_large_result_includes_all_sensor_names(
    answers, monkeypatch, rows_per_sort
):
    monkeypatch.setattr(batch_extract, "ROWS_PER_SORT", rows_per_sort)
    conflicts_df = batch_extract.find_pivot_conflicts(answers)
    assert conflicts_df.collect() == [(2, None, "a")]
    expected = [(1, at(n), ["a", "b"], [n, None if n else 0.5]) for n in range(30)]
    assert (
        sorted(batch_extract.pivot_results(answers, conflicts_df).collect()) == expected
    )
