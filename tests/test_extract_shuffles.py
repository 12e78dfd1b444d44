"""Test that batch extracts shuffle only the requested rows, even when no table is small enough to broadcast."""

from plantlog.operators import batch_extract
from plantlog.schemas import EXTRACT_REQUESTS, LEDGER, READINGS
from tests.support.builders import at, event, make_reading
from tests.support.metrics import collect_plan_metrics
from tests.support.tables import make_df


def test_only_requested_rows_are_counted_and_shuffled(unhinted, monkeypatch):
    materialized_dfs = {}
    original_materialize = batch_extract.materialize

    def materialize_spy(df, label):
        materialized_dfs[label] = original_materialize(df, label)
        return materialized_dfs[label]

    monkeypatch.setattr(batch_extract, "materialize", materialize_spy)
    rows = [
        make_reading(at(60 * n), n, name, source_file=f"{n % 2}.csv")
        for n in range(200)
        for name in "abc"
    ]
    marks = [{"source_file": "1.csv", **event("trial", at(0), at(1))}]
    request = {
        **rows[0],
        "request_id": 1,
        "event": "trial",
        "sensor_names": ["b"],
        "row_limit": 3,
    }
    inputs = zip((EXTRACT_REQUESTS, READINGS, LEDGER), ([request], rows, marks))
    result_df = batch_extract.run_extract_requests(
        *(make_df(unhinted, *table) for table in inputs)
    )
    assert collect_plan_metrics(
        result_df, "Exchange", "shuffleRecordsWritten", carrying="value#"
    ) == [3, 3]
    assert sorted((row.row_no, row.value_numeric) for row in result_df.collect()) == [
        (1, 1),
        (2, 3),
        (3, 5),
    ]
    assert materialized_dfs["tallies"].count() == 100


def _make_skewed_requests(spark):
    """Run two requests: all 40 readings of a sparse machine, and the first 3 of another's 200 in a single hour."""
    sparse_rows = [make_reading(at(60 * n), n, machine="8") for n in range(40)]
    dense_rows = [make_reading(at(n / 10), n) for n in range(200)]
    requests = [
        {**sparse_rows[0], "request_id": 1},
        {**dense_rows[0], "request_id": 2, "row_limit": 3},
    ]
    inputs = zip(
        (EXTRACT_REQUESTS, READINGS, LEDGER), (requests, sparse_rows + dense_rows, [])
    )
    return batch_extract.run_extract_requests(
        *(make_df(spark, *table) for table in inputs), rows_per_slot=10
    )


def test_splitting_skewed_hour_does_not_shuffle_other_machines(unhinted, monkeypatch):
    captured_dfs = []
    up_to_limit = batch_extract._up_to_limit
    monkeypatch.setattr(
        batch_extract,
        "_up_to_limit",
        lambda df: captured_dfs.append(df) or up_to_limit(df),
    )
    result_df = _make_skewed_requests(unhinted)
    assert sorted(
        collect_plan_metrics(
            result_df, "Exchange", "shuffleRecordsWritten", carrying="value#"
        )
    ) == [50, 50, 200]
    assert captured_dfs[-1].select("machine_no").distinct().collect() == [("007",)]
    expected = [
        (request_id, n + 1, n)
        for request_id, size in ((1, 40), (2, 3))
        for n in range(size)
    ]
    assert (
        sorted(
            (row.request_id, row.row_no, row.value_numeric)
            for row in result_df.collect()
        )
        == expected
    )
