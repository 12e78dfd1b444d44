"""Tests for the physical plan properties that jobs need to scale to large datasets."""

import re

import pytest

from plantlog.operators.catalog import find_logs
from plantlog.plans.extract import select_readings
from plantlog.queries import audits, files, series
from plantlog.queries.dataset import NAME_PATTERNS, Dataset
from plantlog.queries.extracts import ENDURANCE_START
from tests.support.metrics import collect_plan_metrics


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_extract_pushes_down_machine_and_sensor_filters_and_uses_top_k_sort(
    unhinted, awkward, plan_of
):
    plan = plan_of(
        select_readings(Dataset(unhinted, awkward.folder).store(), **ENDURANCE_START)
    )
    for fragment in (
        "EqualTo(machine_no,007)",
        "In(parameter_name,",
        "TakeOrderedAndProject",
    ):
        assert fragment in plan


def test_catalog_sends_only_archives_to_python_and_does_not_shuffle(unhinted, awkward):
    """The scan still reads every row's bytes when archives and unarchived logs share a Parquet page."""
    catalog_df = find_logs(
        Dataset(unhinted, awkward.folder).logs().entries(), NAME_PATTERNS
    )
    archive_count = sum(
        row["file_path"].lower().endswith(".zip") for row in awkward.rows("log_files")
    )
    assert collect_plan_metrics(catalog_df, "Filter", carrying="file_bytes") == [
        archive_count
    ]
    assert collect_plan_metrics(catalog_df, "Exchange", "shuffleRecordsWritten") == []


def test_decoded_logs_are_repartitioned_then_parsed_once_without_python_or_shuffle(
    unhinted, awkward, plan_of
):
    post_decode_plan = plan_of(files.unpivot_logs(unhinted, awkward.folder)).partition(
        "MapInArrow"
    )[0]
    parse_plan, repartition_plan = post_decode_plan.split("Exchange")
    assert not re.search("Python|Arrow", post_decode_plan)
    assert re.match(
        r" hashpartitioning\(source_file#\d+, source_zip#", repartition_plan
    )
    assert (
        parse_plan.count("replace(content#"),
        repartition_plan.count("replace(content#"),
    ) == (1, 0)


@pytest.mark.parametrize(
    "query",
    [
        files.file_event_overlap,
        files.plan_ingest_requests,
        audits.event_coverage,
        series.event_sensor_summary,
        series.temperature_excursions,
        series.sensor_correlations,
    ],
)
def test_uses_equi_joins_without_broadcast(unhinted, awkward, plan_of, query):
    assert not re.search(
        "Broadcast|Cartesian", plan_of(query(unhinted, awkward.folder))
    )


@pytest.mark.parametrize(
    "query",
    [
        series.align_sensors_asof,
        series.daily_energy_use,
        series.resample_readings,
        series.stuck_sensors,
    ],
)
def test_window_partitions_do_not_span_entire_series(unhinted, awkward, plan_of, query):
    windows = re.findall(
        r"windowspecdefinition\((.*?)specifiedwindowframe",
        plan_of(query(unhinted, awkward.folder)),
    )
    assert windows and all(
        "block#" in window or "lane#" in window for window in windows
    )


@pytest.mark.parametrize(
    "query", [audits.sample_sensor_readings, audits.frequent_error_texts]
)
def test_top_k_limit_is_applied_before_shuffle(unhinted, awkward, plan_of, query):
    assert re.search(
        "WindowGroupLimit .* Partial", plan_of(query(unhinted, awkward.folder))
    )
