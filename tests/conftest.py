"""Shared fixtures: the Spark session and the datasets for end-to-end query comparisons."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from plantlog import build_session
from plantlog.queries.registry import discover_jobs
from tests.support import awkward_tables
from tests.support.builders import SESSION_TIME_ZONE
from tests.support.tables import Tables

# `awkward` is the edge-case dataset generated by the tests; the others are folders in TEST_DATA_DIR.
DATA_FOLDERS = os.environ.get("PLANTLOG_TEST_TABLES", "awkward,sf0.001").split(",")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": SESSION_TIME_ZONE,
        # Test jobs are too short to benefit from the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def unhinted(spark):
    """Return a session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return session


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return Tables(awkward_tables.write(tmp_path_factory.mktemp("awkward")))


@pytest.fixture(scope="session", params=DATA_FOLDERS)
def tables(request, awkward):
    return (
        awkward
        if request.param == "awkward"
        else Tables(Path(os.environ["TEST_DATA_DIR"]) / request.param)
    )


@pytest.fixture(scope="session")
def results(spark, tables, request):
    """Return a future for each job the selected tests use. Small jobs are mostly idle, so they run concurrently."""
    selected_jobs = {
        item.callspec.params.get("job_name")
        for item in request.session.items
        if hasattr(item, "callspec")
    }

    def run_job(job):
        return job(spark, tables.folder).checkpoint()

    with ThreadPoolExecutor(max_workers=5) as pool:
        return {
            name: pool.submit(run_job, job)
            for name, job in discover_jobs().items()
            if name in selected_jobs
        }


@pytest.fixture
def result(results, job_name):
    return results[job_name].result()
