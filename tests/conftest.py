from __future__ import annotations

import os
import uuid
from pathlib import Path
from types import SimpleNamespace

import pytest

from fundkeel.session import build_session
from fundkeel.sources.bucketed import BucketedTable
from fundkeel.sources.stored import StoredTable
from tests.awkward import generate_edge_case_tables
from tests.books import write_raw_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # The tests run many short jobs, which finish before the optimizing JIT compiler would pay off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the folder containing the sample tables at three scale factors."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1."
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_books(sample_data) -> str:
    return str(sample_data / "sf0.001")


@pytest.fixture(scope="session")
def medium_books(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def large_books(sample_data) -> str:
    return str(sample_data / "sf0.1")


@pytest.fixture(scope="session")
def awkward_books(tmp_path_factory) -> str:
    return write_raw_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_books(tmp_path_factory) -> str:
    return write_raw_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["medium", "awkward"])
def books(request) -> str:
    """Parametrize a test over the realistic dataset and the schema-valid edge-case dataset."""
    return request.getfixturevalue(f"{request.param}_books")


@pytest.fixture
def cost_of(spark):
    """Return a function that runs an action and reports the input and shuffle-write row counts of its Spark jobs."""
    sc = spark.sparkContext

    def measure_cost(action) -> SimpleNamespace:
        job_group = uuid.uuid4().hex
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            action()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        store = sc._jsc.sc().statusStore()
        stage_ids = {
            stage
            for job in tracker.getJobIdsForGroup(job_group)
            for stage in tracker.getJobInfo(job).stageIds
        }
        # Once its stage retention limit is reached, Spark evicts skipped stages first.
        stages = [
            store.lastStageAttempt(stage_id)
            for stage_id in stage_ids
            if tracker.getStageInfo(stage_id)
        ]
        return SimpleNamespace(
            rows_read=sum(stage.inputRecords() for stage in stages),
            rows_shuffled=sum(stage.shuffleWriteRecords() for stage in stages),
        )

    return measure_cost


@pytest.fixture
def stop_before_writing(monkeypatch):
    """Return a function that takes a table path suffix and fails the next write to that table, simulating a crash."""
    failing_suffixes = []

    def inject_failure(write):
        def write_or_fail(table, *args):
            if failing_suffixes and table.path.endswith(failing_suffixes[0]):
                failing_suffixes.clear()
                raise InterruptedError("stopped for the test")
            return write(table, *args)

        return write_or_fail

    for table_class in (StoredTable, BucketedTable):
        monkeypatch.setattr(table_class, "_write", inject_failure(table_class._write))
    return failing_suffixes.append
