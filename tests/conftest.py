import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from quarterbook.jobs import JOBS
from quarterbook.session import build_session
from quarterbook.sinks.catalog import Catalog
from quarterbook.sinks.tables import Table
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.plans import executed_steps
from tests.support.tables import write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Use a non-UTC zone to catch jobs that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of the medium-sized sample tables. Dependent tests are skipped if TEST_DATA_DIR is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables.")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Directory of small tables in which most rows are edge cases."""
    return write_inputs(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=11)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def catalog(spark, tmp_path) -> Catalog:
    return Catalog(spark, str(tmp_path / "output"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def like_a_cluster(configure):
    """Disable AQE partition coalescing and automatic broadcast joins so small inputs are planned like large ones."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="session")
def runs_on_odd_rows() -> dict:
    return {}


@pytest.fixture
def run_on_odd_rows(spark, odd_dir, like_a_cluster, runs_on_odd_rows):
    """Run a job on the edge-case tables and return its rows and executed operators, cached per test session."""

    def run_job(name):
        if name not in runs_on_odd_rows:
            with executed_steps(spark) as steps:
                rows = JOBS[name](spark, odd_dir).toArrow()
            runs_on_odd_rows[name] = rows, steps
        return runs_on_odd_rows[name]

    return run_job


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Context manager that injects and expects a crash just before or after committing the table with a given path suffix."""
    original_commit = Table.commit

    @contextmanager
    def inject_crash(path_suffix: str, after: bool = False):
        def faulty_commit(table, folder):
            if after or not table.path.endswith(path_suffix):
                original_commit(table, folder)
            if table.path.endswith(path_suffix):
                raise SimulatedCrash("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Table, "commit", faulty_commit)
            yield

    return inject_crash
