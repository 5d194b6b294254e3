"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from loanlens.jobs.project import Project
from loanlens.session import build_session
from loanlens.sources.reports import create_report_frame
from tests.folders import write_empty_copy, write_edge_case_copy

QUIRKY, EMPTY = "quirky", "empty"


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help=f"a folder below TEST_DATA_DIR, '{QUIRKY}' or '{EMPTY}' to check the queries on; can be repeated",
    )
    parser.addoption(
        "--setting",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a further Spark setting",
    )
    parser.addoption(
        "--all-trees",
        action="store_true",
        help="fit the presets in full, which takes about 15 minutes",
    )


def pytest_generate_tests(metafunc):
    """Parametrize ``data_dir`` from ``--tables``, else the module's ``DEFAULT_TABLES``, else the edge-case dataset."""
    if "data_dir" in metafunc.fixturenames:
        datasets = metafunc.config.getoption("tables", None) or [
            getattr(metafunc.module, "DEFAULT_TABLES", QUIRKY)
        ]
        metafunc.parametrize("data_dir", datasets, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory, pytestconfig):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # Tests run many tiny jobs, where the optimising JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
            **dict(
                setting.split("=", 1)
                for setting in pytestconfig.getoption("setting", [])
            ),
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=2,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def empty_dir(tiny_dir, tmp_path_factory) -> str:
    return write_empty_copy(tiny_dir, tmp_path_factory.mktemp(EMPTY))


@pytest.fixture(scope="session")
def data_dir(request, data_root, tiny_dir, empty_dir, tmp_path_factory) -> str:
    """Return the directory of the dataset that the test is parametrized with."""
    if request.param == QUIRKY:
        return write_edge_case_copy(tiny_dir, tmp_path_factory.mktemp(QUIRKY))
    return empty_dir if request.param == EMPTY else str(data_root / request.param)


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that creates a DataFrame from tuples or dicts. Columns missing from a dict are null."""

    def create_df(rows, schema: str) -> DataFrame:
        columns = StructType.fromDDL(schema).names
        return create_report_frame(
            spark,
            (row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows),
            schema,
        )

    return create_df


@pytest.fixture
def project(spark, tiny_dir, tmp_path) -> Project:
    return Project.open(spark, tiny_dir, tmp_path / "store", tmp_path / "output")


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


def in_fewer_steps(maxIter: int, stepSize: float, **others) -> GBTClassifier:
    return GBTClassifier(maxIter=maxIter // 10, stepSize=stepSize * 10, **others)


@pytest.fixture
def fewer_trees(monkeypatch, pytestconfig):
    """Train with a tenth of the boosting iterations at ten times the learning rate, unless ``--all-trees`` is set."""
    if not pytestconfig.getoption("all_trees", False):
        monkeypatch.setattr("loanlens.models.boosting.GBTClassifier", in_fewer_steps)


@pytest.fixture
def as_on_a_cluster(settings):
    """Disable automatic broadcast joins and AQE partition coalescing to mimic query plans for large tables."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
