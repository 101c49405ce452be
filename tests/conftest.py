"""Shared fixtures for the Spark session, test data and configuration."""

import os
from pathlib import Path

import pytest

from distillframe.config import Config, Paths
from distillframe.operators.lookup import BROADCAST_LIMIT_SETTING
from distillframe.session import build_session
from tests.edge_tables import make_edge_case_rows, write_tables
from tests.support import RecordingModel


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
            "spark.ui.showConsoleProgress": "false",
            # Day and hour boundaries must be UTC in any session time zone; a half-hour offset exercises this.
            "spark.sql.session.timeZone": "Asia/Kolkata",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def edge_tables(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("edge tables"), make_edge_case_rows())


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory) -> str:
    reference_tables = {
        name: make_edge_case_rows()[name]
        for name in ("prompt_templates", "tokenizer_vocab")
    }
    return write_tables(tmp_path_factory.mktemp("empty"), reference_tables)


@pytest.fixture(params=["sample", "edge"])
def any_tables(request) -> str:
    return request.getfixturevalue(f"{request.param}_tables")


@pytest.fixture
def broadcast_limit(spark):
    """Yield a function that lowers the broadcast limit for one test, to exercise the large-model code paths."""
    yield lambda limit: spark.conf.set(BROADCAST_LIMIT_SETTING, limit)
    spark.conf.unset(BROADCAST_LIMIT_SETTING)


@pytest.fixture
def model(tmp_path_factory) -> RecordingModel:
    return RecordingModel(folder=str(tmp_path_factory.mktemp("calls")))


@pytest.fixture
def config(tmp_path, model) -> Config:
    return Config(
        Paths(
            summaries=str(tmp_path / "summaries"), output_dir=str(tmp_path / "output")
        ),
        teacher=model,
    )
