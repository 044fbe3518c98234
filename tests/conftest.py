from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from sluiceway import runtime
from sluiceway.jobs.warehouse import Warehouse
from sluiceway.session import build_session
from tests.odd_tables import generate_edge_case_tables, write_tables
from tests.support import LARGE_INPUT_SETTINGS, EDGE_CASE_SETTINGS, sample_folder


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides session settings for one test."""
    original_settings = {}

    def set_conf(name: str, value: object) -> None:
        original_settings.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure: Callable[[str, object], None]) -> None:
    for setting in LARGE_INPUT_SETTINGS.items():
        configure(*setting)


@pytest.fixture
def checkpoint_in(spark: SparkSession, monkeypatch) -> Callable[[str], None]:
    """Return a function that patches the checkpoint folder for one test, since a running session's setting is fixed."""
    runtime.shared_folder(spark)
    return lambda folder: monkeypatch.setattr(
        runtime, "shared_folder", lambda session: folder
    )


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def odd_source(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "odd"])
def source(request, configure) -> str:
    """Provide the sample tables, then the edge-case tables with large-input settings and an unusual time zone."""
    if request.param == "sample":
        return sample_folder("sf0.001")
    for setting in EDGE_CASE_SETTINGS.items():
        configure(*setting)
    return request.getfixturevalue("odd_source")
