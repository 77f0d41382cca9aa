import os
from collections.abc import Callable, Iterator
from contextlib import chdir

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import col, expr, lit

from blocktime.session import build_session
from blocktime.sources.literals import conform_to_schema
from blocktime.sources.output import Output
from tests import awkward_data
from tests.helpers import INPUT_TABLES, VALID_RECORD, write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    # Start Spark outside the repo so Python workers cannot import this package, as on a cluster.
    with chdir(tmp_path_factory.mktemp("elsewhere")):
        session = build_session("blocktime tests", "local[*]", settings)
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def out(spark, tmp_path) -> Output:
    return Output(spark, str(tmp_path / "output"))


def _sample_source(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the source {name}.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_source() -> str:
    """Sample dataset with 6,000 flights and their related tables."""
    return _sample_source("sf0.001")


@pytest.fixture(scope="session")
def medium_source() -> str:
    """Sample dataset with 60,000 flights and their related tables."""
    return _sample_source("sf0.01")


@pytest.fixture(scope="session")
def awkward_source(tmp_path_factory) -> str:
    """Edge-case dataset with nulls, extreme values, ties, duplicates and hot keys."""
    source_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in awkward_data.make_tables().items():
        write_table(source_dir, name, rows[::2])
        write_table(source_dir, name, rows[1::2])
    return str(source_dir)


@pytest.fixture(scope="session")
def crowded_source(spark, tmp_path_factory) -> str:
    """Dataset with one flight repeated 600,000 times (150,000 delayed), exceeding the sample cap."""
    source_dir = tmp_path_factory.mktemp("crowded")
    columns = {name: lit(value) for name, value in VALID_RECORD.items()}
    columns |= {"flight_id": col("id"), "arr_delay": expr("IF(id % 4 = 0, 60, 0)")}
    conform_to_schema(spark.range(600_000).withColumns(columns)).write.parquet(
        f"{source_dir}/flights.parquet"
    )
    return str(source_dir)


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory) -> str:
    source_dir = tmp_path_factory.mktemp("empty")
    for name in INPUT_TABLES:
        write_table(source_dir, name, [])
    return str(source_dir)
