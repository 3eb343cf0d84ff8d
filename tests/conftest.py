import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from larder.queries import tables
from larder.session import build_session
from tests.odd_tables import write_edge_case_tables
from tests.support import CODEGEN_CONF, LARGE_TABLE_CONF, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": 3,
        # Disable codegen: on tiny test tables, compilation takes longer than execution.
        "spark.sql.codegen.wholeStage": "false",
        "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    }
    session = build_session("local[3]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a copy of the smallest dataset with edge-case rows added to every table."""
    output_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_root / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def products(spark: SparkSession, odd_dir: str) -> DataFrame:
    return tables.products(spark, odd_dir)


@pytest.fixture(scope="session")
def stop_words(spark: SparkSession, odd_dir: str) -> tuple[str, ...]:
    return tables.stop_words(spark, odd_dir)


@pytest.fixture
def large_table_plans(spark: SparkSession) -> Iterator[None]:
    with session_settings(spark, LARGE_TABLE_CONF):
        yield


@pytest.fixture
def compiled_code(spark: SparkSession) -> Iterator[None]:
    with session_settings(spark, CODEGEN_CONF):
        yield
