import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from epimart.runtime.session import build_session
from epimart.sources.raw import ParquetSource
from epimart.sources.warehouse import Warehouse
from tests.making import write_tables
from tests.odd_rows import generate_edge_case_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "4g",
            "spark.buffer.pageSize": "1m",
            # Tests run many plans on few rows, so code generation and JIT optimisation would never pay off.
            "spark.sql.codegen.wholeStage": "false",
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms1g -Xmn512m"
            ),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def dirty_dir(data_root, tmp_path_factory) -> str:
    """Return a directory containing the smallest sample tables with edge-case rows added."""
    return write_tables(
        tmp_path_factory.mktemp("dirty"),
        data_root / "sf0.001",
        **generate_edge_case_rows()
    )


@pytest.fixture
def source(spark, tmp_path_factory) -> Callable[..., ParquetSource]:
    """Return a factory that builds a source from rows keyed by table name. Omitted tables are empty."""
    return lambda **table_rows: ParquetSource(
        spark, write_tables(tmp_path_factory.mktemp("input"), **table_rows)
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
