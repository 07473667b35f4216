import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests import small_star
from tillhouse.operators.frames import create_local_dataframe
from tillhouse.plans.cleaning import Cleaning
from tillhouse.session import create_local_session
from tillhouse.sources import parquet
from tillhouse.sources.parquet import read_raw_star

pytest.register_assert_rewrite("tests.sql_check")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = create_local_session(cores=4, memory="6g")
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds the generated data sets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def frame(spark) -> Callable[[str, list], DataFrame]:
    """Return a factory that builds a DataFrame from a DDL schema and a list of tuples."""
    return lambda schema, rows: create_local_dataframe(spark, rows, schema)


@pytest.fixture
def set_conf(spark) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session config for one test and restore it on teardown."""
    original_conf = {}

    def override_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def written_tables(monkeypatch) -> list[DataFrame]:
    """Capture every DataFrame written to a data lake or scratch storage during a test, with its lineage."""
    written_dfs = []
    original_replacing = parquet.replacing

    def record_write(df: DataFrame, path: str):
        written_dfs.append(df)
        return original_replacing(df, path)

    monkeypatch.setattr(parquet, "replacing", record_write)
    return written_dfs


@pytest.fixture(scope="session")
def small_folder(tmp_path_factory) -> str:
    """Write the small star schema dataset as raw Parquet exports and return the directory."""
    return small_star.write_exports(tmp_path_factory.mktemp("small"))


@pytest.fixture(scope="session")
def small_cleaning(spark, small_folder) -> Cleaning:
    return Cleaning(read_raw_star(spark, small_folder))
