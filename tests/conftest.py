"""Shared Spark session and test data fixtures."""

import os
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from depcensus import schemas
from depcensus.operators.skew import HOT_ROWS_SETTING
from depcensus.session import build_session, temporary_settings
from depcensus.storage import work_scope
from tests.builders import to_arrow_table, run_sql_definition


@pytest.fixture(scope="session")
def session(tmp_path_factory):
    spark = build_session(
        "local[4]",
        {
            "spark.driver.memory": "4g",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    spark.sparkContext.setLogLevel("OFF")
    yield spark
    spark.stop()


@pytest.fixture
def spark(session):
    with work_scope():
        yield session


@pytest.fixture(scope="session")
def data_dir():
    """Return the test data directory containing all input tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def table(spark, tmp_path_factory):
    """Return a factory for Parquet-backed DataFrames. `schema` is DDL or an input table name."""
    file_counter = count()

    def create_table(rows, schema, folder=None):
        ddl = schemas.TABLES.get(schema, schema)
        folder = folder or tmp_path_factory.mktemp("table")
        folder.mkdir(exist_ok=True)
        pq.write_table(
            to_arrow_table(rows, ddl), folder / f"{next(file_counter)}.parquet"
        )
        return spark.read.schema(ddl).parquet(str(folder))

    return create_table


@pytest.fixture
def graph(table):
    """Store (src_key, dst_key) pairs as links."""
    return lambda edges: table(sorted(edges), "src_key string, dst_key string")


@pytest.fixture
def small_groups_are_hot(spark):
    """Lower the hot-key threshold so that small inputs exercise the skew-handling paths."""
    with temporary_settings(spark, {HOT_ROWS_SETTING: "1"}):
        yield


@pytest.fixture(scope="session")
def stored_links(data_dir):
    """The (src_key, dst_key) links of the data folder on the report day."""
    return set(
        run_sql_definition("dependency_links", data_dir)
        .select("src_key, dst_key")
        .fetchall()
    )
