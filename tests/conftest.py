import os

import pytest

from tests.odd_tables import write_empty_tables, write_edge_case_tables
from tests.support import DuckDBTables
from triplescape.runtime.session import MIN_TASK_ROWS, build_session, overridden

pytest.register_assert_rewrite("tests.laws")


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": 4,
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny jobs, for which the optimising JIT compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.buffer.pageSize": "1m",
    }
    session = build_session("triplescape-tests", "local[8]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables():
    return DuckDBTables(
        os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), lifelike=True
    )


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return DuckDBTables(write_edge_case_tables(tmp_path_factory.mktemp("odd")))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return DuckDBTables(write_empty_tables(tmp_path_factory.mktemp("empty")))


@pytest.fixture
def tiny_tasks(spark):
    """Lower the rows per task and disable automatic broadcast joins so small inputs exercise the hot-key paths."""
    with overridden(
        spark, {MIN_TASK_ROWS: 4, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        yield
