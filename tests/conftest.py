import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from graphtally.runtime.sizing import ROWS_PER_TASK_KEY
from graphtally.session import get_session
from tests.dirty_tables import write_tables
from tests.helpers import get_physical_plan, settings

# Lower the hot-key threshold and disable automatic broadcast joins so small inputs exercise the large-data code paths.
LARGE_DATA_CONFIG = {ROWS_PER_TASK_KEY: 3, "spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.buffer.pageSize": "2m",
    }
    session = get_session(
        "local[*]",
        {**config, "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))},
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONFIG):
        yield


@pytest.fixture(params=[{}, LARGE_DATA_CONFIG], ids=["small", "as_if_large"])
def either_size(spark, request):
    with settings(spark, request.param):
        yield


@pytest.fixture(scope="session")
def dirty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("dirty"), seed=1)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), seed=1, size=0)


@pytest.fixture
def plans_run(monkeypatch):
    """Record the physical plan of every Parquet write and ``collect`` call in the test, in order."""
    plans = []
    original_write = DataFrameWriter.parquet
    original_collect = DataFrame.collect

    def record_and_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    def record_and_collect(df):
        plans.append(get_physical_plan(df))
        return original_collect(df)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    monkeypatch.setattr(DataFrame, "collect", record_and_collect)
    return plans
