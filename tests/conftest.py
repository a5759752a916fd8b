import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from faultcast.session import BROADCAST_ROWS, TASK_ROWS, get_session
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a session that rejects implicit cross joins and uses a time zone far from UTC to expose time zone bugs."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.crossJoin.enabled": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.log.level": "ERROR",
        # The remaining settings tune Spark for a large number of tiny jobs.
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "2m",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    session = get_session("local[*]", spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tight(spark) -> SparkSession:
    """Return a session with size thresholds low enough that a few dozen rows exercise the large-group code paths."""
    session = spark.newSession()
    session.conf.set(TASK_ROWS, 12)
    session.conf.set(BROADCAST_ROWS, 6)
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("odd"))
