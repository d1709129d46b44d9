import os

import pytest
from helpers import get_data_dir, write_raw_tables

from tillhouse.session import CHECKPOINT_DIR, build_session
from tillhouse.sources.lake import Lake

# The tests run thousands of tiny jobs, for which JIT optimisation costs more than it saves.
TEST_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -XX:MetaspaceSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        CHECKPOINT_DIR: str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": TEST_JVM_OPTIONS,
    }
    session = build_session(f"local[{os.cpu_count()}]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def spread_spark(spark):
    """Return a non-UTC session with auto-broadcast and partition coalescing disabled to mimic large-data plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    return session


@pytest.fixture(scope="session")
def small_shop():
    return get_data_dir("sf0.001")


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def shop(tmp_path_factory):
    """Return a factory that writes the given rows as raw tables and returns their directory."""
    return lambda **tables: write_raw_tables(tmp_path_factory.mktemp("shop"), **tables)
