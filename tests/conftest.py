import os

import pytest
from pyspark.sql import SparkSession

from corate.plans.dataset import Dataset
from tests import odd_tables
from tests.support import DATASETS

SHORT_RUN_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", SHORT_RUN_JVM_OPTIONS)
        .config("spark.buffer.pageSize", "1m")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.ui.retainedExecutions", "20")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def strained(spark):
    """Return a non-UTC session that forces small tables through the large-table code paths."""
    session = spark.newSession()
    for key, value in {
        "spark.sql.shuffle.partitions": 4,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.corate.hotKeyRows": 12,
        "spark.corate.tileRows": 8,
        "spark.corate.vectorsPerLeaf": 4,
        "spark.corate.linesPerPart": 300,
    }.items():
        session.conf.set(key, str(value))
    return session


@pytest.fixture(scope="session")
def unbroadcast(spark):
    """Return a session without automatic broadcast joins or shuffle partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def larger_sample_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def datasets(spark, strained, sample_dir, odd_dir, empty_dir):
    return {
        "sample": Dataset(spark, sample_dir),
        "odd": Dataset(strained, odd_dir),
        "empty": Dataset(spark, empty_dir),
    }


@pytest.fixture(params=DATASETS)
def tables(request, datasets):
    """Parametrize a test over all input datasets."""
    return datasets[request.param]
