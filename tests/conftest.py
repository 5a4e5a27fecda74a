import os
from pathlib import Path

import pytest

from lexweave.session import session_builder, settings_changed
from tests import samples

# Test inputs are too small to justify the overhead of the JVM's optimizing compiler, large
# buffers or per-session workers.
FAST_STARTUP_CONF = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
    "-XX:+UseParallelGC -Xms2g",
    "spark.buffer.pageSize": "1m",
    "spark.default.parallelism": "3",
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "10",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder("lexweave-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config(map=FAST_STARTUP_CONF)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_tables(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("odd"), samples.make_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return samples.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def as_if_large(spark):
    with settings_changed(spark, samples.LARGE_SCALE_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def at_both_sizes(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")
