import os
import sys
import time

import pytest

from tests.odd_rows import odd_tables
from tests.samples import write_tables
from tillworks.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Spark returns timestamps to Python in the local time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    # Without its native library, Hadoop spawns a process per file, which is faster with vfork.
    launch_mechanism = "VFORK" if sys.platform == "linux" else "POSIX_SPAWN"
    session = build_session(
        "tillworks-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Djdk.lang.Process.launchMechanism={launch_mechanism}",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR doesn't name the folder of the sample tables")
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def data_dir(request, data_root, tmp_path_factory):
    """Return the directory of the sample or generated dataset named by the test parameter."""
    factories = {"awkward": odd_tables, "empty": dict}
    if request.param in factories:
        return write_tables(
            tmp_path_factory.mktemp("tables"), **factories[request.param]()
        )
    return f"{data_root}/{request.param}"


@pytest.fixture
def own_catalog(spark):
    """On teardown, drop any namespaces the test created in the shared session."""
    existing = {namespace.name for namespace in spark.catalog.listDatabases()}
    yield
    spark.catalog.setCurrentDatabase("default")
    for name in {
        namespace.name for namespace in spark.catalog.listDatabases()
    } - existing:
        spark.sql(f"DROP NAMESPACE {name} CASCADE")
