import inspect
import os
import sys
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import suppress

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import write_edge_case_tables
from tests.support import write_tables
from tillroll.session import get_session

OUTCOME_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a Spark session in a time zone with daylight saving, to expose time-zone-dependent behaviour."""
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Europe/London",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_source_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(f"Set TEST_DATA_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return get_source_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return get_source_dir("sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return get_source_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def charge_codes(spark):
    return spark.sql("VALUES ('SHIP', 'shipping') AS codes (stock_code, charge_kind)")


@pytest.fixture
def as_on_a_cluster(spark) -> Iterator[None]:
    """Disable partition coalescing and automatic broadcast joins so small inputs are planned like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture(scope="session", autouse=True)
def background_tests(request, tmp_path_factory) -> Iterator[None]:
    """Submit tests marked ``background`` to a thread pool at session start, since small Spark jobs are mostly idle.

    These tests may use parameters, tmp_path and this file's session fixtures. They share a separate Spark
    session that other tests do not modify.
    """
    items = [
        item for item in request.session.items if item.get_closest_marker("background")
    ]
    shared_fixtures = (
        {"spark": request.getfixturevalue("spark").newSession()} if items else {}
    )
    # Each JVM call releases the GIL and may wait a full switch interval to reacquire it from a busy thread.
    sys.setswitchinterval(1e-4)
    pool = ThreadPoolExecutor(5)
    for item in items:
        overrides = shared_fixtures | {
            "tmp_path": tmp_path_factory.mktemp("background")
        }
        overrides |= item.callspec.params if hasattr(item, "callspec") else {}
        param_names = inspect.signature(item.function).parameters
        with suppress(pytest.skip.Exception):
            kwargs = {
                name: (
                    overrides[name]
                    if name in overrides
                    else request.getfixturevalue(name)
                )
                for name in param_names
            }
            item.stash[OUTCOME_KEY] = pool.submit(item.function, **kwargs)
    yield
    pool.shutdown(cancel_futures=True)


def pytest_collection_modifyitems(items) -> None:
    """Order background tests last so the other tests run while they are in progress."""
    items.sort(key=lambda item: item.get_closest_marker("background") is not None)


def pytest_pyfunc_call(pyfuncitem) -> bool | None:
    """Report a background test's outcome instead of running it again."""
    if OUTCOME_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[OUTCOME_KEY].result()
    return True
