import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import chdir

import pytest
from pyspark.sql import SparkSession

from pullcast.session import build_session
from tests import made_up

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a session that uses a daylight saving time zone and keeps even tiny tables in multiple partitions."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
        "spark.ui.showConsoleProgress": "false",
    }
    # Start Spark outside the repository so that workers cannot import the package, as on a cluster.
    with chdir(tmp_path_factory.mktemp("workers")):
        session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override session settings for one test and restore them afterwards."""
    original_settings: dict[str, str] = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    apply_settings(dict(original_settings))


@pytest.fixture(scope="session")
def finished_cases() -> dict[str, Future]:
    return {}


@pytest.fixture
def side_by_side(
    request: pytest.FixtureRequest, finished_cases: dict[str, Future]
) -> Callable[[Callable], object]:
    """``side_by_side(run_case)`` returns ``run_case(**params)`` for the current case of a parametrized test.

    Jobs on tiny tables leave most cores idle, so the first case runs all selected cases concurrently and caches
    their results.
    """

    def get_result(run_case: Callable) -> object:
        if request.node.nodeid not in finished_cases:
            cases = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            with ThreadPoolExecutor(4) as pool:
                finished_cases.update(
                    {
                        case.nodeid: pool.submit(run_case, **case.callspec.params)
                        for case in cases
                    }
                )
        return finished_cases[request.node.nodeid].result()

    return get_result


@pytest.fixture(scope="session")
def small_folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_folder() -> str:
    """Return the path of a dataset with enough pull requests to train meaningful models."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), **made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session", params=["small_folder", "odd_folder"])
def folder(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)
