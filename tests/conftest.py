import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import made_up
from wakeline.cli import QUERIES
from wakeline.session import build_session


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        # Hundreds of tiny jobs do not benefit from large memory pages or the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
        "spark.buffer.pageSize": "1m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with daylight saving to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Path to the supplied dataset with about 400 labelled vessels."""
    return _test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Path to the supplied dataset whose live feed has enough labelled vessels to measure accuracy."""
    return _test_data_dir("sf0.1")


def _test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the data folders sf0.01 and sf0.1.",
            returncode=2,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Path to a small synthetic dataset of edge cases."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def results(request, spark):
    """Query result futures for the module's selected tests, keyed by their `query` and `data` parameters.

    Small jobs spend most of their time waiting, so running several concurrently speeds up the suite considerably.
    """
    items = [item for item in request.session.items if item.module is request.module]
    selected_cases = [item.callspec.params for item in items if _is_query_test(item)]
    data_dirs = {
        case["data"]: request.getfixturevalue(case["data"]) for case in selected_cases
    }
    with ThreadPoolExecutor(5) as pool:
        unique_cases = dict.fromkeys(
            (case["query"], case["data"]) for case in selected_cases
        )
        return {
            (query, data): pool.submit(_run_query, spark, query, data_dirs[data])
            for query, data in unique_cases
        }


def _is_query_test(item) -> bool:
    return (
        hasattr(item, "callspec") and {"query", "data"} <= item.callspec.params.keys()
    )


def _run_query(spark, query: str, data_dir: str):
    return QUERIES[query](spark, data_dir).toArrow()


@pytest.fixture
def data_dir(request, data):
    """Resolve the data directory fixture named by the `data` parameter."""
    return request.getfixturevalue(data)


@pytest.fixture
def result(results, query, data):
    """The result of running `query` on `data_dir`, as an Arrow table."""
    return results[query, data].result()


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
