from __future__ import annotations

import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from tests import odd_feeds
from tests.support import run_sql, write_feeds
from waybill.catalog import discover_queries, load_sql_definition
from waybill.session import build_session
from waybill.sources.store import TableStore


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # Tests run many short jobs that finish before the optimizing JIT compiler would pay off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def large_scale_spark(spark):
    """Return a session with auto-broadcast joins and partition coalescing disabled to mimic large-table plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample data")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    return write_feeds(tmp_path_factory.mktemp("odd"), **odd_feeds.build())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_feeds(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session", autouse=True)
def comparisons(request, spark, large_scale_spark, odd_folder, empty_folder):
    """Run the selected queries and their reference SQL in the background, using cores other tests leave idle."""
    datasets = {"odd": (large_scale_spark, odd_folder), "empty": (spark, empty_folder)}
    if "TEST_DATA_DIR" in os.environ:
        datasets["sample"] = spark, str(
            request.getfixturevalue("sample_data") / "sf0.01"
        )

    def run_query_and_sql(data: str, name: str):
        (session, folder), query = datasets[data], discover_queries()[name]
        return query(session, folder).toArrow(), run_sql(
            folder, load_sql_definition(query)
        )

    selected = [
        item for item in request.session.items if "both_results" in item.fixturenames
    ]
    selected = [item for item in selected if item.callspec.params["data"] in datasets]
    pool = ThreadPoolExecutor(4)
    yield {
        item: pool.submit(run_query_and_sql, **item.callspec.params)
        for item in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def both_results(request, comparisons) -> Future:
    """Return a future holding the query result and the reference SQL result for the current test."""
    if request.node.callspec.params["data"] == "sample":
        request.getfixturevalue("sample_data")
    return comparisons[request.node]


def pytest_collection_modifyitems(items):
    """Run tests that monkeypatch the library last, after the background comparisons have finished."""
    items.sort(
        key=lambda item: (
            "monkeypatch" in item.fixturenames,
            "both_results" in item.fixturenames,
        )
    )
