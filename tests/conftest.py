"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, SparkSession

from citeloom.operators import graph
from citeloom.session import build_session
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "8g",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def supplied_dir() -> str:
    """Return the directory of the supplied 2,500-paper dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds sf0.01")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Write a small dataset with nulls, duplicates, hot keys and malformed text, and return its directory."""
    return samples.write_tables(
        tmp_path_factory.mktemp("odd"), **samples.generate_dirty_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return samples.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def table(spark) -> Callable[[str, Iterable[tuple]], DataFrame]:
    """Return a factory that creates a DataFrame from a DDL schema and rows."""
    return lambda schema, rows: spark.createDataFrame(
        samples.arrow_table(schema, rows), schema
    )


@pytest.fixture(scope="session")
def edges(table) -> Callable[[Iterable[tuple]], DataFrame]:
    """Return a factory that creates an edge DataFrame from ``(src, dst)`` citations."""
    return lambda citations: graph.citations_to_edges(
        table("src bigint, dst bigint", citations)
    )


@pytest.fixture(scope="class")
def run_ahead(request) -> Iterator[Callable[[Callable], dict[str, Future]]]:
    """Run ``func(name)`` concurrently for each selected test in a class, since small queries leave most cores idle."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(6)
    yield lambda func: {name: pool.submit(func, name) for name in dict.fromkeys(names)}
    pool.shutdown(cancel_futures=True)
