import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_rows
from tests.build import write_tables
from tickwin.catalog import QUERIES


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone far from UTC, since results must not depend on it."""
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.artifact.isolation.enabled": "false",
        # On local disk, the default checkpoint file manager spawns several processes per write.
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing."
            "FileSystemBasedCheckpointFileManager"
        ),
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.default.parallelism": "3",
        "spark.driver.memory": "4g",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return SparkSession.builder.master("local[*]").config(map=spark_conf).getOrCreate()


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
def large_tables(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def query_result(request, spark):
    """Yield a function that returns a catalog query's result for a data directory.

    A query on small tables leaves most cores idle, so the first call for a directory runs the
    queries for all selected tests in the module concurrently, based on their ``name`` parameter.
    """
    cases = [item for item in request.session.items if item.path == request.path]
    query_names = [
        case.callspec.params.get("name") for case in cases if hasattr(case, "callspec")
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    futures = {}

    def run_query(name: str, data_dir: str):
        return QUERIES[name](spark, data_dir).toArrow()

    def get_result(name: str, data_dir: str):
        for job in [
            (query, data_dir) for query in [name, *query_names] if query in QUERIES
        ]:
            if job not in futures:
                futures[job] = pool.submit(run_query, *job)
        return futures[name, data_dir].result()

    yield get_result
    pool.shutdown(cancel_futures=True)
