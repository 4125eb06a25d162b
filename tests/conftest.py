import os
import threading
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest
from pyspark.sql import SparkSession

from paysieve.session import TUNING_CONFIG
from tests.brute_force import TreeWalker
from tests.helpers import PAYMENT_TABLES, read_stored_rows


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR on which reports are checked",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=TUNING_CONFIG)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # Use a zone with daylight saving and a half-hour offset to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables(request):
    """Return the table folder used for end-to-end report tests."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--tables")
    )


@pytest.fixture(scope="session")
def duck(tables):
    with duckdb.connect() as connection:
        for name in PAYMENT_TABLES:
            connection.execute(f"CREATE VIEW {name} AS FROM '{tables}/{name}.parquet'")
        yield connection


@pytest.fixture(scope="session")
def walker(tables):
    """Return a pure-Python reference implementation of the deployed model."""
    return TreeWalker(
        read_stored_rows(tables, "model_features"),
        read_stored_rows(tables, "model_nodes"),
    )


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small shuffles span multiple partitions, as large ones would."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def losing_workers(spark):
    """Simulate losing the only worker every fourth job, forcing Spark to recompute all shuffle output."""
    jvm_sc = spark.sparkContext._jsc.sc()
    stop_event = threading.Event()
    scheduler = jvm_sc.dagScheduler()
    host = jvm_sc.env().blockManager().shuffleServerId().host()

    def inject_worker_failures():
        n_failures, n_jobs = 0, scheduler.numTotalJobs()
        while not stop_event.wait(0.005):
            if scheduler.numTotalJobs() >= n_jobs + 4:
                scheduler.workerRemoved("worker", host, "lost for a test")
                n_failures = n_failures + 1
                n_jobs = scheduler.numTotalJobs()
        return n_failures

    with ThreadPoolExecutor(1) as pool:
        failures_future = pool.submit(inject_worker_failures)
        yield
        stop_event.set()
        assert failures_future.result() > 0
