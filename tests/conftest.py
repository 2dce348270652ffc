import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from claimpost.session import build_session
from claimpost.sources.jdbc import Database, JdbcTable
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a Spark session that retries failed tasks once and uses a time zone with DST."""
    base_dir = tmp_path_factory.mktemp("spark")
    fast_startup_opts = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    session = build_session(
        master="local[*, 2]",
        settings={
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "4",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{fast_startup_opts} -Dderby.system.home={base_dir}",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data():
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="module")
def side_by_side(request):
    """Run ``check(name)`` concurrently for all selected cases of a test parametrized by ``name``.

    Jobs on small inputs spend most of their time in query planning, so several can run at once.
    """
    with ThreadPoolExecutor(max_workers=6) as pool:

        def submit_checks(test, check):
            cases = [item for item in request.session.items if item.function is test]
            names = [case.callspec.params["name"] for case in cases]
            return {name: pool.submit(check, name) for name in names}

        yield submit_checks
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def counted_reads(spark):
    """Make Parquet reads visible in Hadoop's file system statistics, with minimal buffering."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    settings = {
        "parquet.hadoop.vectored.io.enabled": "false",
        "io.file.buffer.size": "1024",
    }
    original_settings = {name: hadoop_conf.get(name) for name in settings}
    for name, value in settings.items():
        hadoop_conf.set(name, value)
    yield
    for name, value in original_settings.items():
        hadoop_conf.unset(name) if value is None else hadoop_conf.set(name, value)


@pytest.fixture
def database(spark):
    """Return an in-memory Derby database embedded in the test JVM, with no server or port."""
    return Database(
        spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", max_connections=4
    )


@pytest.fixture
def database_table(database):
    database.execute(
        "CREATE TABLE serving (name VARCHAR(8), amount BIGINT, note VARCHAR(8) DEFAULT 'sync')"
    )
    return JdbcTable(database, "serving")
