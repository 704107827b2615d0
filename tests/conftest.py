"""Shared test fixtures: the Spark session, sample exports and helpers."""

import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count
from math import inf
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from stallbook import build_session
from stallbook.session import BLOCK_ROWS
from stallbook.sources.partitions import RANGE_BITS
from stallbook.sources.store import Draft
from tests.support.exports import write_export
from tests.support.frames import settings
from tests.support.messy import generate_messy_tables

# The tests run many short queries, so the JVM's optimising JIT compiler is not worth its overhead.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a zone with daylight saving to verify that no result depends on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    """Path to a realistic export."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def messy(spark, tmp_path_factory) -> str:
    """Path to a small export with many nulls, ties, orphaned foreign keys and competing requests."""
    return write_export(tmp_path_factory.mktemp("messy"), generate_messy_tables(seed=1))


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> str:
    """Path to an export with no rows."""
    return write_export(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def export(spark, tmp_path):
    """Write an export from lists of row dicts. Omitted tables are empty and omitted columns are null."""
    export_ids = count()
    return lambda **tables: write_export(tmp_path / f"export{next(export_ids)}", tables)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def tiny_blocks(spark):
    """Treat keys with only a few rows as hot keys, and prevent AQE from coalescing their range partitions."""
    with settings(
        spark,
        {BLOCK_ROWS: "5", "spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        yield


@pytest.fixture
def narrow_ranges(spark):
    """Partition new tables by ranges of 16 IDs."""
    with settings(spark, {RANGE_BITS: "4"}):
        yield


@pytest.fixture
def for_each(subtests):
    """Run ``check(case)`` for the cases concurrently, reporting each as a subtest."""

    def run_cases(cases, check):
        with ThreadPoolExecutor(6) as pool:
            futures = {case: pool.submit(check, case) for case in cases}
        for case, future in futures.items():
            with subtests.test(str(case)):
                future.result()

    return run_cases


@pytest.fixture
def calls(monkeypatch):
    """Record the arguments of each call to a module's function."""

    def spy(module, name: str) -> list[tuple]:
        original, call_args = getattr(module, name), []
        monkeypatch.setattr(
            module, name, lambda *args: call_args.append(args) or original(*args)
        )
        return call_args

    return spy


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Record the initial physical plan of each Parquet write, keyed by output path."""
    original_parquet = DataFrameWriter.parquet
    plans = {}

    def record_plan_and_write(writer, path, **options):
        plans[path] = writer._df._jdf.queryExecution().executedPlan().toString()
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield plans


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Return a context manager that fails a job at its n-th commit to a folder, with data written but not visible.

    With ``after``, the failure is injected just after that commit instead.
    """
    original_publish = Draft.publish
    failure_points = {}

    def publish_or_fail(draft, marks=None):
        commit_counter, nth, after = failure_points.get(
            draft.root, (count(1), inf, False)
        )
        commit_number = next(commit_counter)
        if commit_number < nth or (after and commit_number == nth):
            original_publish(draft, marks)
        if commit_number >= nth:
            raise RuntimeError("stopped by the test")

    @contextmanager
    def inject_failure(folder: str, nth: int, after: bool = False):
        failure_points[folder] = (count(1), nth, after)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
        del failure_points[folder]

    monkeypatch.setattr(Draft, "publish", publish_or_fail)
    return inject_failure
