"""Fixtures shared by all tests."""

from __future__ import annotations

import os
import pickletools
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.serializers import CloudPickleSerializer
from pyspark.sql import SparkSession

from candlewick.operators.skew import MAX_KEY_ROWS_SETTING
from tests.market import write_market


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a local SparkSession in a DST time zone, which must not affect any result."""
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(scratch_dir / "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(scratch_dir / "derby.log")
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 market datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_market(tmp_path_factory) -> str:
    """Write a small market dataset with every kind of data quality issue and one hot ticker."""
    return write_market(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_market(tmp_path_factory) -> str:
    """Write a market dataset with empty tables."""
    return write_market(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture(autouse=True)
def executors_lack_the_package(monkeypatch):
    """Fail if serialized task code would import candlewick on an executor."""
    original_dumps = CloudPickleSerializer.dumps

    def checked_dumps(serializer: CloudPickleSerializer, obj: object) -> bytes:
        pickled = original_dumps(serializer, obj)
        assert not [
            name
            for name in get_pickle_imports(pickled)
            if name.startswith("candlewick")
        ]
        return pickled

    monkeypatch.setattr(CloudPickleSerializer, "dumps", checked_dumps)


def get_pickle_imports(pickled: bytes) -> Iterator[str]:
    """Yield the names of the modules that unpickling would import."""
    stack, memo = [], []
    for opcode, arg, _ in pickletools.genops(pickled):
        if opcode.name == "STACK_GLOBAL":
            yield stack[-2]
        if opcode.name == "MEMOIZE":
            memo.append(stack[-1])
        elif opcode.name != "FRAME":
            stack.append(memo[arg] if opcode.name.endswith("GET") else arg)


@pytest.fixture
def setting(spark):
    """Yield a function that sets a Spark config value for the duration of the test."""
    changed_keys = []

    def set_conf(name: str, value: object) -> None:
        changed_keys.append(name)
        spark.conf.set(name, value)

    yield set_conf
    for name in changed_keys:
        spark.conf.unset(name)


@pytest.fixture
def small_tasks(setting):
    """Lower the per-key row limit of a task so that nearly every series is split into blocks."""
    setting(MAX_KEY_ROWS_SETTING, 1)


@pytest.fixture(params=["whole", "blocked"])
def either_route(request):
    """Run a test once with unsplit series and once with series split into blocks."""
    if request.param == "blocked":
        request.getfixturevalue("small_tasks")
