import os

import pytest

from gigboard.session import build_session
from tests.helpers import write_tables
from tests.mangling import fuzz_tables


@pytest.fixture(scope="session")
def spark():
    """Create a SparkSession in a time zone with daylight saving, since results must not depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(
    scope="session",
    params=os.environ.get("TEST_TABLES", "sf0.01,odd,mangled").split(","),
)
def folder(request, data_root, tmp_path_factory):
    """Return a directory of sample tables, or a fuzzed copy for `mangled` (optionally seeded, e.g. `mangled7`)."""
    if request.param.startswith("mangled"):
        tables = fuzz_tables(
            os.path.join(data_root, "sf0.01"),
            int(request.param.removeprefix("mangled") or 0),
        )
        return write_tables(tmp_path_factory.mktemp("mangled"), **tables)
    if not os.path.isdir(os.path.join(data_root, request.param)):
        pytest.skip(f"TEST_DATA_DIR has no tables named {request.param}.")
    return os.path.join(data_root, request.param)
