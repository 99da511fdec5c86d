"""Fixtures shared by all tests."""

import os
from collections import defaultdict
from pathlib import Path

import pytest

from storefront.session import build_session
from storefront.sources.warehouse import Warehouse
from tests.helpers import LARGE_DATA_SETTINGS, run_sql, settings, write_files


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Tests run many short queries, where the optimising JIT compiler only adds overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.driver.memory": "4g",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def waiting_folders(data_root, tmp_path_factory):
    """Write the smallest dataset's CSV and click files and return their landing directories."""
    data_dir = data_root / "sf0.001"
    root = tmp_path_factory.mktemp("waiting")
    records_by_path = defaultdict(list)
    for path, _, text in run_sql(data_dir, "FROM csv_records ORDER BY record_no")[1]:
        records_by_path[path].append(text)
    click_files = dict(run_sql(data_dir, "SELECT file_name, body FROM click_files")[1])
    csv_files = {path: "\n".join(records) for path, records in records_by_path.items()}
    return write_files(root / "csv", csv_files), write_files(
        root / "clicks", click_files
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(spark):
    """Force the large-data code paths."""
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def any_size(request):
    """Run a test against both the small-data and large-data code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
