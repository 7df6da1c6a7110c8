import os
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from shelfmart.session import build_session
from shelfmart.sources.folders import Folder
from shelfmart.warehouse import Warehouse
from tests import awkward
from tests.support import write_inputs


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        # Retry a failed task once to mimic cluster behavior.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "4g",
        # Tests are too short to benefit from the JVM's optimizing (C2) compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with DST to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("shelfmart-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the `sf0.001`, `sf0.01` and `sf0.1` sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 4
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure) -> None:
    """Disable AQE coalescing so that small inputs span multiple partitions, as large ones do."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def stop_before(monkeypatch) -> Callable[[str], AbstractContextManager]:
    """Inject and expect a job failure between writing the given table's rows and committing them."""
    original_make_marker = Folder.make_marker

    @contextmanager
    def fail_before_commit(table: str) -> Iterator[None]:
        def make_marker_or_fail(folder: Folder, name: str, text: str) -> None:
            if folder.path.endswith(f"/{table}"):
                raise OSError("stopped by the test")
            original_make_marker(folder, name, text)

        with monkeypatch.context() as patch:
            patch.setattr(Folder, "make_marker", make_marker_or_fail)
            with pytest.raises(
                (OSError, StreamingQueryException), match="stopped by the test"
            ):
                yield

    return fail_before_commit


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def data_dir(request, data_root, tmp_path_factory) -> str:
    """Return an input directory with the sample crawl, synthetic edge cases, or empty tables."""
    if request.param == "sample":
        return f"{data_root}/sf0.001"
    tables = awkward.generate_tables(seed=1) if request.param == "awkward" else {}
    return write_inputs(tmp_path_factory.mktemp(request.param), tables)
