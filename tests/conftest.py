import os
import uuid
from pathlib import Path

import pytest

from scenebook import build_session
from scenebook.operators.skew import HOT_KEY_ROWS_CONF
from scenebook.session import with_options
from scenebook.sinks.folders import Folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Test jobs are too short to benefit from the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def small_slices(spark):
    """Lower the hot-key threshold to a few rows."""
    with with_options(spark, {HOT_KEY_ROWS_CONF: "8"}):
        yield


@pytest.fixture(params=["whole keys", "sliced keys"])
def any_slices(request):
    """Run a test both with and without hot-key handling."""
    if request.param == "sliced keys":
        request.getfixturevalue("small_slices")


@pytest.fixture
def data(spark, tmp_path) -> Path:
    """Return a fresh directory path for input tables."""
    return tmp_path / "data"


@pytest.fixture
def mounted(spark, tmp_path) -> str:
    """Mount `tmp_path` in a ViewFS mount table and return its URI."""
    mount_table = f"m{uuid.uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./here", tmp_path.as_uri()
    )
    return f"viewfs://{mount_table}/here"


@pytest.fixture
def spark_only(mounted, monkeypatch) -> str:
    """Return a URI for `tmp_path` that only Spark's Hadoop file systems can open."""
    monkeypatch.setattr(Folder, "target_uri", Folder.uri)
    return mounted


@pytest.fixture
def out(tmp_path) -> str:
    """Return a fresh directory path for outputs."""
    return str(tmp_path / "out")
