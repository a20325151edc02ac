import os
import tempfile
import uuid

import pyspark
import pytest
from pyspark.sql import SparkSession


def _configured_checkpoint_dir() -> str | None:
    """``spark.checkpoint.dir`` from the Spark defaults file, if one is set there."""
    conf_dir = os.environ.get("SPARK_CONF_DIR") or os.path.join(os.path.dirname(pyspark.__file__), "conf")
    path = os.path.join(conf_dir, "spark-defaults.conf")
    if not os.path.exists(path):
        return None
    with open(path) as f:
        for line in f:
            parts = line.split(None, 1)
            if len(parts) == 2 and parts[0] == "spark.checkpoint.dir":
                return parts[1].strip()
    return None


def _run_dir(prefix: str) -> str:
    """A fresh folder for this test session's stored outputs, inside the shared one when configured."""
    shared = _configured_checkpoint_dir()
    return f"{shared.rstrip('/')}/{prefix}{uuid.uuid4().hex}" if shared else tempfile.mkdtemp(prefix=prefix)


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    # Stored ledgers and stream state of earlier runs must not be reused.
    run_dir = _run_dir("ledgerlens-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("ledgerlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", run_dir)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(run_dir)
    yield session
    session.stop()


@pytest.fixture()
def scratch() -> str:
    """A fresh folder for one test's written tables."""
    return tempfile.mkdtemp(prefix="ledgerlens-case-")
