import os
import tempfile
from pathlib import Path

import pytest

from labormart.session import OUTPUT_DIR_CONF, build_session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="labormart-tests-")
    session = build_session("local[4]", "labormart-tests", shuffle_partitions=8, extra_conf={
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": f"{scratch}/checkpoints",
        OUTPUT_DIR_CONF: f"{scratch}/output",
    })
    yield session
    session.stop()
