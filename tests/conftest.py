import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from pressrun.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app_name="pressrun-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "4g"})
    if not session.conf.get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        base = tempfile.mkdtemp(prefix="pressrun-tests-")
        session.conf.set("spark.checkpoint.dir", base)
        session.sparkContext.setCheckpointDir(base)
    session.sparkContext.setLogLevel("ERROR")
    yield session
