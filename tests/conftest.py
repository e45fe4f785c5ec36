import os
import tempfile

import pytest

from clickflow.session import build_session, ensure_checkpoint_dir


@pytest.fixture(scope="session")
def spark():
    os.environ["TEST_DATA_DIR"]  # the tests need the folder holding the scale folders
    work = tempfile.mkdtemp(prefix="clickflow-tests-")
    session = build_session(
        "local[4]", "clickflow-tests", shuffle_partitions=8,
        extra={"spark.sql.warehouse.dir": os.path.join(work, "warehouse"),
               "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, os.path.join(work, "checkpoints"))
    yield session
    session.stop()
