import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)
# Python workers import the library too.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from adstar.session import build_session
    session = build_session(
        app_name="adstar-tests", master="local[4]", shuffle_partitions=4,
        extra_conf={"spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
                    "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse"))})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding the sf0.001, sf0.01 and sf0.1 datasets and odd."""
    return os.environ["TEST_DATA_DIR"]
