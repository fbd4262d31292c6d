import os
from pathlib import Path

import pytest

from reeltally.session import build_session
from reeltally.sources.scratch import SHARED_FOLDER_SETTING
from reeltally.sources.uploads import UploadFolder
from reeltally.sources.warehouse import Warehouse
from tests.awkward import write_edge_case_dataset
from tests.support import LARGE_DATA_CONF, create_session, write_dataset

PROJECT_ROOT = Path(__file__).resolve().parent.parent


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.default.parallelism": "2",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            "spark.executorEnv.PYTHONPATH": str(PROJECT_ROOT),
            SHARED_FOLDER_SETTING: str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def large(spark):
    """Return a session configured to use the query plans for large datasets."""
    return create_session(spark, LARGE_DATA_CONF)


@pytest.fixture(params=["spark", "large"])
def any_size(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of the sample data sets", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def nothing(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("nothing"))


@pytest.fixture(params=["sample", "awkward", "nothing"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def uploads(spark, tmp_path):
    path = tmp_path / "upload folder"
    path.mkdir()
    return UploadFolder(spark, str(path))
