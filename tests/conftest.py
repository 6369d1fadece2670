import pytest

from tallymap.session import get_session
from tallymap.storage import files
from tallymap.storage.task_files import DIRECT_ACCESS_SETTING
from tests import odd_election
from tests.support import sample_data_dir, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        # Retry a failed task once to mimic a cluster.
        "local[*,2]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_election.build_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["odd", "sample"])
def data_dir(request, odd_data) -> str:
    """Parametrize tests over the synthetic edge-case election and the smallest sample dataset."""
    return odd_data if request.param == "odd" else sample_data_dir("sf0.001")


@pytest.fixture
def configure(spark):
    """Override session settings for one test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(params=["direct", "through_hadoop"])
def storage(request, spark, tmp_path, configure) -> str:
    """Mount ``tmp_path`` at a URI that PyArrow does not support, with and without direct access from tasks."""
    configure({DIRECT_ACCESS_SETTING: str(request.param == "direct")})
    return files.mount(spark, str(tmp_path))
