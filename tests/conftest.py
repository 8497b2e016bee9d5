"""Shared pytest fixtures for the Spark session and test data folders."""

import os
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from inktrail import scratch
from inktrail.graph import clustering, paths
from inktrail.operators import keywords, overlap, skew, top_sums
from inktrail.plans import network
from inktrail.queries.catalog import discover_queries
from inktrail.session import build_session
from inktrail.sources import avro, history_xml
from tests.support import odd_wiki
from tests.support.rows import write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("odd"), **odd_wiki.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_huge(monkeypatch, settings):
    """Lower every size threshold so that small tables exercise the large-input code paths."""
    monkeypatch.setattr(scratch, "LARGE_INPUT_BYTES", 0)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 6)
    monkeypatch.setattr(avro, "SMALL_FILE_BYTES", 0)
    monkeypatch.setattr(history_xml, "STRETCH_LENGTH", 300)
    monkeypatch.setattr(keywords, "MAX_INLINE_KEYWORDS", 2)
    monkeypatch.setattr(overlap, "SMALL_GROUP", 2)
    monkeypatch.setattr(overlap, "TILE_MEMBERS", 3)
    monkeypatch.setattr(overlap, "GIANT_GROUP", 12)
    monkeypatch.setattr(overlap, "SORTABLE_SET", 10)
    monkeypatch.setattr(network, "HUB_SHARE", 0.08)
    monkeypatch.setattr(top_sums, "HEAD_ENTRIES", 1)
    monkeypatch.setattr(paths, "SINGLE_HOPS", 1)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.files.maxPartitionBytes": "8k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
        }
    )


@pytest.fixture
def written():
    """Track the intermediate results that the test has written so far."""
    with scratch.scratch_scope():
        yield scratch._scopes.get()[-1]


@pytest.fixture
def community_passes(monkeypatch):
    """Record the columns of the input files read by each community detection pass."""
    columns_per_pass = []

    def stage_spy(df, **metrics):
        columns_per_pass.append(
            {name for path in df.inputFiles() for name in pq.read_schema(path).names}
        )
        return scratch.stage(df, **metrics)

    monkeypatch.setattr(clustering, "stage", stage_spy)
    return columns_per_pass


@pytest.fixture(params=["sample", "odd", "odd-as-if-huge", "empty"])
def folder(request):
    """Parametrize a test over all data folders."""
    if request.param.endswith("as-if-huge"):
        request.getfixturevalue("as_if_huge")
    return request.getfixturevalue(f"{request.param.partition('-')[0]}_folder")


@pytest.fixture(scope="session")
def outcomes():
    return {}


@pytest.fixture
def result(request, spark, folder, outcomes):
    """Run the query named in the test's ``query`` marker on ``folder`` and return an Arrow table.

    Query planning dominates the runtime on small tables, so the first test on a folder runs the
    queries of all selected tests on that folder concurrently.
    """

    def run_query(name, **options):
        return discover_queries()[name](spark, folder, **options).toArrow()

    if request.node not in outcomes:
        with ThreadPoolExecutor(6) as pool:
            for item in request.session.items:
                marker = item.get_closest_marker("query")
                if marker and _get_folder_param(item) == _get_folder_param(
                    request.node
                ):
                    outcomes[item] = pool.submit(
                        run_query, *marker.args, **marker.kwargs
                    )
    return outcomes.pop(request.node).result()


def _get_folder_param(item):
    return item.callspec.params["folder"]
