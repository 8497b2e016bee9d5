"""Streaming results are unaffected by batching, out-of-order data, restarts and crashes."""

from collections import Counter
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from inktrail.queries import streams, streams_sql
from inktrail.sources.data_folder import DataFolder
from inktrail.sources.raw import RawFolder
from inktrail.sources.table import Table
from inktrail.streaming import job, sinks
from inktrail.streaming.attribution import LinkAttribution
from inktrail.streaming.landing import LinkDumpLoad, RevisionLanding
from inktrail.streaming.totals import TopicLeaderboard
from inktrail.streaming.windows import ContributorSessions, EditBursts
from tests.support import plain_dumps, rows
from tests.support.compare import assert_matches_sql, assert_same_rows, to_tuples

FEEDS = ("revision_feed", "link_feed", "link_dump")
QUERIES = [
    streams.stream_revisions_to_lake,
    streams.stream_topic_leaderboard,
    streams.stream_edit_bursts,
    streams.stream_contributor_sessions,
    streams.stream_page_latest,
    streams.stream_link_attribution,
]


class StreamingInputFolder(DataFolder):
    """A data folder that simulates streaming input by adding one Parquet file per `deliver` call."""

    def __init__(self, spark, path):
        super().__init__(spark, str(path))
        self._root, self._numbers = path, count()

    def deliver(self, table, records):
        path = self._root / f"{table}.parquet" / f"{next(self._numbers)}.parquet"
        rows.write_rows(path, table, records)


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamingInputFolder(spark, tmp_path / "inbox")


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def run_with_crashes(spark, odd_folder, inbox, out, monkeypatch):
    """Run a query on the edge-case feeds in three batches, injecting two crashes into the second."""

    def run_and_crash_after(target_class, method_name, query):
        original_method = getattr(target_class, method_name)

        def call_then_raise(*args):
            original_method(*args)
            raise RuntimeError("made-up crash")

        with monkeypatch.context() as patch:
            patch.setattr(target_class, method_name, call_then_raise)
            with pytest.raises(StreamingQueryException, match="made-up"):
                query(spark, inbox.path, out=out)

    def run(query):
        for table in ("page_history", "page_link"):
            inbox.deliver(table, rows.read_rows(odd_folder, table))
        for batch_index in range(3):
            for table in FEEDS:
                inbox.deliver(table, rows.read_rows(odd_folder, table)[batch_index::3])
            if batch_index == 1:
                run_and_crash_after(Table, "_commit", query)
                run_and_crash_after(job.StreamJob, "_on_batch", query)
            result = query(spark, inbox.path, out=out)
        return result

    return run


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_batching_and_crashes_do_not_change_result(run_with_crashes, odd_folder, query):
    sql = getattr(streams_sql, query.__name__.upper())
    assert_matches_sql(run_with_crashes(query), odd_folder, sql)


def test_link_lines_are_counted_exactly_once_despite_crashes(
    spark, run_with_crashes, odd_folder, out
):
    lines = plain_dumps.read_sql_lines(odd_folder)
    links = {link[:3] for _, line in lines for link in plain_dumps.clean_links(line)}
    counts = [(*target, n) for target, n in Counter(link[1:] for link in links).items()]
    assert_same_rows(run_with_crashes(streams.stream_link_dump_load), counts)
    assert_same_rows(
        LinkDumpLoad(spark, out).links.read().drop("pl_from_namespace"), links
    )


def test_ingests_dump_files_from_raw_folder(spark, tmp_path, out):
    (raw_folder := tmp_path / "raw").mkdir()
    dump_files = [
        ("a.sql", 1, 1),
        ("b.sql.bak", 2, 1),
        ("c.sql", 1, 1),
        ("d.sql", 3, 2),
    ]
    for filename, source_id, expected in dump_files:
        line = f"INSERT INTO `pagelinks` VALUES ({source_id},0,'Été_1',0);\n"
        (raw_folder / filename).write_text(line, "utf-8")
        counts = LinkDumpLoad(spark, out).catch_up(
            RawFolder(spark, str(raw_folder)).link_line_stream()
        )
        assert to_tuples(counts) == [(0, "Été 1", expected)]


def test_routes_revisions_to_daily_partition_or_quarantine(
    spark, inbox, out, monkeypatch
):
    monkeypatch.setattr(sinks, "BATCHES_PER_MERGE", 2)
    invalid = rows.make_feed_revision(9, 1, 0, r_timestamp="2020-02-30T00:00:00Z")
    for r_id, seconds in enumerate([0, 86_399, 50, 86_400]):
        inbox.deliver(
            "revision_feed",
            [rows.make_feed_revision(r_id, 1, seconds), invalid, invalid],
        )
    landing = RevisionLanding(spark, out)
    landing.catch_up(inbox.stream("revision_feed", files_per_batch=1))
    first_day_df = landing.day("2020-02-01")
    assert_same_rows(first_day_df.select("r_id"), [(0,), (1,), (2,)])
    assert len(first_day_df.inputFiles()) == 1
    assert to_tuples(landing.quarantine.read().select("r_id")) == [(9,)]


def test_late_edit_merges_two_sessions(spark, inbox, out):
    def ingest_and_get_sessions(*edits):
        inbox.deliver(
            "revision_feed", [rows.make_feed_revision(*edit) for edit in edits]
        )
        sessions = ContributorSessions(spark, out).catch_up(
            inbox.stream("revision_feed")
        )
        return sessions.select("revisions", "pages")

    assert_same_rows(
        ingest_and_get_sessions((1, 7, -1800), (2, 7, 1800), (3, 7, 3601)), [(1, 1)] * 3
    )
    assert_same_rows(ingest_and_get_sessions((4, 8, 0)), [(3, 2), (1, 1)])


def test_small_batch_writes_few_session_rows(spark, sample_folder, inbox, out):
    def ingest_and_count_written_rows(records):
        inbox.deliver("revision_feed", records)
        ContributorSessions(spark, out).catch_up(inbox.stream("revision_feed"))
        files = Path(out, "sessions").rglob("*.parquet")
        return sum(pq.read_metadata(path).num_rows for path in files)

    feed = rows.read_rows(sample_folder, "revision_feed")
    split_index = len(feed) * 99 // 100
    initial_count = ingest_and_count_written_rows(feed[:split_index])
    assert (
        initial_count
        < ingest_and_count_written_rows(feed[split_index:])
        < 1.1 * initial_count
    )


def test_leaderboard_spreads_hot_page_across_partitions(spark, out, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    pages = rows.create_dataframe(spark, "page_history", [rows.page(7, "Jazz")])
    leaderboard = TopicLeaderboard(
        spark, out, pages, rows.create_dataframe(spark, "page_link", []), "jazz"
    )
    feed = rows.create_dataframe(
        spark, "revision_feed", [rows.make_feed_revision(n, 7, n) for n in range(400)]
    )
    partition_sizes = Counter(
        to_tuples(leaderboard.on_topic(feed).selectExpr("spark_partition_id()"))
    )
    assert partition_sizes.total() == 400 and max(partition_sizes.values()) < 150


def test_late_edits_create_then_update_burst(spark, inbox, out):
    def ingest_and_get_bursts(*edits):
        inbox.deliver(
            "revision_feed", [rows.make_feed_revision(*edit) for edit in edits]
        )
        bursts = EditBursts(spark, out).catch_up(inbox.stream("revision_feed"))
        return to_tuples(bursts.select("revisions", "contributors"))

    assert not ingest_and_get_bursts(
        (1, 7, 0), (2, 7, 1), (3, 7, 3599, rows.BEN), (4, 7, 3599, rows.HIDDEN)
    )
    assert ingest_and_get_bursts((5, 7, 1000)) == [(5, 3)]
    assert ingest_and_get_bursts((6, 7, 2000, rows.CLEO), (5, 7, 1000)) == [(6, 4)]


def test_late_revision_updates_attribution(spark, inbox, out):
    def ingest_and_get_attributed_ids(r_id, seconds):
        inbox.deliver("revision_feed", [rows.make_feed_revision(r_id, 7, seconds)])
        feeds = inbox.stream("link_feed"), inbox.stream("revision_feed")
        return [
            row.r_id for row in LinkAttribution(spark, out).catch_up(*feeds).collect()
        ]

    inbox.deliver(
        "link_feed", [rows.make_link_change(1, 100, "add", rows.link(7, "Hub"))]
    )
    assert ingest_and_get_attributed_ids(10, -201) == [None]
    assert ingest_and_get_attributed_ids(11, -200) == [11]
    assert ingest_and_get_attributed_ids(5, 100) == [5]
    assert ingest_and_get_attributed_ids(12, 101) == [5]


def test_leaderboard_rejects_topic_change(spark, odd_folder, out):
    data = DataFolder(spark, odd_folder)
    TopicLeaderboard(spark, out, data.pages, data.links, "hub")
    with pytest.raises(ValueError, match="another topic"):
        TopicLeaderboard(spark, out, data.pages, data.links, "cinéma")
