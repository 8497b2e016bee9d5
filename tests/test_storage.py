"""Tests for versioned tables, Avro files, snapshots, sampling and materialized results."""

import json
from collections import Counter
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from inktrail import scratch
from inktrail.lake.derived import RevisionsByYear, MaterializedRanking
from inktrail.lake.master import Master, SnapshotDamaged
from inktrail.plans.feeds import merged_links, merged_pages
from inktrail.plans.topic import topic_pages
from inktrail.queries import topics_sql, upkeep, weighted, weighted_sql
from inktrail.queries.defaults import NARROW_TOPIC
from inktrail.sources.avro import (
    AVRO_FORMAT,
    configure_avro_writer,
    to_avro_schema,
    read_avro,
)
from inktrail.sources.data_folder import DataFolder
from inktrail.sources.files import HadoopFiles
from inktrail.sources.schemas import PAGE_LINK, SchemaMismatchError
from inktrail.sources.table import (
    PARTITION_COLUMN,
    ConcurrentWrite,
    Table,
    TableLockedError,
)
from tests.support import rows
from tests.support.compare import assert_matches_sql, assert_same_rows, to_tuples


@pytest.fixture
def data(spark, odd_folder):
    return DataFolder(spark, odd_folder)


@pytest.fixture
def master(spark, data, tmp_path):
    published = Master(spark, str(tmp_path / "master"))
    published.publish(data.pages, data.links)
    return published


def test_reader_is_pinned_to_opened_version(spark, tmp_path):
    table = Table(spark, str(tmp_path / "odd [path]"))
    version_dfs = [table.store(spark.range(size)) for size in range(7)]
    assert [df.count() for df in version_dfs] == list(range(7))
    assert Table(spark, table.path).read().count() == 6


def test_rewrites_only_specified_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id bigint")
    table.replace(spark.range(9).withColumn(PARTITION_COLUMN, F.col("id") % 3))
    untouched_folders = table.folders(["0", "2"])
    table.rewrite(
        lambda df: df.filter("id > 1").withColumn(PARTITION_COLUMN, F.lit(1)), ["1"]
    )
    assert table.folders(["0", "2"]) == untouched_folders
    assert_same_rows(table.read(), [(n,) for n in range(9) if n != 1])


def test_rejects_write_based_on_stale_version(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    base_version = table.replace(spark.range(1))
    table.append(spark.range(2))
    with pytest.raises(ConcurrentWrite):
        table.replace(spark.range(50), base=base_version)
    assert table.read().count() == 3


def test_rejects_mismatched_schemas(spark, data, master, tmp_path):
    with pytest.raises(SchemaMismatchError, match="pl_from:string"):
        master.links.replace(
            data.links.withColumn("pl_from", F.col("pl_from").cast("string"))
        )
    data.pages.drop("p_title").write.parquet(str(tmp_path / "page_history.parquet"))
    with pytest.raises(SchemaMismatchError, match="p_title"):
        weighted.topic_top_contributors(spark, str(tmp_path))


def test_queries_run_on_master_folder(spark, master, odd_folder):
    ranking = weighted.topic_top_contributors(spark, master.folder)
    assert_matches_sql(ranking, odd_folder, weighted_sql.TOPIC_TOP_CONTRIBUTORS)


def test_snapshot_restores_data_after_bad_load(spark, data, master):
    master.snapshot("sound")
    master.publish(data.pages.limit(1), data.links.limit(0))
    with pytest.raises(FileExistsError):
        master.snapshot("sound")
    Master(spark, master.folder).restore("sound")
    assert_same_rows(master.pages.read(), data.pages)
    assert_same_rows(master.links.read(), data.links)


def test_folders_are_unused_once_no_version_or_snapshot_references_them(data, master):
    master.snapshot("sound")
    master.publish(data.pages.limit(1), data.links)
    replaced_folders = master.pages.folders() + master.links.folders()
    assert master.unused_folders() == []
    master.publish(data.pages.limit(2), data.links)
    replaced_folders = [
        folder.partition(f"/{PARTITION_COLUMN}=")[0] for folder in replaced_folders
    ]
    assert master.unused_folders() == replaced_folders and master.snapshots() == [
        "sound"
    ]


def test_lock_blocks_all_writers(spark, data, master):
    master.snapshot("sound")
    master.lock()
    other_writer = Master(spark, master.folder)
    for write in (
        lambda: other_writer.publish(data.pages, data.links),
        lambda: other_writer.merge_links(data.table("link_feed")),
        lambda: other_writer.merge_revisions(data.table("revision_feed")),
        lambda: other_writer.restore("sound"),
    ):
        with pytest.raises(TableLockedError):
            write()
    other_writer.unlock()
    master.publish(data.pages.limit(1), data.links)
    assert master.pages.read().count() == 1


def test_restore_rejects_corrupted_snapshot(data, master):
    master.snapshot("sound")
    # Simulate tampering by adding a file that was not in the snapshot.
    extra_file = Path(master.links.folders()[0]) / "stray.parquet"
    rows.write_rows(extra_file, "page_link", [rows.link(1, "Stray")])
    master.publish(data.pages.limit(1), data.links)
    with pytest.raises(SnapshotDamaged):
        master.restore("sound")
    assert master.pages.read().count() == 1


def test_feed_merge_is_idempotent(data, master):
    states = []
    for _ in range(2):
        master.merge_revisions(data.table("revision_feed"))
        master.merge_links(data.table("link_feed"))
        states.append(to_tuples(master.pages.read()) + to_tuples(master.links.read()))
    assert_same_rows(*states)


def test_merge_rewrites_only_blocks_with_edited_pages(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("inktrail.lake.master.TASKS_PER_BLOCK", 1)
    pages = rows.create_dataframe(
        spark, "page_history", [rows.page(n, "Old") for n in range(40)]
    )
    master = Master(spark, str(tmp_path))
    master.publish(
        pages.repartitionByRange(4, "p_id"),
        rows.create_dataframe(spark, "page_link", []),
    )
    folders_before = set(master.pages.folders())
    feed = [rows.make_feed_revision(1, 3, 0), rows.make_feed_revision(2, 99, 0)]
    master.merge_revisions(rows.create_dataframe(spark, "revision_feed", feed))
    assert (
        len(folders_before) == 4
        and len(folders_before & set(master.pages.folders())) == 3
    )
    revision_counts = master.pages.read().select("p_id", F.size("p_revisions"))
    assert_same_rows(revision_counts, [(n, n in (3, 99)) for n in (*range(40), 99)])


def test_pages_are_not_published_when_link_write_fails(data, master):
    failing_links = data.links.filter("raise_error('made-up crash') IS NULL")
    with pytest.raises((PySparkException, Py4JJavaError), match="made-up"):
        master.publish(data.pages.limit(1), failing_links)
    assert master.pages.read().count() == data.pages.count()


def test_duplicate_pages_are_merged_independently(spark):
    histories = [(1, 2, 3), (1, 2, 3), (30, 2, 99, 2), ()]
    feed_ids = range(2, 68, 2)
    pages = [rows.page(7, "Old", *map(rows.revision, history)) for history in histories]
    feed = [
        rows.make_feed_revision(r_id, 7, 0, rows.BEN, f"Title {r_id}")
        for r_id in feed_ids
    ]
    merged_df = merged_pages(
        rows.create_dataframe(spark, "page_history", pages),
        rows.create_dataframe(spark, "revision_feed", feed * 2),
    )
    expected = []
    for history in histories:
        ids = [*history, *(r_id for r_id in feed_ids if r_id not in history)]
        expected.append(
            ("Title 66", ids, ["Ben" if r_id in feed_ids else "Ana" for r_id in ids])
        )
    actual_df = merged_df.select(
        "p_title", "p_revisions.r_id", "p_revisions.r_contributor.r_username"
    )
    assert_same_rows(actual_df, expected)


def test_ranking_refresh_is_idempotent(spark, data, odd_folder, tmp_path):
    MaterializedRanking(spark, str(tmp_path), NARROW_TOPIC).build(
        data.pages, data.links
    )
    ranking = MaterializedRanking(spark, str(tmp_path), NARROW_TOPIC)
    feeds = data.table("revision_feed"), data.table("link_feed")
    for _ in range(2):
        ranking.refresh(data.pages, data.links, *feeds)
    assert_matches_sql(ranking.changes(), odd_folder, topics_sql.TOPIC_RANKING_REFRESH)


def test_refresh_without_new_seeds_skips_link_scan(spark, data, tmp_path):
    feeds = data.table("revision_feed").limit(0), data.table("link_feed")
    ranking = MaterializedRanking(spark, str(tmp_path), NARROW_TOPIC)
    ranking.build(data.pages, data.links)
    ranking.refresh(
        data.pages, data.links.filter("raise_error('read') IS NULL"), *feeds
    )
    expected_df = topic_pages(
        data.pages, merged_links(data.links, feeds[1]), NARROW_TOPIC
    )
    assert_same_rows(ranking.pages.read(), expected_df.select("p_id"))


def test_avro_glob_reads_no_duplicates_after_rerun(spark, data, tmp_path):
    for _ in range(2):
        upkeep.avro_master_round_trip(spark, data.path, out=str(tmp_path))
    folder = str(tmp_path / "wiki" / "wiki-20200201" / "master" / "full")
    actual_df = spark.read.format(AVRO_FORMAT).load(
        f"{folder}/page_history.avro/*.avro"
    )
    assert_same_rows(actual_df, data.pages)
    assert len(Master(spark, folder).unused_folders()) == 2
    ranking = weighted.topic_top_contributors(spark, folder)
    assert_matches_sql(ranking, data.path, weighted_sql.TOPIC_TOP_CONTRIBUTORS)


def test_wildcard_ranking_on_standalone_avro_files_matches_parquet(
    spark, data, tmp_path
):
    Master(spark, str(tmp_path / "_written")).export_avro(data.pages, data.links)
    for table, dump in (
        ("page_history", "stub-meta-history"),
        ("page_link", "pagelinks"),
    ):
        for index, part_file in enumerate(
            tmp_path.glob(f"_written/{table}.avro/*.avro")
        ):
            (tmp_path / f"demo-{dump}-{index}.avro").write_bytes(part_file.read_bytes())
    avro_ranking, parquet_ranking = (
        to_tuples(
            weighted.topic_top_contributors(spark, folder, "c_n%ma", wildcards=True)
        )
        for folder in (str(tmp_path), data.path)
    )
    assert avro_ranking == parquet_ranking != []


@pytest.mark.parametrize(
    "small_file_bytes", [0, 1 << 20], ids=["big files", "small files"]
)
def test_reads_long_avro_header_in_full(
    spark, data, tmp_path, monkeypatch, small_file_bytes
):
    monkeypatch.setattr("inktrail.sources.avro.SMALL_FILE_BYTES", small_file_bytes)
    schema = json.dumps(to_avro_schema(PAGE_LINK, "link") | {"doc": "long " * 14_000})
    data.links.write.format(AVRO_FORMAT).option("avroSchema", schema).save(
        str(tmp_path / "a")
    )
    assert_same_rows(read_avro(spark, f"{tmp_path}/a/*.avro", PAGE_LINK), data.links)


def test_avro_files_embed_stored_schema(spark, data, tmp_path):
    master = Master(spark, str(tmp_path), "avro")
    for _ in range(2):
        master.publish(data.pages, data.links)
    master.store_schemas()
    assert_same_rows(master.pages.read(), data.pages)
    schema = json.loads((tmp_path / "page_history.avsc").read_text())
    revision_fields = schema["fields"][-1]["type"]["items"]["fields"]
    required = {
        field["name"]
        for field in revision_fields
        if not isinstance(field["type"], list)
    }
    assert required == {"r_id", "r_timestamp", "r_contributor", "r_text"}
    content = next(Path(master.pages.folders()[0]).glob("*.avro")).read_bytes()
    assert content.startswith(b"Obj\x01")
    assert json.dumps(schema, separators=(",", ":")).encode() in content


@pytest.mark.parametrize("fault", ["renamed", "nullable", "not Avro"])
@pytest.mark.parametrize(
    "small_file_bytes", [0, 1 << 20], ids=["big files", "small files"]
)
def test_read_avro_rejects_single_incompatible_file(
    spark, data, tmp_path, monkeypatch, fault, small_file_bytes
):
    monkeypatch.setattr("inktrail.sources.avro.SMALL_FILE_BYTES", small_file_bytes)
    configure_avro_writer(data.links.repartition(3).write, PAGE_LINK, "AnyName").save(
        str(tmp_path / "a")
    )
    assert_same_rows(read_avro(spark, f"{tmp_path}/*/*.avro", PAGE_LINK), data.links)
    if fault == "not Avro":
        (tmp_path / "a" / "z.avro").write_text(
            "made-up text in place of a container file"
        )
    else:
        mismatched_df = (
            data.links.toDF("a", "b", "c", "d") if fault == "renamed" else data.links
        )
        mismatched_df.write.format(AVRO_FORMAT).save(str(tmp_path / "z"))
    with pytest.raises(SchemaMismatchError, match="/z"):
        read_avro(spark, f"{tmp_path}/*/*.avro", PAGE_LINK)


def test_avro_write_rejects_null_in_required_field(spark, data, tmp_path):
    master = Master(spark, str(tmp_path), "avro")
    with pytest.raises((PySparkException, Py4JJavaError), match="pl_title"):
        master.links.replace(
            data.links.withColumn("pl_title", F.lit(None).cast("string"))
        )
    assert not master.links.exists()


def test_sample_contains_complete_pages_and_their_links(spark, folder):
    pages = {page["p_id"]: page for page in rows.read_rows(folder, "page_history")}
    link_counts = Counter(
        link["pl_from"] for link in rows.read_rows(folder, "page_link")
    )
    sampled_rows = to_tuples(upkeep.lake_test_extract(spark, folder))
    assert abs(len(sampled_rows) - 0.1 * len(pages)) <= 1.2 * len(pages) ** 0.5 + 1
    for p_id, *actual in sampled_rows:
        assert actual == [
            pages[p_id]["p_title"],
            len(pages[p_id]["p_revisions"]),
            link_counts[p_id],
        ]


def test_sampling_ignores_row_order_and_does_not_modify_master(
    spark, data, master, tmp_path
):
    first = Master(spark, str(tmp_path / "first"))
    second = Master(spark, str(tmp_path / "second"))
    versions = master.pages.current(), master.links.current()
    master.extract_sample(first, 0.5)
    assert (master.pages.current(), master.links.current()) == versions
    master.publish(data.pages.repartition(5), data.links.repartition(3))
    master.extract_sample(second, 0.5)
    assert_same_rows(first.pages.read(), second.pages.read())
    sampled_ids = [row.p_id for row in first.pages.read().collect()]
    assert_same_rows(
        second.links.read(), data.links.filter(F.col("pl_from").isin(sampled_ids))
    )


def test_reading_one_year_prunes_other_partitions(spark, data, tmp_path):
    revisions = RevisionsByYear(spark, str(tmp_path))
    all_revisions = to_tuples(revisions.build(data.pages))
    year_df = revisions.year(2019)
    assert_same_rows(
        year_df, [row for row in all_revisions if row[5] and row[5].year == 2019]
    )
    assert year_df.inputFiles() and all(
        "=2019/" in path for path in year_df.inputFiles()
    )


def test_materialize_writes_to_checkpoint_dir_and_cleans_up_on_scope_exit(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope():
        files = scratch.materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in path for path in files)
    assert not any(map(HadoopFiles(spark).exists, files)) and outer_df.count() == 3


def test_scope_result_is_retained_until_parent_scope_exits(spark):
    with scratch.scratch_scope():
        with scratch.scratch_scope():
            files = scratch.materialize_scope_result(
                scratch.materialize(spark.range(3))
            ).inputFiles()
        assert all(map(HadoopFiles(spark).exists, files))
    assert files and not any(map(HadoopFiles(spark).exists, files))


def test_unclaimed_path_is_never_removed(spark, tmp_path):
    with pytest.raises(FileExistsError):
        HadoopFiles(spark).claim(str(tmp_path))
    HadoopFiles(spark).remove_own(str(tmp_path))
    assert tmp_path.exists()
