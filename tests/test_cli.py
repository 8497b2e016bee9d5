"""Tests for the command-line interface."""

import pytest

from inktrail.cli import main
from inktrail.lake.master import Master
from tests.support import rows, small_dump


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, status=0):
        assert main(list(map(str, args)), spark) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_command


def test_lake_lifecycle(run, tmp_path):
    small_dump.write_raw_dumps(tmp_path)
    lake_args = (tmp_path, "demo", "20200201")
    edits = [
        rows.make_feed_revision(r_id, 1, 0, rows.CLEO, small_dump.TOPIC)
        for r_id in range(90, 99)
    ]
    feed_dir = rows.write_data_folder(tmp_path / "feeds", revision_feed=edits)

    def get_top_contributor(*options):
        return run("rank", *lake_args, *small_dump.TOPIC.split(), "--rows", 1, *options)

    run("load", *lake_args, "--format", "avro")
    assert "Collage" in get_top_contributor(
        "--stages"
    ) and "Ana" in get_top_contributor("--clean")
    assert "empty_history" in run("check", *lake_args)
    run("snapshot", *lake_args, "loaded")
    run("lock", *lake_args)
    assert "is locked" in run("merge", *lake_args, feed_dir, status=1)
    run("unlock", *lake_args)
    run("merge", *lake_args, feed_dir)
    assert "Cléo" in get_top_contributor()
    run("restore", *lake_args, "loaded")
    assert "Ben" in get_top_contributor()
    assert len(run("unused", *lake_args).split()) == 2


def test_imports_external_avro_files_without_reloading(run, spark, tmp_path):
    raw_dir = small_dump.write_raw_dumps(tmp_path)
    source_master = Master(spark, str(tmp_path / "elsewhere"))
    lake_args = (tmp_path, "demo", "20200201")
    for command in ("load-history", "load-links"):
        run(command, raw_dir, source_master.folder, "--format", "avro")
    patterns = (
        f"{table.path}/data/*/*/*.avro"
        for table in (source_master.pages, source_master.links)
    )
    run("import", *lake_args, *patterns)
    expected = run(
        "query",
        "topic_top_contributors",
        source_master.folder,
        "--topic",
        small_dump.TOPIC,
    )
    assert (
        "Ben" in expected
        and run("rank", *lake_args, "cin_ma%liste", "--wildcards") == expected
    )


def test_lists_runs_and_saves_queries(run, spark, odd_folder, tmp_path):
    assert "topic_top_contributors" in run("list")
    output_path = tmp_path / "saved"
    options = ("--topic", "hub", "--rows", 2)
    run("query", "topic_top_contributors", odd_folder, *options, "--save", output_path)
    assert spark.read.parquet(str(output_path)).count() == 2


def test_warns_on_misencoded_topic(run, odd_folder, caplog):
    run("query", "topic_inbound_links", odd_folder, "--topic", "cin??ma")
    assert "UTF-8 locale" in caplog.text


def test_user_errors_print_short_messages(run, odd_folder, tmp_path):
    assert "no query" in run("query", "nonsense", odd_folder, status=1)
    assert "takes no --topic" in run(
        "query", "page_rank", odd_folder, "--topic", "x", status=1
    )
    assert "demo/raw" in run("load", tmp_path, "demo", "20200201", status=1)
    assert "no table" in run("check", tmp_path, "demo", "20200201", status=1)
    assert "no table" in run("lock", tmp_path, "demo", "20200201", status=1)
    assert "no snapshot" in run(
        "restore", tmp_path, "demo", "20200201", "none", status=1
    )
