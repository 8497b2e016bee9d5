"""Test loading real files from a raw folder: reruns, crash recovery, strict mode and quarantine."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from inktrail.lake import loads
from inktrail.lake.layout import Lake
from inktrail.queries import dumps
from inktrail.sources.data_folder import DataFolder
from inktrail.sources.raw import DumpConflictError, RawFolder
from inktrail.sources.table import TableLockedError
from tests.support import rows, small_dump
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.odd_wiki import build_export_header
from tests.support.small_dump import page_xml, write_history_dump


@pytest.fixture
def raw(tmp_path):
    return small_dump.write_raw_dumps(tmp_path)


@pytest.fixture
def lake(spark, tmp_path, raw):
    return Lake(spark, str(tmp_path), "demo", "20200201")


def _files(folder):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def _read_page_ids(lake):
    return sorted(row.p_id for row in lake.full.pages.read().select("p_id").collect())


@pytest.mark.parametrize("file_format", ["parquet", "avro"])
def test_computes_weighted_and_clean_rankings_from_raw_files(
    spark, tmp_path, raw, file_format
):
    lake = Lake(spark, str(tmp_path), "demo", "20200201", file_format)
    mtimes_before = _files(raw)
    assert (
        to_tuples(lake.top_contributors(small_dump.TOPIC))
        == small_dump.WEIGHTED_RANKING
    )
    assert_same_rows(lake.experts(small_dump.TOPIC), small_dump.CLEAN_RANKING)
    master_dir = tmp_path / "demo" / "demo-20200201" / "master"
    assert {path.name for path in master_dir.glob("*.avsc")} == {
        "page_history.avsc",
        "page_link.avsc",
    }
    assert any((master_dir / "full" / "page_link").rglob(f"*.{file_format}"))
    assert _files(raw) == mtimes_before


def test_new_topic_reuses_loaded_tables(lake, tmp_path):
    lake.load_master()
    lake.load_clean()
    mtimes_before = _files(tmp_path)
    assert to_tuples(lake.top_contributors("l'île", rows=1)) == [(1, *rows.CLEO, 1)]
    assert lake.experts("l'île").count() == 3
    assert _files(tmp_path) == mtimes_before


def test_rerun_overwrites_previous_load(lake, raw):
    loads.load_history(lake.raw, lake.full)
    loads.load_links(lake.raw, lake.full)
    write_history_dump(raw / "demo-20200201-history2.xml", [page_xml(9, "New")])
    assert loads.load_history(lake.raw, lake.full).accepted == 4
    assert loads.load_links(lake.raw, lake.full).quarantined == 2
    assert _read_page_ids(lake) == [1, 2, 3, 9] and lake.full.links.read().count() == 8


def test_rerun_with_new_input_returns_only_new_rows(spark, tmp_path):
    for source_id in (1, 2):
        line = f"INSERT INTO `pagelinks` VALUES ({source_id},0,'A',0);".encode()
        dump_rows = [{"line_id": 1, "file_name": "same.sql", "line_bytes": line}]
        folder = rows.write_data_folder(tmp_path / str(source_id), link_dump=dump_rows)
        links = dumps.link_dump_to_master(spark, folder, out=str(tmp_path / "out"))
        assert to_tuples(links) == [(source_id, 0, "A", 0)]


def test_late_arriving_dumps_update_every_table(spark, lake, raw, tmp_path):
    def load_tables(target):
        target.load_master()
        target.load_clean()
        return (
            target.full.pages,
            target.full.links,
            target.clean.pages,
            target.clean.revisions,
            target.clean.links,
        )

    initial_counts = [table.read().count() for table in load_tables(lake)]
    late_page = page_xml(9, "Later", "<contributor><ip>192.0.2.9</ip></contributor>")
    for folder in (raw, small_dump.write_raw_dumps(tmp_path / "at once")):
        write_history_dump(folder / "later.xml", [late_page, small_dump.FIRST_PAGES[0]])
        (folder / "later.sql").write_text(
            "INSERT INTO `pagelinks` VALUES (1,0,'Later',0);\n"
        )
    full_load_lake = Lake(spark, str(tmp_path / "at once"), "demo", "20200201")
    for actual, expected, initial_count in zip(
        load_tables(lake), load_tables(full_load_lake), initial_counts
    ):
        assert_same_rows(actual.read(), expected.read())
        assert actual.read().count() > initial_count


@pytest.mark.parametrize("revisions", [1, 6000])
def test_header_element_after_revisions_is_parsed_for_any_page_size(
    lake, raw, revisions
):
    page = page_xml(8, "Late", *["<contributor />"] * revisions)
    endings = ["<id>9</id></page>", "<ns>x</ns></page>"]
    write_history_dump(
        raw / "late.xml", [page.replace("</page>", ending) for ending in endings]
    )
    assert loads.load_history(lake.raw, lake.full).quarantined == 1
    assert _read_page_ids(lake)[7:] == [9]


def test_loads_respect_max_rows_per_file(lake):
    loads.load_history(lake.raw, lake.full, pages_per_file=2)
    loads.load_links(lake.raw, lake.full, links_per_file=3)
    for table, max_rows in ((lake.full.pages, 2), (lake.full.links, 3)):
        files = Path(table.path).rglob("*.parquet")
        assert max(pq.read_metadata(path).num_rows for path in files) == max_rows


def test_dumps_are_filtered_by_extension_date_and_version(lake, raw):
    write_history_dump(
        raw / "demo-20200201-history3.xml.tmp", [page_xml(20, "Unfinished")]
    )
    write_history_dump(raw / "demo-20200301-history1.xml", [page_xml(21, "Next month")])
    write_history_dump(
        raw / "newer.xml", [page_xml(22, "Newer export")], version="0.11"
    )
    write_history_dump(raw / "odd [name] 5%20+é.xml", [page_xml(23, "Odd name")])
    lake.load_master()
    lake.load_clean()
    assert _read_page_ids(lake)[7:] == [23]
    assert_same_rows(
        lake.clean.pages.read().filter("p_id > 7").select("p_id"), [(22,), (23,)]
    )
    counts_by_file = loads.count_pages_by_file(lake.full).filter(
        "NOT startswith(file_name, 'demo')"
    )
    assert_same_rows(
        counts_by_file, [("newer.xml", 0, 0), ("odd [name] 5%20+é.xml", 1, 0)]
    )


def test_malformed_input_fails_strict_load_and_is_otherwise_quarantined(lake, raw):
    # Corrupted on purpose for the test.
    bad_page = page_xml(8, "Bare & ampersand")
    pages = [bad_page, page_xml(9, "No contributor", ""), page_xml(10, "Ok")]
    write_history_dump(raw / "bad.xml", pages)
    (raw / "bad.sql").write_text(
        "INSERT INTO `pagelinks` VALUES (1,NULL,'A',0),(1,0,'B',0);\n"
    )
    for load in (loads.load_history, loads.load_links):
        with pytest.raises(loads.MalformedDumpError, match="bad"):
            load(lake.raw, lake.full, strict=True)
    assert not lake.full.pages.exists() and not lake.full.links.exists()

    lake.load_master()
    lake.load_clean()
    assert _read_page_ids(lake)[7:] == [10] and lake.full.bad_pages.read().count() == 2
    assert to_tuples(lake.clean.bad_pages.read()) == [
        ("bad.xml", bad_page.strip(), "ill-formed XML")
    ]
    assert to_tuples(lake.clean.bad_tuples.read().drop("reason")) == [
        ("bad.sql", "(1,NULL,'A',0)")
    ]
    assert lake.clean.revisions_without_contributor() == 1


def test_strict_load_accepts_valid_dumps(lake):
    lake.load_master(strict=True)
    assert _read_page_ids(lake) == list(range(1, 8))


def test_page_truncated_at_eof_is_quarantined(lake, raw):
    path = raw / "demo-20200201-history2.xml"
    path.write_text(path.read_text("utf-8").rpartition("</page>")[0], "utf-8")
    report = loads.load_history(lake.raw, lake.full)
    assert (report.accepted, report.quarantined) == (6, 1)


def test_load_is_atomic_and_resumes_after_crash_before_commit(
    lake, tmp_path, monkeypatch
):
    def fail_commit(*_):
        raise RuntimeError("made-up crash")

    assert loads.resume_history_load(lake.raw, lake.full, max_files=1).accepted == 3
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="made-up"):
        patch.setattr(lake.full.pages, "_commit", fail_commit)
        loads.resume_history_load(lake.raw, lake.full)
    assert _read_page_ids(lake) == [1, 2, 3]

    assert loads.resume_history_load(lake.raw, lake.full).files == (
        "demo-20200201-history2.xml",
    )
    mtimes_before = _files(tmp_path)
    assert loads.resume_history_load(lake.raw, lake.full) == loads.LoadReport()
    assert _files(tmp_path) == mtimes_before and _read_page_ids(lake) == list(
        range(1, 8)
    )


def test_locked_master_rejects_loads_but_allows_queries(lake):
    lake.load_master()
    lake.full.lock()
    for load in (loads.load_history, loads.load_links):
        with pytest.raises(TableLockedError):
            load(lake.raw, lake.full)
    assert (
        to_tuples(lake.top_contributors(small_dump.TOPIC))
        == small_dump.WEIGHTED_RANKING
    )


def test_large_file_is_split_across_partitions(lake, raw, settings):
    write_history_dump(raw / "big.xml", [page_xml(n, f"Été {n}") for n in range(2000)])
    settings({"spark.sql.files.maxPartitionBytes": "3001"})
    elements = lake.raw.page_elements(lake.raw.dumps("big.xml"))
    assert elements.rdd.getNumPartitions() > 30
    assert_same_rows(
        elements, [("big.xml", page_xml(n, f"Été {n}").strip()) for n in range(2000)]
    )


@pytest.mark.parametrize(
    "extra", ["", "<!-- </revision> -->", "<x><revision></revision></x>"]
)
def test_long_revision_history_is_read_completely_and_in_order(lake, raw, extra):
    write_history_dump(
        raw / "long.xml", [page_xml(8, "Long", *[f"<contributor />{extra}"] * 12_000)]
    )
    assert loads.load_history(lake.raw, lake.full).quarantined == 0
    revision_ids = (
        lake.full.pages.read().filter("p_id = 8").select("p_revisions.r_id").first()[0]
    )
    assert revision_ids == list(range(80, 12_080))


def test_long_lines_and_titles_are_not_truncated(lake, raw):
    values = ",".join(f"({n},0,'T',0)" for n in range(100_000))
    title = r"é\'" * 100_000
    line = f"INSERT INTO `pagelinks` VALUES {values},(1,9,'{title}',0);\n"
    (raw / "demo-20200201-links.sql").write_text(line, "utf-8")
    assert loads.load_links(lake.raw, lake.full).accepted == 100_001
    assert lake.clean.load_links(lake.raw).accepted == 100_001
    assert (
        lake.clean.links.read().filter("pl_namespace = 9").first().pl_title
        == "é'" * 100_000
    )


def test_landed_part_files_concatenate_to_source_files(
    spark, odd_folder, tmp_path, as_if_huge
):
    data = DataFolder(spark, odd_folder)
    raw = RawFolder(spark, str(tmp_path / "raw"))
    raw.land_history(data.table("history_dump"))
    raw.land_links(data.table("link_dump"))
    raw.land_history(data.table("history_dump"))
    raw.land_links(data.table("link_dump"))
    with pytest.raises(DumpConflictError, match="already holds another"):
        raw.land_links(data.table("link_dump").limit(1))
    expected = {}
    for _, name, text in sorted(to_tuples(rows.read_rows(odd_folder, "history_dump"))):
        expected[name] = expected.get(name, b"") + text.encode()
    for _, name, line in sorted(to_tuples(rows.read_rows(odd_folder, "link_dump"))):
        expected[name] = expected.get(name, b"") + line + b"\n"
    parts = {
        dump.name: sorted(Path(dump.path).glob("part-*")) for dump in raw.dumps("")
    }
    assert len(parts["a.xml"]) > 1
    actual = {
        name: b"".join(map(Path.read_bytes, paths)) for name, paths in parts.items()
    }
    assert actual == expected


def test_export_version_is_read_from_lowest_numbered_part(lake, raw):
    (dump_dir := raw / "parts.xml").mkdir()
    (dump_dir / "part-99999").write_text(build_export_header("0.10"), "utf-8")
    (dump_dir / "part-100000").write_text(
        page_xml(8, "In a later part") + "</export>", "utf-8"
    )
    assert loads.load_history(lake.raw, lake.full).accepted == 8
