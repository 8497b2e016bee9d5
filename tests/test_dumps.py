"""Check the raw dump queries against the reference parsers on the same input."""

from collections import Counter, defaultdict
from contextlib import suppress
from xml.etree import ElementTree

import pytest

from tests.support import plain_dumps as plain
from tests.support.compare import assert_same_rows, rank_counts, to_tuples
from tests.support.rows import read_rows


def _parse_master_pages(folder):
    xml_pages = plain.iter_page_xml(folder, "0.10")
    return [page for _, xml in xml_pages if (page := plain.parse_raw_page(xml))]


def _parse_clean_pages(folder):
    return [
        page
        for _, xml in plain.iter_page_xml(folder)
        if (page := plain.parse_clean_page(xml))
    ]


def _parse_links(folder, parse_line):
    return [
        link for _, line in plain.read_sql_lines(folder) for link in parse_line(line)
    ]


@pytest.mark.query("history_dump_to_master")
def test_master_pages(result, folder):
    expected = [
        (*header, *(tuple(zip(*revisions)) or [()] * 10))
        for *header, revisions in _parse_master_pages(folder)
    ]
    assert_same_rows(result, expected)


@pytest.mark.query("link_dump_to_master")
def test_master_links(result, folder):
    assert_same_rows(result, _parse_links(folder, plain.verbatim_links))


@pytest.mark.query("history_dump_to_revisions")
def test_flat_revisions(result, folder):
    expected = {
        (p_id, title, namespace, *revision)
        for title, namespace, p_id, revisions in _parse_clean_pages(folder)
        for revision in revisions
    }
    assert_same_rows(result, expected)


@pytest.mark.query("link_dump_to_clean_links")
def test_clean_links(result, folder):
    expected = set(_parse_links(folder, plain.clean_links))
    assert_same_rows(result, expected)


@pytest.mark.query("stream_link_dump_load")
def test_streamed_link_counts(result, folder):
    links = {link[:3] for link in _parse_links(folder, plain.clean_links)}
    expected = [
        (*target, n) for target, n in Counter(link[1:] for link in links).items()
    ]
    assert_same_rows(result, expected)


@pytest.mark.query("history_ingest_resume")
def test_resumes_interrupted_load(result, folder):
    file_names = {
        fragment["file_name"] for fragment in read_rows(folder, "history_dump")
    }
    revision_counts = {name: [] for name in file_names if name.endswith(".xml")}
    for name, xml in plain.iter_page_xml(folder, "0.10"):
        if page := plain.parse_raw_page(xml):
            revision_counts[name].append(len(page[-1]))
    expected = [
        (name, len(counts), sum(counts)) for name, counts in revision_counts.items()
    ]
    assert_same_rows(result, expected)


@pytest.mark.query("history_dump_quarantine")
def test_quarantines_malformed_pages(result, folder):
    actual = to_tuples(result)
    expected = [
        page
        for page in plain.iter_page_xml(folder)
        if not plain.parse_raw_page(page[1])
    ]
    assert_same_rows([row[:2] for row in actual], expected)
    assert all(reason for _, _, reason in actual)


@pytest.mark.query("link_dump_loss_audit")
def test_loss_audit(result, folder):
    lines_by_file = {}
    for name, line in plain.read_sql_lines(folder):
        lines_by_file.setdefault(name, []).append(line)
    expected = []
    for name, lines in lines_by_file.items():
        statements = [line for line in lines if line.startswith(plain.INSERT_PREFIX)]
        truncated_count = sum(not line.rstrip().endswith(";") for line in statements)
        raw_count = sum(len(list(plain.verbatim_links(line))) for line in lines)
        clean_count = sum(len(list(plain.clean_links(line))) for line in lines)
        counts = (
            len(lines),
            len(statements),
            truncated_count,
            raw_count,
            clean_count,
            clean_count - raw_count,
        )
        expected.append((name, *counts))
    assert_same_rows(result, expected)


def _make_ranking_param(topic):
    return pytest.param(
        topic, marks=pytest.mark.query("dumps_to_top_contributors", topic=topic)
    )


@pytest.mark.parametrize(
    "topic", [_make_ranking_param("cinéma"), _make_ranking_param("u")]
)
def test_weighted_ranking_from_dumps(result, folder, topic):
    pages = _parse_master_pages(folder)
    links = _parse_links(folder, plain.verbatim_links)
    topic_pages = [page for page in pages if topic in page[0].lower()]
    target_titles = [
        title
        for seed in topic_pages
        for source, _, title, _ in links
        if source == seed[2]
    ]
    source_ids = [source for source, _, title, _ in links if topic in title.lower()]
    title_counts = Counter(target_titles)
    id_counts = Counter(source_ids)
    topic_pages += [
        page
        for page in pages
        for _ in range(title_counts[page[0]] + id_counts[page[2]])
    ]
    counts = Counter(revision[3] for page in topic_pages for revision in page[3])
    assert_same_rows(result, rank_counts(counts)[:20])


@pytest.mark.query("dumps_to_topic_experts")
def test_experts_from_dumps(result, folder):
    topic = "cinéma surréaliste"
    pages = _parse_clean_pages(folder)
    links = _parse_links(folder, plain.clean_links)
    topic_page_ids = {p_id for title, _, p_id, _ in pages if topic in title.lower()}
    link_targets = {
        (namespace, title)
        for source, namespace, title, _ in links
        if source in topic_page_ids
    }
    topic_page_ids |= {
        source for source, _, title, _ in links if topic in title.lower()
    }
    topic_page_ids |= {
        p_id
        for title, namespace, p_id, _ in pages
        if (namespace, title.split(":", 1)[-1] if namespace else title) in link_targets
    }
    edits = {
        (page[2], r[0], r[3:6])
        for page in pages
        if page[2] in topic_page_ids
        for r in page[3]
    }
    expected = rank_counts(Counter(contributor for _, _, contributor in edits))
    assert_same_rows(result, expected)


def _deduplicate_pages(folder):
    pages = {}
    for _, xml in plain.iter_page_xml(folder):
        with suppress(*plain.PAGE_PARSE_ERRORS):
            page = ElementTree.fromstring(xml)
            if page.findtext("title"):
                pages.setdefault(plain.integer(page.findtext("id")), page)
    return pages


def _resolve_redirects(pages):
    page_id_by_title = {
        pages[p_id].findtext("title"): p_id for p_id in sorted(pages, reverse=True)
    }
    redirect_targets = {
        p_id: page_id_by_title.get(redirect.get("title"))
        for p_id, page in pages.items()
        if (redirect := page.find("redirect")) is not None
    }
    for start in redirect_targets:
        path = [start]
        while path[-1] in redirect_targets and path[-1] not in path[:-1]:
            path.append(redirect_targets[path[-1]])
        if path[-1] is None or path[-1] in redirect_targets:
            yield start, "broken" if path[-1] is None else "loop", None, None
        else:
            yield start, "resolved", path[-1], len(path) - 1


@pytest.mark.query("redirect_final_targets")
def test_redirects(result, folder):
    assert_same_rows(result, _resolve_redirects(_deduplicate_pages(folder)))


@pytest.mark.query("links_through_redirects")
def test_links_through_redirects(result, folder):
    pages = _deduplicate_pages(folder)
    page_ids_by_title = defaultdict(list)
    edges = defaultdict(bool)
    final_targets = {
        p_id: final_id for p_id, _, final_id, _ in _resolve_redirects(pages)
    }
    for p_id, page in pages.items():
        with suppress(*plain.PAGE_PARSE_ERRORS):
            namespace, title = plain.integer(page.findtext("ns")), page.findtext(
                "title"
            )
            page_ids_by_title[
                namespace, title.split(":", 1)[-1] if namespace else title
            ].append(p_id)
    for source, namespace, title, _ in _parse_links(folder, plain.clean_links):
        for target in page_ids_by_title[namespace, title]:
            final_target = final_targets.get(target, target)
            if (
                source in pages
                and source not in final_targets
                and final_target not in (None, source)
            ):
                edges[source, final_target] |= final_target == target
    assert_same_rows(result, [(*edge, is_direct) for edge, is_direct in edges.items()])
