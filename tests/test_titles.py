"""Tests for topic matching, the title word index and title repair."""

import re
import unicodedata
from collections import Counter, defaultdict
from contextlib import suppress

import pytest
from pyspark.sql import functions as F

from inktrail.lake.derived import WordIndex
from inktrail.lake.layout import Lake
from inktrail.plans.weighted_topic import WeightedTopic
from inktrail.queries import upkeep, weighted
from inktrail.queries.defaults import DUMP_DATE, WIKI
from inktrail.sources.data_folder import DataFolder
from tests.support import rows
from tests.support.compare import assert_same_rows, rank_counts, to_tuples


def _count_words(title):
    normalized_chars = (
        char if category[0] == "L" or category == "Nd" else " "
        for char in unicodedata.normalize("NFD", title.lower())
        if (category := unicodedata.category(char))[0] != "M"
    )
    return Counter("".join(normalized_chars).split())


def _build_inverted_index(folder):
    index = defaultdict(list)
    for page in rows.read_rows(folder, "page_history"):
        for word, occurrences in _count_words(page["p_title"]).items():
            index[word].append((page, occurrences))
    return index


def _unescape_title(title):
    with suppress(UnicodeError):
        title = title.encode("latin-1").decode()
    return re.sub(r"""\\(['"\\])""", r"\1", title)


@pytest.mark.query("title_word_index")
def test_word_index(result, folder):
    expected = [
        (word, page["p_id"], occurrences, len(postings))
        for word, postings in _build_inverted_index(folder).items()
        for page, occurrences in postings
    ]
    assert_same_rows(result, expected)


@pytest.mark.query("title_word_experts")
def test_word_experts(result, folder):
    expected = []
    for word, postings in _build_inverted_index(folder).items():
        revisions = [
            revision for page, _ in postings for revision in page["p_revisions"]
        ]
        contributors = [
            tuple(revision["r_contributor"].values()) for revision in revisions
        ]
        if len(postings) > 1:
            expected += [(word, *row) for row in rank_counts(Counter(contributors))[:3]]
    assert_same_rows(result, expected)


def test_lookup_ignores_case_and_accents_and_pushes_down_filter(
    spark, tmp_path, capsys
):
    titles = ["Cinéma muet", "MUET: le CINEMA", "Cinéma", "Cinémas muets"]
    index = WordIndex(spark, str(tmp_path))
    index.build(
        rows.create_dataframe(
            spark, "page_history", [rows.page(*page) for page in enumerate(titles)]
        )
    )
    matches = index.lookup("muet, cinéma")
    assert_same_rows(matches, [(0,), (1,)])
    matches.explain("formatted")
    assert "PushedFilters: [In(word, [cinema,muet])]" in capsys.readouterr().out


def test_title_repair(spark, folder, tmp_path):
    links = to_tuples(rows.read_rows(folder, "page_link"))
    title_counts = Counter(title for _, _, title, _ in links)
    repairs = [
        (old, new, n)
        for old, n in title_counts.items()
        if old != (new := _unescape_title(old))
    ]
    assert_same_rows(
        upkeep.repair_stored_link_titles(spark, folder, str(tmp_path)), repairs
    )
    stored_links = Lake(spark, str(tmp_path), WIKI, DUMP_DATE).full.links.read()
    assert_same_rows(
        stored_links, [(a, b, _unescape_title(title), c) for a, b, title, c in links]
    )


@pytest.mark.parametrize(
    ("topic", "wildcards", "expected"),
    [
        ("L'A", False, [0]),
        # Simulated SQL injection attempt.
        ("' OR 1=1 --", False, []),
        ("%", False, [1]),
        ("a_b", False, [2]),
        ("a_b", True, [0, 2, 3]),
        ("a\\b", True, [3]),
        ("1%0", True, [1]),
        ("", False, [0, 1, 2, 3]),
    ],
)
def test_topic_matching_handles_arbitrary_text(spark, topic, wildcards, expected):
    titles = ["L'aube", "100%", "a_b", "a\\b"]
    pages = rows.create_dataframe(
        spark, "page_history", [rows.page(*page) for page in enumerate(titles)]
    )
    seeds = WeightedTopic(
        pages, rows.create_dataframe(spark, "page_link", []), topic, wildcards
    ).seeds()
    assert sorted(row.p_id for row in seeds.collect()) == expected


def test_weighted_counts_match_row_counts_with_duplicate_pages(spark, odd_folder):
    data = DataFolder(spark, odd_folder)
    duplicated_pages = data.pages.unionByName(
        data.pages.withColumn("p_id", data.pages.p_id % 7)
    )
    weighted_topic = WeightedTopic(duplicated_pages, data.links, "cinéma")
    counts = Counter(
        r.r_contributor[:]
        for p in weighted_topic.combined().collect()
        for r in p.p_revisions
    )
    assert_same_rows(
        weighted_topic.contributor_counts(),
        [(*contributor, n) for contributor, n in counts.items()],
    )


def test_duplicate_seeds_and_links_are_counted_without_join_explosion(spark):
    def replicate_row(table, row):
        copy_index = F.explode(F.sequence(F.lit(1), F.lit(100_000)))
        return (
            rows.create_dataframe(spark, table, [row])
            .withColumn("copy", copy_index)
            .drop("copy")
        )

    pages = replicate_row("page_history", rows.page(1, "Hub", rows.revision(1)))
    weighted_topic = WeightedTopic(
        pages, replicate_row("page_link", rows.link(1, "Hub")), "hub"
    )
    assert to_tuples(weighted_topic.top_contributors()) == [
        (1, *rows.ANA, 10**5 + 10**15 + 10**10)
    ]


def test_sql_views_reproduce_ranking_and_reflect_current_topic(spark, odd_folder):
    reference_sql = """
        SELECT who.*, count(*) FROM (
            SELECT explode(p_revisions.r_contributor) AS who
            FROM (TABLE topic_seeds UNION ALL TABLE topic_outbound UNION ALL TABLE topic_inbound))
        GROUP BY who"""
    for topic in ("cinéma", "hub"):
        top_three = to_tuples(
            weighted.topic_podium_from_views(spark, odd_folder, topic)
        )
        assert (
            top_three
            == rank_counts(
                {row[:3]: row[3] for row in spark.sql(reference_sql).collect()}
            )[:3]
        )
        assert all(
            topic in row.p_title.lower() for row in spark.table("topic_seeds").collect()
        )
    assert spark.table("wiki_links").columns == ["src", "dest_title"]
    assert spark.table("wiki_pages").count() == len(
        rows.read_rows(odd_folder, "page_history")
    )
