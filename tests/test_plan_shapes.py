"""Query plans prune unused columns and avoid unnecessary shuffles."""

import re

import pytest

from inktrail import scratch
from inktrail.graph.structure import Edges
from inktrail.plans.feeds import merged_pages
from inktrail.queries import estimates, histories, topics, weighted
from inktrail.sources.data_folder import DataFolder
from inktrail.sources.schemas import REVISION


@pytest.fixture
def plan_of(spark, sample_folder, capsys):
    def explain(query):
        query(spark, sample_folder).explain("formatted")
        return capsys.readouterr().out

    return explain


def _get_scanned_revision_fields(plan):
    schemas = "".join(re.findall(r"ReadSchema: .*", plan))
    return set(re.findall(r"(\w+):", schemas)) & set(REVISION.names)


@pytest.mark.parametrize(
    ("query", "fields"),
    [
        (weighted.topic_top_contributors, {"r_contributor"}),
        (weighted.topic_podium_from_views, {"r_contributor"}),
        (weighted.topic_outbound_pages, {"r_id"}),
        (weighted.topic_page_bag, {"r_contributor"}),
        (topics.topic_page_set, set()),
        (topics.all_topics_experts, {"r_contributor"}),
        (topics.topic_experts_by_bytes, {"r_contributor", "r_text"}),
        (histories.identity_reverts, {"r_id", "r_contributor", "r_sha1"}),
        (histories.revision_chain_breaks, {"r_id", "r_parent_id"}),
        (histories.contributor_sessions, {"r_contributor", "r_timestamp"}),
        (estimates.approx_edit_size_quantiles, {"r_contributor", "r_text"}),
    ],
)
def test_reads_only_required_revision_fields(plan_of, query, fields):
    plan = plan_of(query)
    assert _get_scanned_revision_fields(plan) == fields
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)


@pytest.mark.parametrize(
    "query",
    [weighted.topic_seed_pages, histories.page_summaries, histories.identity_reverts],
)
def test_per_page_queries_do_not_shuffle(plan_of, query):
    assert "Exchange" not in plan_of(query)


def _merge_revision_feed(spark, folder):
    data = DataFolder(spark, folder)
    return merged_pages(data.pages, data.table("revision_feed"))


@pytest.mark.parametrize(
    ("query", "scans"),
    [
        (_merge_revision_feed, 1),
        (histories.monthly_activity_rollup, 1),
        (histories.contributor_sessions, 0),
    ],
)
def test_histories_are_scanned_and_shuffled_at_most_once(
    plan_of, as_if_huge, query, scans
):
    """The sessions plan shows no history scan because it reads visits materialized by an earlier scan."""
    plan = plan_of(query)
    assert len(re.findall("ReadSchema: .*p_revisions", plan)) == scans
    assert len(re.findall(r"Exchange\nInput .*p_revisions", plan)) <= 1


def test_page_top_contributors_shuffles_pruned_columns_once(plan_of):
    plan = plan_of(histories.page_top_contributors)
    assert plan.count("hashpartitioning") == 1
    assert _get_scanned_revision_fields(plan) == {"r_id", "r_contributor"}


@pytest.mark.parametrize("source", ["id", "id % 2"], ids=["plain", "salted"])
def test_edges_partitioned_by_source_are_not_reshuffled(
    spark, as_if_huge, capsys, source
):
    edges = Edges(spark.range(100).selectExpr(f"{source} AS src", "id + 2 AS dst"))
    with edges.kept_by_source() as join_on_source:
        joined_df = join_on_source(
            spark.range(100).selectExpr("id AS node", "1 AS value")
        )
        assert joined_df.count() == 100
        joined_df.explain()
    plan_above_cache = capsys.readouterr().out.partition("InMemoryTableScan")[0]
    assert "SortMergeJoin" in plan_above_cache and "Exchange" not in plan_above_cache


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 20, Partial", plan_of(topics.all_topics_experts))


def test_small_topic_in_large_wiki_does_not_shuffle_history(
    plan_of, monkeypatch, settings
):
    monkeypatch.setattr(scratch, "LARGE_INPUT_BYTES", 0)
    settings({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    plan = plan_of(weighted.topic_top_contributors)
    assert "BroadcastHashJoin" in plan
    assert re.findall(r"hashpartitioning\((\w+)", plan) == ["name"]


def test_topic_too_large_to_broadcast_is_filtered_and_pruned(plan_of, as_if_huge):
    plan = plan_of(topics.topic_experts_by_bytes)
    assert "bit_or" in plan and "SortMergeJoin" in plan
    assert _get_scanned_revision_fields(plan) == {"r_contributor", "r_text"}
