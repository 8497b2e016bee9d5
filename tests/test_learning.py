"""Test that models perform well on held-out data, are deterministic, and avoid data leakage."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from inktrail.graph.blocks import BlockedAdjacency
from inktrail.graph.structure import Edges
from inktrail.learning import accounts, reverts, subjects, suggestions
from inktrail.plans.links import link_graph
from inktrail.queries import learned
from inktrail.queries.common_sql import (
    EDGES,
    NARROW,
    REVISIONS,
    members,
    single_topic_cte,
)
from inktrail.queries.topics_sql import TOPIC_EXPERTS, TOPIC_PAGE_SET
from inktrail.sources.data_folder import DataFolder
from inktrail.sources.table import Table
from tests.support.compare import assert_same_rows, run_sql, to_tuples
from tests.support.plain_graph import ReferenceGraph
from tests.support.rows import create_dataframe, page, read_rows


@pytest.fixture(scope="module")
def data(spark, sample_folder):
    return DataFolder(spark, sample_folder)


def _query_revisions(folder, sql):
    return to_tuples(run_sql(folder, f"WITH {REVISIONS} {sql}"))


def _compute_roc_auc(positives, negatives):
    differences = np.subtract.outer(positives, negatives)
    return (differences > 0).mean() + (differences == 0).mean() / 2


def _lists(recommendations):
    """Group ranked items by key, asserting consecutive ranks and no duplicates within each key."""
    items_by_key = defaultdict(list)
    for key, rank, item in sorted(to_tuples(recommendations)):
        assert rank == len(items_by_key[key]) + 1 and item not in items_by_key[key]
        items_by_key[key].append(item)
    return items_by_key


def _split_articles_by_period(folder):
    past, future = defaultdict(set), defaultdict(set)
    sql = """SELECT name, p_id, year(edited_at) < 2019 FROM revisions
        WHERE name IS NOT NULL AND p_namespace = 0 AND edited_at IS NOT NULL"""
    for name, p_id, is_past in _query_revisions(folder, sql):
        (past if is_past else future)[name].add(p_id)
    return past, future


def _get_future_edges(folder, graph):
    added_links_cte = "page_link AS (FROM link_feed WHERE change_kind = 'add')"
    edges = to_tuples(
        run_sql(folder, f"WITH {added_links_cte}, {EDGES} SELECT src, dst FROM edges")
    )
    return [
        (src, dst)
        for src, dst in edges
        if graph.after[src] and dst not in graph.after[src]
    ]


def _get_account_counts(folder):
    sql = """SELECT name, count(*), count(DISTINCT p_id)
        FROM revisions WHERE name IS NOT NULL GROUP BY name"""
    return _query_revisions(folder, sql)


@pytest.mark.query("learned_bot_accounts")
def test_every_account_is_scored(result, folder):
    assert_same_rows(
        result.drop_columns("bot_score"),
        [row[:2] for row in _get_account_counts(folder)],
    )
    assert all(0 <= score <= 1 for score in result["bot_score"].to_pylist())


@pytest.mark.query("learned_account_segments")
def test_every_account_is_in_a_segment(result, folder):
    assert_same_rows(result.drop_columns("segment"), _get_account_counts(folder))
    assert all(segment in range(6) for segment in result["segment"].to_pylist())


def test_bot_model_meets_auc_threshold_without_label_leakage(data):
    labels = data.table("account_label")
    model = accounts.predict_bot_scores(data.pages, labels)
    scores = {row.name: row.bot_score for row in model.rows.collect()}
    scores_by_class = defaultdict(list)
    for account_id, name, is_bot in to_tuples(labels):
        if account_id % 4 == 0 and name in scores:
            scores_by_class[is_bot].append(scores[name])
    auc = _compute_roc_auc(scores_by_class[True], scores_by_class[False])
    assert auc >= 0.85 and model.quality["roc_area"] == pytest.approx(auc, abs=0.01)

    flipped_labels = labels.withColumn(
        "is_bot", F.expr("is_bot <> (account_id % 4 = 0)")
    )
    retrained = accounts.predict_bot_scores(data.pages.repartition(3), flipped_labels)
    assert {row.name: row.bot_score for row in retrained.rows.collect()} == scores


@pytest.mark.query("learned_human_experts")
def test_human_ranking_excludes_only_possible_bots(result, folder):
    labels = read_rows(folder, "account_label")
    bots = {label["username"] for label in labels if label["is_bot"]}
    humans = {None, *(label["username"] for label in labels)} - bots
    retained_names = set(result["name"].to_pylist()) | humans
    all_experts = sorted(to_tuples(run_sql(folder, TOPIC_EXPERTS)))
    retained_experts = [row[1:] for row in all_experts if row[1] in retained_names]
    assert_same_rows(
        result, [(rank, *row) for rank, row in enumerate(retained_experts, start=1)]
    )
    assert not retained_names & bots


def test_bot_detection_precision_on_unlabelled_accounts(data):
    labels = data.table("account_label")
    detected_bots = accounts.detect_bots(
        data.pages, labels.filter("account_id % 4 <> 0")
    )
    flagged = labels.join(detected_bots.toDF("username"), "username").filter(
        "account_id % 4 = 0"
    )
    true_labels = [row.is_bot for row in flagged.collect()]
    assert true_labels and np.mean(true_labels) >= 0.7


def test_query_stores_model_metrics(spark, data, tmp_path):
    learned.learned_bot_accounts(spark, data.path, str(tmp_path))
    ((metric, value),) = Table(spark, f"{tmp_path}/quality").read().collect()
    assert metric == "roc_area" and 0.85 <= value <= 1


def test_single_class_labels_give_constant_scores(data):
    model = accounts.predict_bot_scores(
        data.pages, data.table("account_label").filter("is_bot")
    )
    assert model.rows.select("bot_score").distinct().count() == 1


def test_segments_are_compact_and_deterministic(data):
    sql = """SELECT name, ln(count(*)), ln(count(DISTINCT p_id)), avg((p_namespace = 0)::INT),
        avg((position = 1)::INT), count(r_comment) / count(*)
        FROM revisions WHERE name IS NOT NULL GROUP BY name"""
    feature_rows = _query_revisions(data.path, sql)
    features = np.array([row[1:] for row in feature_rows])
    features = (features - features.mean(0)) / features.std(0)
    segment_rows = to_tuples(accounts.segments(data.pages))
    segment_by_account = {row[0]: row[-1] for row in segment_rows}
    assignments = np.array([segment_by_account[row[0]] for row in feature_rows])
    centroids = np.array(
        [features[assignments == segment].mean(0) for segment in range(6)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert (distances.argmin(1) == assignments).mean() >= 0.9
    assert ((features - centroids[assignments]) ** 2).sum() <= 0.55 * (
        features**2
    ).sum()
    assert_same_rows(accounts.segments(data.pages.repartition(3)), segment_rows)


@pytest.mark.query("learned_revert_risk")
def test_every_held_out_edit_has_risk_score_and_label(result, folder):
    sql = """SELECT p_id, position, r_id, coalesce(lag(r_sha1) OVER w = lead(r_sha1) OVER w
            AND r_sha1 IS DISTINCT FROM lag(r_sha1) OVER w, false)
        FROM revisions WINDOW w AS (PARTITION BY p_id ORDER BY position)
        QUALIFY position > 1 AND year(edited_at) >= 2019"""
    predictions = to_tuples(result)
    assert_same_rows([row[:4] for row in predictions], _query_revisions(folder, sql))
    assert all(0 <= row[4] <= 1 for row in predictions)


def test_revert_model_meets_auc_threshold_without_temporal_leakage(data):
    predictions = reverts.predict_revert_risk(data.pages).rows.collect()
    scores_by_class = [
        [row.risk for row in predictions if row.was_undone == label]
        for label in (True, False)
    ]
    assert _compute_roc_auc(*scores_by_class) >= 0.75

    is_held_out_sql = (
        "get(p_revisions.r_timestamp, size(p_revisions) - {}) RLIKE '^20(19|20)'"
    )
    length_sql = f"size(p_revisions) - IF({is_held_out_sql.format(1)} AND {is_held_out_sql.format(2)}, 1, 0)"
    truncated_pages = data.pages.withColumn(
        "p_revisions", F.expr(f"slice(p_revisions, 1, {length_sql})")
    )
    rerun_predictions = set(
        reverts.predict_revert_risk(truncated_pages)
        .rows.select("p_id", "position", "risk")
        .collect()
    )
    assert rerun_predictions < {
        (row.p_id, row.position, row.risk) for row in predictions
    }


@pytest.mark.query("learned_article_suggestions")
def test_every_account_gets_expected_number_of_new_articles(result, folder):
    past, _ = _split_articles_by_period(folder)
    candidates = set().union(*past.values())
    recommendations = _lists(result)
    assert recommendations.keys() <= past.keys()
    for name, edited in past.items():
        assert set(recommendations[name]) <= candidates - edited
        assert len(recommendations[name]) == min(10, len(candidates - edited))


def test_article_recommendations_beat_popularity_baseline_without_temporal_leakage(
    data,
):
    past, future = _split_articles_by_period(data.path)
    editor_counts = Counter(p_id for edited in past.values() for p_id in edited)
    popular_ids = sorted(editor_counts, key=lambda p_id: (-editor_counts[p_id], p_id))
    model = suggestions.recommend_articles(data.pages, data.links)
    hits = sum(
        len(future[name] & set(recommended))
        for name, recommended in _lists(model.rows).items()
    )
    baseline_hits = sum(
        len(
            future[name].intersection(
                [p_id for p_id in popular_ids if p_id not in edited][:10]
            )
        )
        for name, edited in past.items()
    )
    assert hits > baseline_hits and model.quality == {
        "hits": hits,
        "baseline_hits": baseline_hits,
    }

    past_revisions = F.filter(
        "p_revisions", lambda revision: revision["r_timestamp"] < "2019"
    )
    retrained = suggestions.recommend_articles(
        data.pages.withColumn("p_revisions", past_revisions), data.links
    )
    assert_same_rows(retrained.rows, model.rows)


@pytest.mark.query("learned_link_suggestions")
def test_link_recommendations_exclude_existing_links_and_self_loops(result, folder):
    graph = ReferenceGraph.of(folder)
    candidate_counts = {
        src: len(graph.after) - len(successors) - 1
        for src, successors in graph.after.items()
        if successors
    }
    assert _lists(result).keys() == {
        src for src in candidate_counts if candidate_counts[src]
    }
    for src, targets in _lists(result).items():
        assert len(targets) == min(10, candidate_counts[src])
        assert all(
            dst in graph.after and dst not in graph.after[src] | {src}
            for dst in targets
        )


def test_candidate_generation_does_not_leak_held_out_links(data):
    graph = link_graph(data.pages, data.links)
    candidates = suggestions._link_candidates(graph.nodes, Edges(graph.edges), 10)
    unrelated_candidates = candidates.filter("links_back = 0 AND same_subject = 0")
    assert (
        unrelated_candidates.agg(F.avg(F.col("is_hidden").cast("int"))).first()[0]
        < 0.05
    )


def test_link_recommendations_predict_future_links_without_feed_leakage(data):
    feed = data.table("link_feed")
    model = suggestions.recommend_links(data.pages, data.links, feed)
    recommendations = _lists(model.rows)
    future_edges = _get_future_edges(data.path, ReferenceGraph.of(data.path))
    recall = np.mean([dst in recommendations[src] for src, dst in future_edges])
    assert recall >= 0.15 and model.quality["share_found"] == pytest.approx(recall)
    retrained = suggestions.recommend_links(
        data.pages, data.links.repartition(3), feed.limit(0)
    )
    assert_same_rows(retrained.rows, model.rows)


@pytest.mark.query("learned_page_vectors")
def test_every_page_gets_a_unit_vector(result, folder):
    embeddings = to_tuples(result)
    assert sorted(p_id for p_id, _ in embeddings) == ReferenceGraph.of(folder).nodes
    assert all(
        np.linalg.norm(vector) == pytest.approx(1, abs=1e-4) for _, vector in embeddings
    )


def test_embedding_similarity_predicts_future_links(data):
    embeddings = subjects.embed_pages(data.pages, data.links)
    vectors = {p_id: np.array(vector) for p_id, vector in embeddings.collect()}
    sources, targets = zip(*_get_future_edges(data.path, ReferenceGraph.of(data.path)))
    shuffled_targets = np.random.default_rng(0).permutation(targets)
    similarities = [
        [vectors[a] @ vectors[b] for a, b in zip(sources, dst_ids)]
        for dst_ids in (targets, shuffled_targets)
    ]
    assert _compute_roc_auc(*similarities) >= 0.65

    sql = f", {single_topic_cte(NARROW)}, {members()} SELECT p_id, routes FROM members"
    topic_routes = dict(_query_revisions(data.path, sql))
    centroid = np.mean(
        [vectors[p_id] for p_id, routes in topic_routes.items() if "seed" in routes],
        axis=0,
    )
    nearest_ids = sorted(
        vectors.keys() - topic_routes.keys(), key=lambda p_id: -vectors[p_id] @ centroid
    )[:10]
    similar_pages = subjects.find_similar_pages(
        embeddings, data.pages, data.links, NARROW, rows=10
    )
    assert_same_rows(
        similar_pages.select("rank", "p_id"), enumerate(nearest_ids, start=1)
    )


@pytest.mark.query("learned_topic_widening")
def test_topic_expansion_excludes_existing_members(result, folder):
    member_ids = set(run_sql(folder, TOPIC_PAGE_SET)["p_id"].to_pylist())
    non_member_ids = set(ReferenceGraph.of(folder).nodes) - member_ids
    assert set(result["p_id"].to_pylist()) <= non_member_ids
    assert sorted(result["rank"].to_pylist()) == list(
        range(1, min(50, len(non_member_ids)) + 1)
    )


@pytest.mark.query("learned_topic_discovery")
def test_discovered_keywords_can_be_used_as_topics(result, folder):
    titles = [page["p_title"].lower() for page in read_rows(folder, "page_history")]
    discovered = to_tuples(result)
    _lists([row[:3] for row in discovered])
    for _, _, keyword, keyword_pages, topic_pages, _ in discovered:
        assert (
            2
            <= keyword_pages
            <= min(topic_pages, sum(keyword in title for title in titles))
        )


def test_topic_discovery_recalls_requested_topics(data):
    pages = read_rows(data.path, "page_history")
    document_frequency = Counter(
        word for page in pages for word in set(page["p_title"].lower().split())
    )
    requested = {
        row.keyword
        for row in data.topics.collect()
        if document_frequency[row.keyword] >= 3
    }
    discovered = {
        row.keyword
        for row in subjects.discover_topics(data.pages, data.links).collect()
    }
    assert len(requested) >= 10 and len(requested & discovered) >= 0.8 * len(requested)


def test_topic_discovery_supports_two_character_keywords(spark):
    titles = [f"{word} {n}{word}" for word in ("霧鈴", "jazz") for n in range(6)]
    pages = create_dataframe(
        spark, "page_history", [page(n, title) for n, title in enumerate(titles)]
    )
    discovered = subjects.discover_topics(
        pages, create_dataframe(spark, "page_link", [])
    )
    assert {row.keyword for row in discovered.collect()} == {"霧鈴", "jazz"}


def test_topic_discovery_does_not_reshuffle_edges_between_passes(
    spark, community_passes
):
    titles = [f"{word} {n}{word}" for word in ("folk", "jazz") for n in range(6)]
    pages = create_dataframe(
        spark, "page_history", [page(n, title) for n, title in enumerate(titles)]
    )
    discovered = subjects.discover_topics(
        pages, create_dataframe(spark, "page_link", [])
    )
    assert {row.keyword for row in discovered.collect()} == {"folk", "jazz"}
    assert len(community_passes) > 4 and not any(
        "dst" in pass_input for pass_input in community_passes
    )


def test_top_pages_lookup_avoids_shuffle_by_rank(spark, as_if_huge, capsys):
    pages = spark.range(100).selectExpr(
        "id % 2 AS subject", "id AS node", "100 - id AS popularity"
    )
    requests = spark.range(1, 60).selectExpr("id % 2 AS subject", "id AS depth")
    actual = suggestions._top_pages_by_subject(pages, requests).select("depth", "node")
    expected = [
        (depth, n) for depth in range(1, 60) for n in range(depth % 2, 100, 2)[:depth]
    ]
    assert_same_rows(actual, expected)
    actual.explain()
    assert "hashpartitioning(place" not in capsys.readouterr().out


def test_article_candidates_keep_only_top_unedited_articles(spark):
    scored_articles = spark.range(200).selectExpr(
        "'a' AS name",
        "id % 100 AS node",
        "double(id) AS score",
        "100 - id % 100 AS popularity",
    )
    past_edits = create_dataframe(
        spark, "name string, node bigint", [("a", 0), ("a", 98), ("a", 500)]
    )
    expected = [("a", node, 100.0 + node, 100 - node) for node in (1, 2, 97, 99)]
    assert_same_rows(
        suggestions._article_candidates(scored_articles, past_edits, 2), expected
    )


@pytest.mark.parametrize("has_hubs", [False, True])
def test_vectors_are_replicated_per_block_not_per_edge(spark, request, has_hubs):
    if has_hubs:
        request.getfixturevalue("as_if_huge")
    pairs = [
        (src, dst)
        for src in range(60)
        for dst in {0, *((src + n) % 60 for n in range(5))}
    ]
    with BlockedAdjacency(
        Edges(create_dataframe(spark, "src long, dst long", pairs)), 60
    ) as blocks:
        messages = blocks.deliver(
            spark.range(60).selectExpr("id AS node", "id * id AS x")
        )
        assert messages.count() <= 4 * 60 < len(pairs)
        expected = [
            (n, sum(src * src for src, dst in pairs if dst == n)) for n in range(60)
        ]
        assert_same_rows(blocks.totals(messages, F.sum("x").alias("x")), expected)


def test_similarity_search_uses_bloom_filter_for_anti_join(spark, as_if_huge, capsys):
    pages = create_dataframe(
        spark, "page_history", [page(n, f"p{n}" if n else "jazz") for n in range(9)]
    )
    vectors = spark.range(9).selectExpr(
        "id AS p_id", "array(float(1 - id / 8)) AS vector"
    )
    similar_pages = subjects.find_similar_pages(
        vectors, pages, create_dataframe(spark, "page_link", []), "jazz", rows=2
    )
    assert_same_rows(similar_pages, [(1, 1, "p1", 0.875), (2, 2, "p2", 0.75)])
    similar_pages.explain()
    assert any(
        "LeftAnti" in line and "_bits" in line
        for line in capsys.readouterr().out.splitlines()
    )
