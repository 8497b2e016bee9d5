"""Test iterative graph jobs against reference algorithms on wiki data and edge-case graphs."""

from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from inktrail.graph import clustering, components, paths, shards, walks
from inktrail.graph.structure import Graph
from inktrail.plans.links import link_graph
from inktrail.queries import network, topics
from inktrail.queries.defaults import NARROW_TOPIC
from inktrail.scratch import stage
from inktrail.sources.data_folder import DataFolder
from tests.support.compare import assert_same_rows, check_each, to_tuples
from tests.support.plain_graph import ReferenceGraph
from tests.support.rows import create_dataframe, read_rows


def _seeds(folder):
    pages = read_rows(folder, "page_history")
    return [page["p_id"] for page in pages if NARROW_TOPIC in page["p_title"].lower()]


def _build_sample_graphs():
    rng = Random(5)
    shuffled = rng.sample(range(-100, 300), 400)
    pairs = [(n, n ^ 1) for n in range(40)]
    return {
        "long chain": ReferenceGraph(range(400), pairwise(range(400))),
        "long ring": ReferenceGraph(shuffled, pairwise([*shuffled, shuffled[0]])),
        "two-way series": ReferenceGraph(
            range(600), pairwise([*range(599), *range(599, -1, -1)])
        ),
        "chain of cycles": ReferenceGraph(range(41), [*pairs, *pairwise(range(41))]),
        "hub into a chain": ReferenceGraph(
            range(300), [*((n, 0) for n in range(40, 300)), *pairwise(range(40))]
        ),
        "sparse": ReferenceGraph(
            range(150), [(rng.randrange(150), rng.randrange(150)) for _ in range(230)]
        ),
    }


@pytest.fixture
def shapes(spark):
    """Map each sample graph's name to its reference graph and DataFrame-backed graph."""

    def to_spark_graph(reference):
        nodes = create_dataframe(
            spark, "node bigint", [(node,) for node in reference.nodes]
        )
        return Graph(
            nodes, create_dataframe(spark, "src bigint, dst bigint", reference.edges)
        )

    return {
        name: (reference, to_spark_graph(reference))
        for name, reference in _build_sample_graphs().items()
    }


@pytest.mark.query("link_components")
def test_connected_components(result, folder):
    assert_same_rows(result, ReferenceGraph.of(folder).components())


def test_connected_components_on_sample_graphs(shapes):
    def check(reference, graph):
        assert_same_rows(components.connected_components(graph), reference.components())

    check_each(check, shapes)


@pytest.mark.query("link_strong_components")
def test_strong_components(result, folder):
    expected = ReferenceGraph.of(folder).strong_components()
    assert_same_rows(result, expected)


def test_strong_components_on_sample_graphs(shapes):
    def check(reference, graph):
        assert_same_rows(
            components.strong_components(graph), reference.strong_components()
        )

    check_each(check, shapes)


@pytest.mark.query("topic_link_distance")
def test_distances(result, folder):
    expected = ReferenceGraph.of(folder).distances(_seeds(folder))
    assert_same_rows(result, expected)


def test_distances_on_sample_graphs(shapes):
    def check(reference, graph):
        actual = paths.distances(graph, graph.nodes.filter("node IN (0, 2, 6)"))
        assert_same_rows(actual, reference.distances([0, 2, 6]))

    check_each(check, shapes)


@pytest.mark.query("page_rank")
def test_page_rank_is_within_one_percent(result, folder):
    reference = ReferenceGraph.of(folder)
    scores = dict(zip(*result.to_pydict().values()))
    assert scores == pytest.approx(reference.walk_shares(reference.nodes), rel=0.01)
    assert sum(scores.values()) == pytest.approx(1 if scores else 0)


def test_page_rank_on_sample_graphs(shapes):
    def check(reference, graph):
        expected = reference.walk_shares(reference.nodes)
        assert dict(walks.page_rank(graph).collect()) == pytest.approx(
            expected, rel=0.01
        )

    check_each(check, shapes)


def test_personalised_page_rank_on_sample_graphs(shapes):
    def check(reference, graph):
        expected = reference.walk_shares([1])
        scores = walks.personalised_page_rank(
            graph, graph.nodes.filter("node = 1")
        ).collect()
        assert len(scores) == len(expected)
        assert sum(abs(score - expected[node]) for node, score in scores) <= 0.002

    check_each(check, shapes)


def test_link_graph_deduplicates_pages(spark, odd_folder):
    data = DataFolder(spark, odd_folder)
    reference = ReferenceGraph.of(odd_folder)
    graph = link_graph(data.pages.unionByName(data.pages), data.links)
    assert_same_rows(graph.nodes, [(node,) for node in reference.nodes])
    assert_same_rows(graph.edges, reference.edges)


@pytest.mark.query("topic_walk_experts")
def test_walk_experts(result, folder):
    page_scores = ReferenceGraph.of(folder).walk_shares(_seeds(folder))
    expected = Counter()
    for page in read_rows(folder, "page_history"):
        for revision in page["p_revisions"]:
            contributor = tuple(revision["r_contributor"].values())
            expected[contributor] += page_scores[page["p_id"]] / len(
                page["p_revisions"]
            )
    actual = {row[:3]: row[3] for row in to_tuples(result)}
    assert actual.keys() == expected.keys()
    assert (
        sum(
            abs(actual[contributor] - expected[contributor]) for contributor in expected
        )
        <= 0.002
    )


def test_topic_without_seeds_has_no_reachable_pages(spark, odd_folder):
    assert topics.topic_link_distance(spark, odd_folder, "no such title").isEmpty()
    scores = topics.topic_walk_experts(spark, odd_folder, "no such title").collect()
    assert {row.score for row in scores} == {0}


def test_pointer_resolution_handles_long_chains_and_cycles(spark):
    chain = [(n, n + 1, n < 499) for n in range(500)]
    cycle = [(1000 + n, 1000 + (n + 1) % 70, True) for n in range(70)] + [
        (2000, 1003, True)
    ]
    pointers = create_dataframe(
        spark, "node long, target long, is_open boolean", chain + cycle
    )
    resolved = paths.resolve_pointer_chains(pointers)
    assert_same_rows(
        resolved.filter("NOT is_open"), [(n, 500, False, 500 - n) for n in range(500)]
    )
    assert resolved.filter("is_open").count() == len(cycle)


@pytest.mark.query("link_communities")
def test_communities_partition_connected_components(result, folder):
    reference = ReferenceGraph.of(folder)
    actual = to_tuples(result)
    component_by_node = {
        node: component_id for node, component_id, _ in reference.components()
    }
    sizes = Counter(community for _, community, _ in actual)
    assert sorted(node for node, _, _ in actual) == reference.nodes
    assert {node for node, community, _ in actual if node == community} == set(sizes)
    for node, community, size in actual:
        assert community <= node and size == sizes[community]
        assert component_by_node[node] == component_by_node[community]


def test_communities_have_high_modularity_and_are_deterministic(
    spark, sample_folder, settings
):
    communities = to_tuples(network.link_communities(spark, sample_folder))
    assert (
        ReferenceGraph.of(sample_folder).modularity(
            {row[0]: row[1] for row in communities}
        )
        >= 0.5
    )
    settings(
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"}
    )
    assert_same_rows(network.link_communities(spark, sample_folder), communities)


def test_lower_tolerance_improves_community_modularity(spark, sample_folder):
    data = DataFolder(spark, sample_folder)
    reference = ReferenceGraph.of(sample_folder)
    graph = link_graph(data.pages, data.links)
    coarse_modularity, refined_modularity = (
        reference.modularity(
            {
                row[0]: row[1]
                for row in to_tuples(clustering.detect_communities(graph, tolerance))
            }
        )
        for tolerance in (0.5, 0.001)
    )
    assert coarse_modularity < refined_modularity


def test_graph_queries_can_read_stored_edges(spark, odd_folder, tmp_path):
    network.resolve_links(spark, odd_folder, out=str(tmp_path))
    degrees = network.page_degrees(spark, odd_folder, edges=str(tmp_path))
    assert not any("page_link" in path for path in degrees.inputFiles())
    assert_same_rows(degrees, network.page_degrees(spark, odd_folder))


def test_cliques_joined_by_single_edges_are_separate_communities(spark):
    clique_edges = [(a, b) for a in range(48) for b in range(a) if a // 8 == b // 8]
    edges = create_dataframe(
        spark,
        "src bigint, dst bigint",
        clique_edges + [(n, n + 9) for n in range(0, 40, 8)],
    )
    actual = clustering.detect_communities(Graph(spark.range(48).toDF("node"), edges))
    assert_same_rows(actual, [(n, n // 8 * 8, 8) for n in range(48)])


@pytest.mark.query("approx_link_reach")
def test_reach_estimates(result, folder):
    reference = ReferenceGraph.of(folder)
    estimates = dict(to_tuples(result))
    reachable = {node: {node} for node in reference.nodes}
    for _ in range(3):
        reachable = {
            n: {n}.union(*(reachable[dst] for dst in reference.after[n]))
            for n in reachable
        }
    within_tolerance = [
        abs(estimates[n] - len(nodes)) <= max(2, 0.15 * len(nodes))
        for n, nodes in reachable.items()
    ]
    assert estimates.keys() == reachable.keys() and sum(within_tolerance) >= 0.95 * len(
        within_tolerance
    )
    assert all(
        estimates[node] == 1 for node in reference.nodes if not reference.after[node]
    )


def test_giant_strong_component_is_contracted_before_label_propagation(spark, written):
    component_edges = [
        (n, (n * 7 + step) % 300) for n in range(300) for step in range(1, 8)
    ]
    reference = ReferenceGraph(
        range(305),
        [*component_edges, (5, 300), (300, 301), (301, 300), (302, 9), (7, 303)],
    )
    graph = Graph(
        spark.range(305).toDF("node"),
        create_dataframe(spark, "src long, dst long", reference.edges),
    )
    assert_same_rows(components.strong_components(graph), reference.strong_components())
    assert (
        0
        < max(table.count for table in written if "before" in table.rows.columns)
        <= 10
    )


def test_hub_edges_are_not_reshuffled_between_passes(
    spark, as_if_huge, community_passes
):
    clique_edges = [(a, b) for a in range(30) for b in range(a) if a // 6 == b // 6]
    hub_edges = [(30, n) for n in (*range(6), 6, 12, 18, 24)]
    graph = Graph(
        spark.range(31).toDF("node"),
        create_dataframe(spark, "src long, dst long", clique_edges + hub_edges),
    )
    expected = [(n, n % 30 // 6 * 6, 7 if n % 30 < 6 else 6) for n in range(31)]
    assert_same_rows(clustering.detect_communities(graph), expected)
    assert len(community_passes) > 4 and not any(
        "dst" in pass_input for pass_input in community_passes
    )


def _sum_shuffle_bytes(plan):
    name = plan.getClass().getSimpleName()
    if name == "AdaptiveSparkPlanExec":
        return _sum_shuffle_bytes(plan.executedPlan())
    if name.endswith("QueryStageExec"):
        return _sum_shuffle_bytes(plan.plan())
    node_bytes = (
        plan.longMetric("shuffleBytesWritten").value()
        if name == "ShuffleExchangeExec"
        else 0
    )
    children = plan.children()
    return node_bytes + sum(
        _sum_shuffle_bytes(children.apply(n)) for n in range(children.size())
    )


def test_community_pass_shuffles_less_than_one_byte_per_edge(spark, monkeypatch):
    shuffle_bytes = []

    def stage_and_record_shuffle(df, **metrics):
        df.collect()
        shuffle_bytes.append(
            _sum_shuffle_bytes(df._jdf.queryExecution().executedPlan())
        )
        return stage(df, **metrics)

    monkeypatch.setattr(clustering, "stage", stage_and_record_shuffle)
    pairs = spark.range(600 * 600).selectExpr("id DIV 600 AS src", "id % 600 AS dst")
    edges = pairs.filter("src < dst AND pmod(hash(src, dst), 2) = 0")
    assert (
        clustering.detect_communities(
            Graph(spark.range(600).toDF("node"), edges), 2
        ).count()
        == 600
    )
    assert len(shuffle_bytes) > 4 and 0 < max(shuffle_bytes) < edges.count()


def test_communities_are_independent_of_sharding_and_hub_handling(
    spark, monkeypatch, request
):
    rng = Random(3)
    ids = [-(2**63), 2**63 - 1, *(rng.randrange(-(2**63), 2**63) for _ in range(38))]
    pairs = {tuple(rng.sample(ids[:36], 2)) for _ in range(60)}
    pairs |= {(hub, node) for hub in ids[:2] for node in ids[:20] if node != hub}
    nodes = create_dataframe(spark, "node long", [(node,) for node in ids])
    graph = Graph(nodes, create_dataframe(spark, "src long, dst long", sorted(pairs)))
    expected = to_tuples(clustering.detect_communities(graph))
    request.getfixturevalue("as_if_huge")
    monkeypatch.setattr(shards, "EDGES_PER_SHARD", 9)
    assert_same_rows(clustering.detect_communities(graph), expected)


def test_message_packing_and_hashing_support_full_bigint_range(spark):
    values = np.array([0, -(2**63), 2**63 - 1, -1, 7, 2**40])
    first, second = shards.pack_messages(
        "pairs", np.array([4, 1, 1, 4, 1, 1]), values, ~values
    )
    assert (first["shard"], second["shard"]) == (1, 4)
    assert shards.unpack_message(first)[0].tolist() == [-(2**63), 2**63 - 1, 7, 2**40]
    assert shards.unpack_message(second).tolist() == [[0, -1], [-1, 0]]
    df = create_dataframe(spark, "id long", [(value,) for value in values.tolist()])
    hashes = zip(values.tolist(), shards.xxhash64(values).tolist(), strict=True)
    assert_same_rows(df.selectExpr("id", "xxhash64(id)"), list(hashes))
