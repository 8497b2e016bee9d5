"""The token-group join finds exactly the same links as a brute-force pairwise comparison."""

from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from inktrail.llm import jaccard, token_groups
from inktrail.llm.shingles import Similarity
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    check_and_drop_conflicting_columns,
    words,
)
from tests.support.compare import assert_same_rows


def apply_random_edits(original: list[str], n_edits: int, seed: int) -> list[str]:
    rng, edited = Random(seed), original[:]
    for _ in range(n_edits):
        position = rng.randrange(len(edited))
        edited[position : position + rng.randint(0, 2)] = [f"new{rng.randrange(9999)}"]
    return edited


@pytest.fixture(scope="module")
def rows():
    """Build near-threshold clusters, a transitive chain, boilerplate, duplicates and edge cases."""
    texts = [
        apply_random_edits(words(size, size), variant % 5, size + variant)
        for size in (6, 25, 62, 66, 130, 400)
        for variant in range(14)
    ]
    texts += [words(300, 1)[start : start + 100] for start in range(0, 200, 6)]
    texts += [
        words(80, 2) + words(suffix_len, 3 + suffix_len) for suffix_len in range(1, 30)
    ]
    texts += [
        words(60, 4) + words(suffix_len, 100 * suffix_len + n)
        for suffix_len in (2, 9)
        for n in range(4)
    ]
    texts += [words(60, 4), *(words(60, 5) + words(9, 2000 + n) for n in (0, 1, 2, 2))]
    texts += [["one", "two"], ["ONE", "\tTwo"], ["two", "one"], ["É"], ["é"]]
    Random(0).shuffle(texts)
    return [(n, " ".join(text)) for n, text in enumerate(texts)] + edge_case_rows()


def shingles(text, width):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[n : n + width])
        for n in range(max(len(tokens) - width, 0) + bool(tokens))
    }


def brute_force_clusters(rows, similarity):
    """Return shingle sets, linked row-index pairs, and each row's component as a set of indices."""
    shingle_sets = [shingles(text, similarity.width) for _, text in rows]
    threshold = Fraction(str(similarity.threshold))
    links = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and overlap
        >= threshold * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    components = [{n} for n in range(len(rows))]
    for a, b in links:
        for member in (merged := components[a] | components[b]):
            components[member] = merged
    return shingle_sets, links, components


def lowest_id(rows, members):
    return min((rows[n][0] for n in members if rows[n][0] is not None), default=None)


@pytest.fixture
def small_groups(monkeypatch, as_if_huge):
    monkeypatch.setattr(token_groups, "GROUP_MEMBERS", 3)
    monkeypatch.setattr(token_groups, "_COLUMNS_AT_ONCE", 50)


@pytest.mark.parametrize(
    ("similarity", "scale"),
    [
        (Similarity(4, 0.85), "small_groups"),
        (Similarity(2, 0.5), "spark"),
        (Similarity(3, 1), "spark"),
    ],
)
def test_components_and_link_counts_match_brute_force(
    request, spark, rows, similarity, scale
):
    request.getfixturevalue(scale)
    shingle_sets, links, components = brute_force_clusters(rows, similarity)
    expected = [
        (
            doc_id,
            len(shingle_sets[n]),
            lowest_id(rows, components[n]),
            sum(n in link for link in links),
        )
        for n, (doc_id, _) in enumerate(rows)
    ]
    actual = jaccard.near_duplicates(documents(spark, rows), similarity)
    assert_same_rows(
        actual.select("doc_id", "n_shingles", "component_id", "n_links"), expected
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, rows):
    rows = rows[: -len(edge_case_rows())]
    shingle_sets, links, _ = brute_force_clusters(rows, Similarity())
    members, pairs = jaccard.find_similar_pairs(documents(spark, rows))
    set_id_by_doc = dict(members.collect())
    expected = {
        (
            *sorted((set_id_by_doc[a], set_id_by_doc[b])),
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in links
        if shingle_sets[a] != shingle_sets[b]
    }
    assert_same_rows(
        pairs, [(a, b, overlap, overlap / union) for a, b, overlap, union in expected]
    )


def test_similarity_threshold_is_inclusive(spark):
    numbers = list(map(str, range(200)))
    texts = [numbers[:100], numbers[:85], numbers[100:], numbers[100:184]]
    docs = documents(spark, [(n, " ".join(text)) for n, text in enumerate(texts)])
    actual = jaccard.near_duplicates(docs, Similarity(1, 0.85))
    assert_same_rows(
        actual.select("doc_id", "component_id"), [(0, 0), (1, 0), (2, 2), (3, 3)]
    )


def test_deduplicate_keeps_one_row_per_component(spark, rows):
    docs = documents(spark, rows)
    components = set(map(frozenset, brute_force_clusters(rows, Similarity())[2]))
    expected = [rows[min(members)] for members in components]
    assert_same_rows(
        check_and_drop_conflicting_columns(jaccard.deduplicate(docs), docs), expected
    )


def test_near_duplicates_and_shared_passage_produce_few_group_pairs(spark):
    near_duplicates = [
        apply_random_edits(words(150, 1), 1, seed) for seed in range(3000)
    ]
    shared_passage_texts = [words(90, 2) + words(60, 10 + seed) for seed in range(3000)]
    docs = documents(
        spark,
        [
            (n, " ".join(text))
            for n, text in enumerate(near_duplicates + shared_passage_texts)
        ],
    )
    groups = token_groups.build_groups(
        jaccard._find_candidate_sets(docs, Similarity())[-1], Similarity()
    )
    sizes = [len(group.sets) for group in groups.select("sets").collect()]
    assert (
        sum(sizes) <= len(near_duplicates)
        and max(sizes) < 1.2 * token_groups.GROUP_MEMBERS
    )
    assert token_groups.find_candidate_group_pairs(groups, Similarity()).count() < 100


def test_documents_differing_only_by_unique_suffix_are_compared_once(
    spark, monkeypatch
):
    def check_and_build_groups(representatives, similarity):
        assert representatives.count() == 1
        return token_groups.build_groups(representatives, similarity)

    monkeypatch.setattr(jaccard, "build_groups", check_and_build_groups)
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", f"'{' '.join(words(30, 1))} ' || id text"
    )
    actual = jaccard.near_duplicates(docs).groupBy("component_id", "n_links").count()
    assert_same_rows(actual, [(0, 29_999, 30_000)])


def test_empty_input_returns_no_rows(spark):
    assert jaccard.deduplicate(documents(spark, [])).isEmpty()


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="threshold"):
        Similarity(threshold=0)
