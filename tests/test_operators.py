"""Test operators against brute force on skewed input, on both small- and large-data code paths."""

from collections import Counter, defaultdict
from itertools import combinations, permutations
from random import Random

import pytest
from pyspark.sql import functions as F

from inktrail.operators import overlap, ranking, selective, skew, top_sums
from inktrail.operators.keywords import KeywordMatcher
from inktrail.scratch import stage
from tests.support.compare import assert_same_rows
from tests.support.rows import create_dataframe


@pytest.fixture(params=["plain", "as-if-huge"])
def either_path(request):
    if request.param == "as-if-huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture
def sets():
    """Map each member to its set of groups, with skewed group sizes and some duplicate sets."""
    rng = Random(3)
    group_sets = [
        {group for group in range(40) if rng.random() < 2.5 / (group + 3)}
        for _ in range(70)
    ]
    return dict(enumerate(group_sets + group_sets[:8] * 4))


@pytest.fixture
def memberships(spark, sets):
    pairs = [(member, group) for member, groups in sets.items() for group in groups]
    return create_dataframe(spark, "member bigint, group bigint", pairs)


@pytest.mark.parametrize("min_shared", [1, 2, 4])
def test_overlapping_pairs(either_path, sets, memberships, min_shared):
    overlap_counts = [(a, b, len(sets[a] & sets[b])) for a, b in combinations(sets, 2)]
    expected = [pair for pair in overlap_counts if pair[2] >= min_shared]
    assert_same_rows(overlap.overlapping_pairs(memberships, min_shared), expected)


@pytest.mark.parametrize("max_giants", [1, 3, 64])
def test_top_partners_by_overlap(
    either_path, sets, memberships, monkeypatch, max_giants
):
    monkeypatch.setattr(overlap, "_MAX_GIANTS", max_giants)
    partners = defaultdict(list)
    for a, b in permutations(sets, 2):
        if len(sets[a] & sets[b]) >= 2:
            partners[a].append((-len(sets[a] & sets[b]), b))
    expected = [
        (member, rank, partner, -negated_overlap)
        for member, candidates in partners.items()
        for rank, (negated_overlap, partner) in enumerate(
            sorted(candidates)[:4], start=1
        )
    ]
    assert_same_rows(
        overlap.top_partners_by_overlap(memberships, min_shared=2, limit=4), expected
    )


@pytest.mark.parametrize("threshold", [0.3, 0.5, 1.0])
def test_similar_members(either_path, sets, memberships, threshold):
    expected = [
        (a, b, len(sets[a] & sets[b]), jaccard)
        for a, b in combinations(
            [member for member in sets if len(sets[member]) >= 2], 2
        )
        if (jaccard := len(sets[a] & sets[b]) / len(sets[a] | sets[b])) >= threshold
    ]
    assert_same_rows(
        overlap.similar_members(memberships, threshold, min_groups=2), expected
    )


def test_large_groups_are_not_expanded_into_pairs(spark):
    """Two groups contain all 200,000 members; enumerating their 2e10 pairs would take hours."""
    groups_expr = "stack(3, -1L, -2L, id DIV 2) AS group"
    memberships = spark.range(200_000).selectExpr("id AS member", groups_expr)
    assert overlap.overlapping_pairs(memberships, min_shared=3).count() == 100_000
    top_partners = overlap.top_partners_by_overlap(memberships, min_shared=2, limit=2)
    assert_same_rows(
        top_partners.filter("member = 777"), [(777, 1, 776, 3), (777, 2, 0, 2)]
    )


def test_members_sharing_only_large_groups_are_not_compared(spark):
    """All 200,000 members share three of five groups, too few to meet the Jaccard threshold."""
    groups_expr = "stack(5, -1L, -2L, -3L, id DIV 2, 1000000 + id) AS group"
    similar_pairs = overlap.similar_members(
        spark.range(200_000).selectExpr("id AS member", groups_expr), 0.6
    )
    assert_same_rows(
        similar_pairs.groupBy("shared", "jaccard").count(), [(4, 4 / 6, 100_000)]
    )


@pytest.mark.parametrize("head", [3, 8])
def test_top_k_sums_are_exact_for_skewed_and_uniform_counts(spark, monkeypatch, head):
    monkeypatch.setattr(top_sums, "HEAD_ENTRIES", head)
    rng = Random(head)
    lists = [
        Counter(
            {item: 1 + n % 4 * 9 // rank for rank, item in enumerate(items, start=1)}
        )
        for n in range(200)
        for items in [rng.sample(range(150), rng.choice([2, 10, 100]))]
    ]
    requested_lists = {
        requester: rng.sample(range(200), 1 + requester % 9) for requester in range(400)
    }
    expected = [
        (requester, rank, item, sums[item])
        for requester, list_ids in requested_lists.items()
        for sums in [sum((lists[n] for n in list_ids), Counter())]
        for rank, item in enumerate(
            sorted(sums, key=lambda item: (-sums[item], item))[:3], start=1
        )
    ]
    requests = create_dataframe(
        spark,
        "asker int, list int",
        [(r, n) for r in requested_lists for n in requested_lists[r]],
    )
    entries = [
        (n, *entry) for n, counts in enumerate(lists) for entry in counts.items()
    ]
    entries = create_dataframe(spark, "list int, item int, count bigint", entries)
    assert_same_rows(top_sums.top_k_sums(requests, entries, ["item"], 3), expected)


def test_long_lists_are_not_replicated_per_requester(spark):
    """20,000 requesters each use two of 200 lists of 10,000 items; a naive join yields 4e8 rows."""
    requests = spark.range(20_000).selectExpr(
        "id AS asker", "stack(2, id % 100, 100 + id % 100) list"
    )
    entries = spark.range(2_000_000).selectExpr(
        "id % 200 AS list", "id DIV 200 AS item"
    )
    entries = entries.selectExpr("*", "1 + 1000 DIV (item + 1) AS count")
    actual = (
        top_sums.top_k_sums(requests, entries, ["item"], 2)
        .groupBy("rank", "item")
        .sum("count")
    )
    assert_same_rows(actual, [(1, 0, 20_000 * 2002), (2, 1, 20_000 * 1002)])


def test_matches_keywords_across_multiple_blocks(spark, either_path):
    keywords = [*map(str, range(140)), "7", "É", "'", "\\", "", None]
    texts = ["", "0", "63 64", "127128", "139", "l'été\\"]
    matcher = KeywordMatcher(
        create_dataframe(
            spark, "topic_id bigint, keyword string", list(enumerate(keywords))
        )
    )
    marked_df = matcher.mark(
        create_dataframe(spark, "text string", [(text,) for text in texts]), "text"
    )
    expected = [
        (topic_id, text)
        for topic_id, keyword in enumerate(keywords[:-1])
        for text in texts
        if keyword.lower() in text
    ]
    assert_same_rows(matcher.by_topic(marked_df), expected)


def test_selective_joins_match_standard_joins(spark, as_if_huge):
    large_df = spark.range(-900, 900).selectExpr(
        "IF(id % 3 = 0, 0, id) AS a", "string(id % 2) AS b"
    )
    small_df = (
        large_df.filter("a % 20 = 0").distinct().union(spark.sql("SELECT NULL, '0'"))
    )
    join_keys = ["a", "b"]
    assert_same_rows(
        selective.selective_join(large_df, small_df, join_keys),
        large_df.join(small_df, join_keys),
    )
    assert_same_rows(
        selective.filter_by_keys(large_df, small_df, "a"),
        large_df.join(small_df, "a", "semi"),
    )
    assert_same_rows(
        selective.exclude_by_keys(large_df, small_df, "a"),
        large_df.join(small_df, "a", "anti"),
    )


@pytest.mark.parametrize(
    ("threshold", "expected"), [("20k", "bit_or"), ("1m", "BroadcastHash")]
)
def test_selective_join_chooses_bloom_filter_or_broadcast_by_size(
    spark, as_if_huge, settings, capsys, threshold, expected
):
    settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
    large_df = spark.range(100_000).selectExpr("id", "sha2(string(id), 512) AS title")
    selective.selective_join(
        large_df, large_df.filter("id < 1000"), ["id", "title"]
    ).explain()
    plan = capsys.readouterr().out
    assert expected in plan and ("SortMergeJoin" in plan) == (expected == "bit_or")


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark):
    staged_keys = stage(spark.range(0, 200_000, 100))
    filtered_df = selective.apply_bloom_filter(
        spark.range(200_000), staged_keys, ["id"]
    )
    assert (
        filtered_df.filter("id % 100 = 0").count() == 2000
        and filtered_df.count() < 2000 + 0.03 * 200_000
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_standard_join(spark, as_if_huge, how):
    skewed_df = spark.range(300).selectExpr(
        "IF(id % 3 = 0, 0, nullif(id % 70, 5)) AS key", "id"
    )
    small_df = spark.range(90).selectExpr("id % 45 AS key", "id AS value")
    assert_same_rows(
        skew.salted_join(skewed_df, small_df, ["key"], how),
        skewed_df.join(small_df, "key", how),
    )


def test_rejects_mismatched_join_key_types(spark, as_if_huge):
    skewed_df = spark.range(300).selectExpr("0 AS id")
    small_df = spark.range(90)
    for join in (skew.salted_join, selective.selective_join):
        with pytest.raises(TypeError, match="differ in type"):
            join(skewed_df, small_df, ["id"])


def test_hot_key_is_spread_across_partitions(spark, as_if_huge, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    df = spark.range(3000).selectExpr("IF(id % 3 = 0, 0, id) AS key", "id")
    totals = skew.with_group_aggregates(df, ["key"], F.count("*").alias("size"))
    partition_counts = (
        totals.groupBy(F.spark_partition_id())
        .agg(F.count_if(F.col("size") == 1000))
        .collect()
    )
    assert (
        sum(count for _, count in partition_counts) == 1000
        and max(count for _, count in partition_counts) < 300
    )


def test_all_hot_keys_are_salted_regardless_of_count(spark, as_if_huge):
    df = spark.range(30_000).selectExpr("id % 1500 AS key", "id")
    salted_df = skew.find_hot_keys(df, ["key"]).dealt(df, ["key"], "salt")
    salt_counts = salted_df.groupBy("key").agg(F.count_distinct("salt").alias("salts"))
    assert salt_counts.filter("salts > 1").count() == 1500


def test_split_separates_hot_key_rows(spark, as_if_huge):
    df = spark.range(300).selectExpr("IF(id % 3 = 0, 0, id) AS key")
    hot_df, remaining_df = skew.find_hot_keys(df, ["key"]).split(df, ["key"])
    assert_same_rows(hot_df, df.filter("key = 0"))
    assert_same_rows(remaining_df, df.filter("key > 0"))


def test_duplicate_hot_key_rows_are_spread_across_salts(spark, as_if_huge):
    df = spark.range(800, numPartitions=8).selectExpr("0 AS key")
    salted_df = skew.find_hot_keys(df, ["key"]).dealt(df, ["key"], "salt")
    assert salted_df.distinct().count() > 4


def test_rows_are_numbered_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    numbered_df = ranking.with_row_number(
        spark.range(5000).repartition(7), [F.desc("id")], "number"
    )
    assert len(numbered_df.inputFiles()) > 1
    assert_same_rows(numbered_df, [(5000 - n, n) for n in range(5000)])


def test_top_k_sums_prunes_candidates_before_staging(spark, written):
    requests = spark.range(500).selectExpr(
        "id AS asker", "stack(2, id % 5, 5 + id % 5) AS list"
    )
    entries = spark.range(400).selectExpr(
        "id % 10 list", "id item", "1000 DIV (id DIV 10 + 1) count"
    )
    actual = top_sums.top_k_sums(requests, entries, ["item"], 2)
    assert_same_rows(
        actual, [(r, n + 1, r % 5 + 5 * n, 1000) for r in range(500) for n in (0, 1)]
    )
    assert max(table.count for table in written) <= 1000
