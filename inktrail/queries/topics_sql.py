"""SQL equivalents of the ``topics`` queries."""

from inktrail.queries.common_sql import (
    BROAD,
    ORDER_BY_COUNT,
    VALID_TOPICS,
    MERGED_LINKS,
    MERGED_PAGES,
    NARROW,
    REVISIONS,
    members,
    single_topic_cte,
)
from inktrail.queries.weighted_sql import TOPIC_CONTRIBUTOR_COUNTS

_TOPIC_REVISION_CTES = (
    f"{REVISIONS}, {members()}, on_topic AS (FROM members JOIN revisions USING (p_id))"
)
_NARROW_TOPIC_CTES = f"WITH {single_topic_cte(NARROW)}, {_TOPIC_REVISION_CTES}"
_SEED_REVISION_CTES = f"""WITH {VALID_TOPICS}, {REVISIONS},
    on_seeds AS (FROM topics JOIN revisions ON contains(lower(p_title), keyword))"""

TOPIC_PAGE_SET = f"""{_NARROW_TOPIC_CTES}
    SELECT p_id, p_title, 'seed' IN routes AS is_seed, 'outbound' IN routes AS is_outbound,
        'inbound' IN routes AS is_inbound
    FROM members JOIN page_history USING (p_id)"""

TOPIC_EXPERTS = f"""{_NARROW_TOPIC_CTES}
    SELECT row_number() OVER ({ORDER_BY_COUNT})::INT AS rank, *
    FROM (
        SELECT name, id, ip, count(*) AS count, count(DISTINCT p_id) AS pages
        FROM on_topic GROUP BY ALL)"""

TOPIC_LASTING_EXPERTS = f"""{_NARROW_TOPIC_CTES},
    reverts AS (
        SELECT p_id, position AS revert,
            lag(position) OVER (PARTITION BY p_id, r_sha1 ORDER BY position) AS restored
        FROM on_topic WHERE r_sha1 IS NOT NULL QUALIFY restored < revert - 1),
    judged AS (
        SELECT *, EXISTS (
            FROM reverts WHERE p_id = on_topic.p_id AND position BETWEEN restored + 1 AND revert
        ) AS is_fleeting
        FROM on_topic)
    SELECT row_number() OVER ({ORDER_BY_COUNT})::INT AS rank, *
    FROM (
        SELECT name, id, ip, count(*) FILTER (NOT is_fleeting) AS count,
            count(*) FILTER (is_fleeting) AS fleeting
        FROM judged GROUP BY ALL)"""

TOPIC_RANKING_SHIFT = f"""WITH {single_topic_cte(BROAD)}, {_TOPIC_REVISION_CTES},
    totals AS (
        SELECT name, id, ip, sum(weighted)::BIGINT AS original_count,
            sum(once)::BIGINT AS repaired_count
        FROM (
            SELECT name, id, ip, count AS weighted, 0 AS once FROM ({TOPIC_CONTRIBUTOR_COUNTS})
            UNION ALL SELECT name, id, ip, 0, 1 FROM on_topic)
        GROUP BY ALL)
    SELECT *,
        if(original_count > 0, rank() OVER (ORDER BY original_count DESC), NULL)::INT original_rank,
        if(repaired_count > 0, rank() OVER (ORDER BY repaired_count DESC), NULL)::INT repaired_rank
    FROM totals"""

TOPIC_RANKING_REFRESH = f"""{_NARROW_TOPIC_CTES}, {MERGED_PAGES}, {MERGED_LINKS},
    {members("new_members", "merged_pages", "merged_links")}
    SELECT who.r_username AS name, who.r_contributor_id AS id, who.r_contributor_ip AS ip,
        count(*) FILTER (NOT is_after) AS count_before, count(*) FILTER (is_after) AS count_after
    FROM (
        SELECT r_contributor AS who, false AS is_after FROM on_topic
        UNION ALL
        SELECT unnest([r.r_contributor FOR r IN p_revisions]), true
        FROM new_members JOIN merged_pages USING (p_id))
    GROUP BY ALL"""

TOPIC_EXPERTS_BY_YEAR = f"""{_NARROW_TOPIC_CTES}
    SELECT year, row_number() OVER (PARTITION BY year {ORDER_BY_COUNT})::INT AS rank, name, id, ip, count,
        count / sum(count) OVER (PARTITION BY year) AS share
    FROM (
        SELECT year(edited_at)::INT AS year, name, id, ip, count(*) AS count
        FROM on_topic WHERE edited_at IS NOT NULL GROUP BY ALL)
    QUALIFY rank <= 3"""

TOPIC_EXPERTS_BY_BYTES = f"""{_NARROW_TOPIC_CTES}
    SELECT name, id, ip, sum(if(size_change > 0, size_change, 0))::BIGINT AS bytes_added,
        sum(if(size_change < 0, -size_change, 0))::BIGINT AS bytes_removed,
        count(*) - count(size_change) AS unknown_changes
    FROM on_topic GROUP BY ALL"""

TOPIC_SPECIALISTS = f"""{_NARROW_TOPIC_CTES}
    SELECT name, count(topic_id) AS topic_revisions, count(*) AS all_revisions,
        count(topic_id) / count(*) AS focus,
        focus / ((SELECT count(*) FROM on_topic) / (SELECT count(*) FROM revisions)) AS lift
    FROM revisions LEFT JOIN members USING (p_id)
    WHERE name IS NOT NULL GROUP BY name HAVING topic_revisions > 0"""

ALL_TOPICS_EXPERTS = f"""WITH {VALID_TOPICS}, {_TOPIC_REVISION_CTES}
    SELECT topic_id, row_number() OVER (PARTITION BY topic_id {ORDER_BY_COUNT})::INT AS rank,
        name, id, ip, count
    FROM (SELECT topic_id, name, id, ip, count(*) AS count FROM on_topic GROUP BY ALL)
    QUALIFY rank <= 20"""

TOPIC_WILDCARD_MATCHES = """
    WITH titles AS (
        SELECT lower(p_title) AS title, true AS is_page FROM page_history
        UNION ALL SELECT lower(pl_title), false FROM page_link)
    SELECT topic_id,
        count(*) FILTER (is_page AND contains(title, lower(keyword))) AS literal_pages,
        count(*) FILTER (is_page) AS pattern_pages,
        count(*) FILTER (NOT is_page AND contains(title, lower(keyword))) AS literal_links,
        count(*) FILTER (NOT is_page) AS pattern_links
    FROM topic_list LEFT JOIN titles ON title LIKE '%' || lower(keyword) || '%'
    GROUP BY topic_id"""

TOPIC_CONCENTRATION = f"""{_SEED_REVISION_CTES},
    people AS (
        SELECT topic_id, count(*) AS made, row_number() OVER busiest AS place,
            sum(count(*)) OVER busiest AS so_far, count(*) OVER topic AS contributors,
            sum(count(*)) OVER topic::BIGINT AS revisions
        FROM on_seeds GROUP BY topic_id, name, id, ip
        WINDOW topic AS (PARTITION BY topic_id), busiest AS (
            PARTITION BY topic_id ORDER BY count(*) DESC, name, id, ip ROWS UNBOUNDED PRECEDING))
    SELECT topic_id, revisions, contributors, max(made) / revisions AS top_share,
        min(place) FILTER (2 * so_far >= revisions) AS half_count,
        sum(made * (contributors + 1 - 2 * place)) / (contributors * revisions) AS gini
    FROM people GROUP BY topic_id, revisions, contributors"""

TOPIC_CONTRIBUTOR_OVERLAP = f"""{_SEED_REVISION_CTES},
    accounts AS (
        SELECT topic_id, name, count(*) OVER (PARTITION BY topic_id) AS total
        FROM on_seeds WHERE name IS NOT NULL GROUP BY topic_id, name)
    SELECT a.topic_id AS topic_a, b.topic_id AS topic_b, count(*) AS shared,
        count(*) / (a.total + b.total - count(*)) AS jaccard
    FROM accounts a JOIN accounts b ON a.name = b.name AND a.topic_id < b.topic_id
    GROUP BY a.topic_id, b.topic_id, a.total, b.total"""
