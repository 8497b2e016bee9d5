"""Batch SQL equivalents of the ``streams`` queries, giving final results over the full feeds."""

from inktrail.queries.common_sql import (
    FEED_EDITS,
    NARROW,
    members,
    single_topic_cte,
    sessions,
)

STREAM_REVISIONS_TO_LAKE = f"""WITH {FEED_EDITS}
    SELECT r_id, p_id, p_title, edited_at, name, id, ip, size,
        epoch_us(published_at) - epoch_us(edited_at) > 3600 * 1e6 AS is_late
    FROM edits WHERE edited_at IS NOT NULL"""

STREAM_TOPIC_LEADERBOARD = f"""WITH {FEED_EDITS}, {single_topic_cte(NARROW)}, {members()}
    SELECT name, id, ip, count(*) AS count FROM edits
    WHERE p_id IN (SELECT p_id FROM members) OR contains(lower(p_title), '{NARROW}') GROUP BY ALL"""

STREAM_EDIT_BURSTS = f"""WITH {FEED_EDITS}
    SELECT p_id, time_bucket(INTERVAL 15 MINUTE, edited_at) - to_minutes(back) AS window_start,
        count(*) AS revisions, count(DISTINCT r_contributor) AS contributors
    FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM edits WHERE edited_at IS NOT NULL)
    GROUP BY ALL HAVING revisions >= 5 AND contributors >= 3"""

STREAM_CONTRIBUTOR_SESSIONS = f"WITH {FEED_EDITS} {sessions('edits')}"

STREAM_PAGE_LATEST = f"""WITH {FEED_EDITS}
    SELECT p_id, r_id, p_title, p_namespace, size, count(*) OVER page AS revisions,
        count(DISTINCT p_title) OVER page > 1 AS was_renamed
    FROM edits WINDOW page AS (PARTITION BY p_id) QUALIFY r_id = max(r_id) OVER page"""

STREAM_LINK_ATTRIBUTION = f"""WITH {FEED_EDITS}
    SELECT change_id, change_kind, pl_from, pl_title, r_id, name, id, ip
    FROM link_feed LEFT JOIN edits
        ON p_id = pl_from AND epoch_us(changed_at) - epoch_us(edited_at) BETWEEN 0 AND 300 * 1e6
    WHERE change_kind IN ('add', 'remove')
    QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY edited_at DESC, r_id DESC) = 1"""
