"""CTEs shared by the ``*_sql`` modules. Each input table is exposed as a view of the same name."""

from __future__ import annotations

from inktrail.queries.defaults import BROAD_TOPIC, NARROW_TOPIC
from inktrail.sources.schemas import REVISION

BROAD = BROAD_TOPIC.lower()
NARROW = NARROW_TOPIC.lower()

ORDER_BY_COUNT = "ORDER BY count DESC, name NULLS LAST, id NULLS LAST, ip NULLS LAST"

REVISION_FIELD_ARRAYS = ", ".join(
    f"[r.{name} FOR r IN p_revisions] AS {name}" for name in REVISION.names
)


def parse_timestamp_sql(column: str) -> str:
    """Build SQL that parses ``column`` as a timestamp, yielding null for invalid values."""
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ"
    return f"""CASE WHEN regexp_full_match({column}, '{pattern}') AND NOT starts_with({column}, '0000')
        THEN try_strptime({column}, '%Y-%m-%dT%H:%M:%SZ') END"""


_TYPED_FIELDS = f"""
    r_contributor.r_username AS name, r_contributor.r_contributor_id AS id,
    r_contributor.r_contributor_ip AS ip, {parse_timestamp_sql("r_timestamp")} AS edited_at,
    CASE WHEN r_text.r_text_bytes >= 0 THEN r_text.r_text_bytes END AS size
"""

REVISIONS = f"""revisions AS (
    SELECT *, size - lag(size, 1, 0) OVER (PARTITION BY p_id ORDER BY position) AS size_change
    FROM (
        SELECT *, {_TYPED_FIELDS}
        FROM (
            SELECT p_id, p_title, p_namespace, position::INT AS position, revision.*
            FROM (
                SELECT p_id, p_title, p_namespace, unnest(p_revisions) AS revision,
                    generate_subscripts(p_revisions, 1) AS position
                FROM page_history))))"""

FEED_EDITS = (
    f"edits AS (SELECT *, {_TYPED_FIELDS} FROM (SELECT DISTINCT * FROM revision_feed))"
)

LINK_JOIN_CONDITION = """pl_namespace = target.p_namespace AND replace(pl_title, '_', ' ') = CASE
    WHEN target.p_namespace = 0 THEN target.p_title
    ELSE regexp_replace(target.p_title, '^[^:]*:', '') END"""

EDGES = f"""edges AS (
    SELECT pl_from AS src, target.p_id AS dst, count(*) AS link_rows
    FROM page_link JOIN page_history target ON {LINK_JOIN_CONDITION}
    WHERE pl_from <> target.p_id AND pl_from IN (SELECT p_id FROM page_history)
    GROUP BY ALL)"""

VALID_TOPICS = """topics AS (
    SELECT topic_id, lower(keyword) AS keyword FROM topic_list WHERE keyword > '')"""


def single_topic_cte(keyword: str) -> str:
    """Build a ``topics`` CTE containing a single keyword."""
    return f"topics AS (SELECT 0 AS topic_id, '{keyword}' AS keyword)"


def members(
    name: str = "members", pages: str = "page_history", links: str = "page_link"
) -> str:
    """Build a CTE listing the pages of each topic in ``topics`` and the routes they matched by."""
    return f"""{name} AS (
        SELECT topic_id, p_id, list(DISTINCT route) AS routes
        FROM (
            SELECT topic_id, p_id, 'seed' AS route
            FROM topics JOIN {pages} ON contains(lower(p_title), keyword)
            UNION ALL
            SELECT topic_id, target.p_id, 'outbound'
            FROM topics JOIN {pages} seed ON contains(lower(seed.p_title), keyword)
            JOIN {links} ON pl_from = seed.p_id JOIN {pages} target ON {LINK_JOIN_CONDITION}
            UNION ALL
            SELECT topic_id, p_id, 'inbound'
            FROM topics JOIN {links} ON contains(lower(replace(pl_title, '_', ' ')), keyword)
            JOIN {pages} ON p_id = pl_from)
        GROUP BY ALL)"""


def sessions(edits_cte: str) -> str:
    """Build a query that sessionizes ``edits_cte`` using a 30-minute inactivity gap."""
    return f"""
        SELECT name, id, ip, min(edited_at) AS started_at, max(edited_at) AS ended_at,
            count(*) AS revisions, count(DISTINCT p_id) AS pages
        FROM (
            SELECT *, count_if(opens) OVER (PARTITION BY name, id, ip ORDER BY edited_at) AS number
            FROM (
                SELECT *,
                    coalesce(epoch(edited_at - lag(edited_at) OVER timeline) > 1800, true) AS opens
                FROM {edits_cte}
                WHERE edited_at IS NOT NULL AND coalesce(name, id::TEXT, ip) IS NOT NULL
                WINDOW timeline AS (PARTITION BY name, id, ip ORDER BY edited_at)))
        GROUP BY name, id, ip, number"""


MERGED_LINKS = """merged_links AS (
    SELECT pl_from, pl_namespace, pl_title, pl_from_namespace
    FROM (
        SELECT * FROM link_feed WHERE change_kind IN ('add', 'remove')
        UNION ALL BY NAME SELECT *, 'add' AS change_kind FROM page_link)
    QUALIFY change_kind = 'add' AND 1 = row_number() OVER (
        PARTITION BY pl_from, pl_namespace, pl_title
        ORDER BY changed_at DESC NULLS LAST, change_id DESC, pl_from_namespace))"""

MERGED_PAGES = f"""delivered AS (
    SELECT DISTINCT p_id, p_title, p_namespace, r_id,
        struct_pack({", ".join(REVISION.names)}) AS new
    FROM revision_feed),
deliveries AS (
    SELECT p_id, list(new) AS every, list(new ORDER BY r_id) FILTER (is_new) AS appended,
        arg_max(p_title, r_id) FILTER (is_new) AS new_title,
        arg_max(p_namespace, r_id) FILTER (is_new) AS new_namespace
    FROM (
        SELECT delivered.*, list_contains([r.r_id FOR r IN p_revisions], r_id) IS NOT TRUE AS is_new
        FROM delivered LEFT JOIN page_history USING (p_id))
    GROUP BY p_id),
merged_pages AS (
    SELECT p_id, coalesce(new_title, p_title) AS p_title,
        coalesce(new_namespace, p_namespace) AS p_namespace,
        list_concat(
            [coalesce([n FOR n IN every IF n.r_id = r.r_id][1], r) FOR r IN p_revisions], appended
        ) AS p_revisions
    FROM page_history FULL JOIN deliveries USING (p_id))"""
