"""SQL equivalents of the ``weighted`` queries, duplicating page rows instead of weighting them."""

from inktrail.queries.common_sql import (
    BROAD,
    ORDER_BY_COUNT,
    NARROW,
    REVISION_FIELD_ARRAYS,
    REVISIONS,
)


def _build_stage_ctes(keyword: str) -> str:
    return f"""WITH {REVISIONS},
    seeds AS (SELECT * FROM page_history WHERE contains(lower(p_title), '{keyword}')),
    leaving AS (SELECT pl_from AS src, pl_title AS dest_title
        FROM page_link JOIN seeds ON p_id = pl_from),
    arriving AS (SELECT pl_from AS src, pl_title AS dest_title
        FROM page_link WHERE contains(lower(pl_title), '{keyword}')),
    outbound AS (SELECT * FROM leaving JOIN page_history ON p_title = dest_title),
    inbound AS (SELECT * FROM arriving JOIN page_history ON p_id = src),
    bag AS (
        SELECT p_id, 'seed' AS route FROM seeds
        UNION ALL SELECT p_id, 'outbound' FROM outbound
        UNION ALL SELECT p_id, 'inbound' FROM inbound),
    counts AS (SELECT name, id, ip, count(*) AS count
        FROM bag JOIN revisions USING (p_id) GROUP BY ALL),
    ranking AS (SELECT row_number() OVER ({ORDER_BY_COUNT})::INT AS rank, * FROM counts)"""


TOPIC_TOP_CONTRIBUTORS = (
    f"{_build_stage_ctes(BROAD)} SELECT * FROM ranking WHERE rank <= 20"
)

TOPIC_PODIUM_FROM_VIEWS = (
    f"{_build_stage_ctes(NARROW)} SELECT * FROM ranking WHERE rank <= 3"
)

TOPIC_SEED_PAGES = f"{_build_stage_ctes(BROAD)} SELECT p_id, p_title, {REVISION_FIELD_ARRAYS} FROM seeds"

TOPIC_OUTBOUND_PAGES = f"""{_build_stage_ctes(BROAD)}
    SELECT src AS seed_id, p_id, p_title, len(p_revisions) AS revisions FROM outbound"""

TOPIC_INBOUND_PAGES = f"""{_build_stage_ctes(BROAD)}
    SELECT p_id, p_title, len(p_revisions) AS revisions, dest_title FROM inbound"""

TOPIC_PAGE_BAG = f"""{_build_stage_ctes(BROAD)}
    SELECT weights.*, [r.r_contributor FOR r IN p_revisions] AS contributors
    FROM (
        SELECT p_id, count(*) FILTER (route = 'seed') AS seed,
            count(*) FILTER (route = 'outbound') AS outbound,
            count(*) FILTER (route = 'inbound') AS inbound, count(*) AS weight
        FROM bag GROUP BY p_id) weights
    JOIN page_history USING (p_id)"""

TOPIC_CONTRIBUTOR_COUNTS = f"{_build_stage_ctes(BROAD)} SELECT * FROM counts"

TOPIC_WEIGHTED_REVISIONS = f"""{_build_stage_ctes(BROAD)}
    SELECT p_id, position, name, id, ip, count(*) AS weight
    FROM bag JOIN revisions USING (p_id) GROUP BY ALL"""

TOPIC_OUTBOUND_LINKS = f"{_build_stage_ctes(BROAD)} SELECT * FROM leaving"

TOPIC_INBOUND_LINKS = f"{_build_stage_ctes(BROAD)} SELECT * FROM arriving"

LINKS_PROJECTION = "SELECT pl_from AS src, pl_title AS dest_title FROM page_link"
