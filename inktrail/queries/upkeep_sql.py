"""SQL equivalents of the ``upkeep`` queries."""

from inktrail.queries.common_sql import (
    MERGED_LINKS,
    MERGED_PAGES,
    REVISION_FIELD_ARRAYS,
    REVISIONS,
)

AVRO_MASTER_ROUND_TRIP = f"""
    SELECT p_id, p_title, p_namespace, {REVISION_FIELD_ARRAYS},
        (SELECT count(*) FROM page_link WHERE pl_from = p_id) AS links
    FROM page_history"""

MASTER_INTEGRITY_REPORT = f"""WITH {REVISIONS},
    of_pages AS (
        SELECT count(*) AS checked, count(*) FILTER (len(p_revisions) = 0) AS empty_history,
            count(*) FILTER (holders > 1) AS repeated_title
        FROM (
            SELECT *, count(*) OVER (PARTITION BY p_namespace, p_title) holders FROM page_history)),
    of_revisions AS (
        SELECT count(*) AS checked, count(*) - count(edited_at) AS invalid_timestamp,
            count(*) FILTER (name IS NULL AND id IS NULL AND ip IS NULL) AS hidden_contributor,
            count(*) FILTER (-911 IN (r_parent_id, r_text.r_text_id, r_text.r_text_bytes))
                AS sentinel_value
        FROM revisions),
    of_links AS (
        SELECT count(*) AS checked,
            count(*) - count(DISTINCT (pl_from, pl_namespace, pl_title)) AS repeated_link,
            count(*) - count(p_id) AS missing_source,
            count(*) FILTER (p_namespace <> pl_from_namespace) AS source_namespace
        FROM page_link LEFT JOIN page_history ON p_id = pl_from)
    SELECT check_name, checked, failures
    FROM (FROM of_pages UNION ALL BY NAME FROM of_revisions UNION ALL BY NAME FROM of_links)
    UNPIVOT (failures FOR check_name IN (COLUMNS(* EXCLUDE (checked))))"""

MERGE_REVISION_FEED = f"""WITH {MERGED_PAGES}
    SELECT p_id, p_title, p_namespace, {REVISION_FIELD_ARRAYS} FROM merged_pages"""

MERGE_LINK_FEED = f"WITH {MERGED_LINKS} SELECT * FROM merged_links"
