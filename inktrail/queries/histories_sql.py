"""SQL equivalents of the ``histories`` queries."""

from inktrail.queries.common_sql import ORDER_BY_COUNT, REVISIONS, sessions

_PAGE_WINDOW = "in_page AS (PARTITION BY p_id ORDER BY position)"

FLATTEN_REVISIONS = f"""WITH {REVISIONS}
    SELECT p_id, position, p_namespace, r_id, nullif(r_parent_id, -911) AS parent_id, edited_at,
        name, id, ip, size, size_change
    FROM revisions"""

REVISION_CHAIN_BREAKS = f"""WITH {REVISIONS}
    SELECT p_id, position, r_id, lag(r_id) OVER in_page AS expected_parent, CASE
        WHEN coalesce(r_parent_id, -911) = -911 THEN 'no_parent'
        WHEN (p_id, r_parent_id) IN (SELECT (p_id, r_id) FROM revisions) THEN 'fork'
        ELSE 'missing' END AS kind
    FROM revisions WINDOW {_PAGE_WINDOW}
    QUALIFY position > 1 AND r_parent_id IS DISTINCT FROM expected_parent"""

PAGE_SUMMARIES = f"""WITH {REVISIONS}
    SELECT p_id, page_history.p_title, count(position) AS revisions,
        count(DISTINCT r_contributor) AS contributors, count(ip) AS anonymous_revisions,
        min(coalesce(name, ip)) FILTER (position = 1) AS creator,
        min(edited_at) AS first_edit, max(edited_at) AS last_edit,
        arg_max(size, position) FILTER (size IS NOT NULL) AS size
    FROM page_history LEFT JOIN revisions USING (p_id) GROUP BY ALL"""

PAGE_TOP_CONTRIBUTORS = f"""WITH {REVISIONS}
    SELECT p_id, row_number() OVER (PARTITION BY p_id {ORDER_BY_COUNT})::INT AS rank, name, id, ip, count,
        count / sum(count) OVER (PARTITION BY p_id) AS share
    FROM (SELECT p_id, name, id, ip, count(*) AS count FROM revisions GROUP BY ALL)
    QUALIFY rank <= 3"""

PAGES_AT_YEAR_ENDS = f"""WITH {REVISIONS}
    SELECT p_id, year::INT AS year, r_id, size,
        count(*) OVER (PARTITION BY p_id, year) AS revisions_so_far
    FROM (SELECT *, unnest(range(year(edited_at), 2021)) AS year FROM revisions)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY p_id, year ORDER BY edited_at DESC, position DESC)"""

IDENTITY_REVERTS = f"""WITH {REVISIONS}
    SELECT p_id, position, r_id, lag(r_id) OVER same_text AS restored_r_id,
        (position - lag(position) OVER same_text - 1)::BIGINT AS undone, name, id, ip
    FROM revisions WHERE r_sha1 IS NOT NULL
    WINDOW same_text AS (PARTITION BY p_id, r_sha1 ORDER BY position) QUALIFY undone > 0"""

EDIT_WAR_PAIRS = f"""WITH {REVISIONS},
    undoing AS (
        SELECT p_id, name, lag(name) OVER in_page AS victim FROM revisions WINDOW {_PAGE_WINDOW}
        QUALIFY r_sha1 = lag(r_sha1, 2) OVER in_page
            AND r_sha1 IS DISTINCT FROM lag(r_sha1) OVER in_page),
    tallies AS (SELECT *, count(*) AS undoes FROM undoing GROUP BY ALL)
    SELECT a.p_id, a.name AS name_a, b.name AS name_b, a.undoes AS a_undoes, b.undoes AS b_undoes
    FROM tallies a JOIN tallies b ON a.p_id = b.p_id AND a.name = b.victim AND a.victim = b.name
    WHERE a.name < b.name"""

MONTHLY_ACTIVITY_ROLLUP = f"""WITH {REVISIONS}
    SELECT p_namespace, month, count(*) AS revisions, count(DISTINCT p_id) AS pages,
        count(DISTINCT r_contributor) AS contributors, count(ip) / count(*) AS anonymous_share
    FROM (SELECT *, strftime(edited_at, '%Y-%m') AS month FROM revisions WHERE edited_at NOT NULL)
    GROUP BY CUBE (p_namespace, month) HAVING count(*) > 0"""

CONTRIBUTOR_TOTALS = f"""WITH {REVISIONS}
    SELECT name, id, ip, count(*) AS count, count(DISTINCT p_id) AS pages,
        count(*) FILTER (position = 1) AS pages_created, min(edited_at) AS first_edit,
        max(edited_at) AS last_edit, rank() OVER (ORDER BY count(*) DESC)::INT AS rank
    FROM revisions GROUP BY name, id, ip"""

CONTRIBUTOR_SESSIONS = f"WITH {REVISIONS} {sessions('revisions')}"

ACCOUNT_COHORT_RETENTION = f"""WITH {REVISIONS},
    dated AS (FROM revisions WHERE name IS NOT NULL AND edited_at IS NOT NULL),
    cohorts AS (SELECT name, date_trunc('month', min(edited_at)) AS began FROM dated GROUP BY name),
    sizes AS (SELECT began, count(*) AS cohort_size FROM cohorts GROUP BY began)
    SELECT strftime(began, '%Y-%m') AS cohort,
        date_diff('month', began, edited_at)::INT AS months_since,
        count(DISTINCT name) AS active_accounts, cohort_size,
        active_accounts / cohort_size AS retention
    FROM dated JOIN cohorts USING (name) JOIN sizes USING (began)
    GROUP BY cohort, months_since, cohort_size"""

COEDITOR_PAIRS = f"""WITH {REVISIONS},
    edited AS (
        SELECT name, p_id, count(*) OVER (PARTITION BY name) AS total
        FROM revisions WHERE name IS NOT NULL AND p_namespace = 0 GROUP BY name, p_id)
    SELECT a.name AS name_a, b.name AS name_b, count(*) AS shared_articles,
        count(*) / (a.total + b.total - count(*)) AS jaccard
    FROM edited a JOIN edited b ON a.p_id = b.p_id AND a.name < b.name
    GROUP BY a.name, b.name, a.total, b.total HAVING count(*) >= 3"""
