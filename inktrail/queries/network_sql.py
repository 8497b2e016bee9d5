"""SQL equivalents of the non-iterative ``network`` queries."""

from inktrail.queries.common_sql import (
    ORDER_BY_COUNT,
    EDGES,
    LINK_JOIN_CONDITION,
    REVISIONS,
)

_NEIGHBOURS = (
    "adjacent AS (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges)"
)

RESOLVE_LINKS = f"""WITH {EDGES}
    SELECT edges.src AS src_id, edges.dst AS dst_id, edges.link_rows, back.src NOT NULL AS is_mutual
    FROM edges LEFT JOIN edges back ON back.src = edges.dst AND back.dst = edges.src"""

WANTED_PAGES = f"""
    SELECT pl_namespace, replace(pl_title, '_', ' ') AS title, count(DISTINCT p_id) AS sources,
        count(DISTINCT p_id) FILTER (p_namespace = 0) AS article_sources
    FROM (FROM page_link ANTI JOIN page_history target ON {LINK_JOIN_CONDITION})
    JOIN page_history ON p_id = pl_from GROUP BY ALL"""

PAGE_DEGREES = f"""WITH {EDGES}
    SELECT *, in_degree = 0 AS is_orphan, out_degree = 0 AS is_dead_end
    FROM (
        SELECT p_id, (SELECT count(*) FROM edges WHERE dst = p_id) AS in_degree,
            (SELECT count(*) FROM edges WHERE src = p_id) AS out_degree
        FROM page_history)"""

PAGE_NEIGHBOURHOOD_EXPERTS = f"""WITH {EDGES}, {_NEIGHBOURS}, {REVISIONS}
    SELECT src AS p_id, row_number() OVER (PARTITION BY src {ORDER_BY_COUNT})::INT AS rank,
        name, id, ip, count
    FROM (
        SELECT src, name, id, ip, count(*) AS count
        FROM (FROM adjacent UNION SELECT p_id, p_id FROM page_history) JOIN revisions ON p_id = dst
        GROUP BY ALL)
    QUALIFY rank <= 3"""

RELATED_PAGES_BY_COCITATION = f"""WITH {EDGES},
    cited AS (SELECT src, dst, count(*) OVER (PARTITION BY dst) AS total FROM edges)
    SELECT a.dst AS p_id,
        row_number() OVER (PARTITION BY a.dst ORDER BY count(*) DESC, b.dst)::INT AS rank,
        b.dst AS related_id, count(*) AS shared_sources,
        count(*) / sqrt(a.total * b.total) AS cosine
    FROM cited a JOIN cited b ON a.src = b.src AND a.dst <> b.dst
    GROUP BY a.dst, b.dst, a.total, b.total HAVING count(*) >= 2 QUALIFY rank <= 5"""

LINK_TRIANGLES = f"""WITH {EDGES}, {_NEIGHBOURS},
    degrees AS (SELECT src AS p_id, count(*) AS degree FROM adjacent GROUP BY src),
    rising AS (
        SELECT src, dst FROM adjacent JOIN degrees a ON a.p_id = src JOIN degrees b ON b.p_id = dst
        WHERE (a.degree, src) < (b.degree, dst)),
    corners AS (
        SELECT unnest([a.src, a.dst, b.dst]) AS p_id
        FROM rising a JOIN rising b ON a.dst = b.src
        SEMI JOIN rising c ON c.src = a.src AND c.dst = b.dst)
    SELECT p_id, coalesce(degree, 0) AS neighbours, count(corners.p_id) AS triangles,
        if(degree > 1, triangles / (degree * (degree - 1) / 2), 0) AS clustering
    FROM page_history LEFT JOIN degrees USING (p_id) LEFT JOIN corners USING (p_id)
    GROUP BY p_id, degree"""
