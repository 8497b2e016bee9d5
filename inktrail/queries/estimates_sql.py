"""Reference SQL for the ``estimates`` queries that produce exact results."""

APPROX_HEAVY_LINK_TARGETS = """
    SELECT pl_namespace, pl_title, count(*) AS links FROM page_link
    GROUP BY ALL HAVING links * 2000 >= (SELECT count(*) FROM page_link)"""

APPROX_SIMILAR_LINK_PAGES = """
    WITH targets AS (
        SELECT pl_from, pl_namespace, pl_title, count(*) OVER (PARTITION BY pl_from) AS total
        FROM page_link GROUP BY pl_from, pl_namespace, pl_title QUALIFY total >= 5)
    SELECT a.pl_from AS page_a, b.pl_from AS page_b, count(*) AS shared,
        count(*) / (a.total + b.total - count(*)) AS jaccard
    FROM targets a JOIN targets b USING (pl_namespace, pl_title)
    WHERE a.pl_from < b.pl_from
    GROUP BY a.pl_from, b.pl_from, a.total, b.total HAVING jaccard >= 0.6"""
