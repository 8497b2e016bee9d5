"""Check that approximate aggregates stay within their error bounds of the exact values."""

import pytest

from inktrail.queries.common_sql import VALID_TOPICS, REVISIONS, members
from tests.support.compare import run_sql, to_tuples


def _is_close(estimate, exact, rel_tol):
    return estimate > 0 and abs(estimate - exact) <= max(2, rel_tol * exact)


@pytest.mark.query("approx_topic_contributor_counts")
def test_topic_contributor_counts(result, folder):
    sql = f"""WITH {VALID_TOPICS}, {REVISIONS}, {members()}
        SELECT topic_id, count(*), count(DISTINCT r_contributor)
        FROM members JOIN revisions USING (p_id) GROUP BY ALL ORDER BY ALL"""
    estimates = sorted(to_tuples(result))
    for estimate, exact in zip(estimates, to_tuples(run_sql(folder, sql)), strict=True):
        assert estimate[:2] == exact[:2] and _is_close(estimate[2], exact[2], 0.05)


@pytest.mark.query("approx_rolling_contributors")
def test_rolling_contributors(result, folder):
    sql = f"""WITH {REVISIONS},
        months AS (
            SELECT DISTINCT p_namespace, date_trunc('month', edited_at) AS began FROM revisions)
        SELECT p_namespace, strftime(began, '%Y-%m'),
            count(DISTINCT r_contributor) FILTER (edited_at >= began), count(DISTINCT r_contributor)
        FROM months JOIN revisions USING (p_namespace)
        WHERE date_diff('month', edited_at, began) BETWEEN 0 AND 11 GROUP BY ALL ORDER BY ALL"""
    estimates = sorted(to_tuples(result))
    for estimate, exact in zip(estimates, to_tuples(run_sql(folder, sql)), strict=True):
        assert estimate[:2] == exact[:2]
        assert _is_close(estimate[2], exact[2], 0.06) and _is_close(
            estimate[3], exact[3], 0.06
        )


@pytest.mark.query("approx_edit_size_quantiles")
def test_edit_size_quantiles(result, folder):
    sql = f"""WITH {REVISIONS}
        SELECT p_namespace, ip IS NOT NULL, count(*), list(abs(size_change))
        FROM revisions WHERE size_change IS NOT NULL GROUP BY ALL ORDER BY ALL"""
    estimates = sorted(to_tuples(result))
    for estimate, (*group, sizes) in zip(
        estimates, to_tuples(run_sql(folder, sql)), strict=True
    ):
        assert list(estimate[:3]) == group and sorted(estimate[3:]) == list(
            estimate[3:]
        )
        for value, quantile in zip(estimate[3:], (0.5, 0.9, 0.99), strict=True):
            assert value in sizes
            assert sum(size < value for size in sizes) <= (quantile + 0.005) * len(
                sizes
            )
            assert sum(size <= value for size in sizes) >= (quantile - 0.005) * len(
                sizes
            )
