"""Column expressions for identifying and ranking contributors.

A contributor is identified by the composite key of account name, account id and IP address. Keys
are compared null-safely, so all hidden contributors count as one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTRIBUTOR_FIELDS = ("name", "id", "ip")


def contributor_columns(contributor: Column) -> list[Column]:
    """Extract ``name``, ``id`` and ``ip`` from an ``r_contributor`` struct."""
    return [
        contributor["r_username"].alias("name"),
        contributor["r_contributor_id"].alias("id"),
        contributor["r_contributor_ip"].alias("ip"),
    ]


def contributor_key() -> Column:
    """Combine the three key columns into a ``contributor`` struct for null-safe joins."""
    return F.struct(*CONTRIBUTOR_FIELDS).alias("contributor")


def ranking_order() -> list[Column]:
    """Sort by ``count`` descending, breaking ties by name, id and ip for deterministic results."""
    return [F.desc("count"), *map(F.asc_nulls_last, CONTRIBUTOR_FIELDS)]


def is_hidden() -> Column:
    """Return whether the contributor's name, id and ip are all null."""
    return F.expr("name IS NULL AND id IS NULL AND ip IS NULL")
