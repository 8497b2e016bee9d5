"""Predict the probability that an edit is reverted by the next revision."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inktrail.functions.times import utc_year
from inktrail.learning.models import SPLIT_YEAR, Predictions, fit_classifier, roc_area
from inktrail.operators.revisions import explode_timestamped_revisions
from inktrail.scratch import materialize

# Columns available when an edit is saved. To avoid leakage, only the label uses the next revision.
_INPUT_COLUMNS = (
    *("p_namespace", "name", "ip", "comment", "sha1", "size_change"),
    *(
        "previous_name",
        "previous_ip",
        "previous_sha1",
        "previous_size",
        "previous_edited_at",
    ),
    "second_previous_sha1",
)
_FEATURES = {
    "anonymous": "ip IS NOT NULL",
    "silent": "comment IS NULL",
    "anonymous_and_silent": "ip IS NOT NULL AND comment IS NULL",
    "comment_length": "log1p(length(comment))",
    "added": "log1p(greatest(size_change, 0))",
    "removed": "log1p(greatest(-size_change, 0))",
    "removed_share": "try_divide(greatest(-size_change, 0), greatest(previous_size, 0))",
    "same_editor": "name = previous_name OR ip = previous_ip",
    "after_anonymous": "previous_ip IS NOT NULL",
    "pause": "log1p(abs(unix_seconds(edited_at) - unix_seconds(previous_edited_at)))",
    "restores": "sha1 = second_previous_sha1",
    "cannot_be_undone": "previous_sha1 IS NULL OR sha1 = previous_sha1",
    "page_age": "ln(position)",
    "in_article": "p_namespace = 0",
}
_WAS_REVERTED = "(previous_sha1 = next_sha1 AND NOT sha1 <=> previous_sha1) IS TRUE"


def predict_revert_risk(pages: DataFrame, split_year: int = SPLIT_YEAR) -> Predictions:
    """Train on edits before ``split_year``; return the rest with ``was_undone`` and ``risk``."""
    key_cols = ("p_id", "position", "r_id")
    edits = explode_timestamped_revisions(
        pages, *key_cols, *_INPUT_COLUMNS, "next_sha1"
    ).filter("position > 1")
    examples = materialize(
        edits.withColumn("is_later", utc_year("edited_at") >= split_year).selectExpr(
            *key_cols,
            "is_later",
            f"{_WAS_REVERTED} AS was_undone",
            *(
                f"coalesce(double({expr}), 0) AS {name}"
                for name, expr in _FEATURES.items()
            ),
        )
    )
    risk = fit_classifier(
        examples.filter("NOT is_later"), list(_FEATURES), "was_undone"
    )
    holdout = examples.filter(F.col("is_later")).select(
        *key_cols, "was_undone", risk.alias("risk")
    )
    return Predictions(holdout, {"roc_area": roc_area(holdout, "risk", "was_undone")})
