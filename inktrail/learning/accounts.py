"""Bot detection and account segmentation based on editing behaviour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inktrail.functions.times import time_bucket
from inktrail.learning.models import (
    Predictions,
    feature_vector,
    fit_classifier,
    roc_area,
    steady,
)
from inktrail.operators.revisions import explode_revisions
from inktrail.scratch import materialize, stage

# Labelled accounts whose id is divisible by this value are held out for evaluation.
HOLDOUT_MODULUS = 4

_BOT_FEATURES = {
    "volume": "ln(revisions)",
    "page_spread": "pages / revisions",
    "edits_per_day": "ln(revisions / days)",
    "edits_per_burst": "ln(revisions / bursts)",
    "longest_burst": "ln(longest_burst)",
    "commented": "commented / revisions",
    "formulaic": "(usual_opening - 1) / revisions",
    "creates": "created / revisions",
    "named_bot": "double(endswith(lower(name), 'bot'))",
}
_BURST_SECONDS = 600

_STYLE_FEATURES = {
    "volume": "ln(revisions)",
    "breadth": "ln(pages)",
    "in_articles": "in_articles / revisions",
    "creates": "created / revisions",
    "comments": "commented / revisions",
}
_ACCOUNTS_PER_TASK, _FEWEST_TASKS = 250_000, 8


def _aggregate_account_activity(pages: DataFrame) -> DataFrame:
    """Compute exact activity counts for each account."""
    edits = explode_revisions(
        pages, "name", "p_id", "p_namespace", "position", "comment"
    )
    return (
        edits.filter("name IS NOT NULL")
        .groupBy("name")
        .agg(
            F.count("*").alias("revisions"),
            F.count_distinct("p_id").alias("pages"),
            F.count_if(F.col("p_namespace") == 0).alias("in_articles"),
            F.count_if(F.col("position") == 1).alias("created"),
            F.count("comment").alias("commented"),
        )
    )


def _aggregate_edit_patterns(pages: DataFrame) -> DataFrame:
    """Summarise each account's edits by day, burst window and first word of the comment."""
    edits = explode_revisions(pages, "name", "edited_at", "comment").filter(
        "name IS NOT NULL"
    )
    first_word = F.substring_index(F.trim("comment"), " ", 1)
    buckets = F.create_map(
        *(F.lit("day"), time_bucket("edited_at", 86_400)),
        *(F.lit("burst"), time_bucket("edited_at", _BURST_SECONDS)),
        *(F.lit("opening"), F.when(first_word.isNotNull(), F.xxhash64(first_word))),
    )
    bucket_counts = (
        edits.select("name", F.explode(buckets)).groupBy("name", "key", "value").count()
    )
    return bucket_counts.groupBy("name").agg(
        F.expr("count_if(key = 'day') AS days"),
        F.expr("count_if(key = 'burst') AS bursts"),
        F.expr("max(IF(key = 'burst', count, 1)) AS longest_burst"),
        F.expr(
            "max(IF(key = 'opening' AND value IS NOT NULL, count, 1)) AS usual_opening"
        ),
    )


def _select_features(accounts: DataFrame, features: dict[str, str]) -> DataFrame:
    feature_exprs = (f"{expr} AS {name}" for name, expr in features.items())
    return accounts.selectExpr("name", "revisions", "pages", *feature_exprs)


def predict_bot_scores(pages: DataFrame, labels: DataFrame) -> Predictions:
    """Train on the labelled accounts and predict a ``bot_score`` from 0 to 1 for every account."""
    accounts = materialize(
        _select_features(
            _aggregate_account_activity(pages).join(
                _aggregate_edit_patterns(pages), "name"
            ),
            _BOT_FEATURES,
        )
    )
    is_holdout = F.col("account_id") % HOLDOUT_MODULUS == 0
    labelled = accounts.join(labels.withColumnRenamed("username", "name"), "name")
    score = fit_classifier(labelled.filter(~is_holdout), list(_BOT_FEATURES), "is_bot")
    holdout = labelled.filter(is_holdout).withColumn("bot_score", score)
    return Predictions(
        accounts.select("name", "revisions", score.alias("bot_score")),
        {"roc_area": roc_area(holdout, "bot_score", "is_bot")},
    )


def detect_bots(
    pages: DataFrame, labels: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Return the ``name`` of labelled bots and unlabelled accounts scoring above ``threshold``."""
    account_labels = labels.groupBy(F.col("username").alias("name")).agg(
        F.max("is_bot").alias("is_bot")
    )
    scored = predict_bot_scores(pages, labels).rows.join(account_labels, "name", "left")
    return scored.filter(F.coalesce("is_bot", F.col("bot_score") > threshold)).select(
        "name"
    )


def segments(pages: DataFrame, num_segments: int = 6) -> DataFrame:
    """Cluster accounts into ``num_segments`` segments by k-means on five standardised features."""
    feature_stats = {
        name: F.array(F.avg(name), F.stddev_pop(name)) for name in _STYLE_FEATURES
    }
    accounts = stage(
        _select_features(_aggregate_account_activity(pages), _STYLE_FEATURES),
        **feature_stats,
    )
    segment = F.lit(0)
    if accounts.count > 1:
        scaled_features = [
            (F.col(name) - steady(mean)) / (steady(stddev) or 1.0)
            for name, (mean, stddev) in accounts.figures.items()
        ]
        # k-means samples initial centroids per partition, so partitioning must depend only on the data.
        num_partitions = max(accounts.count // _ACCOUNTS_PER_TASK, _FEWEST_TASKS)
        repartitioned = accounts.rows.repartition(
            num_partitions, "name"
        ).sortWithinPartitions("name")
        training_data = repartitioned.select(feature_vector(scaled_features))
        model = KMeans(k=num_segments, seed=1, maxIter=30, tol=0.02).fit(training_data)
        segment = _nearest_centroid(
            scaled_features,
            sorted(list(map(steady, c)) for c in model.clusterCenters()),
        )
    return accounts.rows.select("name", "revisions", "pages", segment.alias("segment"))


def _nearest_centroid(features: list[Column], centroids: list[list[float]]) -> Column:
    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            (feature - coordinate) ** 2
            for feature, coordinate in zip(features, centroid)
        )

    distances = [
        F.struct(
            squared_distance(centroid).alias("distance"),
            F.lit(cluster_id).alias("number"),
        )
        for cluster_id, centroid in enumerate(centroids)
    ]
    return F.array_min(F.array(*distances))["number"]
