"""Queries that train a model. Those with a holdout set write a ``quality`` table under ``out``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inktrail.functions.literals import create_literal_df
from inktrail.learning import accounts, reverts, subjects, suggestions
from inktrail.learning.models import Predictions
from inktrail.plans.topic import experts
from inktrail.queries.defaults import NARROW_TOPIC, output_folder
from inktrail.sources.data_folder import DataFolder
from inktrail.sources.table import Table


def _save_metrics(predictions: Predictions, out: str | None) -> DataFrame:
    """Write a model's evaluation metrics and return its predictions."""
    spark = predictions.rows.sparkSession
    metrics = [
        {"measure": name, "value": value} for name, value in predictions.quality.items()
    ]
    metrics_table = Table(spark, f"{output_folder(spark, out)}/quality")
    metrics_table.replace(
        create_literal_df(spark, metrics, "measure string, value double")
    )
    return predictions.rows


def learned_bot_accounts(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Predict a bot score for each account from its editing behaviour."""
    data = DataFolder(spark, folder)
    return _save_metrics(
        accounts.predict_bot_scores(data.pages, data.table("account_label")), out
    )


def learned_human_experts(
    spark: SparkSession, folder: str, topic: str = NARROW_TOPIC
) -> DataFrame:
    """Rank a topic's contributors, excluding labelled and predicted bots."""
    data = DataFolder(spark, folder)
    bots = accounts.detect_bots(data.pages, data.table("account_label"))
    return experts(data.pages, data.links, topic, without=bots)


def learned_account_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster accounts by editing behaviour."""
    return accounts.segments(DataFolder(spark, folder).pages)


def learned_revert_risk(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Predict which edits will be reverted immediately."""
    return _save_metrics(
        reverts.predict_revert_risk(DataFolder(spark, folder).pages), out
    )


def learned_article_suggestions(
    spark: SparkSession, folder: str, rows: int = 10, out: str | None = None
) -> DataFrame:
    """Recommend the articles each account is likely to edit next."""
    data = DataFolder(spark, folder)
    return _save_metrics(
        suggestions.recommend_articles(data.pages, data.links, rows), out
    )


def learned_link_suggestions(
    spark: SparkSession, folder: str, rows: int = 10, out: str | None = None
) -> DataFrame:
    """Predict the links that are missing from each page."""
    data = DataFolder(spark, folder)
    predictions = suggestions.recommend_links(
        data.pages, data.links, data.table("link_feed"), rows
    )
    return _save_metrics(predictions, out)


def learned_page_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Learn page embeddings from links and shared editors."""
    data = DataFolder(spark, folder)
    return subjects.embed_pages(data.pages, data.links)


def learned_topic_widening(
    spark: SparkSession, folder: str, topic: str = NARROW_TOPIC, rows: int = 50
) -> DataFrame:
    """Find the pages most similar to a topic, excluding those matched by title or link."""
    data = DataFolder(spark, folder)
    embeddings = subjects.embed_pages(data.pages, data.links)
    return subjects.find_similar_pages(embeddings, data.pages, data.links, topic, rows)


def learned_topic_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Discover topics and their keywords from title words and links."""
    data = DataFolder(spark, folder)
    return subjects.discover_topics(data.pages, data.links)
