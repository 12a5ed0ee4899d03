"""Queries that train a model and score with it."""

from pyspark.sql import DataFrame, SparkSession

from graphtally.models.spam import score_spam
from graphtally.models.timeouts import score_timeouts
from graphtally.runtime.scratch import create_scratch_folder
from graphtally.sources.tables import load_table


def spam_vertex_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the spam probability of each vertex in the link table."""
    links = load_table(spark, data_dir, "links")
    labels = load_table(spark, data_dir, "link_labels")
    return score_spam(links, labels, create_scratch_folder(spark, "model").path).rows


def ballot_timeout_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each ballot's probability of missing its deadline, as of the time voting opened."""
    votes = load_table(spark, data_dir, "votes")
    replies = load_table(spark, data_dir, "prepare_replies")
    return score_timeouts(
        votes, replies, create_scratch_folder(spark, "model").path
    ).rows
