"""Predict, at the time voting opens, whether a ballot will miss its deadline.

Voters that were slow to promise are slow to vote, so the features compare phase 1 response latencies with the
phase 2 timeout. Only information available when voting opens is used.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphtally.functions.voting import majority_threshold, response_latency_micros
from graphtally.models.classifier import ScoringResult, is_held_out, train_and_score
from graphtally.operators.quorums import (
    BALLOT_KEY,
    get_max_vote_counts,
    get_on_time_responses,
)
from graphtally.runtime.skew import Grouping
from graphtally.runtime.unions import union_without_partitioning

FEATURES = {
    "log_timer": "log1p(timer / 1e6)",
    "log_needed": "log(needed)",
    "needed_share": "needed / greatest(n_voters, 1)",
    "replied_share": "least(count(wait) / greatest(n_voters, 1), 1)",
    "slowest_reply": "log1p(coalesce(max(wait), 0) / timer)",
    "mean_reply": "log1p(coalesce(avg(wait), 0) / timer)",
    "majority_within_timer": "least(count_if(wait < timer) / needed, 1)",
    "majority_well_within_timer": "least(count_if(wait < 0.7D * timer) / needed, 1)",
}


def build_ballot_features(votes: DataFrame, replies: DataFrame) -> DataFrame:
    """Return ``decree_id, ballot`` and ``FEATURES``. Only ballot-level metadata is read from ``votes``."""
    ballot_metadata = votes.groupBy(BALLOT_KEY).agg(
        F.max("n_voters").alias("n_voters"),
        majority_threshold(F.max("n_voters")).alias("needed"),
        F.expr(
            "greatest(max(unix_micros(deadline) - unix_micros(opened_at)), 1) AS timer"
        ),
        F.min("opened_at").alias("voting_opens"),
    )
    valid_replies = replies.filter("voter IS NOT NULL AND ts >= opened_at").withColumn(
        "wait", response_latency_micros()
    )
    latencies = (
        Grouping.measure(replies, *BALLOT_KEY)
        .join(valid_replies.select(*BALLOT_KEY, "voter", "ts", "wait"), ballot_metadata)
        .filter("ts < voting_opens")
        .groupBy(*ballot_metadata.columns, "voter")
        .agg(F.min("wait").alias("wait"))
    )
    return (
        union_without_partitioning(
            latencies, ballot_metadata.selectExpr("*", "NULL AS voter", "NULL AS wait")
        )
        .groupBy(ballot_metadata.columns)
        .agg(*(F.expr(feature).alias(name) for name, feature in FEATURES.items()))
        .select(*BALLOT_KEY, *FEATURES)
    )


def score_timeouts(
    votes: DataFrame, replies: DataFrame, model_path: str
) -> ScoringResult:
    """Return ``decree_id, ballot, missed, held_out, risk`` for every ballot. The holdout split is by decree."""
    max_counts = Grouping.measure(votes, *BALLOT_KEY).aggregate(
        votes, lambda df: get_max_vote_counts(get_on_time_responses(df))
    )
    examples = (
        build_ballot_features(votes, replies)
        .join(
            max_counts.selectExpr(*BALLOT_KEY, "n_timely < needed AS label"), BALLOT_KEY
        )
        .withColumn("held_out", is_held_out("decree_id"))
    )
    scored = train_and_score(examples, list(FEATURES), model_path)
    return replace(
        scored,
        rows=scored.rows.selectExpr(
            *BALLOT_KEY, "label AS missed", "held_out", "probability AS risk"
        ),
    )
