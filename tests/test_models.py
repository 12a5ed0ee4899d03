"""Tests for held-out model accuracy and data leakage."""

import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from graphtally.models.spam import score_spam, build_vertex_features
from graphtally.models.timeouts import build_ballot_features, score_timeouts
from graphtally.plans.votes_sql import BALLOT_OUTCOMES
from graphtally.runtime.sizing import ROWS_PER_TASK_KEY
from graphtally.sources.tables import load_table
from tests.helpers import (
    assert_matches_sql,
    at,
    data_dir,
    get_physical_plan,
    collect_sorted_rows,
    settings,
    table,
)


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    n_positives = labels.sum()
    return (scores.rank()[labels].sum() - n_positives * (n_positives + 1) / 2) / (
        n_positives * (len(labels) - n_positives)
    )


def test_spam_model_is_accurate_and_does_not_leak_held_out_labels(spark, tmp_path):
    links, labels = (
        load_table(spark, data_dir("sf0.01"), name) for name in ("links", "link_labels")
    )
    scored = score_spam(links, labels, str(tmp_path))
    held_out = scored.rows.where("held_out").join(labels.dropna(), "id").toPandas()
    assert (
        roc_auc(held_out.is_spam, held_out.spam_score) == pytest.approx(scored.auc)
        and scored.auc >= 0.9
    )

    flipped_labels = labels.withColumn(
        "is_spam", F.expr("if(id % 5 = 0, NOT is_spam, is_spam)")
    )
    rescored = score_spam(links.repartition(5), flipped_labels, str(tmp_path))
    before, after = (
        dict(collect_sorted_rows(run.rows.select("id", "spam_score")))
        for run in (scored, rescored)
    )
    assert after == pytest.approx(before, abs=1e-7)


@pytest.mark.parametrize("n_links", [20_000, 200_000])
def test_spam_feature_shuffle_partitions_scale_with_link_count(spark, n_links):
    links = spark.range(0, n_links, 1, 2).selectExpr(
        "id DIV 4 AS src", "id * 7919 % 50000 AS dst", "1D AS weight"
    )
    with settings(spark, {ROWS_PER_TASK_KEY: 1000}):
        plan = get_physical_plan(
            build_vertex_features(
                links, table(spark, "link_labels", [(1, True), (2, False)])
            )
        )
    vertex_shuffle, neighbour_shuffle, pair_shuffle, *_ = re.finditer(
        r"Exchange hashpartitioning\(.*, (\d+)\)", plan
    )
    assert (
        "(id#" in vertex_shuffle[0]
        and min(int(neighbour_shuffle[1]), int(pair_shuffle[1])) >= n_links / 1000
    )
    assert "Aggregate" not in plan[pair_shuffle.end() :]


def test_timeout_model_is_accurate_and_deterministic(spark, tmp_path):
    votes, replies = (
        load_table(spark, data_dir("sf0.01"), name)
        for name in ("votes", "prepare_replies")
    )
    scored = score_timeouts(votes, replies, str(tmp_path))
    held_out = scored.rows.where("held_out").toPandas()
    assert (
        roc_auc(held_out.missed, held_out.risk) == pytest.approx(scored.auc)
        and scored.auc >= 0.8
    )

    rescored = score_timeouts(
        votes.repartition(5), replies.repartition(3), str(tmp_path)
    )
    before, after = (
        {row[:2]: row.risk for row in run.rows.collect()} for run in (scored, rescored)
    )
    assert after == pytest.approx(before, abs=1e-7)


def test_timeout_features_exclude_events_after_voting_opens(spark):
    def compute_features(vote_time, reply_times):
        votes = table(
            spark, "votes", [(1, 1, 7, "a", 3, at(vote_time), at(10), at(12))]
        )
        replies = [
            (1, 1, 1, f"voter {ts}", 3, 0, -1, at(ts), at(8), at(13))
            for ts in reply_times
        ]
        return collect_sorted_rows(
            build_ballot_features(votes, table(spark, "prepare_replies", replies))
        )

    assert (
        compute_features(11, [9])
        == compute_features(99, [9, 10, 11])
        != compute_features(11, [9, 9.5])
    )


def test_timeout_model_scores_every_ballot_in_dirty_data(
    spark, as_if_large, dirty_dir, tmp_path
):
    votes, replies = (
        load_table(spark, dirty_dir, name) for name in ("votes", "prepare_replies")
    )
    scored_df = score_timeouts(votes, replies, str(tmp_path)).rows
    expected_sql = f"""SELECT decree_id, ballot, outcome <> 'decided' AS missed, decree_id % 5 = 0 AS held_out
                   FROM ({BALLOT_OUTCOMES})"""
    assert_matches_sql(
        scored_df.where("risk BETWEEN 0 AND 1").drop("risk"), dirty_dir, expected_sql
    )


def test_spam_model_returns_scores_with_single_class_labels(spark, dirty_dir, tmp_path):
    labels = table(spark, "link_labels", [(1, False), (2, False)])
    scored = score_spam(load_table(spark, dirty_dir, "links"), labels, str(tmp_path))
    assert scored.auc is None
    assert (
        scored.rows.where("spam_score BETWEEN 0 AND 1").count()
        == scored.rows.count()
        > 0
    )
