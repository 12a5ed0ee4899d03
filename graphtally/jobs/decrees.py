"""Jobs that write ballot and decree outcomes."""

from pyspark.sql import DataFrame, SparkSession

from graphtally.operators.decrees import decree_decisions, build_retry_plan
from graphtally.operators.quorums import get_incomplete_votes, quorum_by_deadline
from graphtally.runtime.scratch import save
from graphtally.sources.stored import StoredTable, write_table
from graphtally.sources.tables import read_parquet


def tally_votes(votes: DataFrame, output: str) -> DataFrame:
    """Write the ballots that reached a majority before their deadline to ``decided_ballots``.

    Votes with a missing value, voter or timestamp are written to ``quarantine``.
    """
    write_table(get_incomplete_votes(votes), f"{output}/quarantine")
    return write_table(quorum_by_deadline(votes), f"{output}/decided_ballots")


def settle_decrees(
    spark: SparkSession, replies_path: str, votes_path: str, output: str
) -> DataFrame:
    """Upsert decree outcomes from the reply and vote logs into the ``decisions`` table, and return the table.

    The logs must contain all rows for every decree they reference. Other decrees keep their existing rows. Only new
    or changed rows are written, so the job is idempotent.
    """
    replies = read_parquet(spark, replies_path, "prepare_replies")
    votes = read_parquet(spark, votes_path, "votes")
    decisions = save(decree_decisions(replies, votes))
    table = StoredTable(
        spark, f"{output}/decisions", decisions.rows.schema, key=["decree_id"]
    )
    table.upsert(decisions.rows.subtract(table.rows_for(decisions.rows)))
    decisions.discard()
    return table.read()


def plan_retries(
    spark: SparkSession, replies_path: str, votes_path: str, output: str
) -> DataFrame:
    """Overwrite the ``retries`` table with the next ballot and value for each undecided decree, and return it."""
    replies = read_parquet(spark, replies_path, "prepare_replies")
    votes = read_parquet(spark, votes_path, "votes")
    return write_table(build_retry_plan(replies, votes), f"{output}/retries")
