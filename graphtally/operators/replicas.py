"""Replica reconciliation over a version log whose rows also have ``replica_no`` and ``n_replicas``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphtally.functions.numbers import descending
from graphtally.functions.voting import majority_threshold
from graphtally.operators.versions import newest
from graphtally.runtime.skew import Grouping


def _latest_replica_states(versions: DataFrame) -> DataFrame:
    return versions.groupBy("record_id", "replica_no").agg(
        newest().alias("state"), F.max("n_replicas").alias("n_replicas")
    )


def reconcile_replicas(versions: DataFrame) -> DataFrame:
    """Return each record's most common replica state as ``record_id, n_agree, has_quorum, version_no, val``.

    Ties are broken by the higher version, then the smaller value. ``version_no`` and ``val`` are null unless a
    majority of all replicas, including those that have not reported, holds that state.
    """
    state_counts = (
        _latest_replica_states(versions)
        .select("record_id", "state.version_no", "state.val", "n_replicas")
        .groupBy("record_id", "version_no", "val")
        .agg(
            F.count("version_no").alias("n_agree"),
            F.max("n_replicas").alias("n_replicas"),
        )
    )
    most_common_state = F.max(
        F.struct("n_agree", "version_no", descending("val"), "val")
    )
    return (
        state_counts.groupBy("record_id")
        .agg(
            most_common_state.alias("lead"),
            majority_threshold(F.max("n_replicas")).alias("needed"),
        )
        .selectExpr("record_id", "lead", "lead.n_agree >= needed AS has_quorum")
        .selectExpr(
            "record_id",
            "lead.n_agree",
            "has_quorum",
            "if(has_quorum, lead.version_no, NULL) AS version_no",
            "if(has_quorum, lead.val, NULL) AS val",
        )
    )


def plan_replica_repairs(versions: DataFrame) -> DataFrame:
    """Find the replicas that do not hold their record's latest value.

    Returns ``record_id, replica_no, has_version, has_val, want_version, want_val, fault``. The fault is ``empty``
    (no value), ``behind`` (older version) or ``diverged`` (same version, different value).
    """
    states = _latest_replica_states(versions).drop("n_replicas")
    targets = (
        states.groupBy("record_id")
        .agg(F.max("state").alias("target"))
        .filter("target IS NOT NULL")
    )
    return (
        Grouping.measure(versions, "record_id")
        .join(states, targets)
        .selectExpr(
            "record_id",
            "replica_no",
            "state.version_no AS has_version",
            "state.val AS has_val",
            "target.version_no AS want_version",
            "target.val AS want_val",
            """CASE WHEN state IS NULL THEN 'empty'
                    WHEN state.version_no < target.version_no THEN 'behind'
                    WHEN state.val <> target.val THEN 'diverged' END AS fault""",
        )
        .filter("fault IS NOT NULL")
    )
