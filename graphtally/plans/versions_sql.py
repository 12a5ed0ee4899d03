"""DuckDB SQL equivalents of the ``versions`` queries."""

_NON_NULL_VERSIONS = "FROM version_log WHERE version_no IS NOT NULL AND val IS NOT NULL"

_REPLICA_STATES = f"""
SELECT record_id, replica_no, version_no, val
FROM (SELECT DISTINCT record_id, replica_no FROM version_log)
LEFT JOIN (
    {_NON_NULL_VERSIONS} QUALIFY row_number() OVER (PARTITION BY record_id, replica_no ORDER BY version_no DESC, seq) = 1
) USING (record_id, replica_no)
"""

LATEST_VALUE = f"""
SELECT record_id, version_no, val, seq
FROM (SELECT DISTINCT record_id FROM version_log)
LEFT JOIN (
    {_NON_NULL_VERSIONS} QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY version_no DESC, seq) = 1
) USING (record_id)
"""

DROP_STALE_VERSIONS = """
SELECT seq, record_id, version_no, val FROM (SELECT DISTINCT * FROM version_log)
QUALIFY version_no > greatest(0, max(version_no) OVER (
    PARTITION BY record_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
))
"""

VERSION_HISTORY = f"""
SELECT record_id, version_no, first(val ORDER BY seq) AS val,
       lead(version_no) OVER (PARTITION BY record_id ORDER BY version_no) AS next_version_no,
       count(DISTINCT val) > 1 AS disputed
FROM ({_NON_NULL_VERSIONS})
GROUP BY record_id, version_no
"""

REPLICA_RECONCILIATION = f"""
WITH leading_states AS (
    SELECT record_id, version_no, val, count(val) AS n_agree FROM ({_REPLICA_STATES})
    GROUP BY record_id, version_no, val
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY n_agree DESC, version_no DESC, val) = 1
)
SELECT record_id, n_agree, n_agree > n // 2 AS has_quorum,
       if(has_quorum, version_no, NULL) AS version_no, if(has_quorum, val, NULL) AS val
FROM leading_states JOIN (SELECT record_id, max(n_replicas) AS n FROM version_log GROUP BY ALL) USING (record_id)
"""

REPLICA_REPAIRS = f"""
SELECT record_id, replica_no, has.version_no AS has_version, has.val AS has_val,
       want.version_no AS want_version, want.val AS want_val,
       CASE WHEN has.val IS NULL THEN 'empty' WHEN has.version_no < want.version_no THEN 'behind' ELSE 'diverged' END
           AS fault
FROM ({_REPLICA_STATES}) has JOIN ({LATEST_VALUE}) want USING (record_id)
WHERE want.val IS NOT NULL AND (has.val IS NULL OR has.version_no <> want.version_no OR has.val <> want.val)
"""
