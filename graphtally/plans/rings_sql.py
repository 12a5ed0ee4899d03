"""DuckDB SQL equivalents of the ``rings`` queries."""

_MEMBERS_CTE = """
members AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY ring_id ORDER BY pos) - 1 AS i, count(*) OVER (PARTITION BY ring_id) AS n
    FROM (SELECT DISTINCT ring_id, pos, uid FROM ring_members)
)
"""

_NEAREST_RIVAL_DISTANCES = f"""
WITH {_MEMBERS_CTE}
SELECT own.ring_id, own.pos, own.uid,
       min(if(own.i = other.i, own.n, least(abs(own.i - other.i), own.n - abs(own.i - other.i)))) AS steps
FROM members own JOIN members other ON other.ring_id = own.ring_id AND other.uid >= own.uid
GROUP BY ALL
"""

RING_LEADER_ELECTION = f"""
WITH {_MEMBERS_CTE}
SELECT ring_id, pos, uid, leader, uid = leader AS is_leader
FROM members
JOIN (
    SELECT ring_id, max(uid) AS leader FROM members
    GROUP BY ring_id HAVING count(DISTINCT uid) FILTER (uid <> 0) = count(*)
) USING (ring_id)
"""

RING_LINKS = f"""
WITH {_MEMBERS_CTE}
SELECT own.ring_id, own.pos, own.uid, ahead.uid AS next_uid, behind.uid AS prev_uid
FROM members own
JOIN members ahead ON ahead.ring_id = own.ring_id AND ahead.i = (own.i + 1) % own.n
JOIN members behind ON behind.ring_id = own.ring_id AND behind.i = (own.i + own.n - 1) % own.n
"""

WINDOW_PEAKS = f"""
WITH {_MEMBERS_CTE},
reached AS (SELECT *, (i + unnest(generate_series(-4, 4)) + 4 * n) % n AS j FROM members)
SELECT own.ring_id, own.pos, own.uid
FROM reached own JOIN members other ON other.ring_id = own.ring_id AND other.i = own.j
GROUP BY ALL
HAVING bool_and(other.i = own.i OR other.uid < own.uid)
"""

RING_PHASE_SURVIVAL = f"""
SELECT ring_id, pos, uid, len([k FOR k IN range(62) IF (1::BIGINT << k) < steps])::INT AS phases_won
FROM ({_NEAREST_RIVAL_DISTANCES})
"""

RING_ELECTION_TRAFFIC = f"""
SELECT ring_id, phase, count(*) AS n_candidates, count(*) FILTER (phases_won > phase) AS n_winners,
       4 * (2 ** phase)::BIGINT * count(*) AS max_messages
FROM (
    SELECT *, unnest(range(phases_won + 1))::INT AS phase
    FROM (SELECT *, count(*) OVER (PARTITION BY ring_id) AS n FROM ({RING_PHASE_SURVIVAL}))
)
WHERE 2 ** phase < n
GROUP BY ring_id, phase
"""

RING_ELECTION_TIME = f"""
WITH {_MEMBERS_CTE},
timed AS MATERIALIZED (
    SELECT ring_id, leader, n, delay, (i + n - max(i) FILTER (is_leader) OVER (PARTITION BY ring_id)) % n AS ahead
    FROM members
    JOIN ({RING_LEADER_ELECTION}) USING (ring_id, pos)
    JOIN (SELECT DISTINCT ring_id, pos, greatest(delay, 0) AS delay FROM ring_members) USING (ring_id, pos)
),
trips AS (
    SELECT ring_id, k, sum(delay) FILTER (steps < 2 ** k) + sum(delay) FILTER (steps BETWEEN 1 AND 2 ** k) AS trip
    FROM (SELECT *, unnest([true, false]) AS forward, unnest([ahead, (n - ahead) % n]) AS steps FROM timed),
         range(40) phases(k)
    WHERE 2 ** k < n
    GROUP BY ring_id, k, forward
),
probed AS (
    SELECT ring_id, count(*) AS n_phases, sum(trip) AS probing
    FROM (SELECT ring_id, k, max(trip) AS trip FROM trips GROUP BY ALL)
    GROUP BY ring_id
)
SELECT ring_id, leader, n AS n_members, coalesce(n_phases, 0)::INT AS n_phases,
       (coalesce(probing, 0) + lap)::BIGINT AS elected_after,
       (coalesce(probing, 0) + 2 * lap)::BIGINT AS completed_after
FROM (SELECT ring_id, leader, n, sum(delay) AS lap FROM timed GROUP BY ALL) LEFT JOIN probed USING (ring_id)
"""

SERIES_PEAKS = """
SELECT user_id, row_number() OVER series AS pos, event_id, value
FROM (
    SELECT DISTINCT user_id, ts, event_id, value FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND isfinite(value)
)
WINDOW series AS (PARTITION BY user_id ORDER BY ts, event_id, value)
QUALIFY coalesce(value > max(value) OVER (series ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING EXCLUDE CURRENT ROW), true)
"""
