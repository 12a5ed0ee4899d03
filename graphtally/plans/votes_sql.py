"""DuckDB SQL equivalents of the ``votes`` queries."""

TIMELY_CONDITION = "voter IS NOT NULL AND opened_at <= ts AND ts < deadline"

_BALLOT_QUORUM_SIZES = "SELECT decree_id, ballot, max(n_voters) AS n, max(n_voters) // 2 + 1 AS needed FROM votes GROUP BY ALL"

_VOTE_COUNTS = f"""
SELECT decree_id, ballot, val, count(DISTINCT voter) AS n_votes, count(DISTINCT voter) FILTER ({TIMELY_CONDITION}) AS n_timely
FROM votes WHERE val IS NOT NULL AND voter IS NOT NULL
GROUP BY ALL
"""

QUORUM = f"""
SELECT decree_id, ballot, val, n_votes FROM ({_VOTE_COUNTS}) JOIN ({_BALLOT_QUORUM_SIZES}) USING (decree_id, ballot)
WHERE n_votes >= needed
"""

QUORUM_BY_DEADLINE = f"""
SELECT decree_id, ballot, val, list(ts ORDER BY ts)[needed] AS decided_at
FROM (SELECT decree_id, ballot, val, voter, min(ts) AS ts FROM votes WHERE val IS NOT NULL AND {TIMELY_CONDITION} GROUP BY ALL)
JOIN ({_BALLOT_QUORUM_SIZES}) USING (decree_id, ballot)
GROUP BY decree_id, ballot, val, needed
HAVING count(*) >= needed
"""

BALLOT_OUTCOMES = f"""
SELECT decree_id, ballot, needed, turnout,
       CASE WHEN max(n_timely) >= needed THEN 'decided'
            WHEN max(n_votes) >= needed THEN 'too_late'
            WHEN turnout >= needed THEN 'split'
            ELSE 'too_few' END AS outcome
FROM ({_BALLOT_QUORUM_SIZES})
JOIN (
    SELECT decree_id, ballot, count(DISTINCT voter) FILTER (val IS NOT NULL) AS turnout FROM votes GROUP BY ALL
) USING (decree_id, ballot)
LEFT JOIN ({_VOTE_COUNTS}) USING (decree_id, ballot)
GROUP BY decree_id, ballot, needed, turnout
"""

TIMER_WHAT_IF = f"""
WITH tried AS (SELECT *, unnest([1000, 1500, 3000, 5000, 10000]) AS timer_ms FROM ({_BALLOT_QUORUM_SIZES})),
decided AS (
    SELECT DISTINCT decree_id, ballot, timer_ms, true AS decided
    FROM tried JOIN votes USING (decree_id, ballot)
    WHERE val IS NOT NULL AND opened_at <= ts AND epoch_us(ts) < epoch_us(opened_at) + timer_ms * 1000
    GROUP BY decree_id, ballot, timer_ms, val, needed
    HAVING count(DISTINCT voter) >= needed
)
SELECT n AS n_voters, timer_ms, count(*) AS n_ballots, count(decided) AS n_decided
FROM tried LEFT JOIN decided USING (decree_id, ballot, timer_ms)
GROUP BY ALL
"""

PROPOSAL_VALUES = f"""
WITH timely AS (FROM prepare_replies WHERE {TIMELY_CONDITION}),
promised AS (
    SELECT decree_id, ballot, proposer, n, list(ts ORDER BY ts)[n // 2 + 1] AS promised_at
    FROM (SELECT decree_id, ballot, proposer, voter, min(ts) AS ts FROM timely GROUP BY ALL)
    JOIN (SELECT decree_id, ballot, proposer, max(n_voters) AS n FROM prepare_replies GROUP BY ALL)
        USING (decree_id, ballot, proposer)
    GROUP BY decree_id, ballot, proposer, n
),
inherited AS (
    SELECT decree_id, ballot, proposer, prior_ballot, prior_val
    FROM timely JOIN promised USING (decree_id, ballot, proposer)
    WHERE ts <= promised_at AND prior_ballot IS NOT NULL AND prior_val <> -1
    QUALIFY row_number() OVER (PARTITION BY decree_id, ballot, proposer ORDER BY prior_ballot DESC, ts, prior_val) = 1
)
SELECT decree_id, ballot, proposer, promised_at,
       coalesce(prior_val, proposer::BIGINT * n) AS val, prior_ballot AS from_ballot
FROM promised LEFT JOIN inherited USING (decree_id, ballot, proposer)
WHERE promised_at IS NOT NULL
"""

DECREE_DECISIONS = f"""
WITH prepared AS (
    SELECT decree_id, ballot FROM prepare_replies
    GROUP BY decree_id, ballot, proposer
    QUALIFY count(DISTINCT voter) FILTER ({TIMELY_CONDITION}) > max(max(n_voters)) OVER (PARTITION BY decree_id, ballot) // 2
),
earliest AS (
    FROM ({QUORUM_BY_DEADLINE}) SEMI JOIN prepared USING (decree_id, ballot)
    QUALIFY row_number() OVER (PARTITION BY decree_id ORDER BY decided_at, ballot, val) = 1
)
SELECT decree_id, n_ballots, ballot, val, decided_at
FROM (
    SELECT decree_id, count(*) AS n_ballots
    FROM (SELECT decree_id, ballot FROM prepare_replies UNION SELECT decree_id, ballot FROM votes)
    GROUP BY decree_id
) LEFT JOIN earliest USING (decree_id)
"""

CONFLICTING_DECISIONS = f"""
WITH decisions AS (
    SELECT *, first(val) OVER in_order AS first_val, first(decided_at) OVER in_order AS first_at
    FROM ({QUORUM_BY_DEADLINE})
    WINDOW in_order AS (PARTITION BY decree_id ORDER BY decided_at, ballot, val)
)
SELECT decree_id, count(DISTINCT val) + 1 AS n_values, first_val, first_at,
       first(val ORDER BY decided_at, ballot, val) AS other_val, min(decided_at) AS other_at
FROM decisions WHERE val <> first_val
GROUP BY decree_id, first_val, first_at
"""

UNPROMISED_VOTES = """
SELECT *, if(promised_ballot > ballot, 'superseded', 'not_promised') AS fault
FROM (
    SELECT vote.decree_id, vote.ballot, vote.voter, vote.ts, max(reply.ballot) AS promised_ballot
    FROM votes vote
    LEFT JOIN prepare_replies reply
        ON reply.decree_id = vote.decree_id AND reply.voter = vote.voter AND reply.ts <= vote.ts
    WHERE vote.voter IS NOT NULL AND vote.ts IS NOT NULL
    GROUP BY ALL
)
WHERE promised_ballot IS DISTINCT FROM ballot
"""

STALE_PROMISES = """
WITH promises AS (
    SELECT decree_id, ballot, proposer, voter, min(ts) AS ts FROM prepare_replies WHERE ts IS NOT NULL GROUP BY ALL
)
SELECT *, if(promised_ballot > ballot, 'lower_ballot', 'same_ballot') AS fault
FROM (
    SELECT own.*, max(other.ballot) AS promised_ballot
    FROM promises own JOIN promises other ON other.decree_id = own.decree_id AND other.voter = own.voter
    WHERE other.ballot >= own.ballot AND (other.ts, other.ballot, other.proposer) < (own.ts, own.ballot, own.proposer)
    GROUP BY ALL
)
"""

FORGOTTEN_VOTES = """
SELECT reply.decree_id, reply.ballot, proposer, reply.voter, reply.ts, reported_ballot, max(vote.ballot) AS voted_ballot
FROM (
    SELECT decree_id, ballot, proposer, voter, if(prior_val <> -1, prior_ballot, NULL) AS reported_ballot, min(ts) AS ts
    FROM prepare_replies GROUP BY ALL
) reply
JOIN votes vote ON vote.decree_id = reply.decree_id AND vote.voter = reply.voter AND vote.ts < reply.ts
WHERE val IS NOT NULL AND (reported_ballot IS NULL OR reported_ballot < vote.ballot)
GROUP BY ALL
"""

OVERTAKEN_BALLOTS = f"""
WITH spans AS (
    SELECT decree_id, ballot, min(opened_at) AS opened_at, max(deadline) AS deadline, min(decided_at) AS decided_at
    FROM (FROM prepare_replies UNION ALL BY NAME FROM votes)
    LEFT JOIN ({QUORUM_BY_DEADLINE}) USING (decree_id, ballot)
    GROUP BY ALL
)
SELECT own.decree_id, own.ballot, own.decided_at IS NOT NULL AS decided,
       first(rival.ballot ORDER BY rival.opened_at, rival.ballot) AS by_ballot, min(rival.opened_at) AS overtaken_at
FROM spans own JOIN spans rival ON rival.decree_id = own.decree_id AND rival.ballot > own.ballot
WHERE rival.opened_at < coalesce(own.decided_at, own.deadline)
GROUP BY ALL
"""

PROPOSAL_AUDIT = f"""
SELECT decree_id, ballot, proposer, backed.val, proposed.val AS required_val, n_votes
FROM ({PROPOSAL_VALUES}) proposed JOIN ({_VOTE_COUNTS}) backed USING (decree_id, ballot)
WHERE from_ballot IS NOT NULL AND backed.val <> proposed.val
"""

VOTER_SCORECARD = f"""
SELECT voter, count(*) AS n_ballots, count(wait) AS n_timely, count(*) FILTER (n_values > 1) AS n_double,
       avg(wait / 1e6) AS mean_wait
FROM (
    SELECT voter, count(DISTINCT val) AS n_values, min(epoch_us(ts) - epoch_us(opened_at)) FILTER ({TIMELY_CONDITION}) AS wait
    FROM votes WHERE voter IS NOT NULL AND val IS NOT NULL
    GROUP BY voter, decree_id, ballot
)
GROUP BY voter
"""

DECREE_RETRY_PLAN = """
WITH messages AS (
    SELECT 1 AS phase, proposer AS choice, decree_id, ballot, voter, n_voters, ts, opened_at, deadline
    FROM prepare_replies
    UNION ALL SELECT 2, val, decree_id, ballot, voter, n_voters, ts, opened_at, deadline FROM votes
), majorities AS (
    SELECT phase, decree_id, ballot
    FROM (SELECT *, max(n_voters) OVER (PARTITION BY phase, decree_id, ballot) AS n FROM messages)
    WHERE choice IS NOT NULL AND voter IS NOT NULL AND opened_at <= ts AND ts < deadline
    GROUP BY phase, decree_id, ballot, choice HAVING count(DISTINCT voter) > max(n) // 2
), accepted AS (
    SELECT decree_id, ballot AS from_ballot, val FROM votes WHERE voter IS NOT NULL AND val <> -1
    QUALIFY row_number() OVER (PARTITION BY decree_id ORDER BY ballot DESC, ts NULLS LAST, val) = 1
)
SELECT decree_id, TRY_CAST(greatest(highest::HUGEINT + 1, 1) AS BIGINT) AS next_ballot, from_ballot, val
FROM (SELECT decree_id, max(ballot) AS highest FROM messages GROUP BY decree_id) LEFT JOIN accepted USING (decree_id)
WHERE decree_id NOT IN (SELECT decree_id FROM majorities GROUP BY decree_id, ballot HAVING count(DISTINCT phase) = 2)
"""
