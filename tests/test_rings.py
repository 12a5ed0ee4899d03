import random

import pytest

from graphtally.jobs.elections import write_ring_leaders
from graphtally.operators.components import component_leaders
from graphtally.operators.peaks import window_peaks
from graphtally.operators.phases import election_message_stats, count_phases_won
from graphtally.operators.rings import election_durations, ring_links
from graphtally.sources.stored import read_table
from tests.helpers import MAX_LONG, MIN_LONG, assert_rows, collect_sorted_rows, table

RING_OF_FIVE = [1, 3, 2, 5, 4]


def make_test_rings() -> list[list[int]]:
    rng = random.Random(3)
    shuffled = [
        rng.sample(range(-500, 500), size) for size in [*range(1, 36), 64, 65, 300]
    ]
    with_ties = [
        rng.choices(range(size // 2), k=size) for size in (2, 3, 9, 16, 33, 120)
    ]
    return [
        *shuffled,
        *with_ties,
        list(range(70)),
        list(range(70, 0, -1)),
        [MIN_LONG, MAX_LONG],
        [9, *[0] * 31] * 2,
    ]


def members(spark, rings):
    rows = [
        (ring_id, i**3, uid)
        for ring_id, uids in enumerate(rings)
        for i, uid in enumerate(uids)
    ]
    return table(spark, "ring_members", rows + rows[::7])


def is_peak(uids, i, radius, circular=True):
    def distance_to(j):
        return min(abs(i - j), len(uids) - abs(i - j)) if circular else abs(i - j)

    return all(
        uids[i] > other_uid
        for j, other_uid in enumerate(uids)
        if 0 < distance_to(j) <= radius
    )


def test_ring_of_five(spark):
    ring = members(spark, [RING_OF_FIVE])
    links = ring_links(ring)
    assert_rows(
        links.select("uid", "next_uid", "prev_uid"),
        zip(RING_OF_FIVE, [3, 2, 5, 4, 1], [4, 1, 3, 2, 5]),
    )
    assert collect_sorted_rows(window_peaks(ring, 1).select("uid")) == [(3,), (5,)]
    assert collect_sorted_rows(window_peaks(ring, 8).select("uid")) == [(5,)]
    assert_rows(
        election_message_stats(ring),
        [(0, 0, 5, 2, 20), (0, 1, 2, 1, 16), (0, 2, 1, 1, 16)],
    )
    leaders = component_leaders(links.selectExpr("uid AS src", "next_uid AS dst"))
    assert_rows(leaders, [(uid, 5, uid == 5) for uid in RING_OF_FIVE])


def test_invalid_rings_are_quarantined_with_reason(spark, tmp_path):
    leaders = write_ring_leaders(
        members(spark, [RING_OF_FIVE, [4, 0], [7, 2, 7], [-3]]), str(tmp_path)
    )
    assert_rows(
        leaders.drop("pos"),
        [*((0, uid, 5, uid == 5) for uid in RING_OF_FIVE), (3, -3, -3, True)],
    )
    assert_rows(
        read_table(spark, f"{tmp_path}/quarantine"),
        [(1, "zero_uid"), (2, "duplicate_uid")],
    )


def test_election_duration_uses_slower_direction_in_each_phase(spark, either_size):
    rings = [
        zip(RING_OF_FIVE, [1, 2, 3, 4, 5]),
        [(7, 3)],
        [(1, None), (2, -4), (3, 2)],
        [(0, 1), (4, 1)],
    ]
    rows = [
        (ring_id, i * 9, *member)
        for ring_id, ring in enumerate(rings)
        for i, member in enumerate(ring)
    ]
    probe_duration = (
        max(4 + 5, 4 + 3) + max(4 + 10 + 1, 4 + 6 + 2) + max(4 + 16 + 3, 4 + 12 + 5)
    )
    assert_rows(
        election_durations(table(spark, "ring_members", rows + rows[:3])),
        [
            (0, 5, 5, 3, probe_duration + 15, probe_duration + 30),
            (1, 7, 1, 0, 3, 6),
            (2, 3, 3, 2, 6, 8),
        ],
    )


@pytest.mark.parametrize(
    "radius, circular", [(1, True), (4, True), (11, True), (3, False)]
)
def test_peaks_across_segment_boundaries(spark, radius, circular):
    rings = make_test_rings()
    expected = [
        (ring_id, i**3, uid)
        for ring_id, uids in enumerate(rings)
        for i, uid in enumerate(uids)
        if is_peak(uids, i, radius, circular)
    ]
    assert_rows(
        window_peaks(members(spark, rings), radius, circular, segment=8), expected
    )


@pytest.mark.parametrize("segment", [1, 5, 16, 1024])
def test_phases_across_segment_boundaries(spark, segment):
    rings = make_test_rings()
    expected = [
        (
            ring_id,
            i**3,
            uid,
            sum(is_peak(uids, i, 2**k) for k in range((len(uids) - 1).bit_length())),
        )
        for ring_id, uids in enumerate(rings)
        for i, uid in enumerate(uids)
    ]
    assert_rows(count_phases_won(members(spark, rings), segment), expected)
